"""Raking (iterative proportional fitting): weight a sample to match a target group's margins."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.operators.grouping import Grouping
from sojourn.operators.joins import join_lookup
from sojourn.operators.scans import group_sum
from sojourn.sources.scratch import checkpoint

# Planning time grows superlinearly with plan size, so truncate the lineage at this interval.
_STEPS_PER_CHECKPOINT = 6


@dataclass(frozen=True)
class RakingResult:
    """The sample with a ``weight`` column, and the maximum absolute error across its margins."""

    weighted: DataFrame
    largest_gap: float


def _match_margin(cells: DataFrame, levels: Grouping) -> DataFrame:
    """Scale the weights so that each level of one variable sums to its target count."""
    with_totals = levels.scan(
        cells,
        reached=group_sum(F.expr("weight * n_sample")),
        wanted=group_sum("n_target"),
    )
    scaled_weight = F.expr("IF(reached > 0, weight * (wanted / reached), 0)")
    return with_totals.withColumn("weight", scaled_weight).drop("reached", "wanted")


def _max_margin_error(cells: DataFrame, variables: Sequence[str]) -> float:
    margins = cells.groupingSets([[name] for name in variables], *variables)
    errors = margins.agg(F.expr("abs(sum(weight * n_sample - n_target)) AS gap"))
    return errors.agg(F.max("gap")).first()[0] or 0.0


def rake(
    df: DataFrame, is_target: str, variables: Sequence[str], sweeps: int
) -> RakingResult:
    """Weight the non-target rows to match the target group's marginal counts for each variable.

    Rows with the same values for all ``variables`` share a weight, so the sweeps run on one row
    per cell, regardless of the number of cells, and the weights are then joined back.

    Args:
        df: Both the target group and the sample. It is read twice.
        is_target: A boolean column that is true for the target group.
        variables: Categorical columns, adjusted in this order in each sweep. Null is a category.
        sweeps: The exact number of passes over ``variables``. There is no convergence check.
    """
    in_sample = ~F.col(is_target)
    counts = df.groupBy(*variables).agg(
        F.count_if(is_target).alias("n_target"), F.count_if(in_sample).alias("n_sample")
    )
    cells = checkpoint(counts.withColumn("weight", F.expr("double(n_sample > 0)")))
    steps = [Grouping.measure(cells, variable) for variable in variables] * sweeps
    for step_number, levels in enumerate(steps, start=1):
        cells = levels.apart(cells, _match_margin)
        if (
            levels.hot
            or step_number % _STEPS_PER_CHECKPOINT == 0
            or step_number == len(steps)
        ):
            cells = checkpoint(cells)

    join_key = F.struct(*variables).alias("_cell")
    sample = df.filter(in_sample).select("*", join_key)
    weighted = join_lookup(sample, cells.select(join_key, "weight"), ["_cell"]).drop(
        "_cell"
    )
    return RakingResult(weighted, _max_margin_error(cells, variables))
