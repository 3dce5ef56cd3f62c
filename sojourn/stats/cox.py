"""Cox proportional hazards with time-varying covariates, Breslow ties and a ridge penalty.

Each Newton step is one aggregation in Spark. Only the likelihood, its gradient and its Hessian
are collected, so their size depends only on the number of covariates.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.functions.logic import row_sum
from sojourn.operators.grouping import Grouping
from sojourn.operators.scans import running_sum
from sojourn.sources.scratch import checkpoint

logger = logging.getLogger(__name__)

# Newton's method converges quadratically, so the error after a step this small is negligible.
_STEP_TOLERANCE = 1e-6

# Relative decrease in the objective that floating-point summation order alone can cause.
_ROUNDING_TOLERANCE = 1e-10


@dataclass(frozen=True)
class CoxFit:
    """The fitted coefficient of each covariate, with convergence diagnostics."""

    coefficients: dict[str, float]
    converged: bool
    evaluations: int


@dataclass(frozen=True)
class _LikelihoodEvaluation:
    """The penalised log partial likelihood and the Newton step, both evaluated at ``point``."""

    point: np.ndarray
    objective: float
    step: np.ndarray


def _compute_risk_set_changes(
    episodes_df: DataFrame, covariates: Sequence[str], start: str, stop: str, event: str
) -> DataFrame:
    """Aggregate risk set changes in reverse time: episodes enter at stop and leave at start."""
    endpoints = F.array(
        F.struct(
            F.col(stop).alias("time"),
            F.lit(1).alias("sign"),
            F.col(event).alias("event"),
        ),
        F.struct(
            F.col(start).alias("time"),
            F.lit(-1).alias("sign"),
            F.lit(False).alias("event"),
        ),
    )
    covariate_cols = {
        f"x{i}": F.col(name).cast("double") for i, name in enumerate(covariates)
    }
    return (
        episodes_df.withColumns(covariate_cols)
        .select(*covariate_cols, F.inline(endpoints))
        .filter("time IS NOT NULL")
        .groupBy("time", *covariate_cols)
        .agg(F.sum("sign").alias("joining"), F.count_if("event").alias("events"))
    )


def _evaluate_likelihood(
    changes_df: DataFrame, beta: np.ndarray, penalty: float
) -> _LikelihoodEvaluation:
    indices = range(len(beta))
    pairs = list(combinations_with_replacement(indices, 2))
    moments = {"m": "risk"}
    moments |= {f"m{i}": f"risk * x{i}" for i in indices}
    moments |= {f"m{i}_{j}": f"risk * x{i} * x{j}" for i, j in pairs}

    per_time_df = (
        changes_df.withColumn(
            "score", row_sum(F.col(f"x{i}") * float(beta[i]) for i in indices)
        )
        .withColumn("risk", F.expr("joining * exp(score)"))
        .groupBy("time")
        .agg(
            F.expr("sum(events) AS events"),
            F.expr("sum(events * score) AS event_score"),
            *(F.expr(f"sum(events * x{i}) AS event_x{i}") for i in indices),
            *(F.expr(f"sum({product}) AS {name}") for name, product in moments.items()),
        )
    )
    risk_sets_df = Grouping.bounded().scan(
        per_time_df,
        ["time"],
        **{name: running_sum(name, reverse=True) for name in moments},
    )
    totals_df = risk_sets_df.filter("events > 0").selectExpr(
        "sum(event_score - events * ln(m))",
        *(f"sum(event_x{i} - events * try_divide(m{i}, m))" for i in indices),
        *(
            f"sum(events * try_divide(m{i}_{j} * m - m{i} * m{j}, m * m))"
            for i, j in pairs
        ),
    )
    log_likelihood, *derivatives = (total or 0.0 for total in totals_df.first())

    gradient = np.array(derivatives[: len(beta)]) - penalty * beta
    information = np.zeros((len(beta), len(beta)))
    for (i, j), total in zip(pairs, derivatives[len(beta) :], strict=True):
        information[i, j] = information[j, i] = total
    step = np.linalg.solve(information + penalty * np.eye(len(beta)), gradient)
    return _LikelihoodEvaluation(
        beta, log_likelihood - penalty * (beta @ beta) / 2, step
    )


def fit_cox(
    episodes_df: DataFrame,
    covariates: Sequence[str],
    start: str,
    stop: str,
    event: str,
    *,
    penalty: float = 1.0,
    max_evaluations: int = 60,
) -> CoxFit:
    """Maximise the log partial likelihood minus ``penalty`` / 2 times the squared coefficients.

    Args:
        episodes_df: One row per time interval over which a subject's covariates are constant.
        covariates: Non-null numeric columns; they are not rescaled.
        start: Exclusive start of the at-risk interval; null means at risk from the beginning.
        stop: Inclusive end of the at-risk interval, as a calendar duration.
        event: Boolean column indicating whether the episode ends with the event.
        penalty: Positive ridge penalty; makes the optimum unique even for a constant covariate.
        max_evaluations: Maximum passes over the data before the fit is reported as not converged.
    """
    changes_df = checkpoint(
        _compute_risk_set_changes(episodes_df, covariates, start, stop, event)
    )
    best = _evaluate_likelihood(changes_df, np.zeros(len(covariates)), penalty)
    evaluations, step_length = 1, 1.0
    while np.abs(best.step).max() > _STEP_TOLERANCE and evaluations < max_evaluations:
        trial = _evaluate_likelihood(
            changes_df, best.point + step_length * best.step, penalty
        )
        evaluations += 1
        if trial.objective >= best.objective - _ROUNDING_TOLERANCE * abs(
            best.objective
        ):
            best, step_length = trial, 1.0
        else:
            step_length /= 2
    converged = bool(np.abs(best.step).max() <= _STEP_TOLERANCE)
    if not converged:
        logger.warning(
            "the Cox model has not converged after %d evaluations", evaluations
        )
    optimum = best.point + best.step if converged else best.point
    return CoxFit(
        dict(zip(covariates, optimum.tolist(), strict=True)), converged, evaluations
    )
