"""Returns to custody after release, for people with and without a pre-release unit stay.

A return opens a new file, so it can only be detected after files have been linked by person.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.domain.terms import FILE
from sojourn.functions.dates import elapsed_months
from sojourn.functions.logic import is_true
from sojourn.operators.asof import asof_join
from sojourn.operators.grouping import Grouping
from sojourn.operators.scans import lead, group_max
from sojourn.stats.survival import kaplan_meier, risk_table

REPORTED_MONTHS = (1, 6, 12, 24)


def _entry_days(entries: DataFrame) -> DataFrame:
    """Return entry dates per ``person``, with the next entry date and the file number if unique."""
    daily_entries = entries.groupBy(
        "person", F.col("dt_ecrou_initial").alias("entered")
    ).agg(F.expr(f"IF(count(*) = 1, min({FILE}), NULL) AS only_file"))
    return Grouping.bounded("person").scan(
        daily_entries, ["entered"], entered_next=lead("entered")
    )


def releases_with_returns(
    releases: DataFrame,
    starts: DataFrame,
    chains: DataFrame,
    flagged_history: DataFrame,
    last_day: date,
) -> DataFrame:
    """Return one row per file released by ``last_day``, with the person's next entry by that date.

    Args:
        releases: Each file's final release.
        starts: Each file's custody start date.
        chains: Materialised output of ``link_custody_numbers``. Unlinked files have no return.
        flagged_history: Custody states with the ``in_unit`` flag.
        last_day: The end of the observation period.

    Returns:
        The file number, ``dt_leveecr``, ``chain_id``, ``from_unit`` (whether it had been in a unit
        by its release) and ``dt_retour`` (the first later start of another file in its chain).
    """
    person_lookup = chains.selectExpr(
        f"nm_ecrou AS {FILE}", "chain_id", "chain_id AS person"
    )
    entries = starts.filter(F.col("dt_ecrou_initial") <= last_day).join(
        person_lookup, FILE
    )
    first_unit_entries = (
        flagged_history.filter("in_unit")
        .groupBy(FILE)
        .agg(F.min(F.to_date("dt_debut_situ_penit")).alias("first_in_unit"))
    )
    observed_releases = (
        releases.filter(F.col("dt_leveecr") <= last_day)
        .select(FILE, "dt_leveecr")
        .join(first_unit_entries, FILE, "left")
        .join(person_lookup, FILE, "left")
        # Avoid a null hot key. An unlinked file's number cannot collide with a chain id.
        .withColumn("person", F.coalesce("person", FILE))
    )
    joined = asof_join(
        observed_releases,
        _entry_days(entries),
        Grouping.measure(person_lookup, "person"),
        "dt_leveecr",
        "entered",
        direction="forward",
        strict=True,
        tie_break=["entered"],
    )
    # A file's own start is sometimes recorded after its release; do not count it as a return.
    return_date = F.expr(f"IF(only_file = {FILE}, entered_next, entered) AS dt_retour")
    from_unit = is_true("first_in_unit <= dt_leveecr").alias("from_unit")
    return joined.select(FILE, "dt_leveecr", "chain_id", from_unit, return_date)


def return_rates(
    releases: DataFrame, last_day: date, months: Sequence[int] = REPORTED_MONTHS
) -> DataFrame:
    """Estimate return-to-custody rates at the given months, by release year and ``from_unit``.

    Recent releases have shorter follow-up, so Kaplan-Meier is used to handle right censoring. The
    rate is null once the risk set is empty.
    """
    durations = releases.select(
        F.year("dt_leveecr").alias("annee"),
        "from_unit",
        F.isnotnull("dt_retour").alias("returned"),
        elapsed_months("dt_leveecr", F.coalesce("dt_retour", F.lit(last_day))).alias(
            "months"
        ),
    )
    groups = Grouping.bounded("annee", "from_unit")
    curves = kaplan_meier(durations, groups, "months", "returned")
    with_cohort_size = groups.scan(curves, n_released=group_max("n_risk"))
    return risk_table(
        with_cohort_size, [*groups.keys, "n_released"], "months", months
    ).selectExpr(
        *groups.keys,
        "at AS at_month",
        "n_released",
        "n_risk",
        "cum_events AS n_returned",
        "IF(n_risk > 0, 1 - survival, NULL) AS share_returned",
    )
