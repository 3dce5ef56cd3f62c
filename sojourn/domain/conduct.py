"""Conduct in custody, and whether admission to a pre-release unit depends on it.

No extract records incidents directly, so three proxies are used: days in a disciplinary cell,
escapes, and failures to return from leave.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.domain.terms import CELL, FACILITY, FILE
from sojourn.functions.logic import is_true, all_not_null
from sojourn.operators.asof import asof_join
from sojourn.operators.grouping import Grouping
from sojourn.operators.joins import join_lookup
from sojourn.operators.scans import lead, forward_fill
from sojourn.operators.tabulate import union_with_label
from sojourn.sources.scratch import checkpoint
from sojourn.stats.stratified import common_odds_ratio

INCIDENT_KINDS = ("discipline", "escape", "no_return")


def _disciplinary_spans(categorised_cells: DataFrame) -> DataFrame:
    """Collect the ``spans`` in which each cell was disciplinary, at most one starting per day."""
    is_disciplinary = is_true("cd_categ_admin_place = 'DISC'")
    daily_status = categorised_cells.groupBy(
        CELL, F.col("date_debut").alias("opens")
    ).agg(F.max_by(is_disciplinary, "id_ugc_histo").alias("is_disciplinary"))
    return (
        Grouping.bounded(CELL)
        .scan(daily_status, ["opens"], closes=lead("opens"))
        .filter("is_disciplinary")
        .groupBy(F.col(CELL).alias("id_ugc_ref"))
        .agg(F.collect_list(F.struct("opens", "closes")).alias("spans"))
    )


def conduct_marks(
    periods: DataFrame,
    categorised_cells: DataFrame,
    custody_history: DataFrame,
    leave_requests: DataFrame,
) -> DataFrame:
    """Build the incident table: one row per file, incident ``kind`` and date ``dt_marque``.

    ``periods`` is the result of ``housed_periods`` with ``id_ugc_ref``. Only the overlap between a
    period and its cell's disciplinary spans is exploded into days.
    """
    overlapping = F.expr(
        "filter(spans, s -> greatest(since, s.opens) < least(until, s.closes))"
    )
    days = F.sequence(
        F.greatest("since", "opens"), F.date_sub(F.least("until", "closes"), 1)
    )
    disciplinary_days = (
        join_lookup(
            periods, checkpoint(_disciplinary_spans(categorised_cells)), ["id_ugc_ref"]
        )
        .select(FILE, "since", "until", F.inline(overlapping))
        .select(FILE, F.explode(days))
    )
    escapes = custody_history.filter("top_evade = '1'").select(
        FILE, F.to_date("dt_debut_situ_penit")
    )
    absences = leave_requests.filter("dt_retour IS NULL").select(
        FILE, F.to_date("dt_sortie")
    )
    sources = (
        df.toDF(FILE, "dt_marque") for df in (disciplinary_days, escapes, absences)
    )
    incidents = union_with_label(
        dict(zip(INCIDENT_KINDS, sources, strict=True)), "kind"
    )
    return (
        incidents.filter(all_not_null(FILE, "dt_marque"))
        .select(FILE, "kind", "dt_marque")
        .distinct()
    )


def _get_latest_incidents(incidents: DataFrame) -> DataFrame:
    """Return the latest date of each incident kind, per file and incident date (``any``)."""
    daily_incidents = incidents.groupBy(FILE, F.col("dt_marque").alias("any")).agg(
        *(
            F.expr(f"max(IF(kind = '{kind}', dt_marque, NULL)) AS `{kind}`")
            for kind in INCIDENT_KINDS
        )
    )
    forward_fills = {kind: forward_fill(kind) for kind in INCIDENT_KINDS}
    return Grouping.bounded(FILE).scan(daily_incidents, ["any"], **forward_fills)


def admission_by_merit(
    housed: DataFrame, incidents: DataFrame, memory_days: int
) -> DataFrame:
    """Compare admissions of candidates with and without a recent incident, by kind and year.

    Facilities differ in both discipline and available places, so the odds ratio is stratified by
    facility and month. A ratio below 1 means that an incident lowers the chance of admission.

    Args:
        housed: The result of ``monthly_candidates``.
        incidents: The result of ``conduct_marks``.
        memory_days: Lookback window in days. An incident counts from the day after it occurs.
    """
    candidates = housed.filter("candidate").select(
        FILE, FACILITY, "on_date", "admitted"
    )
    # Groups are bounded: a file has at most one candidate row a month and one incident row a day.
    files = Grouping.bounded(FILE)
    kinds = [*INCIDENT_KINDS, "any"]
    with_incidents = asof_join(
        candidates,
        _get_latest_incidents(incidents),
        files,
        "on_date",
        "any",
        strict=True,
        tie_break=["any"],
    )
    is_exposed = {kind: F.datediff("on_date", kind) <= memory_days for kind in kinds}
    exposure_counts = (
        F.struct(
            F.lit(kind).alias("kind"),
            F.count_if(is_exposed[kind]).alias("exposed"),
            F.count_if(is_exposed[kind] & F.col("admitted")).alias("exposed_cases"),
        )
        for kind in kinds
    )
    strata = (
        with_incidents.groupBy(FACILITY, "on_date")
        .agg(F.count("*"), F.count_if("admitted"), F.array(*exposure_counts))
        .toDF(FACILITY, "on_date", "n", "cases", "by_kind")
        .select(F.year("on_date").alias("annee"), "n", "cases", F.inline("by_kind"))
    )
    count_cols = ("n_marked", "n_clear", "admitted_marked", "admitted_clear")
    return common_odds_ratio(strata, ["kind", "annee"]).toDF(
        "kind", "annee", *count_cols, "odds_ratio"
    )
