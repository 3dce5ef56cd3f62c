"""Ward assignments of custody files in the follow-up cohort while awaiting an adjustment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.domain.adjustments import build_dated_states
from sojourn.domain.followup import filter_waiting_files
from sojourn.domain.terms import CELL, FACILITY, FILE, is_known_cell
from sojourn.functions.logic import first_match, all_not_null
from sojourn.functions.text import without_placeholder
from sojourn.operators.asof import asof_join
from sojourn.operators.grouping import Grouping, key_by_key
from sojourn.operators.picking import first_per_key
from sojourn.operators.scans import lead, group_sum, row_number, lag
from sojourn.stats.quantiles import compute_median_and_sums

# Maps category substrings to the eight ward types. Order matters: the first match is used.
WARD_TYPES = {
    "SAS": "SAS",
    "QPA": "CPA/QPA",
    "SL": "CSL/QSL",
    "MC": "MC/QMC",
    "CD": "CD/QCD",
    "MA": "MA/QMA",
    "EPM": "EPM",
    "AUT": "AUT",
}

_OUTCOME_COLUMNS = (
    "qtm_ferme_tacc",
    "dt_dbt_elig",
    "dt_fin_elig",
    "amenagement",
    "dt_dbt_ap",
    "dt_fin_ap",
    "ap",
)


@key_by_key
def cell_assignments(
    custody_history: DataFrame,
    files: Grouping,
    followup: DataFrame,
    *,
    legacy_dates: bool = False,
) -> DataFrame:
    """Return dated cell assignments for files that had no adjustment on entry.

    States with an unknown cell are dropped only after being used to date the following states.
    """
    facility = without_placeholder(FACILITY).alias(FACILITY)
    date_rule = "next_end_or_own_start" if legacy_dates else "previous_end"
    waiting_files = filter_waiting_files(followup).select(FILE).distinct()
    dated_states = build_dated_states(
        custody_history, files, waiting_files, facility, "id_ugc_ref", rule=date_rule
    )
    return dated_states.filter(is_known_cell("id_ugc_ref")).selectExpr(
        "id_situ_penit", FILE, FACILITY, "id_ugc_ref", "recorded AS date_situ_ugc"
    )


def _ward_type() -> Column:
    """Derive a cell state's ward type. A semi-liberty place counts as a semi-liberty ward."""
    category = F.expr(
        "concat(cd_categ_admin_quartier, IF(cd_categ_admin_place = 'SL', '_SL', ''))"
    )
    return first_match(
        *(
            (F.contains(category, F.lit(substring)), ward)
            for substring, ward in WARD_TYPES.items()
        )
    )


def build_ward_history(cell_states: DataFrame) -> DataFrame:
    """Return each cell state's category, ward type and effective date (``known_since``)."""
    return cell_states.select(
        F.col(CELL).alias("id_ugc_ref"),
        F.col("date_situ_ugc").alias("known_since"),
        "id_ugc_histo",
        "cd_categ_admin_red",
        _ward_type().alias("cd_quartier_simple"),
    )


def ward_at_date(
    assignments: DataFrame, ward_history: DataFrame, cells: Grouping
) -> DataFrame:
    """As-of join assignments to their cell's ward history, falling back to its earliest record.

    ``ward_history`` comes from ``build_ward_history``. ``cells`` groups by ``id_ugc_ref`` and must
    cover both tables to handle skew: one transit cell can hold a large share of all assignments.
    """
    joined = asof_join(
        assignments,
        ward_history,
        cells,
        "date_situ_ugc",
        "known_since",
        fill_ends=True,
        tie_break=["id_ugc_histo"],
    )
    return joined.drop("known_since")


def _get_first_outcomes(followup: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` for each waiting file, keeping the first of any tied adjustment spells."""
    waiting_files = filter_waiting_files(followup).select(FILE, "spell_no", *columns)
    return first_per_key(waiting_files, [FILE], ["spell_no"])


def build_ward_episodes(
    ward_assignments: DataFrame,
    followup: DataFrame,
    court_map: DataFrame,
    *,
    legacy_dates: bool = False,
) -> DataFrame:
    """Build one episode per file, facility and ward type entered before any adjustment.

    An episode runs from the first entry into that ward to the next episode, or to the end of
    eligibility. Facilities missing from ``court_map`` are dropped.
    """
    entries = (
        ward_assignments.filter(all_not_null("cd_quartier_simple"))
        .groupBy(FILE, FACILITY, "cd_quartier_simple")
        .agg(F.min("date_situ_ugc").alias("date_situ_ugc"))
    )
    episodes = (
        entries.join(court_map, FACILITY)
        .join(_get_first_outcomes(followup, *_OUTCOME_COLUMNS), FILE)
        .filter("dt_dbt_ap IS NULL OR dt_dbt_ap > date_situ_ugc")
    )
    # Group size is bounded: a file has at most one episode per listed facility and ward type.
    numbered_episodes = Grouping.bounded(FILE).scan(
        episodes,
        ["date_situ_ugc", FACILITY, "cd_quartier_simple"],
        episode_no=row_number(),
        next_entry=lag("date_situ_ugc") if legacy_dates else lead("date_situ_ugc"),
    )
    return numbered_episodes.selectExpr(
        FILE,
        "CAST(episode_no AS INT) AS episode_no",
        FACILITY,
        "cd_quartier_simple",
        "cd_tgi",
        "date_situ_ugc",
        "coalesce(next_entry, dt_fin_elig) AS date_next_situ_ugc",
        *_OUTCOME_COLUMNS,
    )


def early_release_by_ward(episodes: DataFrame, followup: DataFrame) -> DataFrame:
    """Summarise outcomes of files still waiting on becoming eligible for a ``kind`` of early release.

    Files are grouped by eligibility year and the last ``ward`` entered as of the eligibility date.
    ``rate_elsewhere`` pools the other wards, and ``median_days`` is the median wait of adjusted files.
    """
    eligibility = _get_first_outcomes(
        followup, "dt_dbt_elig_lsc", "dt_dbt_elig_lscd", "top_lsc"
    )
    unpivot_sql = (
        "stack(2, 'lsc', dt_dbt_elig_lsc, 'lscd', dt_dbt_elig_lscd) AS (kind, reached)"
    )
    last_ward_sql = (
        "max_by(cd_quartier_simple, IF(date_situ_ugc <= reached, episode_no, NULL))"
    )
    wait_times = (
        episodes.join(eligibility.selectExpr(FILE, "top_lsc", unpivot_sql), FILE)
        .filter("reached <= coalesce(dt_dbt_ap, reached)")
        .groupBy(FILE, "kind", "reached", "ap", "dt_dbt_ap", "top_lsc")
        .agg(F.expr(f"coalesce({last_ward_sql}, 'none') AS ward"))
        .selectExpr(
            "kind",
            "year(reached) AS annee",
            "ward",
            "1 AS n_waiting",
            "int(ap) AS n_adjusted",
            "int(ap AND top_lsc <=> '1') AS n_lsc",
            "IF(ap, datediff(dt_dbt_ap, reached), NULL) AS days",
        )
    )
    group_keys = ["kind", "annee", "ward"]
    count_columns = ["n_waiting", "n_adjusted", "n_lsc"]
    with_totals = Grouping.bounded("kind", "annee").scan(
        compute_median_and_sums(wait_times, group_keys, "days", count_columns),
        all_waiting=group_sum("n_waiting"),
        all_adjusted=group_sum("n_adjusted"),
    )
    return with_totals.selectExpr(
        *group_keys,
        *count_columns,
        "n_adjusted / n_waiting AS rate",
        "try_divide(all_adjusted - n_adjusted, all_waiting - n_waiting) AS rate_elsewhere",
        "median AS median_days",
    )
