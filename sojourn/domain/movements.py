"""Admissions, releases and other movements of a custody file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.domain.terms import CUSTODY_ORDER, FACILITY, FILE, from_live_source
from sojourn.functions.logic import all_not_null
from sojourn.operators.asof import attach_adjacent_states
from sojourn.operators.grouping import Grouping, key_by_key
from sojourn.operators.picking import first_per_key, latest_first, rows_at_maximum
from sojourn.operators.scans import lag
from sojourn.stats.quantiles import compute_percentiles

CUSTODY_LENGTH_PERCENTS = (10, 25, 50, 75, 90, 99)


def filter_dated_movements(movements: DataFrame) -> DataFrame:
    """Keep movements with a non-null file number and timestamp."""
    return movements.filter(all_not_null(FILE, "dt_mouvement_reel"))


def is_release() -> Column:
    """Return whether a movement is a release that closes a file in the live source system."""
    has_release_codes = F.expr(
        "cd_type_mouvement = 'LIB' AND cd_nature_mouvement = 'LEVECR'"
    )
    return from_live_source() & has_release_codes


def releases(movements: DataFrame) -> DataFrame:
    """Return releases with a non-null file number and timestamp."""
    return filter_dated_movements(movements).filter(is_release())


def is_parole_release() -> Column:
    """Return whether a release was on parole, or null if its reason code is null.

    ``LCTRT`` shares the ``LC`` prefix but is not a parole code.
    """
    return F.expr(
        "startswith(cd_motif_mouvement, 'LC') AND cd_motif_mouvement <> 'LCTRT'"
    )


def _release_days(movements: DataFrame) -> DataFrame:
    return releases(movements).select(
        "id_mouvement",
        FILE,
        F.to_date("dt_mouvement_reel").alias("dt_leveecr"),
        "cd_motif_mouvement",
        is_parole_release().alias("leveecr_lc"),
    )


@key_by_key
def releases_on_last_day(movements: DataFrame, files: Grouping) -> DataFrame:
    """Return all releases recorded on each file's latest release date."""
    deduped_releases = files.distinct(_release_days(movements), ["id_mouvement"])
    return rows_at_maximum(deduped_releases, files, "dt_leveecr")


def final_releases(movements: DataFrame) -> DataFrame:
    """Return the latest release per file, breaking same-day ties by lowest movement id."""
    order_by = [latest_first("dt_leveecr"), "id_mouvement"]
    return first_per_key(_release_days(movements), [FILE], order_by).drop(
        "id_mouvement"
    )


def custody_starts(custody_start: DataFrame) -> DataFrame:
    """Return one row per file with its earliest custody start date, or null if it has none."""
    start_date = F.min(F.to_date("dt_ecrou_initial")).alias("dt_ecrou_initial")
    return custody_start.filter(all_not_null(FILE)).groupBy(FILE).agg(start_date)


@key_by_key
def movement_gaps(
    movements: DataFrame, files: Grouping, starts: DataFrame
) -> DataFrame:
    """Compute days since the file's previous movement, or since custody start for the first."""
    order_by = ["dt_mouvement_reel", "id_mouvement"]
    live_movements = filter_dated_movements(movements).filter(from_live_source())
    with_previous = files.scan(
        files.distinct(
            live_movements.select(FILE, *order_by, "cd_type_mouvement"), order_by
        ),
        order_by,
        previous_time=lag("dt_mouvement_reel"),
        previous_type=lag("cd_type_mouvement"),
    )
    movement_date = F.to_date("dt_mouvement_reel")
    previous_date = F.coalesce(F.to_date("previous_time"), "dt_ecrou_initial")
    return files.attach(with_previous, starts, "left").select(
        "id_mouvement",
        FILE,
        movement_date.alias("movement_date"),
        previous_date.alias("previous_date"),
        F.datediff(movement_date, previous_date).alias("gap_days"),
        "previous_type",
    )


def states_around_movements(
    movements: DataFrame, custody_history: DataFrame, files: Grouping
) -> DataFrame:
    """Join each movement to the latest custody state as of its timestamp and to the next state."""
    events = filter_dated_movements(movements).select(
        "id_mouvement", FILE, "dt_mouvement_reel"
    )
    states = custody_history.select(FILE, *CUSTODY_ORDER, FACILITY, "cd_categ_admin")
    with_adjacent_states = attach_adjacent_states(
        events.distinct(),
        # Duplicates do not affect the result, but identical rows of a hot key cannot be split up.
        states.distinct() if files.hot else states,
        files,
        "dt_mouvement_reel",
        "dt_debut_situ_penit",
        tie_break=["id_situ_penit"],
    )
    columns_by_suffix = {
        "id": "id_situ_penit",
        "facility": FACILITY,
        "category": "cd_categ_admin",
    }
    return with_adjacent_states.select(
        "id_mouvement",
        FILE,
        *(
            F.col(f"{side}.{column}").alias(f"{side}_{suffix}")
            for side in ("before", "after")
            for suffix, column in columns_by_suffix.items()
        ),
    )


def custody_length_quantiles(
    latest_releases: DataFrame, starts: DataFrame
) -> DataFrame:
    """Compute exact percentiles of days from admission to final release, by release year."""
    lengths = latest_releases.join(starts, FILE).selectExpr(
        "year(dt_leveecr) AS annee",
        "datediff(dt_leveecr, dt_ecrou_initial) AS length_days",
    )
    valid_lengths = lengths.filter("length_days >= 0")
    quantiles = compute_percentiles(
        valid_lengths, ["annee"], "length_days", CUSTODY_LENGTH_PERCENTS
    )
    return quantiles.withColumnRenamed("n", "n_files")
