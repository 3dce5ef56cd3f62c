"""Tables updated incrementally from the stream of movements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.domain.movements import is_parole_release, releases
from sojourn.domain.terms import FILE, from_live_source
from sojourn.functions.logic import all_not_null
from sojourn.operators.picking import last_per_key
from sojourn.streaming.counts import count_distinct_rows
from sojourn.streaming.runner import upsert_stream

# A movement counts as late-arriving if it is loaded more than this many days after it occurred.
LATE_AFTER_DAYS = 30


def track_last_release(movements: DataFrame, folder: str) -> DataFrame:
    """Process available batches and return the latest release for each custody file."""
    order_cols = ["dt_mouvement_reel", "id_mouvement"]
    release_events = releases(movements).select(
        FILE,
        *order_cols,
        F.to_date("dt_mouvement_reel").alias("dt_leveecr"),
        is_parole_release().alias("leveecr_lc"),
    )
    latest = last_per_key(release_events, [FILE], order_cols).drop("dt_mouvement_reel")
    return upsert_stream(latest, folder, [FILE])


def track_monthly_movements(movements: DataFrame, folder: str) -> DataFrame:
    """Process available batches and return deduplicated movement counts per month and type."""
    delay_days = F.datediff("dt_modification", "dt_mouvement_reel")
    valid_df = movements.filter(
        from_live_source() & all_not_null("dt_mouvement_reel")
    ).select(
        "id_mouvement",
        F.trunc("dt_mouvement_reel", "month").alias("month_start"),
        "cd_type_mouvement",
        F.expr("top_lsc = '1' AS lsc"),
        (delay_days > LATE_AFTER_DAYS).alias("late"),
    )
    return count_distinct_rows(
        valid_df,
        folder,
        ["month_start", "cd_type_mouvement"],
        n_movements=F.lit(True),
        n_lsc=F.col("lsc"),
        n_late=F.col("late"),
    )
