"""As-of joins: match each event with the nearest state of the same key.

An inequality join would pair every event of a key with every one of its states. Instead, both
sides are unioned into one timeline per key, and states are forward- and backward-filled along it.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.functions.logic import all_of, all_not_null
from sojourn.operators.grouping import Grouping, key_by_key
from sojourn.operators.picking import last_per_key
from sojourn.operators.scans import group_min, forward_fill, backward_fill
from sojourn.sources.scratch import checkpoint


@key_by_key
def _propagate_states(timeline: DataFrame, groups: Grouping) -> DataFrame:
    # Simultaneous events need no ordering, but range-partitioning a hot key needs a tie-breaker.
    row_hash = F.hash(*timeline.columns) if groups.hot else F.lit(0)
    return groups.scan(
        timeline.withColumn("_spread", row_hash),
        ["_time", "_side", "_tie", "_spread"],
        before=forward_fill("_state"),
        after=backward_fill("_state"),
    )


def attach_adjacent_states(
    events: DataFrame,
    states: DataFrame,
    groups: Grouping,
    event_time: str,
    state_time: str,
    *,
    tie_break: Sequence[str] = (),
    same_time_is_before: bool = True,
) -> DataFrame:
    """Add the previous and next state of the same key to each event.

    If a key is hot, both tables are read once for the hot keys and once for the others.

    Args:
        events: Each row is returned exactly once. Rows with a null key or time match nothing.
        states: Rows with the key columns; those with a null key or time are ignored.
        groups: The join key, including the hot keys of both tables.
        event_time: Time column of ``events``.
        state_time: Time column of ``states``.
        tie_break: Columns that order states with the same key and time.
        same_time_is_before: Whether a state at exactly the event time counts as preceding it.

    Returns:
        ``events`` with structs ``before`` and ``after``, holding a state's columns or null.
    """
    payload = F.struct(*(name for name in states.columns if name not in groups.keys))
    state_rows = states.filter(all_not_null(*groups.keys, state_time)).select(
        *groups.keys,
        F.col(state_time).alias("_time"),
        F.lit(-1 if same_time_is_before else 1).alias("_side"),
        F.struct(*(tie_break or [state_time])).alias("_tie"),
        payload.alias("_state"),
    )
    event_rows = events.withColumns({"_time": F.col(event_time), "_side": F.lit(0)})
    timeline = _propagate_states(
        event_rows.unionByName(state_rows, allowMissingColumns=True), groups
    )
    return timeline.filter("_side = 0").select(
        *events.columns, "before", F.expr("IF(_time IS NULL, NULL, after) AS after")
    )


def forward_asof_join_with_ties(
    events: DataFrame,
    states: DataFrame,
    groups: Grouping,
    event_time: str,
    state_time: str,
) -> DataFrame:
    """Run a forward ``asof_join`` that keeps ties, for ``events`` with one row per key.

    With unique event keys a regular join does not fan out, and unlike a unioned timeline it avoids
    shuffling tables that are already partitioned by the key. Only hot keys require the timeline.
    """
    if groups.hot:
        return asof_join(
            events, states, groups, event_time, state_time, direction="forward"
        )
    key_aliases = {key: f"_state_{key}" for key in groups.keys}
    same_key = all_of(F.col(key) == F.col(name) for key, name in key_aliases.items())
    on_or_after = F.col(state_time) >= F.col(event_time)
    joined = events.join(
        states.withColumnsRenamed(key_aliases), same_key & on_or_after, "left"
    )
    with_min_time = groups.scan(joined, _first=group_min(state_time))
    return with_min_time.filter(F.equal_null(state_time, "_first")).drop(
        "_first", *key_aliases.values()
    )


def _join_tied_states(
    matched: DataFrame, states: DataFrame, groups: Grouping, join_keys: Sequence[str]
) -> DataFrame:
    if not groups.hot:
        return matched.join(states, list(join_keys), "left")
    # Salt only the (key, time) pairs that matched many events, not every pair of a hot key.
    matched = checkpoint(matched)
    return Grouping.measure(matched, *join_keys).attach(matched, states, "left")


def asof_join(
    events: DataFrame,
    states: DataFrame,
    groups: Grouping,
    event_time: str,
    state_time: str,
    *,
    direction: Literal["backward", "forward"] = "backward",
    strict: bool = False,
    fill_ends: bool = False,
    tie_break: Sequence[str] | None = None,
) -> DataFrame:
    """Left-join each event to the nearest state of its key.

    Args:
        events: The left side; unmatched events get null state columns.
        states: The right side. It must share only the key columns with ``events``.
        groups: The join key, including the hot keys of both tables.
        event_time: Time column of ``events``.
        state_time: Time column of ``states``.
        direction: Whether to look for the last state before the event or the first after it.
        strict: Whether to exclude states at exactly the event time.
        fill_ends: Whether an event with no state in that direction falls back to the nearest
            state in the opposite direction.
        tie_break: Among states at the nearest time, keep the one that sorts last by these columns.
            If omitted, every tied state produces a row, and ``states`` is read twice.
    """
    if direction not in ("backward", "forward"):
        raise ValueError(f"direction must be backward or forward, not {direction!r}")
    shared_cols = (set(events.columns) & set(states.columns)) - set(groups.keys)
    if shared_cols:
        raise ValueError(f"both sides have columns {', '.join(sorted(shared_cols))}")

    state_keys = [*groups.keys, state_time]
    if tie_break:
        candidates = last_per_key(states, state_keys, tie_break)
    else:
        candidates = states.select(*state_keys).distinct()
    is_backward = direction == "backward"
    with_adjacent = attach_adjacent_states(
        events,
        candidates,
        groups,
        event_time,
        state_time,
        same_time_is_before=is_backward != strict,
    )
    preferred, fallback = ("before", "after") if is_backward else ("after", "before")
    match = F.coalesce(preferred, fallback) if fill_ends else F.col(preferred)
    matched = with_adjacent.withColumn("_match", match).select(
        *events.columns, "_match.*"
    )
    if tie_break:
        return matched
    with_ties = _join_tied_states(matched, states, groups, state_keys)
    return with_ties.select(*dict.fromkeys([*events.columns, *states.columns]))
