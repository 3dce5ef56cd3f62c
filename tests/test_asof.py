"""Test as-of joins against a brute-force reference implementation."""

import random
from itertools import product

import pytest

from sojourn.operators.asof import asof_join, attach_adjacent_states
from sojourn.operators.grouping import Grouping
from tests.build import table
from tests.compare import assert_rows_equal


def random_rows(seed: int, count: int, keys: list, times: range) -> list[tuple]:
    rng = random.Random(seed)
    return [(rng.choice(keys), rng.choice([None, *times]), n) for n in range(count)]


EVENTS = random_rows(1, 120, ["hot"] * 6 + ["a", "b", "lonely", None], range(14)) * 2
STATES = random_rows(2, 40, ["hot"] * 4 + ["a", "b", "unused", None], range(3, 11, 2))


def reference_asof_matches(event, direction, strict, fill_ends, break_ties):
    key, time, _ = event
    if key is None or time is None:
        return []
    sign = 1 if direction == "forward" else -1
    key_states = [
        (since, n)
        for state_key, since, n in STATES
        if state_key == key and since is not None
    ]
    in_direction = [state for state in key_states if sign * (state[0] - time) >= strict]
    candidates = in_direction or (key_states if fill_ends else [])
    min_distance = min((abs(since - time) for since, _ in candidates), default=None)
    matches = [state for state in candidates if abs(state[0] - time) == min_distance]
    return sorted(matches)[-1:] if break_ties else matches


@pytest.mark.parametrize(
    ("direction", "strict", "fill_ends"),
    list(product(["backward", "forward"], [False, True], [False, True])),
)
def test_asof_join_matches_nearest_state(
    spark, either_plan, direction, strict, fill_ends
):
    events = table(spark, "key STRING, at INT, event INT", EVENTS)
    states = table(spark, "key STRING, since INT, state INT", STATES)
    groups = Grouping.measure(events, "key").including(Grouping.measure(states, "key"))
    for tie_break in (None, ["state"]):
        options = {"direction": direction, "strict": strict, "fill_ends": fill_ends}
        joined = asof_join(
            events, states, groups, "at", "since", tie_break=tie_break, **options
        )
        expected = [
            (*event, *state)
            for event in EVENTS
            for state in reference_asof_matches(event, *options.values(), tie_break)
            or [(None, None)]
        ]
        assert_rows_equal(joined, expected)


def test_adjacent_states_break_ties_with_last_before_and_first_after(spark):
    events = table(spark, "key INT, at INT", [(1, 5)])
    tied_rows = [(1, 5, 1), (1, 5, 2), (1, 7, 3), (1, 7, 4)]
    states = table(spark, "key INT, since INT, id INT", tied_rows)
    joined = attach_adjacent_states(
        events, states, Grouping.bounded("key"), "at", "since", tie_break=["id"]
    )
    assert_rows_equal(joined.select("before.id", "after.id"), [(2, 3)])


def test_asof_join_rejects_duplicate_columns_and_invalid_direction(spark):
    df = table(spark, "key INT, at INT", [])
    groups = Grouping.bounded("key")
    with pytest.raises(ValueError, match="both sides have columns at"):
        asof_join(df, df, groups, "at", "at")
    with pytest.raises(ValueError, match="nearest"):
        asof_join(df, df, groups, "at", "at", direction="nearest")
