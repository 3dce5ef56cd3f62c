"""Test state date assignment, gap filling, and merging states into spells and runs."""

from itertools import groupby

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sojourn.operators import history
from sojourn.operators.grouping import Grouping
from tests.build import day, table
from tests.compare import assert_rows_equal

histories = st.lists(
    st.lists(st.sampled_from([True, False, None]), max_size=25), min_size=1, max_size=5
)
few_examples = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)


def make_grouped_states(spark, flags_by_key):
    rows = [
        (k, n, flag)
        for k, flags in enumerate(flags_by_key)
        for n, flag in enumerate(flags)
    ]
    states = table(spark, "key INT, at INT, flag BOOLEAN", reversed(rows))
    return states, Grouping.measure(states, "key")


def reference_runs(flags):
    """Return (flag, first index, last index) for each run of consecutive equal flags."""
    runs = (
        (flag, list(indices))
        for flag, indices in groupby(range(len(flags)), key=flags.__getitem__)
    )
    return [(flag, indices[0], indices[-1]) for flag, indices in runs]


def test_with_state_dates_applies_each_rule(spark, either_plan):
    intervals = table(
        spark,
        "key STRING, id INT, start DATE, end DATE",
        [
            ("a", 4, "2020-01-01", "2020-01-10"),
            ("a", 3, "2020-01-11", "9999-12-31"),
            ("a", 1, "2020-02-02", None),
            ("a", 2, "2020-02-02", "2020-03-01"),
            ("b", 5, "2021-01-01", "2021-06-01"),
        ],
    )
    result = history.with_state_dates(
        intervals,
        Grouping.measure(intervals, "key"),
        "start",
        "end",
        "id",
        previous="previous_end",
        own="next_end_or_own_start",
        first="next_end_or_first_start",
    )
    expected = {
        4: ("2020-01-01", "9999-12-31", "9999-12-31"),
        3: ("2020-01-10", "2020-01-11", "2020-01-01"),
        1: ("2020-02-02", "2020-03-01", "2020-03-01"),
        2: ("2020-02-02", "2020-02-02", "2020-01-01"),
        5: ("2021-01-01", "2021-01-01", "2021-01-01"),
    }
    assert_rows_equal(
        result.drop("key", "start", "end"),
        [(n, *map(day, days)) for n, days in expected.items()],
    )


def test_with_next_date_uses_fallback_for_last_state_per_key(spark):
    states = table(
        spark, "key INT, at INT, end INT", [(1, 1, 9), (1, 4, 8), (2, 2, None)]
    )
    result = history.with_next_date(
        states, Grouping.bounded("key"), ["at"], "at", name="next", otherwise="end"
    )
    assert_rows_equal(result.select("at", "next"), [(1, 4), (4, 8), (2, None)])


def test_fill_gaps_prefers_backward_fill_over_forward_fill(spark, either_plan):
    rows = [(1, n, ward) for n, ward in enumerate([None, "X", None, "Y", None])] + [
        (2, 0, None)
    ]
    versions = table(spark, "key INT, at INT, ward STRING", rows)
    filled = history.fill_gaps(
        versions, Grouping.measure(versions, "key"), ["at"], "ward"
    )
    assert_rows_equal(
        filled, [(1, n, ward) for n, ward in enumerate("XXYYY")] + [(2, 0, None)]
    )


@few_examples
@given(histories)
def test_spells_are_the_maximal_runs_of_true(spark, either_plan, flags_by_key):
    expected = []
    for key, flags in enumerate(flags_by_key):
        runs = [(first, last) for flag, first, last in reference_runs(flags) if flag]
        expected += [
            (key, n, len(runs), b - a + 1, a, b) for n, (a, b) in enumerate(runs, 1)
        ]
    states, groups = make_grouped_states(spark, flags_by_key)
    spells = history.spells(states, groups, ["at"], "flag", first=["at"], last=["at"])
    assert_rows_equal(
        spells.select(*spells.columns[:4], "first.at", "last.at"), expected
    )


@few_examples
@given(histories)
def test_recurring_state_starts_new_run(spark, either_plan, flags_by_key):
    expected = [
        (key, n, *run)
        for key, flags in enumerate(flags_by_key)
        for n, run in enumerate(reference_runs(flags), 1)
    ]
    states, groups = make_grouped_states(spark, flags_by_key)
    runs = history.state_runs(
        states, groups, ["at"], ["flag"], first=["at"], last=["at"]
    )
    assert_rows_equal(runs.select("key", "run_no", "first.*", "last.at"), expected)
