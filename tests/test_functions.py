"""Test date, text and conditional column expressions."""

import calendar
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from sojourn.functions import dates, logic, text
from tests.build import day, session_conf, table
from tests.compare import assert_rows_equal, collect_sorted_rows


def assert_expression_results(spark, schema, expression, cases):
    """Check an expression against cases, each a tuple of inputs followed by the expected value."""
    df = table(spark, schema, [case[:-1] for case in cases])
    assert [row[0] for row in df.select(expression).collect()] == [
        case[-1] for case in cases
    ]


def test_add_months_strict_returns_null_for_nonexistent_day(spark):
    three_month_cases = [
        ("2024-05-31", None),
        ("2024-05-30", None),
        ("2024-05-29", day("2024-02-29")),
    ]
    assert_expression_results(
        spark, "d DATE", dates.add_months_strict("d", -3), three_month_cases
    )
    two_year_cases = [
        ("2024-02-29", None),
        ("9999-12-31", day("9997-12-31")),
        (None, None),
    ]
    assert_expression_results(
        spark, "d DATE", dates.add_months_strict("d", -24), two_year_cases
    )


def test_interpolate_date_rounds_down_in_both_directions(spark):
    cases = [
        ("2020-01-01", "2020-01-11", day("2020-01-07")),
        ("2020-01-11", "2020-01-01", day("2020-01-04")),
        (None, "2020-01-01", None),
    ]
    assert_expression_results(
        spark, "a DATE, b DATE", dates.interpolate_date("a", "b", 2, 3), cases
    )


def reference_months_between(start: date, end: date) -> float:
    if end < start:
        return -reference_months_between(end, start)

    def add_months(months: int) -> date:
        year, month = divmod(start.year * 12 + start.month - 1 + months, 12)
        return date(
            year, month + 1, min(start.day, calendar.monthrange(year, month + 1)[1])
        )

    n_months = 0
    while add_months(n_months + 1) <= end:
        n_months += 1
    return (
        n_months
        + (end - add_months(n_months)).days
        / (add_months(n_months + 1) - add_months(n_months)).days
    )


def test_elapsed_months_matches_reference_around_month_ends_and_leap_day(spark):
    days = [day("2023-12-25") + timedelta(n) for n in range(100)] + [day("2027-02-28")]
    pairs = [(a, b) for a in days for b in days]
    df = table(spark, "a DATE, b DATE", [*pairs, (None, days[0]), (days[0], None)])
    expected = [(a, b, reference_months_between(a, b)) for a, b in pairs]
    with session_conf(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        assert_rows_equal(
            df.withColumn("months", dates.elapsed_months("a", "b")),
            [*expected, (None, days[0], None), (days[0], None, None)],
            tolerance=0,
        )


def test_end_date_is_null_when_open_ended_or_missing(spark):
    cases = [
        ("8999-12-31 23:00", day("8999-12-31")),
        ("9000-01-01", None),
        (None, None),
    ]
    assert_expression_results(
        spark, "end TIMESTAMP_NTZ", dates.end_date_or_null("end"), cases
    )


def test_month_start_spreadsheet_serial_and_360_day_duration(spark):
    month_start_cases = [
        ("2023-12-01", day("2023-12-01")),
        ("2023-12-02", day("2024-01-01")),
    ]
    assert_expression_results(
        spark, "d DATE", dates.month_start_on_or_after("d"), month_start_cases
    )
    assert_expression_results(
        spark, "n INT", dates.from_spreadsheet_serial("n"), [(45000, day("2023-03-15"))]
    )
    duration = dates.duration_days_360(*map(F.col, "ymwd"))
    duration_cases = [(1, 2, 1, 3, 430), (1, None, 1, 3, None)]
    assert_expression_results(
        spark, "y INT, m INT, w INT, d INT", duration, duration_cases
    )


def test_dates_are_formatted_in_french(spark):
    cases = [
        ("2023-08-01", "01 août 2023"),
        ("2022-12-25", "25 décembre 2022"),
        (None, None),
    ]
    assert_expression_results(spark, "d DATE", dates.french_date_text("d"), cases)


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.without_placeholder,
            [("(ND)", None), ("NA", None), ("NA ", "NA "), ("", "")],
        ),
        (
            lambda c: text.zero_pad(c, 5),
            [("7", "00007"), ("123456", "123456"), ("", "00000")],
        ),
        (
            lambda c: text.parse_unsigned_int(c, 4),
            [
                ("0012", 12),
                *((invalid, None) for invalid in ("12345", "12\n", " 1", "-1", "٣")),
            ],
        ),
        (
            text.decimal_comma_number,
            [("17,2", 17.2), ("12", 12.0), ("n.c.", None), ("1.5", None), ("1,", None)],
        ),
        (lambda c: text.get_split_part(c, 2), [("QMA_NORM_H", "NORM"), ("QMA", "")]),
        (
            text.title_case,
            [
                ("ÉVRY-SUR-MER", "Évry-Sur-Mer"),
                ("L'ANNEXE / 2B  x", "L'annexe / 2b  X"),
                ("", ""),
            ],
        ),
    ],
)
def test_text_functions(spark, function, cases):
    assert_expression_results(spark, "c STRING", function("c"), [*cases, (None, None)])


def test_safe_folder_name_sanitizes_without_collisions(spark):
    names = table(
        spark, "c STRING", zip(["A/É", "A È", "", "..", "A" * 300, "A" * 301])
    )
    folders = [
        name
        for (name,) in collect_sorted_rows(names.select(text.safe_folder_name("c")))
    ]
    assert len(set(folders)) == 6 and max(map(len, folders)) < 200
    assert all(name.isascii() and not set(name) & set("/. ") for name in folders)


def test_logic_functions_handle_nulls(spark):
    assert_expression_results(
        spark,
        "c BOOLEAN",
        logic.is_true("c"),
        [(True, True), (False, False), (None, False)],
    )
    assert_expression_results(
        spark,
        "c BOOLEAN",
        logic.if_else_nullable("c", 1, 2),
        [(True, 1), (False, 2), (None, None)],
    )
    cases = [(1, 2, 2), (1, None, None)]
    assert_expression_results(
        spark, "a INT, b INT", logic.greatest_strict("a", "b"), cases
    )


def test_first_match_and_recode(spark):
    label = logic.first_match(("n > 1", "many"), ("n > 0", "one"), default="none")
    assert_expression_results(
        spark, "n INT", label, [(2, "many"), (1, "one"), (None, "none")]
    )
    recoded = logic.recode("c", {"0": 0, "1": 1})
    assert_expression_results(
        spark, "c STRING", recoded, [("0", 0), ("1", 1), ("2", None), (None, None)]
    )
