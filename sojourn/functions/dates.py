"""Date arithmetic helpers, independent of time zone and locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sojourn.functions.logic import ColumnOrName

# Open-ended intervals are stored with a sentinel end date in this year or later.
OPEN_END_YEAR = 9000

# Day zero of spreadsheet date serials.
SPREADSHEET_EPOCH = "1899-12-30"

FRENCH_MONTHS = (
    "janvier",
    "février",
    "mars",
    "avril",
    "mai",
    "juin",
    "juillet",
    "août",
    "septembre",
    "octobre",
    "novembre",
    "décembre",
)


def end_date_or_null(end: ColumnOrName) -> Column:
    """Return an interval's end date, or null if it is missing or the interval is open-ended."""
    return F.when(F.year(end) < OPEN_END_YEAR, F.to_date(end))


def add_months_strict(day: ColumnOrName, months: int) -> Column:
    """Add calendar months, returning null if the target month lacks that day (31 May - 3 months)."""
    shifted = F.add_months(day, months)
    return F.when(F.dayofmonth(shifted) == F.dayofmonth(day), shifted)


def interpolate_date(
    start: ColumnOrName, end: ColumnOrName, numerator: int, denominator: int
) -> Column:
    """Return the date at the given fraction of the way from ``start`` to ``end``, rounded down."""
    offset_days = F.floor(F.datediff(end, start) * numerator / denominator)
    return F.date_add(start, offset_days.cast("int"))


def elapsed_months(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional number of months between two dates, using actual month lengths.

    ``months_between`` assumes 31-day months; here 15 January to 1 March 2024 is
    1 + 15/29. Swapping ``start`` and ``end`` negates the result.
    """
    earlier = F.least(start, end)
    later = F.greatest(start, end)
    month_diff = (
        (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)
    )
    whole_months = month_diff - (F.add_months(earlier, month_diff) > later).cast("int")
    anchor = F.add_months(earlier, whole_months)
    fraction = F.datediff(later, anchor) / F.datediff(
        F.add_months(earlier, whole_months + 1), anchor
    )
    return F.signum(F.datediff(end, start)) * (whole_months + fraction)


def month_start_on_or_after(day: ColumnOrName) -> Column:
    """Return ``day`` if it is the first of a month, otherwise the first of the next month."""
    return F.date_add(F.last_day(F.date_sub(day, 1)), 1)


def month_starts(start: ColumnOrName, end: Column) -> Column:
    """Return an array of month starts from ``start`` to ``end`` inclusive, or null if none."""
    first_month = month_start_on_or_after(start)
    return F.when(
        first_month <= end, F.sequence(first_month, end, F.expr("INTERVAL 1 MONTH"))
    )


def from_spreadsheet_serial(serial: ColumnOrName) -> Column:
    """Convert a spreadsheet serial number to a date."""
    return F.date_add(F.to_date(F.lit(SPREADSHEET_EPOCH)), serial)


def duration_days_360(
    years: Column, months: Column, weeks: Column, days: Column
) -> Column:
    """Convert a duration to days using the 30/360 convention applied to prison sentences."""
    return years * 360 + months * 30 + weeks * 7 + days


def french_month_name(day: ColumnOrName) -> Column:
    """Return the lower-case French month name for a date."""
    return F.element_at(F.lit(list(FRENCH_MONTHS)), F.month(day))


def french_date_text(day: ColumnOrName) -> Column:
    """A date written out as in ``01 octobre 2023``; null for a null date."""
    space = F.lit(" ")
    two_digit_day = F.lpad(F.dayofmonth(day).cast("string"), 2, "0")
    return F.concat(
        two_digit_day, space, french_month_name(day), space, F.year(day).cast("string")
    )
