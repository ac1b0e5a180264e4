"""Date parsing, period labels and month arithmetic, independent of the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyline.functions.numeric import ColumnOrName, to_column

# A plain cast would also accept whitespace, single-digit days, a time component and year 0.
ISO_DATE_PATTERN = r"\A\d\d\d\d-\d\d-\d\d\z"
MIN_YEAR = "0001"


def parse_date(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null if it is malformed or invalid."""
    text = to_column(text)
    return F.when(
        text.rlike(ISO_DATE_PATTERN) & (text >= MIN_YEAR), text.try_cast("date")
    )


def day_label(date: ColumnOrName) -> Column:
    return to_column(date).cast("string")


def week_label(date: ColumnOrName) -> Column:
    """Format the date's week as a Monday-to-Sunday range, e.g. ``2023-10-30/2023-11-05``."""
    monday = F.trunc(date, "week")
    return F.concat(day_label(monday), F.lit("/"), day_label(F.date_add(monday, 6)))


def month_label(date: ColumnOrName) -> Column:
    return day_label(date).substr(1, 7)


def year_label(date: ColumnOrName) -> Column:
    return day_label(date).substr(1, 4)


PERIOD_LABELS = {
    "day": day_label,
    "week": week_label,
    "month": month_label,
    "year": year_label,
}
GRAINS = tuple(PERIOD_LABELS)


def periods(date: ColumnOrName, grains: Sequence[str] = GRAINS) -> dict[str, Column]:
    """Return the date's period label for each grain. Labels sort chronologically within a grain."""
    return {grain: PERIOD_LABELS[grain](date) for grain in grains}


def month_number(date: ColumnOrName) -> Column:
    """Return months since January of year 0, for month arithmetic. January is 0 modulo 12."""
    return F.year(date) * 12 + F.month(date) - 1


def format_month_number(month_index: ColumnOrName) -> Column:
    """Format a :func:`month_number` as ``yyyy-MM``."""
    return month_label(
        F.add_months(F.expr("DATE '0000-01-01'"), to_column(month_index))
    )
