"""Month labels (``YYYY-MM``), their dates, and month numbers for calendar arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, floor, get, lit, lpad, quarter, when

_MONTH_LABEL_PATTERN = r"^(?!0000)[0-9]{4}-(0[1-9]|1[0-2])\z"
_MONTH_SUFFIXES = [f"-{month:02d}" for month in range(1, 13)]


def is_month_label(text: Column) -> Column:
    return text.rlike(_MONTH_LABEL_PATTERN)


def month_labels(year: Column) -> list[Column]:
    """Return a year's twelve month labels. They are null for year 0, which is not a valid year."""
    year_text = when(year > 0, _format_year(year))
    return [concat(year_text, lit(suffix)) for suffix in _MONTH_SUFFIXES]


def first_day(label: Column) -> Column:
    """Parse a month label to the first day of that month, or null if the label is invalid."""
    return when(is_month_label(label), label.try_cast("date"))


def month_number(date: Column) -> Column:
    """Count months since the start of year 0, so that consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def month_number_to_year(month_no: Column) -> Column:
    return floor(month_no / 12).cast("int")


def month_number_to_label(month_no: Column) -> Column:
    return concat(
        _format_year(month_number_to_year(month_no)),
        get(lit(_MONTH_SUFFIXES), month_no % 12),
    )


def quarter_label(date: Column) -> Column:
    """Format a date or timestamp as a quarter, such as ``2024-Q1``. Labels sort chronologically."""
    return concat(_format_year(F.year(date)), lit("-Q"), quarter(date).cast("string"))


def _format_year(year: Column) -> Column:
    return lpad(year.cast("string"), 4, "0")
