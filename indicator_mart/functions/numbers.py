"""Parse numeric values from text and compare them without losing precision."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    get,
    rint,
    shiftright,
    signum,
    size,
    sort_array,
    translate,
    try_divide,
    when,
)

from indicator_mart.schema import VALUE_TYPE

FIXED_POINT_FACTOR = 10**VALUE_TYPE.scale

_NUMBER_PATTERN = r"^ *+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *+\z"
# Matches numbers with too few digits to overflow VALUE_TYPE, so validating them needs no cast.
_SHORT_NUMBER_PATTERN = r"^-?[0-9]{1,10}+(?:\.[0-9]{1,20}+)?\z"
_DECIMAL_COMMA_PATTERN = r"^ *+[+-]?([0-9]++|[0-9]{1,3}(\.[0-9]{3})++),[0-9]++ *+\z"


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a decimal rounded to four places, or null if it is invalid or too large.

    The approximate magnitude is checked first because an exact cast expands the exponent, and a
    cell such as ``1e-999999999`` would stall its task.
    """
    magnitude = F.abs(text.try_cast("double"))
    bounded_text = when(magnitude < 1e-5, "0").when(magnitude < 1e12, text)
    return when(text.rlike(_NUMBER_PATTERN), bounded_text.try_cast(VALUE_TYPE))


def is_invalid_number(text: Column) -> Column:
    """Check whether ``text`` is non-null but cannot be parsed as ``VALUE_TYPE``."""
    return (
        text.isNotNull()
        & ~text.rlike(_SHORT_NUMBER_PATTERN)
        & parse_number(text).isNull()
    )


def parse_decimal_comma(text: Column) -> Column:
    """Parse a decimal-comma number such as ``85,3`` or ``1.204,50``; return null for other text."""
    return when(
        text.rlike(_DECIMAL_COMMA_PATTERN),
        translate(text, ",.", ".").try_cast(VALUE_TYPE),
    )


def to_fixed_point(value: Column) -> Column:
    """Convert a stored value to fixed point: a whole number of ten-thousandths, held in a double.

    Every stored value is represented exactly, so sums and differences of a few values are also
    exact, at a fraction of the cost of high-precision decimals.
    """
    return rint(value.cast("double") * FIXED_POINT_FACTOR)


def percent_change(current: Column, previous: Column) -> Column:
    """Return the change as a percentage of signed ``previous``, or null if that is zero or null."""
    return try_divide((current - previous) * 100, previous) + 0.0


def clamp(value: Column, limit: float) -> Column:
    """Clamp ``value`` to the range ``[-limit, limit]``."""
    return when(F.abs(value) > limit, signum(value) * limit).otherwise(value)


def array_median(values: Column) -> Column:
    """Return the median of a short array without nulls, or null if it is empty."""
    sorted_values = sort_array(values)
    n = size(values)
    return (
        get(sorted_values, shiftright(n - 1, 1)) + get(sorted_values, shiftright(n, 1))
    ) / 2
