"""Column expressions that parse, validate and compare measurements."""

import math
import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from hemwise.functions.text import WHITE_SPACE_PATTERN, trim

_DECIMAL_PATTERN = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_NUMBER_PATTERN = rf"\A{WHITE_SPACE_PATTERN}*+[+-]?(?:{_DECIMAL_PATTERN}|(?i:nan|infinity|inf)){WHITE_SPACE_PATTERN}*+\z"


def sum_columns(columns: Iterable[Column]) -> Column:
    """Sum the columns row-wise, from left to right."""
    return reduce(operator.add, columns)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions)


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true in each row, treating null as false."""
    return sum_columns(F.when(condition, 1).otherwise(0) for condition in conditions)


def is_numeric(text: Column) -> Column:
    """Check whether text is an ASCII decimal, NaN or infinity. Never returns null.

    A sign and surrounding whitespace are allowed. A cast is too lenient for this check: it accepts
    ``52f`` and ``0x1p3``. Most values are a plain 0, so that case short-circuits the regex.
    """
    return text.isNotNull() & ((text == "0") | text.rlike(_NUMBER_PATTERN))


def to_number(text: Column) -> Column:
    """Parse text that passes :func:`is_numeric` as a double, normalizing negative zero to 0."""
    # Signed NaNs, such as "-nan", are the only numeric strings that fail both casts.
    value = F.coalesce(
        text.try_cast("double"), trim(text).try_cast("double"), F.lit(math.nan)
    )
    return value + 0.0


def is_finite(value: Column | str) -> Column:
    """Check whether a value is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def is_measured(value: Column) -> Column:
    """Check whether a value is a valid measurement: finite and positive."""
    return (value > 0) & (value < math.inf)


def measured(value: Column) -> Column:
    """Return the value if it is a valid measurement, otherwise null."""
    return F.when(is_measured(value), value)


def resolve_girth(flat_width: Column, circumference: Column) -> Column:
    """Return twice the flat width, falling back to the circumference if the width is 0 or null."""
    return F.when(flat_width != 0, flat_width * 2).otherwise(circumference)


def to_body_scale(measure: str, value: Column) -> Column:
    """Convert a garment measurement to body scale: double the shoulder width, keep the others."""
    return value * 2 if measure == "shoulder" else value


def fit_error(garment_value: Column, body_value: Column) -> Column:
    """Return the garment value minus the body value, or 0 if the garment value is 0 (unmeasured)."""
    return F.when(garment_value == 0, 0.0).otherwise(garment_value - body_value)


def proportions(values: Mapping[str, Column]) -> dict[str, Column]:
    """Return each value's share of the total, or null if the total is 0.

    Shares are rounded to one decimal place, with halves rounded away from zero.
    """
    total = sum_columns(values.values())
    return {
        name: F.round(F.try_divide(value, total), 1) for name, value in values.items()
    }


def floor_to_bin(value: Column, bin_width: float) -> Column:
    """Round a value of any magnitude down to a multiple of ``bin_width``."""
    # Avoid Spark's floor: it returns a bigint, which is capped at about 9e18.
    truncated = value - value % float(bin_width)
    return F.when(truncated > value, truncated - bin_width).otherwise(truncated)


def snap_to_zero(value: Column, tolerance: float) -> Column:
    """Replace values within ``tolerance`` of zero with 0 to remove floating-point noise."""
    return F.when(F.abs(value) <= tolerance, 0.0).otherwise(value)


def double_unless_equal(number: Column, excluded: int) -> Column:
    """Multiply an integer by 2 as a bigint to avoid overflow; return null for ``excluded``."""
    return F.when(number != excluded, number.cast("bigint") * 2)
