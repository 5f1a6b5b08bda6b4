"""Strict parsers for raw strings. Malformed values become null instead of raising errors."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_PLAIN_NUMBER_PATTERN = rf"\A *+{_DECIMAL_PATTERN} *+\z"
_SCIENTIFIC_NUMBER_PATTERN = rf"\A *+{_DECIMAL_PATTERN}[eE][+-]?[0-9]++ *+\z"
_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?\z"

# Smaller than the least significant digit of any decimal type.
_UNDERFLOW_THRESHOLD = 1e-40


def as_column(value: Column | str) -> Column:
    """Return a Column, given a column or its name."""
    return F.col(value) if isinstance(value, str) else value


def known(*columns: Column | str) -> Column:
    """Return true if all columns are non-null and non-empty."""
    first, *rest = map(as_column, columns)
    is_present = first.isNotNull() & (first != "")
    return is_present & known(*rest) if rest else is_present


def null_if_empty(column: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.when(as_column(column) != "", as_column(column))


def number(column: Column, decimal_type: str) -> Column:
    """Parse a number with an optional sign, decimal point and exponent; round half away from zero.

    Return null for thousands separators, `NaN` and values that overflow `decimal_type`.
    """
    value = column.try_cast(decimal_type)
    # Exact rescaling of a value like 1e-99999999 would stall a task for minutes.
    is_underflow = F.abs(column.try_cast("double")) < _UNDERFLOW_THRESHOLD
    return F.when(column.rlike(_PLAIN_NUMBER_PATTERN), value).when(
        column.rlike(_SCIENTIFIC_NUMBER_PATTERN),
        F.when(is_underflow, F.lit(0).cast(decimal_type)).otherwise(value),
    )


def parse_iso_timestamp(column: Column) -> Column:
    """Parse `yyyy-MM-ddTHH:mm:ss` with up to six fractional digits and no time zone."""
    return F.when(column.rlike(_ISO_TIMESTAMP_PATTERN), column.try_cast("timestamp"))
