"""Column expressions that derive typed values from raw transaction string fields."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardlake.functions.values import known, number
from cardlake.schemas import USD_TYPE

# Default `use_chip` values that indicate a chip transaction. Jobs can override them.
CHIP_VALUES = ("Yes",)

_DATE_PATTERN = "[1-9][0-9]{3}-[0-9]{1,2}-[0-9]{1,2}"
_HOUR_PATTERN = "(?:[01]?[0-9]|2[0-3])"
_TIME_PATTERN = f"{_HOUR_PATTERN}:[0-5][0-9]"
_TIMESTAMP_TEXT_SQL = (
    "concat(year_text, '-', month_text, '-', day_text, ' ', time_text)"
)

# Defined as a SQL string because the serving view also embeds it.
EVENT_TIME_SQL = rf"CASE WHEN {_TIMESTAMP_TEXT_SQL} RLIKE r'\A{_DATE_PATTERN} {_TIME_PATTERN}\z' THEN try_cast({_TIMESTAMP_TEXT_SQL} AS timestamp) END"


def usd_amount() -> Column:
    """Parse `amount_text` to exact cent precision, stripping dollar signs. Refunds are negative."""
    return number(F.replace("amount_text", F.lit("$")), USD_TYPE)


def vnd_amount() -> Column:
    """Convert `amount_usd` to VND at `exchange_rate`, without rounding."""
    return F.col("amount_usd") * F.col("exchange_rate")


def date_text() -> Column:
    """Concatenate day/month/year without padding or validation; null if any part is null."""
    slash = F.lit("/")
    return F.concat("day_text", slash, "month_text", slash, "year_text")


def parse_date(
    year_col: str = "year_text",
    month_col: str = "month_text",
    day_col: str = "day_text",
) -> Column:
    """Parse a date from three string columns; null unless it is valid with a four-digit year."""
    dash = F.lit("-")
    date_str = F.concat(year_col, dash, month_col, dash, day_col)
    return F.when(date_str.rlike(rf"\A{_DATE_PATTERN}\z"), date_str.try_cast("date"))


def has_valid_time() -> Column:
    """Return true if `time_text` is `H:mm` or `HH:mm`, up to 23:59."""
    return F.coalesce(F.col("time_text").rlike(rf"\A{_TIME_PATTERN}\z"), F.lit(False))


def event_time() -> Column:
    """Return the event timestamp at minute precision, or null if the date or time is invalid."""
    return F.expr(EVENT_TIME_SQL)


def hour_of_day() -> Column:
    """Extract the hour before the first colon of `time_text`, ignoring the rest."""
    return F.regexp_extract("time_text", rf"\A({_HOUR_PATTERN}):", 1).try_cast("int")


def fraud_flag() -> Column:
    """Return 1 if the issuer's label is exactly `Yes`, else 0."""
    return F.col("fraud_label").eqNullSafe("Yes").cast("int")


def chip_flag(chip_values: Sequence[str] = CHIP_VALUES) -> Column:
    """Return 1 if `use_chip` is in `chip_values`, indicating a chip transaction, else 0."""
    return F.when(F.col("use_chip").isin(*chip_values), 1).otherwise(0)


def error_flag() -> Column:
    """Return 1 if the terminal reported anything in `errors`, else 0."""
    return known("errors").cast("int")


def error_types() -> Column:
    """Split the comma-separated `errors` into distinct, trimmed, lowercase values."""
    normalized_errors = F.transform(
        F.split("errors", ","), lambda error: F.lower(F.trim(error))
    )
    return F.array_distinct(F.array_remove(normalized_errors, ""))
