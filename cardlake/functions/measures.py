"""Aggregate expressions shared by reports. Monetary amounts are summed as exact decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardlake.functions.values import as_column, null_if_empty


def is_fraud() -> Column:
    """Return true for rows flagged as fraud."""
    return F.col("is_fraud") == 1


def if_fraud(value: Column | str) -> Column:
    """Return `value` for fraud rows and null otherwise."""
    return F.when(is_fraud(), as_column(value))


def n_tx() -> Column:
    """Count all rows."""
    return F.count("*").alias("n_tx")


def n_fraud() -> Column:
    """Count the rows flagged as fraud."""
    return F.count_if(is_fraud()).alias("n_fraud")


def fraud_aggregates() -> list[Column]:
    """Return the `n_tx`, `n_fraud` and `fraud_rate` aggregates."""
    return [n_tx(), n_fraud(), F.avg("is_fraud").alias("fraud_rate")]


def fraud_rate() -> Column:
    """Compute the fraud rate from existing `n_tx` and `n_fraud` columns."""
    return F.try_divide("n_fraud", "n_tx").alias("fraud_rate")


def total(amount: Column | str) -> Column:
    """Return the signed sum of the non-null values, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0))


def totals(*columns: str) -> list[Column]:
    """Sum partial totals, preserving their column names."""
    return [total(name).alias(name) for name in columns]


def mean(amount: Column | str) -> Column:
    """Return the mean of the non-null values.

    `avg` would round to six decimal places. Dividing whole cents ensures that equal means produce
    identical doubles.
    """
    return F.try_divide((F.sum(amount) * 100).cast("double"), F.count(amount) * 100)


def count_distinct_non_empty(column: Column | str) -> Column:
    """Count distinct strings, excluding null and empty values."""
    return F.count_distinct(null_if_empty(column))
