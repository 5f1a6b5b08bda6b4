"""Sessionization of each user's transactions into runs separated by an inactivity gap."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.measures import total, totals
from cardlake.functions.times import time_bucket_index, is_within_interval

MAX_GAP = timedelta(minutes=60)
MIN_LENGTH = 3

_TOTAL_TYPE = "decimal(38,2)"


def to_partial_runs(tx: DataFrame) -> DataFrame:
    """Convert each transaction to a run of length one, as input for `merge_partial_runs`."""
    return tx.select(
        "user_id",
        F.col("event_ts").alias("first_ts"),
        F.col("event_ts").alias("last_ts"),
        F.lit(1).cast("bigint").alias("n_tx"),
        F.col("is_fraud").cast("bigint").alias("n_fraud"),
        F.col("amount_usd").alias("total_usd"),
    )


def merge_partial_runs(
    partial_runs: DataFrame, max_gap: timedelta = MAX_GAP
) -> DataFrame:
    """Merge each user's partial runs that are at most `max_gap` apart.

    Partial runs that start in the same time bucket of width `max_gap` always belong to one run, so
    they are pre-aggregated before the shuffle. The window then processes one row per bucket, even
    for the most active account.
    """
    buckets = partial_runs.groupBy(
        "user_id", time_bucket_index("first_ts", max_gap)
    ).agg(*_run_aggregates())
    user_window = Window.partitionBy("user_id").orderBy("first_ts")
    previous_end = F.max("last_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn(
            "starts_run", ~is_within_interval(previous_end, "first_ts", max_gap)
        )
        .withColumn("run_no", F.count_if("starts_run").over(user_window))
        .groupBy("user_id", "run_no")
        .agg(*_run_aggregates())
        .drop("run_no")
    )


def _run_aggregates() -> list[Column]:
    return [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        *totals("n_tx", "n_fraud"),
        total("total_usd").cast(_TOTAL_TYPE).alias("total_usd"),
    ]
