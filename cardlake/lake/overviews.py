"""Daily summaries of a lake's contents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.measures import count_distinct_non_empty, n_fraud, n_tx, total
from cardlake.functions.times import Period
from cardlake.sources.lake import Lake
from cardlake.sources.stored import StoredTable


def daily_activity_by_state(lake: Lake, period: Period) -> DataFrame:
    """Aggregate activity by day and state, reading only the partitions in `period`."""
    return (
        lake.read(period)
        .groupBy("event_day", "merchant_state")
        .agg(
            n_tx(),
            count_distinct_non_empty("user_id").alias("n_users"),
            n_fraud(),
            total("amount_usd").alias("total_usd"),
        )
    )


def summarize_partitions(lake: StoredTable) -> DataFrame:
    """Return row, fraud, merchant and file counts and the USD total per typed lake partition."""
    return (
        lake.read()
        .withColumn("file", F.input_file_name())
        .groupBy("event_day")
        .agg(
            F.count("*").alias("n_rows"),
            n_fraud(),
            count_distinct_non_empty("merchant_name").alias("n_merchants"),
            total("amount_usd").alias("total_usd"),
            F.count_distinct("file").alias("n_files"),
        )
    )


def summarize_restatement(lake: StoredTable) -> DataFrame:
    """Compare the original and restated VND totals for each day of a restated lake."""
    stored_vnd = F.col("amount_usd") * F.col("stored_rate")
    return (
        lake.read()
        .groupBy("event_day")
        .agg(
            n_tx(),
            F.count_if(F.col("exchange_rate") != F.col("stored_rate")).alias(
                "n_changed"
            ),
            total(stored_vnd).alias("stored_vnd"),
            total("amount_vnd").alias("restated_vnd"),
        )
        .withColumn("difference_vnd", F.col("restated_vnd") - F.col("stored_vnd"))
    )
