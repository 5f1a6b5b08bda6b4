"""Audits of transaction delivery: completeness, duplicates and latency."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions.measures import total
from cardlake.functions.times import seconds_between
from cardlake.operators.curate import curate
from cardlake.operators.decode import decode_valid_transactions, decode_transactions
from cardlake.operators.joins import broadcast_if_small
from cardlake.operators.ordered import exact_quantile
from cardlake.schemas import DEFAULT_RATE, TRANSACTION_KEY
from cardlake.session import materialize


def reconcile(export: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the transactions whose row counts differ between the raw export and the topic.

    `finding` is `lost` (export only), `unexpected` (topic only), `resent` (more rows in the topic)
    or `short` (fewer rows in the topic).
    """
    export_keys = curate(export).select(
        *TRANSACTION_KEY, F.lit(False).alias("in_topic")
    )
    topic_keys = curate(decode_valid_transactions(messages)).select(
        *TRANSACTION_KEY, F.lit(True)
    )
    n_export = F.col("n_export")
    n_topic = F.col("n_topic")
    finding = (
        F.when(n_topic == 0, "lost")
        .when(n_export == 0, "unexpected")
        .when(n_topic > n_export, "resent")
        .otherwise("short")
    )
    return (
        export_keys.union(topic_keys)
        .groupBy(*TRANSACTION_KEY)
        .agg(
            F.count_if(~F.col("in_topic")).alias("n_export"),
            F.count_if("in_topic").alias("n_topic"),
        )
        .filter(n_export != n_topic)
        .withColumn("finding", finding)
    )


def audit_late_arrivals(messages: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Report ingestion delays and the number of earlier event days affected, per arrival day."""
    delay_counts = materialize(
        curate(decode_transactions(messages))
        .groupBy(
            F.to_date("ingest_ts").alias("arrival_day"),
            "event_day",
            seconds_between("event_ts", "ingest_ts").alias("delay"),
        )
        .agg(F.count("*").alias("n"))
    )
    delay = F.col("delay")

    def count_where(condition: Column) -> Column:
        return total(F.when(condition, F.col("n")))

    reopened_day = F.when(F.col("event_day") < F.col("arrival_day"), F.col("event_day"))
    daily_stats = delay_counts.groupBy("arrival_day").agg(
        F.sum("n").alias("n_messages"),
        count_where(delay.isNull()).alias("n_undated"),
        count_where(delay < 0).alias("n_early"),
        count_where(delay > late_after_s).alias("n_late"),
        F.max(delay).alias("max_delay_s"),
        F.count_distinct(reopened_day).alias("n_days_reopened"),
    )
    p95 = exact_quantile(
        delay_counts, ["arrival_day"], "delay", Fraction(95, 100), weight="n"
    )
    return daily_stats.join(p95, "arrival_day", "left").select(
        "arrival_day",
        "n_messages",
        "n_undated",
        "n_early",
        "n_late",
        delay.alias("p95_delay_s"),
        "max_delay_s",
        "n_days_reopened",
    )


def audit_batches(tx: DataFrame) -> DataFrame:
    """Audit each lake batch for retried writes, duplicates of earlier batches and rates used.

    A batch is flagged as `retried` if each of its transactions appears in it at least twice.
    """
    batch_stats = broadcast_if_small(
        tx.groupBy("batch_id").agg(
            F.min("written_at").alias("written_at"),
            F.count("*").alias("n_rows"),
            F.count_distinct("exchange_rate").alias("n_rates"),
            F.bool_or(F.col("exchange_rate") == DEFAULT_RATE).alias("used_default"),
        )
    )
    keys = tx.select("batch_id", *TRANSACTION_KEY)
    duplicate_stats = (
        keys.groupBy(*keys.columns)
        .count()
        .groupBy("batch_id")
        .agg(F.count("*").alias("n_keys"), (F.min("count") >= 2).alias("retried"))
    )
    new_key_counts = (
        keys.join(batch_stats, "batch_id")
        .groupBy(*TRANSACTION_KEY)
        .agg(F.min(F.struct("written_at", "batch_id")).alias("first"))
        .groupBy("first.batch_id")
        .agg(F.count("*").alias("n_new"))
    )
    return (
        duplicate_stats.join(new_key_counts, "batch_id", "left")
        .join(batch_stats, "batch_id")
        .select(
            "batch_id",
            "written_at",
            "n_rows",
            "n_keys",
            (F.col("n_keys") - F.zeroifnull("n_new")).alias("n_seen_before"),
            "retried",
            "n_rates",
            "used_default",
        )
    )
