"""Deduplication of resent transactions across micro-batches."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.functions.times import HOUR, time_bucket_index, is_within_interval
from cardlake.operators.curate import curate
from cardlake.operators.decode import decode_valid_transactions
from cardlake.schemas import (
    ARRIVAL_ORDER,
    LOG_POSITION_COLUMNS,
    TRANSACTION_KEY,
    build_schema,
)
from cardlake.streaming.job import AppendJob, get_max_ingest_ts


class RepeatFilter(AppendJob):
    """Drops a message if its key was last seen within `horizon`, even in a dropped message.

    State holds only the keys seen within the last `horizon`, by ingestion time rather than event
    time. Spark's `dropDuplicatesWithinWatermark` would measure from the retained message instead,
    and its result would depend on batch boundaries.
    """

    schema = build_schema(
        *LOG_POSITION_COLUMNS, "ingest_ts", *TRANSACTION_KEY, "is_fraud"
    )
    caches_batches = True

    def __init__(self, spark: SparkSession, path: str, horizon: timedelta = HOUR):
        super().__init__(spark, path)
        self.horizon = horizon
        self.recent = self.table(
            "recent", build_schema(*TRANSACTION_KEY, last_seen="timestamp")
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        tx = curate(decode_valid_transactions(source))
        return tx.select(*ARRIVAL_ORDER, *TRANSACTION_KEY, "is_fraud")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        seen_keys = self.recent.read()

        # In a time bucket as wide as the horizon, only a key's first message can be retained, so
        # a burst of duplicates is reduced to one row per key and bucket before the shuffle.
        buckets = batch_df.groupBy(
            *TRANSACTION_KEY, time_bucket_index("ingest_ts", self.horizon)
        ).agg(
            F.min(F.struct(*ARRIVAL_ORDER, "is_fraud")).alias("first"),
            F.max("ingest_ts").alias("last_seen"),
        )
        key_window = Window.partitionBy(*TRANSACTION_KEY).orderBy(
            F.asc_nulls_first("first.ingest_ts")
        )
        deduplicated = (
            buckets.unionByName(seen_keys, allowMissingColumns=True)
            .withColumn("seen_before", F.lag("last_seen").over(key_window))
            .filter(F.col("first").isNotNull())
            .filter(~is_within_interval("seen_before", "first.ingest_ts", self.horizon))
        )
        self.output.append(deduplicated.select(*TRANSACTION_KEY, "first.*"), batch_id)

        unexpired_keys = (
            batch_df.select(*TRANSACTION_KEY, F.col("ingest_ts").alias("last_seen"))
            .unionByName(seen_keys)
            .filter(
                is_within_interval(
                    "last_seen", get_max_ingest_ts(batch_df), self.horizon
                )
            )
            .groupBy(*TRANSACTION_KEY)
            .agg(F.max("last_seen").alias("last_seen"))
        )
        self.recent.replace(unexpired_keys, batch_id)
