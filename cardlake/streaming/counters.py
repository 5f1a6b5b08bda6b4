"""Streaming aggregates per hour and per merchant. Messages are not deduplicated."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.functions.measures import fraud_rate, n_fraud, n_tx, total, totals
from cardlake.functions.values import known
from cardlake.operators.curate import curate, filter_with_event_time
from cardlake.operators.decode import decode_valid_transactions
from cardlake.operators.joins import broadcast_if_small
from cardlake.operators.ordered import running_sum, with_running_aggregates
from cardlake.schemas import ARRIVAL_ORDER, build_schema
from cardlake.streaming.job import AggregateJob, StreamJob


class HourlyFraud(AggregateJob):
    """Aggregates volume and fraud by event hour and merchant state.

    There is no watermark, so a message updates its hour no matter how late it arrives. The state
    store holds one small row per hour and merchant state, regardless of message volume.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = build_schema(
            "hour_start", "merchant_state", "n_tx", "n_fraud", "total_usd", month="date"
        )
        self.hours = self.table("hours", schema, partition_by="month")

    def prepare(self, source: DataFrame) -> DataFrame:
        return (
            filter_with_event_time(curate(decode_valid_transactions(source)))
            .groupBy(
                F.date_trunc("hour", "event_ts").alias("hour_start"), "merchant_state"
            )
            .agg(n_tx(), n_fraud(), total("amount_usd").alias("total_usd"))
            .withColumn("month", F.trunc("hour_start", "month"))
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.hours.upsert(batch_df, ["hour_start", "merchant_state"], batch_id)

    def read(self) -> DataFrame:
        """Return the hourly aggregates as of the last completed batch."""
        return self.hours.read().select(
            "hour_start", "merchant_state", "n_tx", "n_fraud", fraud_rate(), "total_usd"
        )


class MerchantRisk(StreamJob):
    """Tracks each merchant's fraud rate and when it first became risky.

    A merchant is risky while it has at least `min_tx` messages and a fraud rate of at least
    1 / `one_in`.

    There are too many merchants to scan in every batch, so the table is hash-partitioned by name
    into `n_buckets` buckets, and a batch reads and rewrites only the affected ones. The bucket
    count is fixed on the job's first run; choose it so that each bucket is about one file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_tx: int = 5,
        one_in: int = 5,
        n_buckets: int = 32,
    ):
        super().__init__(spark, path)
        self.min_tx = min_tx
        self.one_in = one_in
        self.n_buckets = self.folder.settle_note("_n_buckets", n_buckets)
        extra_types = {"first_risky_at": "timestamp", "bucket": "bigint"}
        schema = build_schema("merchant_name", "n_tx", "n_fraud", **extra_types)
        self.merchants = self.table("merchants", schema, partition_by="bucket")

    def prepare(self, source: DataFrame) -> DataFrame:
        tx = curate(decode_valid_transactions(source)).filter(known("merchant_name"))
        return tx.selectExpr(
            "merchant_name", *ARRIVAL_ORDER, "1 AS n_tx", "is_fraud AS n_fraud"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        bucket = F.pmod(F.xxhash64("merchant_name"), F.lit(self.n_buckets))
        batch_merchants = broadcast_if_small(
            batch_df.select("merchant_name").distinct()
        )
        affected_buckets = self.merchants.partitions_of(
            batch_df.withColumn("bucket", bucket)
        )
        stored_counts = self.merchants.read(affected_buckets).join(
            batch_merchants, "merchant_name", "semi"
        )
        # Stored counts have a null ingestion time, so they sort first and seed each running sum.
        running_totals = with_running_aggregates(
            batch_df.unionByName(stored_counts, allowMissingColumns=True),
            ["merchant_name"],
            ARRIVAL_ORDER,
            tx_so_far=running_sum("n_tx"),
            fraud_so_far=running_sum("n_fraud"),
        )
        risky_at = F.when(
            self._is_risky("tx_so_far", "fraud_so_far"), F.col("ingest_ts")
        )
        updates = running_totals.groupBy("merchant_name").agg(
            *totals("n_tx", "n_fraud"),
            F.coalesce(F.min("first_risky_at"), F.min(risky_at)).alias(
                "first_risky_at"
            ),
        )
        self.merchants.upsert(
            updates.withColumn("bucket", bucket), ["merchant_name"], batch_id
        )

    def read(self) -> DataFrame:
        """Return risk metrics for all merchants as of the last completed batch."""
        is_risky = self._is_risky("n_tx", "n_fraud").alias("is_risky")
        return self.merchants.read().select(
            "merchant_name", "n_tx", "n_fraud", fraud_rate(), is_risky, "first_risky_at"
        )

    def _is_risky(self, n_tx_col: str, n_fraud_col: str) -> Column:
        return (F.col(n_tx_col) >= self.min_tx) & (
            F.col(n_fraud_col) * self.one_in >= F.col(n_tx_col)
        )


class HeavyMerchants(StreamJob):
    """Tracks the most frequent merchants using at most `capacity` counters.

    Implements the mergeable Misra-Gries summary from Agarwal et al., "Mergeable Summaries" (PODS
    2012). A counter never overestimates, and underestimates by at most 1 / (capacity + 1) of the
    total message count. The row with a null merchant name holds the exact total.
    """

    def __init__(self, spark: SparkSession, path: str, capacity: int = 2000):
        super().__init__(spark, path)
        self.capacity = capacity
        self.counters = self.table("counters", build_schema("merchant_name", "n_tx"))

    def prepare(self, source: DataFrame) -> DataFrame:
        return (
            decode_valid_transactions(source)
            .filter(known("merchant_name"))
            .select("merchant_name")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        merged_counts = (
            batch_df.rollup("merchant_name")
            .agg(n_tx())
            .unionByName(self.counters.read())
            .groupBy("merchant_name")
            .agg(*totals("n_tx"))
        )
        # In sort order: the grand total, the top `capacity` counters, then the first one to evict.
        row_limit = 1 + self.capacity + 1
        sort_order = [F.desc("n_tx"), F.asc_nulls_first("merchant_name")]
        global_window = Window.orderBy(*sort_order).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        decrement = F.when(
            known("merchant_name"), F.nth_value("n_tx", row_limit).over(global_window)
        )
        pruned_counts = (
            merged_counts.orderBy(*sort_order)
            .limit(row_limit)
            .withColumn("n_tx", F.col("n_tx") - F.zeroifnull(decrement))
            .filter(F.col("n_tx") > 0)
        )
        self.counters.replace(pruned_counts, batch_id)

    def read(self, min_share: float = 0.005) -> DataFrame:
        """Return all merchants with at least `min_share` of messages, and possibly some just below."""
        n_total = F.max("n_tx").over(Window.partitionBy())
        min_estimate = (min_share - 1 / (self.capacity + 1)) * F.col("n_total")
        return (
            self.counters.read()
            .select(
                "merchant_name",
                F.col("n_tx").alias("n_estimate"),
                n_total.alias("n_total"),
            )
            .filter(known("merchant_name") & (F.col("n_estimate") >= min_estimate))
        )
