"""Streaming alerts: consecutive transactions, volume spikes, and card use after a fraud report.

These jobs keep their state in tables rather than in Spark's per-key state store, so that messages
for a hot key (user, merchant state or card) are still distributed across many tasks.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.functions.measures import if_fraud, n_tx, totals
from cardlake.functions.times import DAY, HOUR, time_bucket_index, is_within_interval
from cardlake.functions.values import known
from cardlake.operators import runs
from cardlake.operators.curate import curate
from cardlake.operators.decode import decode_valid_transactions, decode_transactions
from cardlake.operators.dedup import deduplicate_keys
from cardlake.operators.frames import where_computed
from cardlake.operators.joins import hint_by_size
from cardlake.operators.ordered import max_before, with_running_aggregates
from cardlake.schemas import (
    ARRIVAL_ORDER,
    CARD_KEY,
    LOG_POSITION_COLUMNS,
    TRANSACTION_KEY,
    build_schema,
)
from cardlake.session import materialize
from cardlake.streaming.job import AppendJob, StreamJob, get_max_ingest_ts

_PAYMENT_COLUMNS = (*TRANSACTION_KEY, "event_ts", "is_fraud")
_RUN_COLUMNS = ("user_id", "first_ts", "last_ts", "n_tx", "n_fraud", "total_usd")
_RUN_SPAN_TYPES = {"first_ts": "timestamp", "last_ts": "timestamp"}


class ConsecutiveRuns(StreamJob):
    """Detects runs of consecutive transactions, handling late and duplicate messages.

    Only messages whose event time is within `tolerance` of their ingestion time are accepted. An
    older transaction is therefore final, as no duplicates or earlier events can still arrive: it
    is merged into its run and evicted from state. A run is written out and evicted once no
    message can extend it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tolerance: timedelta = DAY,
        max_gap: timedelta = runs.MAX_GAP,
        min_length: int = runs.MIN_LENGTH,
    ):
        super().__init__(spark, path)
        self.tolerance = tolerance
        self.max_gap = max_gap
        self.min_length = min_length
        sum_columns = ("n_tx", "n_fraud", "total_usd")
        self.closed = self.table(
            "closed", build_schema("user_id", *sum_columns, **_RUN_SPAN_TYPES)
        )
        self.open = self.table(
            "open", build_schema(*_PAYMENT_COLUMNS, *sum_columns, **_RUN_SPAN_TYPES)
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        not_late = is_within_interval("event_ts", "ingest_ts", self.tolerance)
        not_early = is_within_interval("ingest_ts", "event_ts", self.tolerance)
        tx = curate(decode_valid_transactions(source)).filter(known("user_id"))
        return where_computed(tx, not_late & not_early).select(
            *_PAYMENT_COLUMNS, "ingest_ts"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        watermark = get_max_ingest_ts(batch_df) - F.lit(self.tolerance)
        is_final = F.col("event_ts") < watermark
        is_open = is_within_interval("last_ts", watermark, self.max_gap)

        pending_tx, partial_runs = self._open_parts()
        tx = materialize(
            deduplicate_keys(batch_df.select(*_PAYMENT_COLUMNS).unionByName(pending_tx))
        )
        partial_runs = materialize(self._extend(partial_runs, tx.filter(is_final)))

        self.closed.append(self._long_enough(partial_runs.filter(~is_open)), batch_id)
        next_state = tx.filter(~is_final).unionByName(
            partial_runs.filter(is_open), allowMissingColumns=True
        )
        self.open.replace(next_state, batch_id)

    def read(self) -> DataFrame:
        """Return the closed runs and a snapshot of the open runs."""
        pending_tx, partial_runs = self._open_parts()
        open_runs = self._long_enough(self._extend(partial_runs, pending_tx))
        return open_runs.unionByName(self.closed.read())

    def _open_parts(self) -> tuple[DataFrame, DataFrame]:
        """Split the stored state into pending transactions and partial runs."""
        state = self.open.read()
        is_run = F.col("n_tx").isNotNull()
        return state.filter(~is_run).select(*_PAYMENT_COLUMNS), state.filter(
            is_run
        ).select(*_RUN_COLUMNS)

    def _extend(self, partial_runs: DataFrame, tx: DataFrame) -> DataFrame:
        return runs.merge_partial_runs(
            partial_runs.unionByName(runs.to_partial_runs(tx)), self.max_gap
        )

    def _long_enough(self, candidate_runs: DataFrame) -> DataFrame:
        return candidate_runs.filter(F.col("n_tx") >= self.min_length)


class VolumeAlerts(StreamJob):
    """Alerts when a merchant state's hourly message count exceeds `factor` times its baseline.

    Messages are counted by ingestion time. The baseline is the hourly mean over the preceding
    `history_hours`, so alerts only start after a warm-up period of that length. An alert is written
    as soon as it triggers, and its count is updated for the rest of the hour.
    """

    caches_batches = False

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        factor: int = 4,
        min_tx: int = 3,
        history_hours: int = 168,
    ):
        super().__init__(spark, path)
        self.factor = factor
        self.min_tx = min_tx
        self.history_hours = history_hours
        count_columns = ("merchant_state", "hour_start", "n_tx")
        self.alerts = self.table(
            "alerts",
            build_schema(*count_columns, baseline="double", month="date"),
            partition_by="month",
        )
        self.counts = self.table("counts", build_schema(*count_columns))

    def prepare(self, source: DataFrame) -> DataFrame:
        hour_start = F.date_trunc("hour", "ingest_ts").alias("hour_start")
        return decode_transactions(source).select("merchant_state", hour_start)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        group_keys = ["merchant_state", "hour_start"]
        hour = F.col("hour")
        counts = materialize(
            batch_df.groupBy(*group_keys)
            .agg(n_tx(), F.lit(True).alias("changed"))
            .unionByName(self.counts.read(), allowMissingColumns=True)
            .groupBy(*group_keys)
            .agg(*totals("n_tx"), F.bool_or("changed").alias("changed"))
            .withColumn("hour", time_bucket_index("hour_start", HOUR))
        )
        first_hour, last_hour = counts.agg(F.min(hour), F.max(hour)).first()
        if first_hour is None:
            return

        window = Window.partitionBy("merchant_state").orderBy(hour)
        trailing_count = F.zeroifnull(
            F.sum("n_tx").over(window.rangeBetween(-self.history_hours, -1))
        )
        triggered_alerts = (
            counts.filter(known("merchant_state"))
            .withColumn("baseline", trailing_count / self.history_hours)
            .filter(F.col("changed") & (hour >= first_hour + self.history_hours))
            .filter(F.col("n_tx") >= self.min_tx)
            .filter(F.col("n_tx") > self.factor * F.col("baseline"))
            .select(
                *group_keys,
                "n_tx",
                "baseline",
                F.trunc("hour_start", "month").alias("month")
            )
        )
        self.alerts.upsert(triggered_alerts, group_keys, batch_id)

        # Always retain the first hour, because it marks the start of the warm-up period.
        should_retain = (hour >= last_hour - self.history_hours) | (hour == first_hour)
        self.counts.replace(counts.filter(should_retain), batch_id)

    def read(self) -> DataFrame:
        """Return all alerts raised so far."""
        return self.alerts.read().drop("month")


class UseAfterFraud(AppendJob):
    """Alerts on every message that arrives within `period` after a fraud report on the same card."""

    schema = build_schema(
        *LOG_POSITION_COLUMNS,
        *CARD_KEY,
        "ingest_ts",
        "amount_usd",
        "is_fraud",
        reported_at="timestamp"
    )
    caches_batches = True

    def __init__(self, spark: SparkSession, path: str, period: timedelta = DAY):
        super().__init__(spark, path)
        self.period = period
        self.reported = self.table(
            "reported", build_schema(*CARD_KEY, report_ts="timestamp")
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        tx = curate(decode_valid_transactions(source)).filter(known(*CARD_KEY))
        report_ts = if_fraud("ingest_ts").alias("report_ts")
        return tx.select(*ARRIVAL_ORDER, *CARD_KEY, "amount_usd", "is_fraud", report_ts)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Stored reports have a null ingestion time, so they sort before the batch's messages.
        events = batch_df.unionByName(self.reported.read(), allowMissingColumns=True)
        latest_reports = materialize(
            events.filter(F.col("report_ts").isNotNull())
            .groupBy(*CARD_KEY)
            .agg(F.max("report_ts").alias("report_ts"))
        )
        candidates = events.join(hint_by_size(latest_reports), list(CARD_KEY), "semi")
        tx = with_running_aggregates(
            candidates, CARD_KEY, ARRIVAL_ORDER, reported_at=max_before("report_ts")
        )
        self.output.append(
            tx.filter(is_within_interval("reported_at", "ingest_ts", self.period)),
            batch_id,
        )

        is_unexpired = is_within_interval(
            "report_ts", get_max_ingest_ts(batch_df), self.period
        )
        self.reported.replace(latest_reports.filter(is_unexpired), batch_id)
