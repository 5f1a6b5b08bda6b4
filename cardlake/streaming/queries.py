"""Queries that run the streaming jobs to completion on a data directory's archived topics."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from cardlake.models.fraud_score import Scorecard
from cardlake.operators.decode import decode_transactions
from cardlake.operators.dedup import deduplicate_transactions
from cardlake.operators.frames import format_output
from cardlake.schemas import (
    LAKE_FIELDS,
    LOG_POSITION_COLUMNS,
    RAW_FIELDS,
    TRANSACTION_KEY,
)
from cardlake.session import create_workspace
from cardlake.sources import tables
from cardlake.sources.replay import DECODE_ROWS_PER_TASK, republish
from cardlake.sources.topics import BULK_MESSAGES_PER_FILE, MAX_PER_BATCH, FolderTopic
from cardlake.streaming import alerts, counters, merge
from cardlake.streaming.repeats import RepeatFilter

# Minimum batch count for a crash to leave unread input, or for a rate to change between batches.
_MIN_REPLAY_BATCHES = 3
_MESSAGE_SUMMARY_EXPRS = (
    "ingest_ts",
    "string(msg_key) AS msg_key",
    "md5(payload) AS payload_md5",
)


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that do not duplicate one ingested within the preceding hour."""
    job = RepeatFilter(spark, create_workspace(spark))
    return format_output(job.run(_replay_messages(spark, data_dir)).read())


def history_plus_live_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals across the lake and the topic, counting each transaction once."""
    history = tables.read_lake_transactions(spark, data_dir)
    job = merge.CombinedTotalsJob(spark, create_workspace(spark), history)
    return format_output(job.run(_replay_messages(spark, data_dir)).read())


def stream_hourly_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume and fraud by event hour and merchant state, including late messages."""
    job = counters.HourlyFraud(spark, create_workspace(spark))
    return format_output(job.run(_replay_messages(spark, data_dir)).read())


def stream_merchant_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's final fraud rate and when it first became risky."""
    job = counters.MerchantRisk(spark, create_workspace(spark))
    return job.run(_replay_messages(spark, data_dir)).read()


def approx_heavy_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which merchants account for at least 0.5% of messages, using bounded memory."""
    job = counters.HeavyMerchants(spark, create_workspace(spark))
    return job.run(_replay_messages(spark, data_dir)).read()


def stream_consecutive_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of consecutive transactions, including those still open at the end of the topic."""
    job = alerts.ConsecutiveRuns(spark, create_workspace(spark))
    return format_output(job.run(_replay_messages(spark, data_dir)).read())


def stream_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours when a merchant state's volume spiked above its trailing 7-day baseline."""
    job = alerts.VolumeAlerts(spark, create_workspace(spark))
    return job.run(_replay_messages(spark, data_dir)).read()


def stream_use_after_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every use of a card within one day after a fraud report on that card."""
    job = alerts.UseAfterFraud(spark, create_workspace(spark))
    return format_output(job.run(_replay_messages(spark, data_dir)).read())


def _replay_messages(
    spark: SparkSession,
    data_dir: str,
    max_per_batch: int | None = None,
    min_batches: int | None = None,
    max_per_file: int = MAX_PER_BATCH,
) -> DataFrame:
    batching_args = (max_per_batch, min_batches, max_per_file)
    return tables.replay_table(spark, data_dir, "tx_messages", *batching_args)
