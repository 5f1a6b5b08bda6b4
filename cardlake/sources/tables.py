"""Schemas and readers for the six Parquet input tables used by the named queries."""

from pyspark.sql import DataFrame, SparkSession

from cardlake.functions.transactions import vnd_amount
from cardlake.operators.curate import curate, with_event_columns
from cardlake.operators.decode import decode_rates, select_valid_rates
from cardlake.schemas import RATE_TYPE, RAW_FIELDS, USD_TYPE
from cardlake.session import configure, create_workspace
from cardlake.sources.files import NO_FILE_AGE_LIMIT_OPTIONS, as_glob
from cardlake.sources.replay import replay
from cardlake.sources.topics import MAX_PER_BATCH

# Replay batch settings, used when a query does not specify its own.
REPLAY_BATCH_SETTING = "spark.cardlake.replay.maxPerBatch"
REPLAY_MIN_BATCHES_SETTING = "spark.cardlake.replay.minBatches"
_DEFAULT_REPLAY_BATCH = 2_000_000

TABLE_SCHEMAS = {
    # The issuer's export, split into columns but otherwise raw.
    "card_transactions": "row_id bigint, "
    + ", ".join(f"{name} string" for name in RAW_FIELDS),
    # An archive of the transaction topic.
    "tx_messages": (
        "log_offset bigint, log_partition bigint, ingest_ts timestamp, "
        "msg_key binary, payload binary"
    ),
    # Delivered CSV files, one per row.
    "tx_files": "file_id bigint, file_name string, landed_at timestamp, csv_text string",
    # Rows written by previous ingestion runs.
    "lake_rows": (
        "batch_id bigint, written_at timestamp, user_id string, card_id string, "
        "year_text string, month_text string, day_text string, time_text string, "
        "merchant_name string, merchant_city string, merchant_state string, zip string, "
        f"amount_usd {USD_TYPE}, fraud_label string, exchange_rate {RATE_TYPE}"
    ),
    # An archive of the exchange-rate topic.
    "rate_messages": "log_offset bigint, ingest_ts timestamp, msg_key binary, payload binary",
    # The XML feed and HTML page fetched from the bank at each poll.
    "rate_polls": "poll_id bigint, polled_at timestamp, xml_body string, html_body string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema and no transformations."""
    return (
        configure(spark)
        .read.schema(TABLE_SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a document or message table, repartitioning if it has fewer partitions than cores.

    These payloads compress so well that even a small file can take minutes to parse.
    """
    df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table's existing files and any that arrive later."""
    return stream_parquet(spark, f"{data_dir}/{name}.parquet", name)


def stream_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Stream a Parquet file or directory using the schema of `table_name`."""
    reader = (
        configure(spark)
        .readStream.schema(TABLE_SCHEMAS[table_name])
        .options(**NO_FILE_AGE_LIMIT_OPTIONS)
    )
    return reader.parquet(as_glob(path))


def replay_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_per_batch: int | None = None,
    min_batches: int | None = None,
    max_per_file: int = MAX_PER_BATCH,
) -> DataFrame:
    """Replay an archived topic as a stream, in arrival order."""
    return replay(
        read_table(spark, data_dir, name),
        f"{create_workspace(spark)}/{name}",
        max_per_batch
        or int(spark.conf.get(REPLAY_BATCH_SETTING, str(_DEFAULT_REPLAY_BATCH))),
        min_batches or int(spark.conf.get(REPLAY_MIN_BATCHES_SETTING, "1")),
        max_per_file,
    )


def read_lake_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lake transactions, adding the event time, fraud flag and VND amount."""
    lake_rows = read_table(spark, data_dir, "lake_rows")
    return with_event_columns(lake_rows).withColumn("amount_vnd", vnd_amount())


def read_export_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the issuer's export, adding the USD amount, event time and fraud flag."""
    return curate(read_table(spark, data_dir, "card_transactions"))


def read_archived_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid exchange rates from the archived rate topic."""
    return select_valid_rates(
        decode_rates(read_table(spark, data_dir, "rate_messages"))
    )
