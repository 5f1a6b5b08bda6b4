"""Jobs that build and rewrite the typed lake, a Parquet table partitioned by event day.

Rows without an event time go to the null partition. Each job is atomic, so an interrupted run
loses no data. All duplicates of a transaction share a partition, so a job can be limited to a
date range without reading or rewriting other partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions.measures import totals
from cardlake.functions.times import Period
from cardlake.operators.curate import curate
from cardlake.operators.dedup import (
    deduplicate_transactions,
    key_columns,
    key_hash,
    ranked_copy,
    split_duplicate_candidates,
)
from cardlake.operators.joins import broadcast_if_small, null_safe_join
from cardlake.operators.pricing import price_at_historical_rate, convert_currency
from cardlake.schemas import LAKE_FIELDS, TRANSACTION_KEY
from cardlake.sources.lake import Lake
from cardlake.sources.stored import NULL_PARTITION, StoredTable

COMPACT_ROWS_PER_FILE = 2_000_000


class RowCountMismatch(RuntimeError):
    """Raised when a rewritten lake's row count differs from the source's."""


def get_typed_lake(spark: SparkSession, path: str) -> StoredTable:
    """Return the typed lake at `path`."""
    return StoredTable(spark, path, partition_by="event_day")


def backfill(export: DataFrame, rates: DataFrame, lake: StoredTable) -> None:
    """Deduplicate and load a raw export, using exchange rates as of event time.

    Only the partitions covered by the export are overwritten. The null partition is upserted:
    undated rows from earlier loads are retained unless the export has the same transaction.
    """
    priced_df = price_at_historical_rate(
        deduplicate_transactions(curate(export)), rates
    )
    output_df = priced_df.select(*LAKE_FIELDS, "event_ts", "event_day", "rate_offset")
    if lake.exists():
        undated_keys_df = (
            curate(export).filter(F.col("event_day").isNull()).select(*TRANSACTION_KEY)
        )
        retained_df = null_safe_join(
            lake.read([NULL_PARTITION]),
            undated_keys_df.distinct(),
            TRANSACTION_KEY,
            "anti",
        )
        output_df = output_df.unionByName(retained_df, allowMissingColumns=True)
    lake.replace_partitions(output_df)


def compact(
    source: Lake,
    lake: StoredTable,
    period: Period | None = None,
    rows_per_file: int = COMPACT_ROWS_PER_FILE,
) -> None:
    """Compact a landing lake's small files into as few per day as `rows_per_file` allows.

    The staged files replace their partitions in `lake` only if their row count matches the number
    of rows read. The source is not modified.
    """
    tx_df = source.read(period)
    daily_counts_df = broadcast_if_small(
        tx_df.groupBy("event_day").agg(F.count("*").alias("rows_that_day"))
    )
    # Include the source file in the hash so that identical rows are also spread across files.
    row_hash = F.xxhash64(*LAKE_FIELDS, "source_file")
    file_index = F.pmod(row_hash, F.ceil(F.col("rows_that_day") / rows_per_file))
    repartitioned_df = null_safe_join(
        tx_df, daily_counts_df, ["event_day"], "inner"
    ).repartition("event_day", file_index)

    staged = lake.stage(repartitioned_df.drop("source_file"), arrange=False)
    expected_count = daily_counts_df.agg(*totals("rows_that_day")).first()[0]
    written_count = lake.read_staged(staged).count()
    if written_count != expected_count:
        raise RowCountMismatch(
            f"{source.folder.path} has {expected_count} rows, its copy {written_count}."
        )
    lake.replace_partitions(staged)


def deduplicate(lake: StoredTable, period: Period | None = None) -> None:
    """Remove duplicate transactions from a lake.

    Each retained row records its occurrence count (`n_copies`) and source batch count
    (`n_batches`), both carried across later runs. Only duplicate candidates are shuffled.
    """
    stored_df = lake.read(period.days() if period else None)
    count_cols = ("n_copies", "n_batches")
    missing_cols = [
        name for name in ("batch_id", *count_cols) if name not in stored_df.columns
    ]
    stored_df = stored_df.withColumns(
        dict.fromkeys(missing_cols, F.lit(None).cast("bigint"))
    )
    tx_df = stored_df.drop(*count_cols)
    candidates_df, unique_df = split_duplicate_candidates(
        stored_df.fillna(1, list(count_cols)).select(*tx_df.columns, *count_cols)
    )
    deduplicated_df = (
        candidates_df.groupBy(key_hash(), *key_columns(tx_df), "batch_id")
        .agg(
            F.min(ranked_copy(tx_df)).alias("copy"),
            F.sum("n_copies").alias("n_copies"),
            F.max("n_batches").alias("n_batches"),
        )
        .groupBy(key_hash(), *key_columns(tx_df))
        .agg(F.min("copy").alias("copy"), *totals(*count_cols))
    )
    lake.revise(
        unique_df,
        deduplicated_df.select("*", "copy.*").select(*tx_df.columns, *count_cols),
    )


def restate(tx_df: DataFrame, rates: DataFrame, lake: StoredTable) -> None:
    """Reprice transactions using exchange rates as of event time and overwrite their partitions.

    `tx_df` must contain complete days and may be read from `lake` itself. Undated rows keep their
    rate. `stored_rate` preserves the rate that each row was originally written with.
    """
    rate_cols = [
        name for name in ("stored_rate", "exchange_rate") if name in tx_df.columns
    ]
    tx_df = tx_df.withColumn("stored_rate", F.coalesce(*rate_cols))
    priced_df = price_at_historical_rate(tx_df.drop("rate_offset"), rates)
    rate = F.nvl2("event_ts", "exchange_rate", "stored_rate")
    lake.replace_partitions(convert_currency(priced_df, rate))
