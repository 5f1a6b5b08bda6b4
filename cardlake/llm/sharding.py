"""Contiguous shards balanced by byte size, using only DataFrame operations.

Documents are range-partitioned by id. Partition totals give each partition's starting offset, and
a running sum within the partition gives each document's global byte offset. The full byte range is
then split evenly. Only ids and sizes are shuffled, and no task processes more than one partition.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.corpus import materialize_to_parquet, text_hash, text_or_empty


def assign_shards(
    documents: DataFrame, n_shards: int, record_overhead: int = 16
) -> DataFrame:
    """Assign each document a `shard`, and a zero-based `slot` and `byte_offset` within it.

    `size` is the UTF-8 byte length (zero for null text) plus `record_overhead`, and `text_crc32`
    lets readers verify the text. A document goes to the shard containing its midpoint, so a shard
    deviates from its target size by at most the largest document, and a very large document can
    leave shards empty. Rows are sorted by id (nulls last), then by `text_hash`, which is equal for
    identical texts. Duplicate rows get adjacent positions. Empty input returns no rows.
    """
    if n_shards < 1 or record_overhead < 1:
        raise ValueError(
            "Sharding needs at least one shard, and at least one byte per record."
        )
    content = text_or_empty().cast("binary")
    doc_sizes = materialize_to_parquet(
        documents.select(
            "doc_id",
            (F.octet_length(content).cast("long") + record_overhead).alias("size"),
            F.crc32(content).alias("text_crc32"),
            text_hash(),
        )
    )
    doubled_midpoint = "cast(2 * start + size as decimal(38, 0))"
    shard = F.expr(f"{doubled_midpoint} * {n_shards} div (2 * all_bytes)").cast("int")
    assignments = materialize_to_parquet(
        _with_prefix_sums(doc_sizes).withColumn("shard", shard)
    )

    # One row per shard.
    shard_starts = assignments.groupBy("shard").agg(
        F.min("position").alias("first_position"), F.min("start").alias("first_byte")
    )
    return assignments.join(F.broadcast(shard_starts), "shard").select(
        *doc_sizes.columns,
        "shard",
        (F.col("position") - F.col("first_position")).alias("slot"),
        (F.col("start") - F.col("first_byte")).alias("byte_offset"),
    )


def _with_prefix_sums(doc_sizes: DataFrame) -> DataFrame:
    """Add the global row index (`position`), byte offset (`start`) and total (`all_bytes`)."""
    sort_keys = [F.asc_nulls_last("doc_id"), F.asc("text_hash")]
    # Range boundaries are sampled, so materialize to keep partitions stable across both reads.
    partitioned = materialize_to_parquet(
        doc_sizes.repartitionByRange(*sort_keys).withColumn(
            "part", F.spark_partition_id()
        )
    )

    # One row per partition.
    totals = partitioned.groupBy("part").agg(
        F.count("*").alias("n"), F.sum("size").alias("bytes")
    )
    partition_order = Window.orderBy("part")
    preceding_partitions = partition_order.rowsBetween(Window.unboundedPreceding, -1)
    all_partitions = partition_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = totals.select(
        "part",
        F.zeroifnull(F.sum("n").over(preceding_partitions)).alias("rows_ahead"),
        F.zeroifnull(F.sum("bytes").over(preceding_partitions)).alias("bytes_ahead"),
        F.sum("bytes").over(all_partitions).alias("all_bytes"),
    )

    running_window = (
        Window.partitionBy("part")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(F.broadcast(offsets), "part").select(
        *doc_sizes.columns,
        (F.col("rows_ahead") + F.row_number().over(running_window) - 1).alias(
            "position"
        ),
        (
            F.col("bytes_ahead") + F.sum("size").over(running_window) - F.col("size")
        ).alias("start"),
        "all_bytes",
    )
