"""Shared utilities for document operators.

Operators read `doc_id` and `text` and ignore columns they do not reference, which avoids column
name collisions. Null text is treated as empty. IDs may be null or duplicated, so result rows are
joined back to their documents on `DOCUMENT_KEY`, a composite key of the ID and the text hash.
"""

import math
import pickle
from collections.abc import Callable, Sequence
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cardlake.operators.joins import hint_by_size, null_safe_join
from cardlake.session import configure, create_workspace, spill_to_parquet

DOCUMENT_KEY = ("doc_id", "text_hash")

# Byte limit for Arrow batches sent to Python workers. A larger document is still sent whole.
_ARROW_BATCH_SETTING = ("spark.sql.execution.arrow.maxBytesPerBatch", str(512 * 1024))


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the raw `documents`, `labels` or `embeddings` table."""
    return configure(spark).read.parquet(f"{data_dir}/{table_name}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_hash() -> Column:
    """Return a 64-bit hash of the text, used to distinguish rows with the same ID."""
    return F.xxhash64(text_or_empty()).alias("text_hash")


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet on shared storage so the result survives executor loss."""
    return spill_to_parquet(df, f"{create_workspace(df.sparkSession)}/rows")


def compute_bucket_count(spark: SparkSession, n_rows: int, rows_per_bucket: int) -> int:
    """Return a hash bucket count that keeps buckets small and avoids idle tasks."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(math.ceil(n_rows / rows_per_bucket), n_partitions)


def prepare_for_python_udf(df: DataFrame) -> DataFrame:
    """Limit the Arrow batch size and repartition if the input would leave cores idle."""
    spark = df.sparkSession
    spark.conf.set(*_ARROW_BATCH_SETTING)
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = df.rdd.getNumPartitions()
    # Spark splits a small file into one partition per core, but only one contains its row group.
    needs_repartition = n_partitions < n_cores or (
        n_partitions == n_cores and len(df.inputFiles()) < n_cores
    )
    return df.repartition(n_cores) if needs_repartition else df


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size along with its class definition."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(model))


def map_texts(batch_fn: Callable[[list[bytes]], Any], result_type: str) -> Column:
    """Apply `batch_fn` as an Arrow UDF to batches of full texts, passed as UTF-8 bytes."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array(batch_fn(texts.to_pylist()), arrow_type)

    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it for each column reference.
    return F.arrow_udf(process_batch, spark_type).asNondeterministic()(
        text_or_empty().cast("binary")
    )


def with_text_fields(
    documents: DataFrame, batch_fn: Callable[[list[bytes]], Any], schema: str
) -> DataFrame:
    """Add or replace the columns in the DDL `schema` using a single `map_texts` call."""
    input_df = prepare_for_python_udf(documents.drop(*DataType.fromDDL(schema).names))
    computed = input_df.select(
        F.struct("*").alias("row"), map_texts(batch_fn, schema).alias("new")
    )
    return computed.select("row.*", "new.*")


def apply_decisions(
    documents: DataFrame,
    decisions: DataFrame,
    copy_count: Column,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Drop or replicate documents according to `decisions`, preserving all columns.

    `decisions` has one row per document. `copy_count` is an aggregate expression giving the number
    of output rows per document key. When the row count of a duplicated key changes, one of its
    rows is chosen deterministically. Only changed keys are joined to the documents, so texts are
    not shuffled as long as the changes are small enough to broadcast.
    """
    join_keys = [*DOCUMENT_KEY, *extra_keys]
    changes = materialize_to_parquet(
        decisions.groupBy(*join_keys)
        .agg(F.count("*").alias("n_rows"), copy_count.cast("bigint").alias("n_copies"))
        .where(F.col("n_copies") != F.col("n_rows"))
    )
    keyed_docs = documents.select(
        F.struct("*").alias("row"), "doc_id", text_hash(), *extra_keys
    )
    selected = (
        null_safe_join(keyed_docs, hint_by_size(changes), join_keys, "left")
        .where(F.coalesce("n_rows", F.lit(1)) == 1)
        .select("row", F.coalesce("n_copies", F.lit(1)).alias("n_copies"))
    )
    duplicate_keys = changes.where((F.col("n_rows") > 1) & (F.col("n_copies") > 0))
    if not duplicate_keys.isEmpty():
        selected = selected.unionByName(
            null_safe_join(keyed_docs, hint_by_size(duplicate_keys), join_keys, "inner")
            .groupBy(*join_keys, "n_copies")
            .agg(F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row"))
            .select("row", "n_copies")
        )
    copy_index = F.explode(F.sequence(F.lit(1), "n_copies"))
    return (
        selected.where(F.col("n_copies") > 0).select("row", copy_index).select("row.*")
    )


class _SelfContainedPickle:
    """Wrapper that unpickles as the wrapped object, even where this package is not installed."""

    def __init__(self, model: Any):
        self._pickled = cloudpickle.dumps(model)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
