"""Null-safe joins and size-based broadcast hints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from cardlake.session import materialize

BROADCAST_LIMIT_SETTING = "spark.cardlake.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
_BYTES_PER_FIELD = 16


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join on shared key columns, treating nulls as equal.

    Also use this for skewed keys. Spark splits a skewed partition only if both sides are shuffled
    for the join itself, and a plain join would reuse an upstream aggregate's partitioning instead.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if it is within the size limit.

    This avoids shuffling the large side of a join. The planner cannot do so itself because it
    estimates an aggregate to be about as large as its input. Above the limit the join shuffles,
    and AQE splits any skewed partitions.
    """
    return hint_by_size(materialize(lookup))


def hint_by_size(lookup: DataFrame) -> DataFrame:
    """Add the join hint from `broadcast_if_small` to an already materialized lookup table."""
    limit = lookup.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)
    )
    return lookup.hint(
        "broadcast" if _estimate_size_bytes(lookup) <= int(limit) else "merge"
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    row_size = F.lit(_BYTES_PER_FIELD * len(df.columns)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_size += F.zeroifnull(F.octet_length(field.name))
        elif not isinstance(field.dataType, AtomicType):
            row_size += F.zeroifnull(F.octet_length(F.to_json(field.name)))
    return df.agg(F.sum(row_size)).first()[0] or 0
