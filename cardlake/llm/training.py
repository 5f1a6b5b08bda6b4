"""Label resolution, the holdout split, and size-limited training samples for classifiers."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.corpus import materialize_to_parquet, text_or_empty
from cardlake.operators.joins import broadcast_if_small

_N_EXCERPTS = 8


@dataclass(frozen=True)
class SampleLimits:
    """Upper bounds on a classifier's training sample, independent of corpus size.

    A text longer than `max_chars` is replaced by eight evenly spaced excerpts.
    This applies to training only: scoring always uses the full text.
    """

    max_rows: int
    max_chars: int = 8_000


def held_out() -> Column:
    """Return true for the third of ids held out from training, and false for a null id."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    return fold.eqNullSafe(1).alias("held_out")


def resolve_labels(df: DataFrame, label_col: str) -> DataFrame:
    """Return one `label` per `doc_id`, ignoring nulls and dropping ids with conflicting labels."""
    return (
        df.filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(
            F.when(F.min(label_col) == F.max(label_col), F.max(label_col)).alias(
                "label"
            )
        )
        .filter(F.col("label").isNotNull())
    )


def collect_labelled_sample(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits
) -> list[tuple[bytes, Any]]:
    """Collect (UTF-8 text, label) pairs, sampled by id hash and class-balanced where possible.

    `labels` comes from `resolve_labels`. The sample and its order are deterministic.
    """
    labels = materialize_to_parquet(
        labels.join(documents.select("doc_id").distinct(), "doc_id", "semi")
    )
    class_sizes = broadcast_if_small(labels.groupBy("label").count())
    hash_fraction = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2**53
    sampled_labels = (
        labels.join(class_sizes, "label")
        .select(
            "doc_id", "label", (hash_fraction * F.col("count")).alias("place_in_class")
        )
        .orderBy("place_in_class", "doc_id")
        .limit(limits.max_rows)
    )
    sample = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumn("text", _excerpt_text(limits.max_chars).cast("binary"))
        .orderBy("place_in_class", "doc_id", "text")
        .limit(limits.max_rows)
        .toArrow()
    )
    return list(zip(sample["text"].to_pylist(), sample["label"].to_pylist()))


def _excerpt_text(max_chars: int) -> Column:
    text = text_or_empty()
    length = max_chars // _N_EXCERPTS
    stride = F.floor((F.length(text) - length) / (_N_EXCERPTS - 1)).cast("int")
    excerpts = (F.substring(text, 1 + i * stride, length) for i in range(_N_EXCERPTS))
    return F.when(F.length(text) <= max_chars, text).otherwise(
        F.concat_ws(" ", *excerpts)
    )
