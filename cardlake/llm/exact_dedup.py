"""Incremental exact deduplication of a corpus stored as immutable snapshots.

Each snapshot has one binary fuse filter per bucket of 64-bit digests. A new batch's digests are
probed against the filters, the hits are joined to the snapshot's stored digests, and the matching
texts are compared byte by byte. Duplicates within the batch are grouped separately. Only texts
with a candidate digest are fetched, and duplicates are aggregated map-side before the shuffle.

Texts match only if identical; null is treated as empty. See `corpus` for IDs and other columns.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.corpus import (
    compute_bucket_count,
    materialize_to_parquet,
    text_hash,
    text_or_empty,
)
from cardlake.llm.fuse_filter import FuseFilter
from cardlake.operators.joins import hint_by_size, null_safe_join
from cardlake.session import create_workspace, spill_to_parquet
from cardlake.sources.folders import Folder

DIGESTS_PER_BUCKET = 1_000_000

Digest = Callable[[Column], Column]

_FILTER_SCHEMA = (
    "bucket bigint, seed bigint, segment_length bigint, fingerprints binary"
)
_MANIFEST_FILE = "snapshot.json"


@dataclass(frozen=True)
class Snapshot:
    """An immutable batch of documents with its stored digests and filters.

    `members` has one row per document. `class_id` and `text_sha256` together identify a group of
    identical texts across all snapshots. `is_new` is true if no earlier snapshot has the text.
    """

    documents: DataFrame
    members: DataFrame
    filters: DataFrame
    n_buckets: int

    @classmethod
    def open(cls, documents: DataFrame, path: str) -> "Snapshot":
        """Load the snapshot that `add_snapshot` wrote to `path` for these documents."""
        spark = documents.sparkSession
        n_buckets = Folder(spark, path).read_note(_MANIFEST_FILE)["n_buckets"]
        filters = spark.read.schema(_FILTER_SCHEMA).parquet(f"{path}/filters")
        return cls(documents, spark.read.parquet(f"{path}/members"), filters, n_buckets)

    def screen(self, digests: DataFrame) -> DataFrame:
        """Return the subset of the distinct `digests` that pass their bucket's filter.

        Buckets are salted to avoid oversized groups when a batch is much larger than the snapshot.
        """
        n_salts = max(
            math.ceil(digests.count() / self.n_buckets / DIGESTS_PER_BUCKET), 1
        )
        salt = F.pmod(F.hash("digest"), F.lit(n_salts))
        all_salts = F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
        return (
            _with_bucket(digests, self.n_buckets)
            .withColumn("part", salt)
            .groupBy("bucket", "part")
            .cogroup(
                self.filters.withColumn("part", all_salts).groupBy("bucket", "part")
            )
            .applyInArrow(_probe_bucket_filter, "digest bigint")
        )

    def known_digests(self, digests: DataFrame) -> DataFrame:
        """Probe the filters with the distinct `digests`, then semi-join to drop false positives."""
        return self.screen(digests).join(
            self.members.select("digest").distinct(), "digest", "semi"
        )


def add_snapshot(
    batch: DataFrame,
    prior_snapshots: Sequence[Snapshot],
    path: str,
    digest: Digest = F.xxhash64,
) -> Snapshot:
    """Match a batch against `prior_snapshots` (oldest first) and commit it to a new `path`.

    All snapshots must use the same `digest`. Hash collisions affect performance, not correctness.
    """
    texts = _with_digest(batch, digest)
    id_cols = (
        "doc_id",
        "digest",
        text_hash(),
        F.sha2("text", 256).alias("text_sha256"),
    )
    incoming = materialize_to_parquet(texts.select(*id_cols))
    digests = materialize_to_parquet(incoming.groupBy("digest").count())

    known_digests = [
        materialize_to_parquet(snapshot.known_digests(digests))
        for snapshot in prior_snapshots
    ]
    duplicate_digests = digests.filter(F.col("count") > 1).select("digest")
    candidate_digests = hint_by_size(
        reduce(DataFrame.union, known_digests, duplicate_digests)
    )
    candidates = materialize_to_parquet(
        null_safe_join(texts, candidate_digests, ["digest"], "semi")
    )

    prior_groups = [
        _group_duplicates(
            _filter_by_digests(snapshot.documents, hits, digest), snapshot_index
        )
        for snapshot_index, (snapshot, hits) in enumerate(
            zip(prior_snapshots, known_digests)
        )
    ]
    text_classes = (
        reduce(
            DataFrame.union,
            prior_groups,
            _group_duplicates(candidates, len(prior_snapshots)),
        )
        .groupBy("digest", "text")
        .agg(
            F.min_by("last_id", "age").alias("class_id"),
            (F.min("age") == len(prior_snapshots)).alias("is_new"),
        )
    )
    classified = null_safe_join(candidates, text_classes, ["digest", "text"], "inner")
    unique = null_safe_join(incoming, candidate_digests, ["digest"], "anti").select(
        "*", "doc_id", F.lit(True)
    )
    members = classified.select(*id_cols, "class_id", "is_new").union(unique)
    return _commit_snapshot(batch, members, digests, path)


def resolve_duplicates(snapshots: Sequence[Snapshot]) -> DataFrame:
    """Return `keep_id`, `group_size`, `kept` and `text_sha256` for each document in `snapshots`.

    The largest ID in each duplicate group is kept; a null ID is kept only if all are null. Rows
    with the same ID and text are counted separately and receive the same decision.
    """
    members = reduce(DataFrame.union, (snapshot.members for snapshot in snapshots))
    group_keys = ["text_sha256", "class_id"]
    groups = members.groupBy(*group_keys).agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return null_safe_join(members, groups, group_keys, "inner").select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256", "text_hash"
    )


def deduplicate(
    documents: DataFrame, n_batches: int = 2, digest: Digest = F.xxhash64
) -> DataFrame:
    """Load a full corpus as snapshots in ID order and run `resolve_duplicates` on them.

    The result does not depend on the number of batches. An empty corpus returns no rows.
    """
    workspace = create_workspace(documents.sparkSession)
    snapshots: list[Snapshot] = []
    for batch_index, batch in enumerate(_split_by_id_range(documents, n_batches)):
        snapshots.append(
            add_snapshot(batch, snapshots, f"{workspace}/{batch_index}", digest)
        )
    return resolve_duplicates(snapshots)


def _split_by_id_range(documents: DataFrame, n_ranges: int) -> list[DataFrame]:
    """Split documents into ID ranges of similar size. Range filters enable row group pruning."""
    doc_id = F.col("doc_id")
    quantiles = [i / n_ranges for i in range(n_ranges)]
    boundaries = (
        documents.agg(F.percentile_approx(doc_id, quantiles)).first()[0] or []
    )[1:]
    if not boundaries:
        return [documents]
    inner_ranges = [
        (doc_id > low) & (doc_id <= high) for low, high in pairwise(boundaries)
    ]
    ranges = [
        doc_id.isNull() | (doc_id <= boundaries[0]),
        *inner_ranges,
        doc_id > boundaries[-1],
    ]
    return [documents.filter(in_range) for in_range in ranges]


def _with_digest(documents: DataFrame, digest: Digest) -> DataFrame:
    text = text_or_empty()
    return documents.select(
        "doc_id", text.alias("text"), digest(text).cast("long").alias("digest")
    )


def _filter_by_digests(
    documents: DataFrame, digests: DataFrame, digest: Digest
) -> DataFrame:
    return null_safe_join(
        _with_digest(documents, digest), hint_by_size(digests), ["digest"], "semi"
    )


def _group_duplicates(texts: DataFrame, snapshot_index: int) -> DataFrame:
    """Return one row per distinct text in a snapshot or batch."""
    groups = texts.groupBy("digest", "text").agg(F.max("doc_id").alias("last_id"))
    return groups.withColumn("age", F.lit(snapshot_index))


def _commit_snapshot(
    batch: DataFrame, members: DataFrame, digests: DataFrame, path: str
) -> Snapshot:
    """Write a snapshot. The manifest is written last so a partial snapshot cannot be opened."""
    spark = batch.sparkSession
    n_buckets = compute_bucket_count(spark, digests.count(), DIGESTS_PER_BUCKET)
    buckets = _with_bucket(digests, n_buckets).groupBy("bucket")
    members = spill_to_parquet(members, f"{path}/members")
    filters = spill_to_parquet(
        buckets.applyInArrow(_build_bucket_filter, _FILTER_SCHEMA), f"{path}/filters"
    )
    Folder(spark, path).write_note(_MANIFEST_FILE, {"n_buckets": n_buckets})
    return Snapshot(batch, members, filters, n_buckets)


def _with_bucket(digests: DataFrame, n_buckets: int) -> DataFrame:
    return digests.select("digest", F.pmod("digest", F.lit(n_buckets)).alias("bucket"))


def _build_bucket_filter(digests: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.build(digests["digest"].to_numpy())
    row = vars(fuse_filter) | {"fingerprints": fuse_filter.fingerprints.tobytes()}
    return pa.Table.from_pylist([{"bucket": digests["bucket"][0].as_py()} | row])


def _probe_bucket_filter(digests: pa.Table, filters: pa.Table) -> pa.Table:
    digests = digests.select(["digest"])
    if not len(digests) or not len(filters):
        return digests.slice(0, 0)
    (row,) = filters.to_pylist()
    fingerprints = np.frombuffer(row["fingerprints"], np.uint8)
    fuse_filter = FuseFilter(row["seed"], row["segment_length"], fingerprints)
    return digests.filter(fuse_filter.contains(digests["digest"].to_numpy()))
