"""Near-duplicate detection with 64-bit SimHash and multi-index hashing.

See Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (CVPR
2012). Fingerprints that differ in at most d bits differ in at most d // m bits within one of their
m segments. Each distinct fingerprint is therefore indexed in one table per segment and probes the
small Hamming ball around each of its segments. Candidate pairs are verified on all 64 bits.

Fingerprints are deduplicated before the search. Skewed buckets are split across several tasks,
and each task emits a spanning forest of its matches rather than every edge.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from cardlake.llm.corpus import (
    prepare_for_python_udf,
    map_texts,
    materialize_to_parquet,
    text_hash,
)
from cardlake.operators.components import connected_components
from cardlake.operators.joins import hint_by_size, null_safe_join

SHINGLE_SEED = 42

# Both limit task memory. The shingle batch size also keeps per-bit counts within uint16.
_SHINGLE_BATCH_SIZE = 65_535
_PAIR_BATCH_SIZE = 1_000_000


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    n_segments: int = 2,
) -> DataFrame:
    """Return each document's `fingerprint`, `component_id` and `kept` flag.

    Documents within Hamming distance `max_distance` are connected. A component is identified by its
    smallest document id, and that document is kept; null ids sort last and the smaller text hash
    breaks ties. Texts with no words, including null, have fingerprint zero and match as usual. Rows
    with the same id and text get the same result. Empty input returns no rows.
    """
    fingerprint_col = map_texts(
        lambda texts: [fingerprint(text, shingle_words) for text in texts], "long"
    )
    doc_fingerprints = materialize_to_parquet(
        prepare_for_python_udf(documents.select("doc_id", "text")).select(
            "doc_id", text_hash(), fingerprint_col.alias("fingerprint")
        )
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    unique_fingerprints = materialize_to_parquet(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    edges = materialize_to_parquet(
        find_spanning_edges(unique_fingerprints, max_distance, n_segments)
    )
    components = connected_components(edges, "one", "other").withColumnRenamed(
        "node", "fingerprint"
    )
    members = materialize_to_parquet(
        unique_fingerprints.join(components, "fingerprint", "left").withColumn(
            "component", F.coalesce("component", "fingerprint")
        )
    )
    canonical_docs = members.groupBy("component").agg(F.min("first").alias("leader"))
    canonical_lookup = null_safe_join(
        members.drop("first"), canonical_docs, ["component"], "inner"
    )
    return null_safe_join(
        doc_fingerprints, canonical_lookup, ["fingerprint"], "inner"
    ).select(
        "doc_id",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        (sort_key == F.col("leader")).alias("kept"),
        "text_hash",
    )


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return the SimHash as a signed integer: the bits set in over half of the shingle hashes.

    Lowercasing and whitespace splitting are ASCII-only. Every occurrence of a shingle counts, and
    a text with fewer than `shingle_words` words is treated as a single shingle.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_digest, map(b" ".join, zip(*shifted)), repeat(SHINGLE_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = 3,
    n_segments: int = 2,
    slice_entries: int = 512,
) -> DataFrame:
    """Return edges (`one`, `other`) spanning each near-duplicate group of distinct fingerprints.

    Buckets larger than `slice_entries` are split into slices, with probes replicated to each slice.
    """
    probes = _generate_bucket_probes(
        fingerprints, max_distance // n_segments, n_segments
    )
    skewed_buckets = materialize_to_parquet(
        _generate_bucket_probes(fingerprints, 0, n_segments)
        .groupBy("bucket")
        .agg(F.ceil(F.count("*") / slice_entries).alias("n_slices"))
        .filter(F.col("n_slices") > 1)
    )
    n_slices = F.coalesce("n_slices", F.lit(1))
    in_own_slice = F.col("slice") == F.pmod(F.xxhash64("fingerprint"), n_slices)
    return (
        null_safe_join(probes, hint_by_size(skewed_buckets), ["bucket"], "left")
        .withColumn("slice", F.explode(F.sequence(F.lit(0), n_slices - 1)))
        .select(
            F.xxhash64("bucket", "slice").alias("cell"),
            (F.col("is_home") & in_own_slice).alias("is_entry"),
            "fingerprint",
        )
        .repartition("cell")
        .sortWithinPartitions("cell", F.desc("is_entry"))
        .mapInArrow(
            partial(_verify_candidate_pairs, max_distance), "one long, other long"
        )
    )


def _generate_bucket_probes(
    fingerprints: DataFrame, radius: int, n_segments: int
) -> DataFrame:
    """Return the buckets each fingerprint probes; `is_home` marks those it is indexed in."""
    segment_specs = []
    for low, high in pairwise(64 * i // n_segments for i in range(n_segments + 1)):
        bits = [1 << bit for bit in range(low, high)]
        flip_masks = (
            sum(flipped) for n in range(radius + 1) for flipped in combinations(bits, n)
        )
        mask = _signed_long_literal(sum(bits)).alias("mask")
        segment_specs.append(
            F.struct(
                mask, F.array(*map(_signed_long_literal, flip_masks)).alias("ball")
            )
        )
    segment = F.col("fingerprint").bitwiseAND(F.col("mask"))
    probed_segment = segment.bitwiseXOR(F.col("flips"))
    return (
        fingerprints.select("fingerprint", F.inline(F.array(*segment_specs)))
        .withColumn("flips", F.explode("ball"))
        # Hamming distance is symmetric, so only the larger segment needs to probe the smaller.
        .filter(probed_segment <= segment)
        .select(
            "fingerprint",
            F.xxhash64("mask", probed_segment).alias("bucket"),
            (F.col("flips") == 0).alias("is_home"),
        )
    )


def _signed_long_literal(bits: int) -> Column:
    return F.lit(int.from_bytes(bits.to_bytes(8), signed=True)).cast("long")


def _verify_candidate_pairs(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each row with its cell's index entries, which must precede the other probes."""
    entry_cells = entries = np.empty(0, np.int64)
    for batch in filter(len, batches):
        cells, is_entry, fingerprints = (
            column.to_numpy(zero_copy_only=False) for column in batch
        )
        carry_over = entry_cells == cells[0]
        entry_cells = np.concatenate([entry_cells[carry_over], cells[is_entry]])
        entries = np.concatenate([entries[carry_over], fingerprints[is_entry]])

        entry_starts = np.searchsorted(entry_cells, cells)
        n_candidates = np.searchsorted(entry_cells, cells, side="right") - entry_starts
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(n_candidates) // _PAIR_BATCH_SIZE)) + 1
        )
        for rows in np.split(np.arange(len(cells)), split_points):
            counts = n_candidates[rows]
            offsets = np.repeat(
                entry_starts[rows] - (np.cumsum(counts) - counts), counts
            )
            src = np.repeat(fingerprints[rows], counts)
            dst = entries[np.arange(len(offsets)) + offsets]
            distance = np.bitwise_count((src ^ dst).view(np.uint64))
            is_match = (distance > 0) & (distance <= max_distance)
            yield pa.record_batch(
                _spanning_forest(src[is_match], dst[is_match]), ["one", "other"]
            )


def _spanning_forest(src: np.ndarray, dst: np.ndarray) -> list[np.ndarray]:
    """Return one edge from each non-root node to the smallest node in its connected component."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_leaf = parent != np.arange(len(nodes))
    return [nodes[is_leaf], nodes[parent[is_leaf]]]
