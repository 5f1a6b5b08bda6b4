"""Tests for binary fuse filters and deduplication across snapshots."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardlake.llm import exact_dedup, queries
from cardlake.llm.corpus import read_corpus_table
from cardlake.llm.definitions import EXACT_DEDUP_SQL
from cardlake.llm.exact_dedup import (
    Snapshot,
    add_snapshot,
    resolve_duplicates,
    deduplicate,
)
from cardlake.llm.fuse_filter import FuseFilter
from tests.llm.support import run_corpus_sql, make_document, make_df
from tests.support import assert_same_rows, collect_rows, values


@pytest.mark.parametrize("n_keys", [0, 1, 2, 3, 17, 1000, 200_000])
def test_filter_has_no_false_negatives_and_few_false_positives(n_keys):
    keys = np.random.default_rng(n_keys).integers(-(2**63), 2**63, n_keys + 50_000)
    members = keys[:n_keys]
    non_members = keys[n_keys:]
    fuse_filter = FuseFilter.build(np.concatenate([members, members[:5]]))
    assert fuse_filter.contains(members).all()
    assert fuse_filter.contains(non_members).mean() < 0.006
    assert len(fuse_filter.fingerprints) <= 1.2 * n_keys + 400


def test_query_matches_reference_sql(spark, corpus_dir):
    actual = collect_rows(queries.exact_dedup(spark, corpus_dir))
    assert_same_rows(actual, run_corpus_sql(corpus_dir, EXACT_DEDUP_SQL))


@pytest.mark.parametrize("n_batches", [1, 3])
def test_hash_collisions_are_resolved_by_byte_comparison(spark, odd_corpus, n_batches):
    documents = read_corpus_table(spark, odd_corpus, "documents")
    actual = deduplicate(documents, n_batches, digest=lambda text: F.length(text) % 3)
    assert_same_rows(
        collect_rows(actual.drop("text_hash")),
        run_corpus_sql(odd_corpus, EXACT_DEDUP_SQL),
    )


def test_new_batch_is_deduplicated_against_stored_snapshot(spark, tmp_path):
    old_batch = make_df(
        spark, [make_document(9, "known"), make_document(1, "old only")]
    )
    new_batch = make_df(
        spark,
        [
            make_document(2, "known"),
            make_document(3, "fresh"),
            make_document(4, "fresh"),
        ],
    )
    add_snapshot(old_batch, [], str(tmp_path / "old"))
    old_snapshot = Snapshot.open(old_batch, str(tmp_path / "old"))
    new_snapshot = add_snapshot(new_batch, [old_snapshot], str(tmp_path / "new"))

    assert values(new_snapshot.members, "doc_id", "is_new") == [
        (2, False),
        (3, True),
        (4, True),
    ]
    decisions = values(
        resolve_duplicates([old_snapshot, new_snapshot]),
        "doc_id",
        "keep_id",
        "group_size",
    )
    assert decisions == [(1, 1, 1), (2, 9, 2), (3, 4, 2), (4, 4, 2), (9, 9, 2)]
    unseen_digests = spark.range(5000).select(F.xxhash64("id").alias("digest"))
    assert old_snapshot.screen(unseen_digests).count() < 50


def test_large_batch_is_prefiltered_in_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exact_dedup, "DIGESTS_PER_BUCKET", 100)
    documents = spark.range(3000).selectExpr("id AS doc_id", "string(id) AS text")
    snapshot = add_snapshot(documents.filter("doc_id < 50"), [], str(tmp_path))
    known_digests = snapshot.known_digests(
        documents.select(F.xxhash64("text").alias("digest"))
    )
    assert values(known_digests, "digest") == values(snapshot.members, "digest")
