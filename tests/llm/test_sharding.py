"""Test that shards are balanced, contiguous and free of gaps."""

import zlib
from collections import Counter
from itertools import accumulate

from cardlake.llm import queries
from cardlake.llm.definitions import SHARD_ASSIGNMENT_SQL
from cardlake.llm.sharding import assign_shards
from tests.llm.support import run_corpus_sql, make_document, make_df, count_by
from tests.support import assert_same_rows, collect_rows, read_table_rows, values


def test_shard_assignments_match_sql_definition(spark, sample_dir, as_if_large):
    assignments_df = queries.balanced_shards(spark, sample_dir).select(
        "doc_id", "size", "shard", "slot"
    )
    assert_same_rows(
        collect_rows(assignments_df), run_corpus_sql(sample_dir, SHARD_ASSIGNMENT_SQL)
    )


def test_assigns_each_document_once_in_id_order(spark, corpus_dir):
    documents = read_table_rows(corpus_dir, "documents")
    encoded_docs = [(row["doc_id"], (row["text"] or "").encode()) for row in documents]
    actual = collect_rows(
        queries.balanced_shards(spark, corpus_dir).orderBy("shard", "slot")
    )

    assert count_by(
        actual, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == Counter(
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes", None)
        for doc_id, text in encoded_docs
    )
    ids = [row["doc_id"] for row in actual]
    assert ids == sorted(ids, key=lambda doc_id: (doc_id is None, doc_id))
    sizes = [row["size"] for row in actual]
    for shard in range(40):
        shard_rows = [row for row in actual if row["shard"] == shard]
        assert [row["slot"] for row in shard_rows] == list(range(len(shard_rows)))
        assert abs(sum(row["size"] for row in shard_rows) - sum(sizes) / 40) <= max(
            sizes, default=0
        )
    assert {row["shard"] for row in actual} <= set(range(40))


def test_byte_offsets_are_relative_to_shard_start(spark):
    rows = [make_document(n, "é" * n) for n in (1, 2, 3, 14)]
    actual = values(
        assign_shards(make_df(spark, rows), 2, 8), "doc_id", "shard", "byte_offset"
    )
    assert actual == [*zip((1, 2, 3), (0, 0, 0), accumulate((0, 10, 12))), (14, 1, 0)]
