"""Test the top-k threshold algorithm against SQL and brute-force references."""

import math
import random

import numpy as np
import pytest

from cardlake.llm import queries, top_k
from cardlake.llm.definitions import TOP_K_SEARCH_SQL
from tests.llm.support import EMBEDDINGS_SCHEMA, run_corpus_sql, make_df
from tests.support import assert_same_rows, collect_rows, values


def search_all(spark, rows, **options):
    embeddings = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]
    vectors_df = top_k.quantize(make_df(spark, embeddings, EMBEDDINGS_SCHEMA))
    return values(
        top_k.search(vectors_df, vectors_df, **options),
        "query_id",
        "rank",
        "vec_id",
        "score",
    )


@pytest.mark.parametrize("tables", ["sample_dir", "empty_corpus"])
def test_query_matches_sql_definition(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual = collect_rows(queries.top_k_search(spark, data_dir))
    assert_same_rows(actual, run_corpus_sql(data_dir, TOP_K_SEARCH_SQL))


def test_handles_ties_duplicates_and_edge_case_vectors_across_blocks(
    spark, as_if_large
):
    rng = random.Random(1)
    valid_rows = [(n, [rng.randint(-3, 3) / 512 for _ in range(4)]) for n in range(300)]
    valid_rows += [(300, [0.0] * 4), (301, []), (302, [0.5]), *[(303, [0.25] * 5)] * 7]
    invalid_rows = [
        (None, [9.0]),
        *enumerate([None, [None, 1.0], [math.nan], [-math.inf]], 304),
    ]

    quantized = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    expected = []
    for query_id, query in dict(quantized).items():
        candidates = (
            (vec_id, vector) for vec_id, vector in quantized if vec_id != query_id
        )
        top_matches = sorted(
            (-sum(a * b for a, b in zip(query, vector)), n) for n, vector in candidates
        )[:5]
        expected += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(top_matches, 1)
        ]
    assert search_all(spark, valid_rows + invalid_rows, block_rows=100) == expected


def test_large_scores_are_exact_and_clamped_to_long_range(spark):
    rows = [(1, [2.0**22, 1 / 256]), (2, [2.0**22, 1 / 256]), (3, [-(2.0**100), 0.0])]
    assert search_all(spark, rows)[:2] == [(1, 1, 2, 2**60 + 1), (1, 2, 3, -(2**63))]


def test_search_stops_early_once_scores_exceed_threshold():
    vectors = np.random.default_rng(1).integers(-1000, 1000, (20_000, 2))
    sorted_lists = top_k.SortedLists(np.arange(len(vectors)), vectors)
    query = np.array([3, -2])
    ids, _ = sorted_lists.top(-1, query, 5)
    assert ids.tolist() == np.argsort(-(vectors @ query), kind="stable")[:5].tolist()
    assert sorted_lists.n_scored < len(vectors) / 10
