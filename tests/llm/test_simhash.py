"""Test SimHash fingerprints and connected components against a brute-force reference."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from cardlake.llm import queries, simhash
from cardlake.session import settings
from tests.llm.support import make_document, make_df, generate_text, count_by
from tests.support import collect_rows, read_table_rows, values


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def test_query_matches_brute_force(spark, corpus_dir):
    documents = read_table_rows(corpus_dir, "documents")
    doc_fingerprints = [
        (row["doc_id"], reference_simhash(row["text"])) for row in documents
    ]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 3)
    )
    docs_with_id = sorted(
        (pair for pair in doc_fingerprints if pair[0] is not None), reverse=True
    )
    min_doc_ids = {
        components[fingerprint]: doc_id for doc_id, fingerprint in docs_with_id
    }

    actual = collect_rows(queries.simhash_near_dedup(spark, corpus_dir))
    assert count_by(actual, "doc_id", "fingerprint", "component_id") == Counter(
        (doc_id, f"{fp:016x}", min_doc_ids.get(components[fp]))
        for doc_id, fp in doc_fingerprints
    )


@pytest.mark.parametrize("distance, n_segments", [(3, 2), (3, 4), (5, 3), (4, 2)])
def test_spanning_edges_preserve_components_in_chains_and_skewed_buckets(
    spark, distance, n_segments
):
    rng = random.Random(distance)

    def flip_random_bits(fingerprint, n_bits):
        return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    chain = [rng.getrandbits(64)]
    for _ in range(600):
        chain.append(flip_random_bits(chain[-1], rng.randint(1, distance + 1)))
    skewed_bucket = [0xABCDEF01 << 32 | rng.getrandbits(22) for _ in range(500)]
    fingerprints = (
        np.unique(np.array(chain + skewed_bucket, np.uint64)).view(np.int64).tolist()
    )

    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        edges_df = simhash.find_spanning_edges(
            fingerprints_df, distance, n_segments, slice_entries=150
        )
        edges = values(edges_df, "one", "other")
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_keeps_one_document_per_component(spark):
    text = generate_text(1, 3000)
    rows = [
        (7, text),
        (None, text),
        (9, f"{text} ska"),
        (None, generate_text(2)),
        (7, generate_text(3)),
    ]
    result_df = simhash.find_near_duplicates(
        make_df(spark, [make_document(*row) for row in rows])
    )
    assert values(result_df, "doc_id", "component_id", "kept") == [
        (7, 7, True),
        (7, 7, True),
        (9, 7, False),
        (None, 7, False),
        (None, None, True),
    ]
