"""Tests for source targets, apportionment and block selection against reference definitions."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest

from cardlake.llm import queries
from cardlake.llm.mixing import (
    WORD_PATTERN,
    MixConfig,
    allocate_block_quotas,
    mix_documents,
    plan_mix,
)
from tests.llm.support import make_document, make_df, generate_text, count_by
from tests.support import collect_rows, read_table_rows, values


def compute_redistributed_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle([5, 2, 1])))
    targets = {}
    while weights:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            source for source in weights if scale * weights[source] > 2 * sizes[source]
        ]
        for source in capped or list(weights):
            targets[source] = min(scale * weights.pop(source), 2 * sizes[source])
    return targets


def test_each_source_is_within_tolerance_of_target(spark, corpus_dir):
    documents = read_table_rows(corpus_dir, "documents")
    sizes, sampled_sizes = Counter(), Counter()
    for row in documents:
        row["size"] = len(re.findall(WORD_PATTERN, row["text"] or ""))
        sizes[row["source"]] += row["size"]
    targets = compute_redistributed_targets(sizes)

    actual = collect_rows(queries.source_mix(spark, corpus_dir))
    assert count_by(actual, "doc_id", "source", "size") == count_by(
        documents, "doc_id", "source", "size"
    )
    for row in actual:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert 0 <= row["taken"] <= 2 * row["size"]
        sampled_sizes[row["source"]] += row["taken"]
    assert sampled_sizes == pytest.approx(targets, rel=0.01)


@pytest.mark.parametrize("n_blocks", [3, 1001])
def test_quotas_match_sequential_sainte_lague_allocation(spark, as_if_large, n_blocks):
    targets = {"a": 5300, "b": 24, "c": 24, "d": 8, "e": 1200, "f": 0, None: 24}
    allocated, expected = Counter(), Counter()
    for shard in range(4):
        while allocated.total() < n_blocks * (shard + 1) // 4:
            source = max(
                targets,
                key=lambda name: Fraction(targets[name], 2 * allocated[name] + 1),
            )
            allocated[source] += 1
            expected[source, shard] += 1

    rows = [(name, float(target)) for name, target in targets.items()]
    quotas = allocate_block_quotas(
        spark.createDataFrame(rows, "source string, target double"), n_blocks, 4
    )
    actual = {
        (name, shard): n
        for name, shard, n in values(quotas, "source", "shard", "quota")
    }
    assert Counter(actual) == expected


def test_shards_are_balanced_and_selection_depends_only_on_seed(spark):
    rows = [
        make_document(n, generate_text(n, 50), source="ab"[n % 2]) for n in range(40)
    ]

    def collect_spans(seed, n_partitions):
        config = MixConfig({"a": 3, "b": 1}, max_epochs=2, n_shards=5, seed=seed)
        plan = collect_rows(
            plan_mix(make_df(spark, rows, n_partitions=n_partitions), config)
        )
        return sorted(
            (row["doc_id"], *span.values()) for row in plan for span in row["spans"]
        )

    selected_spans = collect_spans(1, 3)
    assert selected_spans == collect_spans(1, 7) != collect_spans(2, 3)
    shard_sizes = Counter()
    selection_counts = defaultdict(Counter)
    for doc_id, shard, first_word, n_words in selected_spans:
        assert 0 <= first_word < first_word + n_words <= 50
        shard_sizes[shard, doc_id % 2] += n_words
        selection_counts[doc_id % 2].update(
            (doc_id, first_word + i) for i in range(n_words)
        )
    assert shard_sizes == {
        (shard, odd): 100 if odd else 300 for shard in range(5) for odd in (0, 1)
    }
    assert Counter(selection_counts[0].values()) == {1: 500, 2: 500}
    assert Counter(selection_counts[1].values()) == {1: 500}


def test_mix_upsamples_and_downsamples_whole_documents(spark):
    rows = [
        make_document(n, generate_text(n, 10), source="abc"[n % 3]) for n in range(30)
    ]
    rows += [rows[0], make_document(30, None, source="a")]
    documents = make_df(spark, rows)
    mixed = mix_documents(
        documents, MixConfig({"a": 9, "b": 1}, volume=270 / 310, max_epochs=2)
    )

    assert mixed.columns == documents.columns
    copy_counts = Counter(values(mixed, "doc_id"))
    assert [copy_counts[n] for n in range(0, 31, 3)] == [4, *[2] * 9, 0]
    assert 4 <= sum(copy_counts[n] for n in range(1, 30, 3)) <= 6
    assert not any(copy_counts[n] for n in range(2, 30, 3))
