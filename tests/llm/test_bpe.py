"""Tests for the BPE tokenizer, using tiktoken as the reference."""

import base64
import hashlib
import os
import struct
from collections import Counter
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings, strategies

from cardlake.llm import bpe, production, queries
from cardlake.llm.perfect_hash import PerfectHash
from tests.llm.support import make_document, make_df, generate_text, count_by
from tests.support import get_physical_plan, collect_rows, read_table_rows, values


@pytest.fixture(scope="module")
def ranks():
    lines = (
        (Path(os.environ["TOKENIZER_DIR"]) / production.RANK_FILE)
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def expected_ids(ranks):
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("expected", **options).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return production.vocabulary()


@pytest.mark.parametrize("n_keys", [1, 2, 3, 1000])
def test_hash_is_minimal_and_perfect(n_keys):
    keys = [str(number).encode() for number in range(n_keys)]
    assert sorted(map(PerfectHash(keys).slot, keys)) == list(range(n_keys))


def test_whole_token_lookup_matches_vocabulary_exactly(vocabulary, ranks):
    assert {token: vocabulary.whole_token(token) for token in ranks} == ranks
    assert all(vocabulary.whole_token(token + b"\xff\x00") is None for token in ranks)


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(strategies.text("ab st'.0\n\t\x1c\x85  é́中\U0001f600", max_size=40))
def test_encode_matches_tiktoken_on_arbitrary_text(vocabulary, expected_ids, text):
    assert vocabulary.encode(text.encode()).tolist() == expected_ids(text)


def test_encode_handles_long_texts_and_pre_tokens(vocabulary, expected_ids):
    for text in (
        generate_text(1, 200_000),
        "a" * 20_001,
        "ab" * 5000 + " " * 999,
        "<|endoftext|>",
    ):
        assert vocabulary.encode(text.encode()).tolist() == expected_ids(text)


def test_full_cache_does_not_change_token_ids(monkeypatch, expected_ids):
    monkeypatch.setattr(bpe, "_MEMO_ENTRIES", 10)
    text = generate_text(2, 2000)
    assert production.vocabulary().encode(text.encode()).tolist() == expected_ids(text)


def test_query_round_trips_every_text(spark, corpus_dir, expected_ids):
    def build_expected_row(row):
        text = row["text"] or ""
        ids = expected_ids(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        digests = (
            hashlib.sha256(content).hexdigest() for content in (packed, text.encode())
        )
        return row["doc_id"], len(ids), *digests

    result = queries.bpe_round_trip(spark, corpus_dir)
    assert get_physical_plan(result).count("apply(") == 1
    actual = count_by(
        collect_rows(result), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )
    assert actual == Counter(
        map(build_expected_row, read_table_rows(corpus_dir, "documents"))
    )


def test_encode_and_decode_as_separate_steps(spark, vocabulary, expected_ids):
    texts = ["Ska vik's 12 é", "", None]
    encoded = bpe.encode(
        make_df(spark, [make_document(*row) for row in enumerate(texts)]), vocabulary
    )
    assert values(
        bpe.decode(encoded, vocabulary), "doc_id", "token_ids", "decoded"
    ) == [
        (n, expected_ids(text or ""), (text or "").encode())
        for n, text in enumerate(texts)
    ]


def test_decode_returns_null_for_invalid_token_ids(spark, vocabulary, expected_ids):
    id_lists = [expected_ids("ska vik"), [], None, [None], [-1], [1, 10**6]]
    encoded = spark.createDataFrame(
        enumerate(id_lists), "n int, token_ids array<int>"
    ).coalesce(1)
    decoded = [
        text for _, text in values(bpe.decode(encoded, vocabulary), "n", "decoded")
    ]
    assert decoded == [b"ska vik", b"", None, None, None, None]
