"""Tests that each pipeline stage applies its decisions to clean, edge-case and empty input."""

import hashlib

import pytest

import corpus_pipeline
from cardlake.llm.corpus import read_corpus_table, materialize_to_parquet
from tests.llm.support import (
    make_document,
    make_edge_case_documents,
    generate_text,
    count_by,
    write_corpus,
)
from tests.support import collect_rows, values

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_drops_targeted_rows_and_keeps_clean_documents(spark, tmp_path):
    clean_rows = [
        make_document(n, generate_text(n, 1500), source="ab"[n % 2]) for n in range(20)
    ]
    dirty_rows = [
        make_document(20, generate_text(20, 1500, "east"), lang=None),
        make_document(21, "12345"),
        make_document(-1, clean_rows[0]["text"]),
        make_document(22, clean_rows[1]["text"].upper()),
        make_document(23, clean_rows[2]["text"] + " ska"),
    ]
    data_dir = write_corpus(tmp_path, clean_rows + dirty_rows)
    input_docs = docs = read_corpus_table(spark, data_dir, "documents")
    ids = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        docs = materialize_to_parquet(stage(spark, docs, data_dir))
        ids[name] = values(docs, "doc_id")

    assert ids["language_id"] == [-1, *range(20), 22, 23]
    assert ids["exact_dedup"] == [*range(20), 22, 23]
    assert ids["simhash_near_dedup"] == list(range(20))
    assert (
        ids["source_mix"]
        == ids["bpe_round_trip"]
        == sorted([*range(20), *range(0, 20, 2)])
    )
    for row in collect_rows(docs):
        text = clean_rows[row["doc_id"]]["text"]
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert row["n_tokens"] == len(row["token_ids"])


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows(spark, odd_corpus, as_if_large, name):
    documents = read_corpus_table(spark, odd_corpus, "documents")
    input_rows = make_edge_case_documents()
    output_rows = collect_rows(STAGES[name](spark, documents, odd_corpus))
    if name == "bpe_round_trip":
        assert count_by(output_rows, "doc_id", "source") == count_by(
            input_rows, "doc_id", "source"
        )
        return

    before, after = (
        count_by(rows, "doc_id", "text", "source") for rows in (input_rows, output_rows)
    )
    assert after.keys() <= before.keys() and {row["kept"] for row in output_rows} == {
        "extra"
    }
    texts = [row["text"] or "" for row in output_rows]
    if name == "language_id":
        assert {doc_id for doc_id, _, _ in before - after} == {100, 101, 102, 103, None}
        assert len(output_rows) == len(input_rows) - 5
    elif name == "exact_dedup":
        assert sorted(texts) == sorted({row["text"] or "" for row in input_rows})
    elif name == "simhash_near_dedup":
        expected_words = {
            tuple((row["text"] or "").lower().split()) for row in input_rows
        }
        assert sorted(tuple(text.lower().split()) for text in texts) == sorted(
            expected_words
        )
    else:
        assert all(text.strip() for text in texts) and after <= before + before


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
