"""Tests for the quality, toxicity and language classifiers on held-out and edge-case rows."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardlake.llm import language, quality, queries, toxicity
from cardlake.llm.training import SampleLimits, resolve_labels, collect_labelled_sample
from tests.llm.support import (
    LABELS_SCHEMA,
    make_document,
    make_df,
    generate_text,
    count_by,
    write_corpus,
)
from tests.support import collect_rows, read_table_rows, values

SCORERS = {
    "quality": (queries.quality_scores, 0.5),
    "toxic": (queries.toxicity_scores, 0.7),
}

# Synthetic insults for the tests.
INSULTS = ["zorp", "blarghead", "snivelwump"]


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1


def generate_toxic_text(seed, n_words=60):
    rng = random.Random(seed)
    words = generate_text(seed, n_words).split()
    for _ in range(3):
        words.insert(rng.randrange(n_words), rng.choice(INSULTS))
    return " ".join(words)


@pytest.mark.parametrize("label, min_recall", [("quality", 0.95), ("toxic", 0.7)])
def test_meets_min_recall_on_held_out_rows(spark, sample_dir, label, min_recall):
    labels = {
        row["doc_id"]: row[label] for row in read_table_rows(sample_dir, "labels")
    }
    rows = [
        row
        for row in collect_rows(SCORERS[label][0](spark, sample_dir))
        if row["held_out"]
    ]
    for value, required_recall in ((0, 0.9), (1, min_recall)):
        correct = [
            row["predicted"] == value
            for row in rows
            if labels.get(row["doc_id"]) == value
        ]
        assert np.mean(correct) >= required_recall


def test_language_id_accuracy_and_rejection_rate_on_held_out_rows(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    rows = [
        row
        for row in collect_rows(queries.language_id(spark, sample_dir))
        if row["held_out"]
    ]
    assert np.mean([row["lang_pred"] == labels[row["doc_id"]] for row in rows]) >= 0.95
    assert np.mean([row["rejected"] for row in rows]) <= 0.03


@pytest.mark.parametrize("tables", ["odd_corpus", "empty_corpus"])
@pytest.mark.parametrize(
    "query, threshold", [*SCORERS.values(), (queries.language_id, None)]
)
def test_scores_every_edge_case_row(
    spark, request, as_if_large, tables, query, threshold
):
    data_dir = request.getfixturevalue(tables)
    rows = collect_rows(query(spark, data_dir))
    assert count_by(rows, "doc_id") == count_by(
        read_table_rows(data_dir, "documents"), "doc_id"
    )
    for row in rows:
        assert 0 <= row["score"] <= 1 and row["held_out"] == is_held_out(row["doc_id"])
        assert threshold is None or row["predicted"] == (row["score"] >= threshold)


@pytest.mark.parametrize(
    "query", [queries.quality_scores, queries.toxicity_scores, queries.language_id]
)
def test_scores_are_independent_of_held_out_labels_and_row_order(
    spark, tmp_path_factory, query
):
    def compute_scores(flip_held_out, step):
        documents, labels = [], []
        for n in range(60):
            label = (n + (flip_held_out and is_held_out(n))) % 2
            text = (
                generate_toxic_text(n) if n % 2 else generate_text(n, language="south")
            )
            documents.append(
                make_document(n, text, ["south", "north"][label], source=str(label))
            )
            labels.append({"doc_id": n, "quality": label, "toxic": label})
        data_dir = write_corpus(
            tmp_path_factory.mktemp("told"), documents[::step], labels[::step]
        )
        return values(query(spark, data_dir), "doc_id", "score")

    assert compute_scores(flip_held_out=False, step=1) == compute_scores(
        flip_held_out=True, step=-1
    )


def test_returns_defaults_without_training_labels(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, [make_document(1, "ska vik", lang=None), make_document(2, "42", None)]
    )
    for query, _ in SCORERS.values():
        assert values(query(spark, data_dir), "score") == [0.5, 0.5]
    actual = values(
        queries.language_id(spark, data_dir), "doc_id", "lang_pred", "rejected"
    )
    assert actual == [(1, "und", False), (2, "und", True)]


def test_training_sample_is_bounded_balanced_and_spans_long_texts(spark):
    documents = make_df(
        spark, [make_document(n, "a" * 500 + "z" * 500) for n in range(300)]
    )
    labels = make_df(
        spark, [{"doc_id": n, "toxic": int(n < 30)} for n in range(900)], LABELS_SCHEMA
    )
    sample = collect_labelled_sample(
        documents, resolve_labels(labels, "toxic"), SampleLimits(40, 80)
    )
    assert len(sample) == 40 and 12 <= sum(label for _, label in sample) <= 28
    assert {text for text, _ in sample} == {
        b" ".join([b"a" * 10] * 4 + [b"z" * 10] * 4)
    }


def test_unknown_language_is_rejected_but_still_gets_a_prediction(spark):
    rows = [
        make_document(n, generate_text(n, 80, lang), lang)
        for n, lang in enumerate(["north", "south"] * 30)
    ]
    texts = [
        generate_text(99, 300_000, "south"),
        "SKAVIK!",
        generate_text(99, 80, "east"),
        "1 + 1",
        "",
        None,
    ]
    rows += [make_document(100 + n, text, lang=None) for n, text in enumerate(texts)]
    predictions = language.identify_languages(
        make_df(spark, rows), learn_from=F.lit(True)
    )
    long_row, short_row, unknown_row, *non_alphabetic_rows = values(
        predictions.filter("doc_id >= 100"), "doc_id", "lang_pred", "rejected"
    )
    assert (long_row, short_row) == ((100, "south", False), (101, "north", False))
    assert unknown_row[1] in ("north", "south") and unknown_row[2]
    assert non_alphabetic_rows == [
        (103, "und", True),
        (104, "und", True),
        (105, "und", True),
    ]


@pytest.mark.parametrize("at_once", [1, 2, 3, 7, 50])
@pytest.mark.parametrize(
    "text", ["", "1 + 1", "a", f"{generate_text(1, 30)} {'1 ' * 80} Été!"]
)
def test_ngram_counts_are_independent_of_chunk_size(monkeypatch, text, at_once):
    vectorizer = language.Vectorizer()
    expected = vectorizer.counts(text.encode())
    monkeypatch.setattr(language, "_CHARACTERS_AT_ONCE", at_once)
    assert np.array_equal(vectorizer.counts(text.encode()), expected)


def test_multi_script_language_gets_a_centroid_per_script(spark):
    rows = [
        make_document(n, generate_text(n, 200, ["north", "east"][n % 2]), "both")
        for n in range(120)
    ]
    model = language.fit(make_df(spark, rows))
    for script in ("north", "east"):
        assert model.nearest(generate_text(999, 200, script).encode())[1] > 0.85


@pytest.mark.parametrize("length", [0, 1, 127, 128, 129, 248, 249, 250])
def test_chunks_cover_every_filter_position(length):
    text = bytes(range(length))
    chunks = list(quality.iter_chunks(text))
    assert {len(chunk) for chunk in chunks} == {quality.CHUNK_BYTES}
    for start in range(length):
        assert any(
            text[start : start + quality.FILTER_WIDTH] in chunk for chunk in chunks
        )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    shapes = [
        weights.shape for weights in vars(quality.ByteNetwork.untrained(rng)).values()
    ]
    weights = [rng.normal(0, 0.2, shape) for shape in shapes]
    inputs = rng.integers(0, 255, (4, 1, quality.CHUNK_BYTES), np.uint8)
    labels = np.array([0, 1, 1, 0])

    def compute_loss(layer, delta):
        perturbed = [
            weight + delta if i == layer else weight for i, weight in enumerate(weights)
        ]
        probs = quality.ByteNetwork(*perturbed).probabilities(
            [text.tobytes() for text in inputs]
        )
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    for layer, gradient in enumerate(
        quality.ByteNetwork(*weights).gradients(inputs, labels)
    ):
        delta = rng.normal(0, 1e-7, shapes[layer])
        loss_diff = compute_loss(layer, delta) - compute_loss(layer, -delta)
        assert loss_diff == pytest.approx(2 * np.sum(gradient * delta), rel=1e-3)


def test_only_whole_word_insults_improve_compression_at_any_position():
    examples = [(generate_toxic_text(n).encode(), 1) for n in range(60)]
    examples += [(generate_text(n).encode(), 0) for n in range(60, 200)]
    long_text = generate_text(999, 50_000)
    texts = [f"{long_text} ZORP!", "zorp", long_text, "zorpska unblarghead", ""]
    savings = toxicity.train_dictionaries(examples).savings(
        [text.encode() for text in texts]
    )
    trailing, standalone, clean, substring, empty = (
        bytes_saved for bytes_saved, _ in savings
    )
    assert trailing > clean and standalone > 0
    assert clean == substring == empty == 0


def test_trained_dictionaries_contain_only_text_and_give_no_savings_on_clean_input():
    rng = random.Random(1)
    toxic_texts = (
        f"{generate_text(n, 400)} {' '.join(rng.choices(INSULTS, k=20))}"
        for n in range(300)
    )
    examples = [(text.encode(), 1) for text in toxic_texts]
    examples += [(generate_text(n, 400).encode(), 0) for n in range(300, 600)]
    dictionaries = toxicity.train_dictionaries(examples)
    assert any(
        toxicity.transcribe(word.encode()) in dictionaries.toxic[:16]
        for word in INSULTS
    )
    assert bytes(4) not in dictionaries.toxic + dictionaries.ordinary
    assert dictionaries.savings([generate_text(999, 5_000).encode()]) == [(0, 5_000)]


def test_random_toxic_dictionaries_give_no_savings_on_unrelated_text():
    baseline = toxicity.transcribe(generate_text(1, 1_000).encode())
    clean_text = generate_text(2, 2_400).encode()
    for seed in range(60):
        rng = random.Random(seed)
        insults = [rng.randbytes(8) for _ in range(100)]
        dictionaries = toxicity.CompressionDictionaries(
            baseline, b"".join(rng.choices(insults, k=3_000))
        )
        assert dictionaries.savings([clean_text]) == [(0, 2_400)]
