"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Vectors are
clustered per language, since a language can have several scripts and registers. A text is assigned
the language of the centroid with the highest cosine similarity, and is rejected if it is much
further from that centroid than is typical for labelled texts of similar length.

Document frequencies and rejection thresholds are computed over all labelled documents. Only the
centroids are fitted on a bounded sample.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.corpus import (
    prepare_for_python_udf,
    share,
    materialize_to_parquet,
    text_hash,
    text_or_empty,
    with_text_fields,
)
from cardlake.llm.training import SampleLimits, resolve_labels, collect_labelled_sample

UNDETERMINED = "und"
MAX_GRAM = 4
FEATURE_BITS = 16
SAMPLE_LIMITS = SampleLimits(max_rows=2_000)
# Each centroid adds 256 kB to the broadcast. A language needs ten sampled texts per additional
# centroid, so this limit and the sample size together bound the number of centroids.
MAX_LANGUAGES = 1000

Vector = tuple[np.ndarray, np.ndarray]

_N_FEATURES = 2**FEATURE_BITS
_N_LENGTH_BANDS = FEATURE_BITS + 2
_CHARACTERS_AT_ONCE = 1_000_000
_MIN_CLUSTER_TEXTS = 10
_CLUSTER_PASSES = 5
_SPACE = np.uint32(ord(" "))
_GOLDEN_RATIO = np.uint32(0x9E3779B1)


class Vectorizer:
    """Converts texts to sparse vectors of feature indices and weights."""

    def __init__(self, idf: np.ndarray | None = None):
        self.idf = idf

    def counts(self, text: bytes) -> Vector:
        """Count hashed n-grams after lowercasing and replacing non-letters with spaces."""
        characters = f" {text.decode(errors='replace').lower()} "
        if not any(map(str.isalpha, characters)):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        if len(characters) <= _CHARACTERS_AT_ONCE:
            return np.unique(next(self._grams(characters)), return_counts=True)
        totals = sum(
            np.bincount(ngrams, minlength=_N_FEATURES)
            for ngrams in self._grams(characters)
        )
        return np.flatnonzero(totals), totals[totals > 0]

    def vector(self, text: bytes) -> Vector:
        """Return L2-normalized sqrt(TF) * IDF weights. A text without letters has no features."""
        features, counts = self.counts(text)
        weights = np.sqrt(counts, dtype=np.float32) * self.idf.take(features)
        return features, weights / (np.linalg.norm(weights) or 1)

    def _grams(self, characters: str) -> Iterator[np.ndarray]:
        """Yield the feature indices of the n-grams ending in each chunk of the text."""
        overlap = np.empty(0, np.uint32)
        for start in range(0, len(characters), _CHARACTERS_AT_ONCE):
            chunk = characters[start : start + _CHARACTERS_AT_ONCE].encode("utf-32-le")
            codepoints = np.concatenate([overlap, np.frombuffer(chunk, "<u4")])
            is_letter = self._is_letter.take(codepoints)
            follows_letter = np.concatenate([[True], is_letter[:-1]])
            codepoints = np.where(is_letter, codepoints, _SPACE).compress(
                is_letter | follows_letter
            )
            hashes = [codepoints * _GOLDEN_RATIO]
            for offset in range(1, MAX_GRAM):
                hashes.append((hashes[-1][:-1] ^ codepoints[offset:]) * _GOLDEN_RATIO)
            new_hashes = [
                ngrams[max(len(overlap) - offset, 0) :]
                for offset, ngrams in enumerate(hashes)
            ]
            yield np.concatenate(new_hashes) >> (32 - FEATURE_BITS)
            overlap = codepoints[1 - MAX_GRAM :]

    @cached_property
    def _is_letter(self) -> np.ndarray:
        return np.strings.isalpha(np.arange(0x110000, dtype="<u4").view("<U1"))


@dataclass(frozen=True)
class LanguageModel:
    """A matrix of L2-normalized centroids, one per column, and their language labels."""

    vectorizer: Vectorizer
    centroids: np.ndarray
    languages: Sequence[str]

    def nearest(self, text: bytes) -> tuple[str, float, int]:
        """Return the language, cosine similarity and length band (feature count's bit length)."""
        features, weights = self.vectorizer.vector(text)
        length_band = len(features).bit_length()
        if not length_band or not self.languages:
            return UNDETERMINED, 0.0, length_band
        scores = weights @ self.centroids.take(features, axis=0)
        return (
            self.languages[scores.argmax()],
            min(float(scores.max()), 1.0),
            length_band,
        )


def identify_languages(
    documents: DataFrame,
    learn_from: Column,
    sample_limits: SampleLimits = SAMPLE_LIMITS,
    strictness: float = 0.4,
) -> DataFrame:
    """Return `lang_pred`, its cosine similarity `score` and a `rejected` flag for each document.

    The model is trained on rows that match `learn_from` and have a non-null `lang`. Rejected texts
    are still assigned their nearest language, with ties broken by name. Texts that are null or
    have no letters are labelled `und`, scored 0 and rejected. Without training data, all texts are
    labelled `und`, but only those that are null or have no letters are rejected. Duplicate rows
    get the same result, and empty input returns no rows.
    """
    is_example = F.coalesce(learn_from & F.col("lang").isNotNull(), F.lit(False))
    flagged_docs = documents.select(
        "doc_id", "text", "lang", is_example.alias("is_example")
    )
    model = fit(flagged_docs.filter("is_example"), sample_limits)
    predictions = materialize_to_parquet(
        classify(flagged_docs, model).select("*", text_hash()).drop("text", "lang")
    )

    thresholds = compute_rejection_thresholds(
        predictions.filter("is_example"), strictness
    )
    exceeds_threshold = 1 - F.col("score") > F.get(F.lit(thresholds), "length_band")
    is_rejected = (exceeds_threshold | (F.col("length_band") == 0)).alias("rejected")
    return predictions.select("doc_id", "lang_pred", "score", is_rejected, "text_hash")


def fit(
    examples: DataFrame,
    sample_limits: SampleLimits = SAMPLE_LIMITS,
    max_centroids: int = 4,
) -> LanguageModel:
    """Fit up to `max_centroids` centroids for each `lang` in the training examples."""
    vectorizer = Vectorizer(_inverse_document_frequencies(examples))
    by_language: dict[str, list[Vector]] = {}
    for text, language in collect_labelled_sample(
        examples, resolve_labels(examples, "lang"), sample_limits
    ):
        if len((vector := vectorizer.vector(text))[0]):
            by_language.setdefault(language, []).append(vector)
    if len(by_language) > MAX_LANGUAGES:
        raise ValueError(
            f"A model holds {MAX_LANGUAGES} languages, not {len(by_language)}."
        )

    centroids_by_language = {
        lang: _spherical_kmeans(by_language[lang], max_centroids)
        for lang in sorted(by_language)
    }
    centroids = np.hstack(
        [np.empty((_N_FEATURES, 0), np.float32), *centroids_by_language.values()]
    )
    languages = [
        lang
        for lang, matrix in centroids_by_language.items()
        for _ in range(matrix.shape[1])
    ]
    return LanguageModel(Vectorizer(vectorizer.idf), centroids, languages)


def classify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `lang_pred`, `score` and `length_band`, based only on the full text."""
    broadcast_model = share(documents.sparkSession, model)
    schema = "lang_pred string, score double, length_band int"
    return with_text_fields(
        documents, lambda texts: [*map(broadcast_model.value.nearest, texts)], schema
    )


def compute_rejection_thresholds(
    predictions: DataFrame, strictness: float
) -> list[float]:
    """Return the maximum accepted cosine distance for each length band.

    The minimum similarity is `strictness` times the square of the examples' mean score. Bands
    account for the lower scores of short texts, and squaring allows for their higher variance.
    """
    band_means = (
        predictions.filter(F.col("length_band") > 0)
        .groupBy("length_band")
        .agg(F.avg(F.col("score").cast("decimal(10, 9)")).cast("double"))
        .collect()
    )
    bands, mean_scores = zip(*sorted(band_means)) if band_means else ([0], [0.0])
    return (
        1 - strictness * np.interp(range(_N_LENGTH_BANDS), bands, mean_scores) ** 2
    ).tolist()


def _inverse_document_frequencies(examples: DataFrame) -> np.ndarray:
    texts = prepare_for_python_udf(
        examples.select(text_or_empty().cast("binary").alias("text"))
    )
    frequencies = (
        texts.mapInArrow(_count_document_frequencies, "feature long, n_texts long")
        .groupBy("feature")
        .agg(F.sum("n_texts").alias("n_texts"))
        .toArrow()
    )
    doc_freqs = np.zeros(_N_FEATURES + 1)
    doc_freqs[frequencies["feature"].to_numpy()] = frequencies["n_texts"].to_numpy()
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's document frequencies. An extra last feature holds the document count."""
    vectorizer = Vectorizer()
    doc_freqs = np.zeros(_N_FEATURES + 1, np.int64)
    for batch in batches:
        doc_freqs[-1] += len(batch)
        for text in batch["text"].to_pylist():
            np.add.at(doc_freqs, vectorizer.counts(text)[0], 1)
    yield pa.record_batch(
        [np.flatnonzero(doc_freqs), doc_freqs[doc_freqs > 0]], ["feature", "n_texts"]
    )


def _spherical_kmeans(vectors: Sequence[Vector], n_clusters: int) -> np.ndarray:
    """Run spherical k-means, dropping undersized clusters and reassigning their vectors."""
    centroids = _unit_centroids([[vector] for vector in vectors[:n_clusters]])
    for _ in range(_CLUSTER_PASSES):
        clusters: list[list[Vector]] = [[] for _ in range(centroids.shape[1])]
        for features, weights in vectors:
            scores = weights @ centroids.take(features, axis=0)
            clusters[scores.argmax()].append((features, weights))
        large_clusters = [
            cluster for cluster in clusters if len(cluster) >= _MIN_CLUSTER_TEXTS
        ]
        centroids = _unit_centroids(large_clusters or [vectors])
    return centroids


def _unit_centroids(clusters: Sequence[Sequence[Vector]]) -> np.ndarray:
    sums = np.zeros((len(clusters), _N_FEATURES), np.float32)
    for cluster_sum, cluster in zip(sums, clusters):
        for features, weights in cluster:
            np.add.at(cluster_sum, features, weights)
    return np.ascontiguousarray((sums / np.linalg.norm(sums, axis=1, keepdims=True)).T)
