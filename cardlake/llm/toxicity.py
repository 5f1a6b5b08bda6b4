"""Toxicity scoring based on compression distance.

One Zstandard dictionary is trained on ordinary text and another on words that indicate toxicity.
Each window of a document is compressed with the ordinary dictionary and again with both combined,
since even toxic text is mostly ordinary words. The bytes saved by adding the toxic dictionary are
calibrated into a probability.

Words are hashed to eight-byte symbols before compression, so matches cover whole words or phrases,
word length does not affect the score, and toxic substrings of harmless words do not match.

The dictionaries are trained on a bounded sample; calibration uses all labelled documents.
"""

import math
import struct
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

from cardlake.llm.corpus import materialize_to_parquet, with_text_fields
from cardlake.llm.training import SampleLimits, collect_labelled_sample

WINDOW_WORDS = 24
ORDINARY_DICTIONARY_BYTES = 8_192
TOXIC_DICTIONARY_BYTES = 24_576
SAMPLE = SampleLimits(max_rows=4_000)

_SYMBOL_BYTES = 8
# A matched symbol saves about five bytes; smaller differences are encoder rounding noise.
_MIN_WINDOW_SAVING = 3
# Zstandard stores a block uncompressed unless it shrinks, which would hide a single match.
_FILLER = bytes(48)
# Dictionaries are padded to equal length with a byte that cannot match the filler.
_PADDING = b"\xff"
# The three initial repeat offsets that end a trained dictionary's header.
_HEADER_END = struct.pack("<3I", 1, 4, 8)
# Discriminative word thresholds: toxic-to-ordinary frequency ratio and log-likelihood ratio.
_MIN_TOXIC_RATIO = 5
_MIN_EVIDENCE = 7
_DENSITY_WORDS = 100
_RIDGE = 0.1
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class CompressionDictionaries:
    """Zstandard dictionaries trained on ordinary and toxic text."""

    ordinary: bytes
    toxic: bytes

    def savings(self, texts: Sequence[bytes]) -> list[tuple[int, int]]:
        """Return the total bytes saved by the toxic dictionary and the word count for each text."""
        combined = _PADDING * _SYMBOL_BYTES + self.toxic + self.ordinary
        compress_ordinary, compress_toxic = map(
            _build_compressor, (self.ordinary.rjust(len(combined), _PADDING), combined)
        )
        results = []
        for symbols in map(transcribe, texts):
            saved = (
                len(compress_ordinary(window)) - len(compress_toxic(window))
                for window in _iter_windows(symbols)
            )
            total = sum(saving for saving in saved if saving >= _MIN_WINDOW_SAVING)
            results.append((total, len(symbols) // _SYMBOL_BYTES))
        return results


def score_toxicity(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits = SAMPLE
) -> DataFrame:
    """Return each document's `saved_bytes`, `n_words` and `score`, the probability of label 1.

    `labels` comes from `resolve_labels`. Null or empty text saves zero bytes, like non-toxic text.
    With no labels, every score is 0.5. Duplicate rows score the same. Empty input returns no rows.
    """
    dictionaries = train_dictionaries(
        collect_labelled_sample(documents, labels, limits)
    )
    savings = materialize_to_parquet(
        measure_compression_savings(documents, dictionaries)
    )
    return savings.withColumn("score", calibrate(savings.join(labels, "doc_id")))


def train_dictionaries(
    examples: Sequence[tuple[bytes, int]],
) -> CompressionDictionaries:
    """Train on the discriminative words in toxic texts and on all other words in ordinary texts."""
    toxic, ordinary = (
        _drop_near_duplicates(
            [text for text, label in examples if (label == 1) == is_toxic]
        )
        for is_toxic in (True, False)
    )
    toxic_words = _find_discriminative_words(toxic, ordinary)
    return CompressionDictionaries(
        _train_dictionary(
            [words[~np.isin(words, toxic_words)] for words in ordinary],
            ORDINARY_DICTIONARY_BYTES,
        ),
        _train_dictionary(
            [words[np.isin(words, toxic_words)] for words in toxic],
            TOXIC_DICTIONARY_BYTES,
        ),
    )


def measure_compression_savings(
    documents: DataFrame, dictionaries: CompressionDictionaries
) -> DataFrame:
    """Compute each document's `saved_bytes` and `n_words`, which depend only on its full text."""
    texts = documents.select("doc_id", "text")
    schema = "saved_bytes long, n_words long"
    return with_text_fields(texts, dictionaries.savings, schema).drop("text")


def calibrate(labelled: DataFrame) -> Column:
    """Fit a class-balanced logistic regression on the savings and return a probability column.

    The fit uses counts grouped by rounded features, so at most a few thousand rows are collected.
    """
    density = (
        F.col("saved_bytes")
        * _DENSITY_WORDS
        / F.greatest("n_words", F.lit(_DENSITY_WORDS))
    )
    feature_cols = [F.log1p("saved_bytes"), F.log1p(density), F.lit(1.0)]
    is_toxic = (F.col("label").cast("int") == 1).cast("int")
    bins = (
        labelled.groupBy(is_toxic, *(F.round(col, 1) for col in feature_cols))
        .count()
        .collect()
    )

    table = np.array(sorted(bins), float).reshape(-1, len(feature_cols) + 2)
    labels = table[:, 0].astype(int)
    features = table[:, 1:-1]
    counts = table[:, -1]
    weights = counts * counts.sum() / 2 / np.bincount(labels, counts)[labels]
    coefs = np.zeros(len(feature_cols))
    for _ in range(50):
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        hessian = features.T * weights * probs * (
            1 - probs
        ) @ features + _RIDGE * np.eye(len(coefs))
        gradient = features.T @ (weights * (probs - labels)) + _RIDGE * coefs
        coefs -= np.linalg.solve(hessian, gradient)
    logit = sum(col * coef for col, coef in zip(feature_cols, coefs.tolist()))
    return 1 / (1 + F.exp(-logit))


def transcribe(text: bytes) -> bytes:
    """Hash each lowercased word to a symbol, splitting on non-alphanumeric ASCII characters."""
    words = (
        text.decode(errors="replace").lower().encode().translate(_WORD_BYTES).split()
    )
    return b"".join(map(xxh3_64_digest, words))


def _iter_windows(symbols: bytes) -> Iterator[bytes]:
    width = WINDOW_WORDS * _SYMBOL_BYTES
    return (
        symbols[start : start + width] + _FILLER
        for start in range(0, len(symbols), width)
    )


def _drop_near_duplicates(texts: Sequence[bytes]) -> list[np.ndarray]:
    """Encode texts as symbols, dropping near-duplicates, whose words would look discriminative."""
    seen: set[int] = set()
    deduplicated = []
    for text in texts:
        words = np.frombuffer(transcribe(text), np.uint64)
        shingle_hashes = words[:-3] + 3 * words[1:-2] + 9 * words[2:-1] + 27 * words[3:]
        sketch = set(np.unique(shingle_hashes)[:16].tolist())
        if 2 * len(sketch & seen) <= len(sketch):
            seen |= sketch
            deduplicated.append(words)
    return deduplicated


def _find_discriminative_words(
    toxic: Sequence[np.ndarray], ordinary: Sequence[np.ndarray]
) -> np.ndarray:
    """Return words with a large, statistically significant overrepresentation in toxic texts."""
    toxic_counts, ordinary_counts = (
        Counter(word for words in texts for word in set(words.tolist()))
        for texts in (toxic, ordinary)
    )
    prior = (toxic_counts.total() + 1) / (
        toxic_counts.total() + ordinary_counts.total() + 2
    )

    def is_discriminative(n_toxic: int, n_ordinary: int) -> bool:
        outcomes = ((n_toxic, prior), (n_ordinary, 1 - prior))
        log_likelihood_ratio = sum(
            n * math.log(n / (n_toxic + n_ordinary) / p) for n, p in outcomes if n
        )
        return (
            n_toxic / prior > _MIN_TOXIC_RATIO * n_ordinary / (1 - prior)
            and log_likelihood_ratio > _MIN_EVIDENCE
        )

    toxic_words = [
        word
        for word, n in toxic_counts.items()
        if is_discriminative(n, ordinary_counts[word])
    ]
    return np.array(toxic_words, np.uint64)


def _train_dictionary(texts: Sequence[np.ndarray], max_bytes: int) -> bytes:
    """Train a dictionary of at most `max_bytes`. Input that already fits is used as is."""
    symbols = b"".join(words.tobytes() for words in texts)
    if len(symbols) <= max_bytes:
        return symbols
    samples = [window.removesuffix(_FILLER) for window in _iter_windows(symbols)]
    segment_size = 8 * _SYMBOL_BYTES
    trained = zstandard.train_dictionary(
        max_bytes, samples, k=segment_size, d=_SYMBOL_BYTES, split_point=1.0
    )
    # Strip the header: its runs of zeros would match the filler and change every window's size.
    return trained.as_bytes().split(_HEADER_END, 1)[1]


def _build_compressor(dictionary: bytes) -> Callable[[bytes], bytes]:
    """Build a compressor. Dictionaries load as raw content so both encode matches the same way."""
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        window_log=17,
        hash_log=16,
        chain_log=16,
        search_log=3,
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=params
    ).compress
