"""Document quality scoring with a byte-level convolutional network.

Each text is split into overlapping byte chunks. A convolution, max pooling and a hidden layer
produce a feature vector per chunk, and the mean over all chunks gives the document's probability.
Both the presence and the absence of filter activations can indicate low quality.

The network is trained on a bounded sample. Scoring is a row-wise map and needs no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame

from cardlake.llm.corpus import prepare_for_python_udf, map_texts
from cardlake.llm.training import SampleLimits, collect_labelled_sample

CHUNK_BYTES = 128
CHUNK_OVERLAP = 8
FILTER_WIDTH = 4
N_FILTERS = 32
N_FEATURES = 16
SAMPLE = SampleLimits(max_rows=3_000)

_N_POSITIONS = CHUNK_BYTES - FILTER_WIDTH + 1
# This byte never occurs in UTF-8.
_PADDING = b"\xff"
_CHUNK_BATCH_SIZE = 1024

_TRAINING_STEPS = 400
_TEXTS_PER_STEP = 24
_CHUNKS_PER_TEXT = 6
_LEARNING_RATE = 0.02


@dataclass(frozen=True)
class ByteNetwork:
    """Network weights. `filters[offset, byte]` holds each filter's weight for that input."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        """Initialise random weights with a zero output layer, so every text scores 0.5."""
        weights = (
            rng.normal(0, 0.1, (FILTER_WIDTH, 256, N_FILTERS)),
            rng.normal(0, N_FILTERS**-0.5, (N_FILTERS, N_FEATURES)),
            np.zeros(N_FEATURES),
            np.zeros(N_FEATURES),
            np.zeros(1),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each text, using all of its chunks."""
        sums = np.zeros(len(texts))
        counts = np.zeros(len(texts))
        indexed_chunks = (
            (i, chunk) for i, text in enumerate(texts) for chunk in iter_chunks(text)
        )
        for batch in batched(indexed_chunks, _CHUNK_BATCH_SIZE):
            text_indices, chunks = zip(*batch)
            chunk_logits = self._traits(self._pool(_as_matrix(chunks))) @ self.output
            sums += np.bincount(text_indices, chunk_logits, len(texts))
            counts += np.bincount(text_indices, minlength=len(texts))
        return _sigmoid(sums / counts + self.output_bias)

    def gradients(self, inputs: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the mean log loss gradients for input bytes of shape (text, chunk, position)."""
        inputs = inputs.reshape(-1, CHUNK_BYTES)
        activations = sum(
            table.take(inputs[:, offset : offset + _N_POSITIONS], axis=0)
            for offset, table in enumerate(self.filters)
        )
        max_positions = activations.argmax(axis=1)
        pooled = np.take_along_axis(activations, max_positions[:, None], axis=1)[:, 0]
        features = self._traits(pooled)
        logits = (features @ self.output).reshape(len(labels), -1).mean(
            axis=1
        ) + self.output_bias

        d_logits = np.repeat(
            _sigmoid(logits) - labels, len(inputs) // len(labels)
        ) / len(inputs)
        d_preactivation = np.outer(d_logits, self.output) * (1 - features**2)
        d_pooled = (d_preactivation @ self.hidden.T).ravel()
        d_filters = []
        for offset in range(FILTER_WIDTH):
            bytes_at_max = np.take_along_axis(
                inputs, max_positions + offset, axis=1
            ).astype(np.intp)
            flat_indices = (bytes_at_max * N_FILTERS + np.arange(N_FILTERS)).ravel()
            d_filters.append(
                np.bincount(flat_indices, d_pooled, 256 * N_FILTERS).reshape(256, -1)
            )
        d_hidden = pooled.T @ d_preactivation
        d_output = features.T @ d_logits
        return [
            np.array(d_filters),
            d_hidden,
            d_preactivation.sum(axis=0),
            d_output,
            d_logits.sum(),
        ]

    def _pool(self, inputs: np.ndarray) -> np.ndarray:
        """Convolve and max-pool each chunk, one position at a time to stay in the CPU cache."""
        by_position = np.ascontiguousarray(inputs.T, np.intp)
        pooled = np.full((len(inputs), N_FILTERS), -np.inf, self.filters.dtype)
        for position in range(_N_POSITIONS):
            activation = self.filters[0].take(by_position[position], axis=0)
            for offset in range(1, FILTER_WIDTH):
                activation += self.filters[offset].take(
                    by_position[position + offset], axis=0
                )
            np.maximum(pooled, activation, out=pooled)
        return pooled

    def _traits(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled.astype(np.float64) @ self.hidden + self.hidden_bias)


def fit(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SAMPLE,
    seed: int = 42,
) -> ByteNetwork:
    """Fit a network to a sample of the documents labelled 0 or 1 by `resolve_labels`."""
    return train(collect_labelled_sample(documents, labels, limits), seed)


def score(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add or replace `score`, the probability of label 1.

    The score depends only on the text, so duplicate rows score the same. Null or empty text is
    scored as one chunk of padding. Long texts are processed in bounded batches of chunks.
    """
    return prepare_for_python_udf(documents).withColumn(
        "score", map_texts(network.probabilities, "double")
    )


def train(examples: Sequence[tuple[bytes, int]], seed: int = 42) -> ByteNetwork:
    """Minimise log loss with Adam on class-balanced mini-batches of random chunks.

    With no examples, every text scores 0.5. With a single class, all scores are biased towards it.
    """
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    by_label: dict[int, list[np.ndarray]] = {}
    for text, label in examples:
        by_label.setdefault(int(label == 1), []).append(
            _as_matrix(list(iter_chunks(text)))
        )
    if not by_label:
        return network

    labels = np.resize(sorted(by_label), _TEXTS_PER_STEP)
    weights = list(vars(network).values())
    moments = [(np.zeros(weight.shape), np.zeros(weight.shape)) for weight in weights]
    for step in range(1, _TRAINING_STEPS + 1):
        texts = [
            by_label[label][rng.integers(len(by_label[label]))] for label in labels
        ]
        inputs = np.array([rng.choice(text, _CHUNKS_PER_TEXT) for text in texts])
        gradients = network.gradients(inputs, labels)
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weight, gradient, (first_moment, second_moment) in zip(
            weights, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
    return network


def iter_chunks(text: bytes) -> Iterator[bytes]:
    """Yield overlapping chunks, the last aligned to the text's end. Only short texts are padded."""
    for start in range(0, len(text) - CHUNK_BYTES, CHUNK_BYTES - CHUNK_OVERLAP):
        yield text[start : start + CHUNK_BYTES]
    yield text[-CHUNK_BYTES:].ljust(CHUNK_BYTES, _PADDING)


def _as_matrix(chunks: Sequence[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(chunks), np.uint8).reshape(-1, CHUNK_BYTES)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
