"""Byte-level BPE encoding and decoding, without special tokens.

A regex splits text into pre-tokens. Those that exactly match a vocabulary entry are looked up with
a minimal perfect hash. The rest start as a linked list of bytes, and a heap merges the lowest-rank
pair, leftmost first, so a pre-token of n bytes takes O(n log n) time.

Rows are mapped one to one, without a shuffle. Only the vocabulary is broadcast.
"""

import base64
import heapq
import struct
from collections.abc import Callable, Mapping
from functools import cached_property
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.corpus import (
    prepare_for_python_udf,
    map_texts,
    share,
    with_text_fields,
)
from cardlake.llm.perfect_hash import PerfectHash

# GPT-2 pre-tokenization pattern: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MEMO_ENTRIES = 340_000
_MAX_CACHED_PIECE_LENGTH = 64
# Above this text size, pre-tokens are iterated lazily instead of collected into a list.
_LISTED_TEXT_BYTES = 1_000_000
_MERGED_SENTINEL = -1


class Vocabulary:
    """A BPE vocabulary in which each token's rank is both its ID and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self._pattern = regex.compile(pattern)
        self._byte_ids = [ranks[bytes([byte])] for byte in range(256)]
        self._hash = PerfectHash(list(ranks))
        self._id_by_slot = [0] * len(ranks)
        self.tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self._id_by_slot[self._hash.slot(token)] = rank
            self.tokens[rank] = token
        self._merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a local rank file with one Base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, text: bytes) -> np.ndarray:
        """Encode text as token IDs. Invalid UTF-8 bytes are replaced with U+FFFD."""
        decoded_text = text.decode(errors="replace")
        if len(text) <= _LISTED_TEXT_BYTES:
            pieces = self._pattern.findall(decoded_text, concurrent=False)
        else:
            pieces = (match[0] for match in self._pattern.finditer(decoded_text))
        packed_ids = bytearray()
        for ids in map(self._resolved.__getitem__, pieces):
            packed_ids += ids
        return np.frombuffer(packed_ids, "<i4")

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs to bytes; null if the list is null or has an unknown ID."""
        ids = id_lists.values
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.tokens)))
        token_bytes = self._spellings.take(pc.if_else(in_range, ids, None))
        decoded = pc.binary_join(
            type(id_lists).from_arrays(id_lists.offsets, token_bytes), b""
        )
        return pc.if_else(id_lists.is_valid(), decoded, None)

    def whole_token(self, piece: bytes) -> int | None:
        """Return the ID of a pre-token if it is in the vocabulary, else None (fast path)."""
        candidate_id = self._id_by_slot[self._hash.slot(piece)]
        return candidate_id if self.tokens[candidate_id] == piece else None

    def merge(self, piece: bytes) -> list[int]:
        """Apply BPE merges until no adjacent pair forms a token, and return the IDs (slow path)."""
        get_merged_id = self._merges.get
        ids = [self._byte_ids[byte] for byte in piece]
        end = len(ids)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = [
            (rank, pos)
            for pos in range(end - 1)
            if (rank := get_merged_id(ids[pos] << 32 | ids[pos + 1])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            successor = next_pos[pos]
            is_stale = (
                successor == end
                or get_merged_id(ids[pos] << 32 | ids[successor]) != rank
            )
            if is_stale:
                continue
            ids[pos], ids[successor] = rank, _MERGED_SENTINEL
            left, right = prev_pos[pos], next_pos[successor]
            next_pos[pos], prev_pos[right] = right, pos
            if (
                left >= 0
                and (new_rank := get_merged_id(ids[left] << 32 | rank)) is not None
            ):
                heapq.heappush(heap, (new_rank, left))
            if (
                right < end
                and (new_rank := get_merged_id(rank << 32 | ids[right])) is not None
            ):
                heapq.heappush(heap, (new_rank, pos))
        return [token_id for token_id in ids if token_id != _MERGED_SENTINEL]

    @cached_property
    def _spellings(self) -> pa.Array:
        return pa.array(self.tokens, pa.binary())

    @cached_property
    def _resolved(self) -> "_Memo":
        return _Memo(self._resolve)

    def _resolve(self, piece_text: str) -> bytes:
        piece = piece_text.encode()
        token_id = self.whole_token(piece)
        ids = self.merge(piece) if token_id is None else [token_id]
        return struct.pack(f"<{len(ids)}i", *ids)


class _Memo(dict):
    """A bounded cache of packed token IDs for short pre-tokens.

    When full, it evicts the newer half of its entries, since frequent pre-tokens appear early.
    """

    def __init__(self, resolve: Callable[[str], bytes]):
        super().__init__()
        self._resolve = resolve

    def __missing__(self, piece: str) -> bytes:
        ids = self._resolve(piece)
        if len(self) >= _MEMO_ENTRIES:
            oldest_entries = list(islice(self.items(), _MEMO_ENTRIES // 2))
            self.clear()
            self.update(oldest_entries)
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = ids
        return ids


def encode(documents_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace `token_ids` by encoding the full `text`. Null or empty text yields no IDs."""
    broadcast_vocab = share(documents_df.sparkSession, vocabulary)
    ids = map_texts(
        lambda texts: list(map(broadcast_vocab.value.encode, texts)), "array<int>"
    )
    return prepare_for_python_udf(documents_df).withColumn("token_ids", ids)


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace `decoded` by decoding `token_ids` to bytes.

    The result is null if the list is null, or contains a null or an out-of-vocabulary ID.
    """
    broadcast_vocab = share(encoded_df.sparkSession, vocabulary)

    @F.arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return broadcast_vocab.value.decode(id_lists)

    return encoded_df.withColumn("decoded", decode_ids("token_ids"))


def round_trip(documents_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and then decode documents, using one Python process per task instead of two.

    Also sets `packed_ids`, the little-endian 32-bit layout that training data loaders memory-map.
    """
    broadcast_vocab = share(documents_df.sparkSession, vocabulary)

    def encode_and_decode(texts: list[bytes]) -> pa.Array:
        encoded = list(map(broadcast_vocab.value.encode, texts))
        id_lists = pa.array(encoded, pa.list_(pa.int32()))
        packed_ids = pa.array([ids.tobytes() for ids in encoded], pa.binary())
        fields = {
            "token_ids": id_lists,
            "packed_ids": packed_ids,
            "decoded": broadcast_vocab.value.decode(id_lists),
        }
        return pa.record_batch(fields).to_struct_array()

    schema = "token_ids array<int>, packed_ids binary, decoded binary"
    return with_text_fields(documents_df, encode_and_decode, schema)
