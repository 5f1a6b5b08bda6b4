"""A static approximate membership filter for 64-bit keys, using about nine bits per key.

See Graf and Lemire, "Binary Fuse Filters: Fast and Smaller Than Xor Filters" (JEA 2022). Each key
maps to one slot in each of three consecutive segments, and the slots are assigned so their XOR is
the key's fingerprint. There are no false negatives, and the false positive rate is 1/256.
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np


@dataclass(frozen=True)
class FuseFilter:
    """Binary fuse filter for one bucket of digests."""

    seed: int
    segment_length: int
    fingerprints: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "FuseFilter":
        """Build a filter for `keys`, retrying with a new seed on failure. Retries are rare."""
        keys = np.unique(keys)
        segment_length, n_slots = _compute_filter_size(len(keys))
        candidates = (
            cls(seed, segment_length, np.zeros(n_slots, np.uint8)) for seed in count()
        )
        return next(candidate for candidate in candidates if candidate._fill(keys))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the set."""
        slots, key_fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.fingerprints[slots]) == key_fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the slot indices, with shape (3, n_keys), and the fingerprint of each key."""
        key_hash = _splitmix64_finalize(
            keys.astype(np.uint64)
            ^ _splitmix64_finalize(np.array([self.seed + 1], np.uint64))
        )
        offset_hash = _splitmix64_finalize(key_hash)
        n_start_segments = len(self.fingerprints) // self.segment_length - 2
        start_segment = (key_hash >> 32) * n_start_segments >> 32
        slots = [
            (start_segment + i) * self.segment_length
            + (offset_hash >> 21 * i) % self.segment_length
            for i in range(3)
        ]
        return np.array(slots, np.int64), key_hash.astype(np.uint8)

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel singleton slots and assign them in reverse order. Return False if peeling fails."""
        slots, key_fingerprints = self._locate(keys)
        slot_counts = np.bincount(slots.ravel(), minlength=len(self.fingerprints))
        key_index_sums = np.zeros_like(slot_counts)
        np.add.at(key_index_sums, slots.ravel(), np.tile(np.arange(len(keys)), 3))

        peel_stack = []
        singletons = np.flatnonzero(slot_counts == 1)
        while len(singletons):
            peeled, first_indices = np.unique(
                key_index_sums[singletons], return_index=True
            )
            peel_stack.append((peeled, singletons[first_indices]))
            affected_slots = slots[:, peeled].ravel()
            np.subtract.at(slot_counts, affected_slots, 1)
            np.subtract.at(key_index_sums, affected_slots, np.tile(peeled, 3))
            singletons = affected_slots[slot_counts[affected_slots] == 1]
        if slot_counts.any():
            return False

        for peeled, assigned_slots in reversed(peel_stack):
            current_xor = np.bitwise_xor.reduce(self.fingerprints[slots[:, peeled]])
            self.fingerprints[assigned_slots] = key_fingerprints[peeled] ^ current_xor
        return True


def _compute_filter_size(n_keys: int) -> tuple[int, int]:
    """Return the segment length and slot count recommended by the paper."""
    log_keys = math.log(max(n_keys, 2))
    segment_length = 2 ** min(int(log_keys / math.log(3.33) + 2.25), 18)
    capacity = n_keys * max(1.125, 0.875 + 0.25 * math.log(1e6) / log_keys)
    return segment_length, max(math.ceil(capacity / segment_length), 3) * segment_length


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
