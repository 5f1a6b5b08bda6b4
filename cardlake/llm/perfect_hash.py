"""A minimal perfect hash over byte strings.

See Belazzougui, Botelho and Dietzfelbinger, "Hash, Displace, and Compress" (ESA 2009). Keys are
hashed into small buckets, which are processed largest first. Each bucket is assigned a seed that
maps its keys to free slots. Single-key buckets store a free slot index directly.
"""

from collections.abc import Sequence
from itertools import count

from xxhash import xxh3_64_intdigest


class PerfectHash:
    """Maps n distinct keys to slots 0 to n - 1 without collisions. Unknown keys map to any slot."""

    def __init__(self, keys: Sequence[bytes]):
        if not keys or len(set(keys)) < len(keys):
            raise ValueError("A perfect hash needs distinct keys, and at least one.")
        self._n_slots = len(keys)
        # A positive pilot is a hash seed; a negative one is the bitwise complement of a slot index.
        self._pilots = [1] * (len(keys) // 2 + 1)

        buckets: dict[int, list[bytes]] = {}
        for key in keys:
            buckets.setdefault(self._bucket(key), []).append(key)
        free_slots = set(range(self._n_slots))
        for bucket, bucket_keys in sorted(
            buckets.items(), key=lambda item: -len(item[1])
        ):
            self._pilots[bucket] = (
                self._place(bucket_keys, free_slots)
                if len(bucket_keys) > 1
                else ~free_slots.pop()
            )

    def slot(self, key: bytes) -> int:
        """Return the slot index for `key`."""
        pilot = self._pilots[self._bucket(key)]
        return ~pilot if pilot < 0 else xxh3_64_intdigest(key, pilot) % self._n_slots

    def _bucket(self, key: bytes) -> int:
        return xxh3_64_intdigest(key) % len(self._pilots)

    def _place(self, bucket_keys: Sequence[bytes], free_slots: set[int]) -> int:
        for seed in count(1):
            slots = {
                xxh3_64_intdigest(key, seed) % self._n_slots for key in bucket_keys
            }
            if len(slots) == len(bucket_keys) and slots <= free_slots:
                free_slots -= slots
                return seed
