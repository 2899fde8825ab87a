"""Cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, 2014). Keys must be uniformly distributed hash digests."""

from __future__ import annotations

from array import array
from collections.abc import Iterable

_BUCKET_SLOTS = 4
_INITIAL_BUCKETS = 64
_MAX_KICKS = 500
_EMPTY = 0


class CuckooFilter:
    """Membership filter with 16-bit fingerprints, no false negatives and a false positive rate of about 1 in 10,000."""

    def __init__(
        self, table: bytes = bytes(2 * _BUCKET_SLOTS * _INITIAL_BUCKETS)
    ) -> None:
        self._slots = array("H", table)
        self._mask = len(self._slots) // _BUCKET_SLOTS - 1

    def __contains__(self, key: bytes) -> bool:
        fingerprint, bucket = self._place(key)
        return (
            self._find(fingerprint, bucket, self._other(bucket, fingerprint))
            is not None
        )

    def add(self, key: bytes) -> bool:
        """Add a key. Return False on overflow, in which case a fingerprint was lost and the filter must be rebuilt."""
        fingerprint, bucket = self._place(key)
        for kick in range(_MAX_KICKS):
            alt_bucket = self._other(bucket, fingerprint)
            free_slot = self._find(_EMPTY, bucket, alt_bucket)
            if free_slot is not None:
                self._slots[free_slot] = fingerprint
                return True
            victim_slot = (
                alt_bucket * _BUCKET_SLOTS + (fingerprint + kick) % _BUCKET_SLOTS
            )
            self._slots[victim_slot], fingerprint, bucket = (
                fingerprint,
                self._slots[victim_slot],
                alt_bucket,
            )
        return False

    def remove(self, key: bytes) -> None:
        """Remove a previously added key. Passing any other key could delete the fingerprint of a colliding key."""
        fingerprint, bucket = self._place(key)
        self._slots[
            self._find(fingerprint, bucket, self._other(bucket, fingerprint))
        ] = _EMPTY

    def to_bytes(self) -> bytes:
        return self._slots.tobytes()

    def _place(self, key: bytes) -> tuple[int, int]:
        key_hash = int.from_bytes(key[:8], "little")
        return key_hash % 0xFFFF + 1, (key_hash >> 32) & self._mask

    def _other(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ (fingerprint * 0x9E3779B1 >> 8)) & self._mask

    def _find(self, value: int, *buckets: int) -> int | None:
        for bucket in buckets:
            first_slot = bucket * _BUCKET_SLOTS
            if value in self._slots[first_slot : first_slot + _BUCKET_SLOTS]:
                return self._slots.index(value, first_slot)
        return None


class ResizableCuckooFilter:
    """Cuckoo filter that retains its keys so it can be rebuilt at twice the capacity on overflow."""

    def __init__(self, cuckoo_filter: CuckooFilter, keys: list[bytes]) -> None:
        self.seen = cuckoo_filter
        self.keys = keys

    def insert(self, keys: Iterable[bytes]) -> list[bytes]:
        """Insert keys and return the filter hits: every key already present at insertion, plus any false positives."""
        hits = set()
        for key in keys:
            if key in self.seen:
                hits.add(key)
            else:
                self._store(key)
        # A false positive needs its own fingerprint, or deleting the colliding key would cause a false negative.
        for key in sorted(hits.difference(self.keys)):
            self._store(key)
        return sorted(hits)

    def delete(self, keys: Iterable[bytes]) -> list[bytes]:
        """Delete keys and return those that were present. Unknown keys are ignored."""
        deleted_keys = set(keys).intersection(self.keys)
        self.keys = [key for key in self.keys if key not in deleted_keys]
        for key in sorted(deleted_keys):
            self.seen.remove(key)
        return sorted(deleted_keys)

    def _store(self, key: bytes) -> None:
        self.keys.append(key)
        inserted = self.seen.add(key)
        while not inserted:
            self.seen = CuckooFilter(bytes(2 * len(self.seen.to_bytes())))
            inserted = all(map(self.seen.add, self.keys))
