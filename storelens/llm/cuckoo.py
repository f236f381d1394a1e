"""A cuckoo filter over 16-byte keys, with vectorised lookups."""

from __future__ import annotations

import numpy as np

_SLOTS = 4
_MOVES = 200
_ODD = np.uint64(0x9E3779B97F4A7C15)


class CuckooFilter:
    """An approximate set that supports deletion.

    Each key leaves a 16-bit fingerprint in one of two buckets of four slots.
    Lookups have no false negatives; callers settle positives against an exact
    table. Only keys that were added may be removed. Fingerprints that find no
    slot go to a list beside the table, so adding never fails.
    """

    def __init__(self, capacity: int) -> None:
        buckets = 1 << max(2, (capacity * 5 // 4 // _SLOTS).bit_length())
        self.table = np.zeros((buckets, _SLOTS), np.uint16)
        self.spare = np.empty((0, 2), np.uint32)

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        buckets, spare = np.frombuffer(data, np.int64, 2)
        found = cls.__new__(cls)
        end = 16 + buckets * _SLOTS * 2
        found.table = np.frombuffer(data[16:end], np.uint16).reshape(buckets, _SLOTS).copy()
        found.spare = np.frombuffer(data[end:], np.uint32).reshape(spare, 2).copy()
        return found

    def to_bytes(self) -> bytes:
        head = np.array([len(self.table), len(self.spare)], np.int64)
        return head.tobytes() + self.table.tobytes() + self.spare.tobytes()

    def _places(self, keys: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        halves = np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)
        prints = (halves[:, 0] % np.uint64(65535)).astype(np.int64) + 1
        first = (halves[:, 1] & np.uint64(len(self.table) - 1)).astype(np.int64)
        return prints, first, self._other(first, prints)

    def _other(self, bucket: np.ndarray, prints: np.ndarray) -> np.ndarray:
        step = (np.asarray(prints).astype(np.uint64) * _ODD) >> np.uint64(32)
        return bucket ^ (step.astype(np.int64) & (len(self.table) - 1))

    def contains(self, keys: list[bytes]) -> np.ndarray:
        """For each key, whether it may have been added."""
        prints, first, second = self._places(keys)
        wanted = prints[:, None].astype(np.uint16)
        found = (self.table[first] == wanted).any(axis=1) | (self.table[second] == wanted).any(axis=1)
        if len(self.spare):
            spare = self.spare[:, 0].astype(np.int64) << 16 | self.spare[:, 1]
            found |= np.isin(first << 16 | prints, spare) | np.isin(second << 16 | prints, spare)
        return found

    def add(self, keys: list[bytes]) -> None:
        for print_, *buckets in zip(*map(np.ndarray.tolist, self._places(keys)), strict=True):
            if not any(self._put(bucket, print_) for bucket in buckets):
                self._displace(buckets[0], print_)

    def _put(self, bucket: int, print_: int) -> bool:
        row = self.table[bucket]
        free = np.flatnonzero(row == 0)
        if len(free):
            row[free[0]] = print_
        return len(free) > 0

    def _displace(self, bucket: int, print_: int) -> None:
        for move in range(_MOVES):
            slot = (move + print_) % _SLOTS
            moved = int(self.table[bucket, slot])
            self.table[bucket, slot] = print_
            print_, bucket = moved, int(self._other(np.int64(bucket), np.int64(moved)))
            if self._put(bucket, print_):
                return
        self.spare = np.vstack([self.spare, np.array([[bucket, print_]], np.uint32)])

    def remove(self, keys: list[bytes]) -> None:
        for print_, *buckets in zip(*map(np.ndarray.tolist, self._places(keys)), strict=True):
            for bucket in buckets:
                slots = np.flatnonzero(self.table[bucket] == print_)
                if len(slots):
                    self.table[bucket, slots[0]] = 0
                    break
            else:
                same = np.isin(self.spare[:, 0], buckets) & (self.spare[:, 1] == print_)
                self.spare = np.delete(self.spare, np.flatnonzero(same)[:1], axis=0)
