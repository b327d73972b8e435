"""A cuckoo filter over 128-bit keys: approximate membership with deletion."""

from __future__ import annotations

import numpy as np

SLOTS = 4
KICKS = 200


class CuckooFilter:
    """Each key has a 16-bit fingerprint in one of two buckets of four slots.

    Never misses a key it holds; reports about one in 8,000 others. A key that
    finds no slot goes to an overflow list, so inserting always succeeds."""

    def __init__(self, capacity: int):
        buckets = 1 << max(1, (int(capacity / SLOTS / 0.85)).bit_length())
        self._table = np.zeros((buckets, SLOTS), dtype=np.uint16)
        self._over = np.zeros((0, 2), dtype=np.int64)

    def _places(self, keys: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = np.frombuffer(b"".join(keys), dtype=np.uint64).reshape(-1, 2)
        prints = (words[:, 1] % np.uint64(65535) + np.uint64(1)).astype(np.int64)
        first = (words[:, 0] & np.uint64(len(self._table) - 1)).astype(np.int64)
        return prints, first, self._other(first, prints)

    def _other(self, bucket, prints):
        return bucket ^ (prints * 0x5BD1E995 & len(self._table) - 1)

    def contains(self, keys: list[bytes]) -> np.ndarray:
        """Whether each key may be held."""
        if not keys:
            return np.zeros(0, dtype=bool)
        prints, first, second = self._places(keys)
        found = (self._table[first] == prints[:, None]).any(axis=1) | (self._table[second] == prints[:, None]).any(axis=1)
        for held, bucket in self._over:
            found |= (prints == held) & ((first == bucket) | (second == bucket))
        return found

    def add(self, keys: list[bytes]) -> None:
        """Insert keys that are not held yet."""
        for held, bucket, second in zip(*self._places(keys), strict=True) if keys else ():
            for place in (bucket, second):
                if not self._table[place].all():
                    break
            for kick in range(KICKS):
                free = np.flatnonzero(self._table[place] == 0)
                if len(free):
                    self._table[place, free[0]] = held
                    break
                slot = kick % SLOTS
                held, self._table[place, slot] = int(self._table[place, slot]), held
                place = self._other(place, held)
            else:
                self._over = np.vstack([self._over, [held, place]])

    def remove(self, keys: list[bytes]) -> None:
        """Delete keys that are held."""
        for held, *places in zip(*self._places(keys), strict=True) if keys else ():
            for place in places:
                slots = np.flatnonzero(self._table[place] == held)
                if len(slots):
                    self._table[place, slots[0]] = 0
                    break
            else:
                match = (self._over[:, 0] == held) & np.isin(self._over[:, 1], places)
                self._over = np.delete(self._over, np.flatnonzero(match)[:1], axis=0)

    def to_bytes(self) -> bytes:
        return np.int64(len(self._table)).tobytes() + self._table.tobytes() + self._over.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        made = cls(0)
        end = 8 + 2 * SLOTS * int(np.frombuffer(data, dtype=np.int64, count=1)[0])
        made._table = np.frombuffer(data[8:end], dtype=np.uint16).reshape(-1, SLOTS).copy()
        made._over = np.frombuffer(data[end:], dtype=np.int64).reshape(-1, 2).copy()
        return made
