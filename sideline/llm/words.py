"""Hashes of the words and word shingles of many texts at once, with NumPy.

A word is a run of bytes outside a separator set, A-Z lower-cased. Its hash is
the polynomial of its bytes modulo 2**64, read off one running sum over a whole
block of texts, then mixed. No Python object is made for a word, which is what
makes hashing every word of a large corpus affordable.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Hashing takes some 50 times a block's size in memory.
BLOCK_BYTES = 1 << 19
TEXTS_TOGETHER = 64
WHITE_SPACE = b" \t\n\x0b\x0c\r"
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


class Block(NamedTuple):
    """Words of consecutive texts: ``first[i]:first[i + 1]`` are those of text i."""

    first: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    sums: np.ndarray


def tidy(run: Callable) -> Callable:
    """Let a function over a task's batches hand memory back when it ends. Python workers
    are reused, and Arrow would keep it for the next task."""

    @wraps(run)
    def tidied(batches):
        yield from run(batches)
        pa.default_memory_pool().release_unused()

    return tidied


def each_text(texts: pa.Array) -> Iterator[str | None]:
    """The texts one by one. Only a few at a time are Python strings."""
    for start in range(0, len(texts), TEXTS_TOGETHER):
        yield from texts.slice(start, TEXTS_TOGETHER).to_pylist()


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class WordHasher:
    """Splits texts at ``separators`` and hashes the words in blocks."""

    def __init__(self, separators: bytes = WHITE_SPACE):
        self._in_word = np.ones(256, dtype=bool)
        self._in_word[list(separators)] = False
        self._gap = separators[:1]
        self._up = self._down = np.empty(0, dtype=np.uint64)

    def blocks(self, texts: Iterable[str | None]) -> Iterator[Block]:
        """Blocks of about ``BLOCK_BYTES``, each of whole texts; null is empty."""
        held, size = [], 0
        for text in texts:
            held.append((text or "").encode("utf-8", "surrogatepass").translate(_LOWER))
            size += len(held[-1]) + 1
            if size >= BLOCK_BYTES:
                yield self._block(held)
                held, size = [], 0
        if held:
            yield self._block(held)

    def prefixes(self, block: Block, length: int) -> np.ndarray:
        """Hash of each word's first ``length`` bytes (all, if it is shorter)."""
        return self._hash(block.sums, block.starts, np.minimum(block.ends, block.starts + length))

    def _hash(self, sums, starts, ends):
        return mix((sums[ends] - sums[starts]) * self._down[starts])

    def _block(self, texts: list[bytes]) -> Block:
        data = np.frombuffer(self._gap.join([*texts, b""]), dtype=np.uint8)
        if len(self._up) < len(data):
            self._up = _powers(_BASE, len(data))
            self._down = _powers(pow(_BASE, -1, 1 << 64), len(data))
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data + np.uint64(1)) * self._up[: len(data)], out=sums[1:])
        inside = self._in_word[data]
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        starts, ends = edges[0::2], edges[1::2]
        text_starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        return Block(np.searchsorted(starts, text_starts), self._hash(sums, starts, ends), starts, ends, text_starts, sums)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words. Fewer words count
    as one run; no words give an empty set."""
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        runs = runs * _STEP + words[k : len(words) - size + 1 + k]
    return np.unique(mix(runs))
