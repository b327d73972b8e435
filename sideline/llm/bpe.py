"""Byte-level BPE encoding and decoding with a given table of ranks.

A text is split by a pattern, and each piece is merged on its own: again and
again, the adjacent pair of lowest rank, leftmost first. A segment tree over the
byte positions holds the lowest rank of each range, so a merge costs a few
logarithmic updates at its live neighbours, however long the piece is.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from sideline.llm.words import tidy

RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED = 300_000
CACHED_LENGTH = 64
LEAF = 32
CODED_TOGETHER = 256
_NONE = 1 << 40


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Ranks from a file of base64 tokens with their ids. ``path`` defaults to
    ``RANKS_FILE`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece."""
    if piece in ranks:
        return [ranks[piece]]
    n, rank = len(piece), ranks.get
    # ends[i]: where the live token that starts at i ends; before[i]: the start of
    # the one before it; pairs[i]: the rank of that token with its successor.
    ends, before = list(range(1, n + 1)), list(range(-1, n - 1))
    pairs = [rank(piece[i : i + 2], _NONE) for i in range(n - 1)]
    pairs.append(_NONE)
    tree = _Tree(pairs) if n > LEAF else None
    while True:
        low, begin = (min(pairs), 0) if tree is None else tree.least()
        if low == _NONE:
            break
        start = pairs.index(low, begin)
        gone = ends[start]
        end = ends[start] = ends[gone]
        pairs[gone] = _NONE
        if end < n:
            before[end] = start
            pairs[start] = rank(piece[start : ends[end]], _NONE)
        else:
            pairs[start] = _NONE
        last = before[start]
        if last >= 0:
            pairs[last] = rank(piece[last:end], _NONE)
        if tree is not None:
            for place in {gone // LEAF, start // LEAF, max(last, 0) // LEAF}:
                tree.update(place)
    ids, start = [], 0
    while start < n:
        ids.append(ranks[piece[start : ends[start]]])
        start = ends[start]
    return ids


class _Tree:
    """Segment tree over ``pairs``. A leaf covers ``LEAF`` positions, which the
    built-in minimum searches faster than more levels would."""

    def __init__(self, pairs: list[int]):
        self._pairs, leaves = pairs, -(-len(pairs) // LEAF)
        self._width = width = 1 << (leaves - 1).bit_length()
        low = [min(pairs[k : k + LEAF]) for k in range(0, len(pairs), LEAF)]
        self._low = [_NONE] * width + low + [_NONE] * (width - leaves)
        for node in range(width - 1, 0, -1):
            self._low[node] = min(self._low[2 * node], self._low[2 * node + 1])

    def least(self) -> tuple[int, int]:
        """The lowest rank, and where the leftmost leaf that holds it begins."""
        low, node = self._low, 1
        while node < self._width:
            node = 2 * node + (low[2 * node] != low[node])
        return low[1], (node - self._width) * LEAF

    def update(self, leaf: int) -> None:
        low, node = self._low, leaf + self._width
        low[node] = min(self._pairs[leaf * LEAF : (leaf + 1) * LEAF])
        while node > 1:
            node >>= 1
            least = min(low[2 * node], low[2 * node + 1])
            if low[node] == least:
                return
            low[node] = least


class Encoder:
    """Encodes texts, remembering the ids of what it has met as packed 32-bit
    integers, so that a text is one join.

    The pattern never splits a word apart from the single space before it. Texts
    are therefore cut at single spaces and whole words are remembered. Where a
    space meets other white space that doesn't hold, and the text goes through
    the pattern as a whole."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks, self._split = ranks, regex.compile(pattern).findall
        self._by_word = pattern == SPLIT_PATTERN
        self._words: dict[str, bytes] = {}
        self._pieces: dict[str, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        """The ids as consecutive 32-bit integers."""
        if not text:
            return b""
        first, *words = text.split(" ") if self._by_word else [text]
        try:
            return self._whole(first) + b"".join(map(self._words.__getitem__, words))
        except KeyError:
            pass
        if (first and first[-1].isspace()) or any(not w or w[0].isspace() or w[-1].isspace() for w in words):
            return self._whole(text)
        return self._whole(first) + b"".join([self._words.get(w) or self._word(w) for w in words])

    def _whole(self, text: str) -> bytes:
        return b"".join([self._pieces.get(p) or self._piece(p) for p in self._split(text)])

    def _word(self, word: str) -> bytes:
        pieces = self._split(" " + word)
        if len(pieces) == 1:
            return self._remember(self._words, word, self._ids(pieces[0]))
        return self._remember(self._words, word, b"".join([self._pieces.get(p) or self._piece(p) for p in pieces]))

    def _piece(self, piece: str) -> bytes:
        # A piece that is a word after a space is remembered as that word only.
        if piece[0] == " " and not piece[1:2].isspace() and len(piece) > 1:
            return self._words.get(piece[1:]) or self._remember(self._words, piece[1:], self._ids(piece))
        return self._remember(self._pieces, piece, self._ids(piece))

    def _ids(self, piece: str) -> bytes:
        ids = merge(piece.encode(), self._ranks)
        return pack(f"={len(ids)}i", *ids)

    @staticmethod
    def _remember(known: dict[str, bytes], key: str, ids: bytes) -> bytes:
        if len(key) <= CACHED_LENGTH:
            if len(known) >= CACHED:
                known.clear()
            known[key] = ids
        return ids


def _offsets(sizes) -> pa.Buffer:
    return pa.py_buffer(np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]).astype(np.int32))


def _parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The batches in parts of few rows, so that little output is held at once."""
    for batch in batches:
        for start in range(0, len(batch), CODED_TOGETHER):
            yield batch.slice(start, CODED_TOGETHER)


def encode(text: Column, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Column:
    """The token ids of a text as ``array<int>``. Null text has no tokens; text
    that looks like a special token is ordinary text."""
    @F.arrow_udf("array<int>")
    @tidy
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(ranks, pattern)
        for batch in _parts(batches):
            rows = [encoder.encode(text.as_py()) for text in batch]
            ids = pa.Array.from_buffers(pa.int32(), sum(map(len, rows)) // 4, [None, pa.py_buffer(b"".join(rows))])
            yield pa.Array.from_buffers(pa.list_(pa.int32()), len(rows), [None, _offsets([len(row) // 4 for row in rows])], children=[ids])

    return run(text)


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes of a list of token ids. Null decodes to no bytes. A single token
    may hold part of a character, so the result is binary."""
    @F.arrow_udf("binary")
    @tidy
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = {rank: piece for piece, rank in ranks.items()}.__getitem__
        for batch in _parts(batches):
            rows = (row.values.to_numpy().tolist() if row.is_valid else () for row in batch)
            yield pa.array([b"".join(map(token, row)) for row in rows], pa.binary())

    return run(ids)
