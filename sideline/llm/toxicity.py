"""Toxic spans and document scores from a linear-chain conditional random field.

Labels say which documents are toxic, not where. The words are labelled first: in
a toxic document, those whose form or beginning is found often in toxic documents
and next to never in clean ones. The field learns these tags from the word's form,
its first bytes and its neighbours, and its forward-backward marginals give each
word a probability in context. Their sum and their density along the text are
calibrated to a document score; runs of likely words are the offending spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sideline.llm import crf
from sideline.llm.samples import labelled_texts
from sideline.llm.words import Block, WordHasher, tidy

LABELLED_ROWS = 4000
FIELD_ROWS = 1500
PREFIXES = (4, 5, 6, 7)
LEAST_DOCS = 4
PURITY = 0.97
SPAN_CHANCE = 0.5
# Bytes of text judged at once: bounds the memory that a batch of texts needs.
JUDGED_TOGETHER = 1 << 20
_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())


class ToxicityModel(NamedTuple):
    field: crf.Crf
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray


def _slots(hasher: WordHasher, block: Block) -> np.ndarray:
    """Slots of each word's form and beginnings, one row a kind. A word shorter
    than a beginning has the slot of its form there."""
    kinds = [block.hashes, *(hasher.prefixes(block, length) for length in PREFIXES)]
    return np.stack([(h >> np.uint64(44)).astype(np.int32) for h in kinds])


def _read(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots of all words of the texts, where each text's words begin, and the
    bytes from which to which each word goes in its text."""
    hasher, first = WordHasher(_SEPARATORS), [np.zeros(1, dtype=np.int64)]
    slots, places = [np.zeros((1 + len(PREFIXES), 0), dtype=np.int32)], [np.zeros((2, 0), dtype=np.int64)]
    for block in hasher.blocks(texts):
        slots.append(_slots(hasher, block))
        first.append(block.first[1:] + first[-1][-1])
        begins = np.repeat(block.text_starts[:-1], np.diff(block.first))
        places.append(np.stack([block.starts - begins, block.ends - begins]))
    return np.concatenate(slots, axis=1), np.concatenate(first), np.concatenate(places, axis=1)


def _summary(chance: np.ndarray, first: np.ndarray) -> np.ndarray:
    """What the calibration sees of each text: toxic words expected, and their density."""
    sums = np.concatenate([[0.0], np.cumsum(chance)])
    expected, words = sums[first[1:]] - sums[first[:-1]], np.diff(first)
    return np.column_stack([np.log(expected + 0.05), np.log((expected + 0.05) / (words + 20))])


def _tags(slots: np.ndarray, first: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Label the words of toxic texts that give them away."""
    owner = np.repeat(np.arange(len(labels)), np.diff(first))
    toxic = np.zeros(slots.shape[1], dtype=bool)
    for row in slots:
        uses = np.unique(row.astype(np.int64) * len(labels) + owner)
        slot, label = uses // len(labels), labels[uses % len(labels)]
        bad, all_ = np.bincount(slot[label == 1], minlength=crf.SLOTS), np.bincount(slot, minlength=crf.SLOTS)
        toxic |= ((bad >= LEAST_DOCS) & (bad >= PURITY * all_))[row]
    return (toxic & (labels[owner] == 1)).astype(np.int64)


def train(texts: list[str | None], labels: np.ndarray) -> ToxicityModel:
    """Fit the field on the first ``FIELD_ROWS`` texts and the calibration on all.
    Without texts of both labels no word is toxic, and every text scores alike: 0.5
    without any, else the share of toxic ones."""
    if len(set(labels.tolist())) < 2:
        silent = crf.Crf(np.zeros(crf.SLOTS, dtype=np.float32), -30.0, np.zeros((2, 2)))
        return ToxicityModel(silent, np.zeros(2), np.ones(2), np.array([0, 0, 60 * labels.mean() - 30 if len(labels) else 0.0]))
    slots, first, _ = _read(texts)
    tags, some = _tags(slots, first, labels), first[: FIELD_ROWS + 1]
    field = crf.fit(slots[:, : some[-1]], some, tags[: some[-1]])
    seen = _summary(crf.marginals(crf.score_words(field, slots), first, field.moves)[0], first)
    model = ToxicityModel(field, seen.mean(axis=0), seen.std(axis=0) + 1e-9, np.zeros(3))
    columns, weights = _scaled(model, seen), model.weights
    for _ in range(50):
        p = 1 / (1 + np.exp(-columns @ weights))
        curve = (columns * (p * (1 - p))[:, None]).T @ columns + 0.1 * np.eye(3)
        weights = weights - np.linalg.solve(curve, columns.T @ (p - labels) + 0.1 * weights)
    return model._replace(weights=weights)


def _scaled(model: ToxicityModel, seen: np.ndarray) -> np.ndarray:
    return np.column_stack([(seen - model.centre) / model.spread, np.ones(len(seen))])


def judge(model: ToxicityModel, texts: list[str | None]) -> tuple[np.ndarray, list[list[tuple[int, int]]]]:
    """The score of each text, and its toxic spans in code points."""
    slots, first, places = _read(texts)
    chance, _ = crf.marginals(crf.score_words(model.field, slots), first, model.field.moves)
    scores = 1 / (1 + np.exp(-_scaled(model, _summary(chance, first)) @ model.weights))
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    likely = np.flatnonzero(chance >= SPAN_CHANCE)
    owner = np.searchsorted(first, likely, side="right") - 1
    # Neighbouring likely words of a text are one span.
    begins = np.flatnonzero((np.diff(likely, prepend=-2) > 1) | (np.diff(owner, prepend=-1) > 0))
    ends = np.append(begins[1:], len(likely))
    for a, b in zip(begins, ends, strict=False):
        data = texts[owner[a]].encode()
        start, end = places[0, likely[a]], places[1, likely[b - 1]]
        before = len(data[:start].decode())
        spans[owner[a]].append((before, before + len(data[start:end].decode())))
    return scores, spans


def _runs(texts: pa.Array) -> list[np.ndarray]:
    """Places of the texts in runs of about ``JUDGED_TOGETHER`` bytes. Texts of like
    length go together, as a run takes as many steps as its longest has words."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64) + 1
    order = np.argsort(lengths, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(np.cumsum(lengths[order]) // JUDGED_TOGETHER)) + 1)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = LABELLED_ROWS) -> ToxicityModel:
    """Fit on at most ``rows`` labelled documents, drawn by a hash of their ids."""
    sample = labelled_texts(docs, labels, label, rows).orderBy(F.xxhash64("text")).collect()
    return train([text for text, _ in sample], np.array([label for _, label in sample], dtype=np.int64))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """``score`` (0 to 1) and ``spans`` (``start`` and ``end`` in code points) of a
    text. Null and empty texts have no spans and the score of a text without
    any toxic word."""
    found_type = pa.struct([("score", pa.float64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])

    @F.arrow_udf("score double, spans array<struct<start int, end int>>")
    @tidy
    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found: list[dict] = [{}] * len(texts)
            for run in _runs(texts):
                scores, spans = judge(model, texts.take(pa.array(run)).to_pylist())
                for i, score, places in zip(run, scores, spans, strict=True):
                    found[i] = {"score": score, "spans": [{"start": a, "end": b} for a, b in places]}
            yield pa.array(found, found_type)

    return judged(text)
