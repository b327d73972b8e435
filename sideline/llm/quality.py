"""Text quality by compression.

Two zstandard dictionaries are trained, one on good and one on bad text. A text
that packs better with the good one reads like good text. The difference of the
packed sizes, over the size of the text, is calibrated to a probability on
labelled texts that neither dictionary has seen. Texts are packed in windows, so that the
dictionaries count all along a long text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sideline.llm.samples import labelled_texts

LABELLED_ROWS = 12_000
WINDOW = 512
DICTIONARY_WINDOWS = 10_000
DICTIONARY_BYTES = 110 << 10
LEVEL = 3


class QualityModel(NamedTuple):
    good: bytes
    bad: bytes
    slope: float
    offset: float


def _windows(text: str | None) -> list[bytes]:
    data = (text or "").encode()
    return [data[k : k + WINDOW] for k in range(0, len(data), WINDOW)]


class _Scale:
    """Packed sizes of a text with either dictionary."""

    def __init__(self, good: bytes, bad: bytes):
        self._pack = [self._packer(data) for data in (good, bad)]

    @staticmethod
    def _packer(data: bytes):
        if not data:
            return zstandard.ZstdCompressor(LEVEL).compress
        made = zstandard.ZstdCompressionDict(data)
        made.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(dict_data=made, write_checksum=False, write_dict_id=False).compress

    def difference(self, text: str | None) -> float:
        """Bytes that the good dictionary saves over the bad one, a byte of text."""
        windows = _windows(text)
        good, bad = (sum(len(pack(w)) for w in windows) for pack in self._pack)
        return (bad - good) / max(1, sum(map(len, windows)))


def _dictionary(windows: list[bytes]) -> bytes:
    """A trained dictionary, or the windows themselves if they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, windows).as_bytes()
    except zstandard.ZstdError:
        return b"".join(windows)[:DICTIONARY_BYTES]


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = LABELLED_ROWS) -> QualityModel:
    """Fit on at most ``rows`` labelled documents: half of them for the
    dictionaries (``DICTIONARY_WINDOWS`` windows of each class), half to calibrate.
    Without labelled documents every text scores 0.5."""
    sample = labelled_texts(docs, labels, label, rows).withColumn("part", F.pmod(F.xxhash64("text"), F.lit(2)))

    def windows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            cut = frame.assign(window=frame["text"].map(_windows)).explode("window").dropna(subset=["window"])
            yield cut[["label", "window"]]

    cut = sample.where("part = 0").mapInPandas(windows, "label int, window binary")
    held = [
        [bytes(w) for (w,) in cut.where(F.col("label") == k).select("window").orderBy(F.xxhash64("window")).limit(DICTIONARY_WINDOWS).collect()]
        for k in (1, 0)
    ]
    good, bad = map(_dictionary, held)

    def differences(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scale = _Scale(good, bad)
        for frame in frames:
            yield pd.DataFrame({"x": frame["text"].map(scale.difference).astype(float), "label": frame["label"]})

    seen = sample.where("part = 1").mapInPandas(differences, "x double, label int").toPandas()
    slope, offset = _logistic(seen["x"].to_numpy(), seen["label"].to_numpy())
    return QualityModel(good, bad, slope, offset)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton steps with a weak prior."""
    if not len(x):
        return 0.0, 0.0
    scale = x.std() or 1.0
    columns, weights = np.column_stack([x / scale, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-columns @ weights))
        slope = columns.T @ (p - y) + 1e-2 * weights
        curve = (columns * (p * (1 - p))[:, None]).T @ columns + 1e-2 * np.eye(2)
        weights = weights - np.linalg.solve(curve, slope)
    return float(weights[0] / scale), float(weights[1])


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability that a text is good. Null and empty texts show no difference
    and get the score of a text midway between the dictionaries."""
    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        good, bad, slope, offset = model
        scale = _Scale(good, bad)
        for texts in batches:
            x = np.array([scale.difference(text) for text in texts], dtype=float)
            yield pd.Series(1 / (1 + np.exp(-(slope * x + offset))))

    return run(text)
