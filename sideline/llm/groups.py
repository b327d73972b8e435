"""Comparing all members of a group with each other, in blocks of bounded size.

A group may hold a large share of all rows, so it never meets in one task. It is
dealt into blocks, and each pair of blocks becomes a task group of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.llm.words import tidy
from sideline.session import materialize

PAIR_KEYS = ["grp", "low", "high"]


def block_pairs(members: DataFrame, block_rows: int) -> DataFrame:
    """Deal each group of ``members`` (columns ``grp``, ``node`` and others) to
    pairs of blocks.

    Adds ``block`` and the pair ``low <= high``: any two members of a group share
    at least one pair, and exactly one if members of one block are compared only
    where ``low = high``. Groups of one member are left out."""
    sizes = materialize(members.groupBy("grp").agg(F.count("*").alias("members")).where("members > 1"), "group-sizes")
    blocks = F.ceil(F.col("members") / block_rows)
    dealt = members.join(sizes, "grp").withColumn("blocks", blocks)
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop(
        "members", "blocks", "other"
    )


def map_block_pairs(pairs: DataFrame, compare: Callable[[pd.DataFrame], dict], schema: str) -> DataFrame:
    """Apply ``compare`` to the rows of each block pair. It returns columns of
    equal length. Many small pairs share one Arrow batch."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for frame in frames:
            frame = frame if held is None else pd.concat([held, frame], ignore_index=True)
            keys = frame[PAIR_KEYS].to_numpy()
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1)]
            found = [compare(frame.iloc[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
            held = frame.iloc[cuts[-1] :]
            if found:
                yield joined(found)
        if held is not None and len(held):
            yield joined([compare(held)])

    def joined(found: list[dict]) -> pd.DataFrame:
        return pd.DataFrame({name: np.concatenate([f[name] for f in found]) for name in found[0]})

    return pairs.repartition(*PAIR_KEYS).sortWithinPartitions(*PAIR_KEYS).mapInPandas(tidy(run), schema)


def stars(nodes: np.ndarray, linked: np.ndarray) -> dict:
    """Link each node to the smallest node it can reach over the square boolean
    matrix ``linked``: as many rows as nodes at most, not one a link."""
    order = np.argsort(nodes, kind="stable")
    linked = linked[np.ix_(order, order)]
    np.fill_diagonal(linked, True)
    root = linked.argmax(axis=1)
    while True:
        nearer = np.where(linked, root, len(root)).min(axis=1)
        nearer = nearer[nearer]
        if (nearer == root).all():
            break
        root = nearer
    nodes = nodes[order]
    moved = nodes[root] != nodes
    return {"node": nodes[moved], "root": nodes[root][moved]}
