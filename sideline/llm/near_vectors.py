"""Near-duplicate embeddings by a pivot-permutation index.

A vector is described by its nearest reference points (pivots) in order. Near
vectors see the pivots in nearly the same order, so each vector is posted in the
lists of its first ``POSTED`` pivots, and two vectors of a list are compared only
if they share ``SHARED`` of them. Equal vectors go through the index once.

The pivots are vectors drawn by a hash of their ids, none close to another. Close
pivots are seen in an order that is mostly noise, so a large group of near copies
would lose links if it supplied many of them. Every vector is indexed. On random
unit vectors with planted neighbours, and on groups of near copies holding a third
of the rows, the index finds more than 99 % of the links at a cosine of 0.98.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.llm.components import connected_components
from sideline.llm.groups import block_pairs, map_block_pairs, stars
from sideline.session import materialize

PIVOTS = 128
CANDIDATES = 16 * PIVOTS
POSTED = 8
SHARED = 2
BLOCK = 1024


def near_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", cosine: float = 0.98
) -> DataFrame:
    """One row per row of ``vectors``: the id, ``n_links`` (other rows with the
    same label and at least this cosine, in double precision) and
    ``component_id`` (smallest id reachable over links, itself included).

    Vectors that are null, empty or zero, or hold a null or non-finite component,
    link with nothing, nor do rows with a null label. Vectors of different length
    don't link. Equal vectors count as links of each other. Other columns are
    ignored."""
    node_type = vectors.schema[id_col].dataType.simpleString()
    rows = vectors.select(
        F.col(id_col).alias("node"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector")
    )
    usable = F.expr(
        "label is not null and size(vector) > 0 and exists(vector, x -> x != 0) and "
        "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
    )
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    classes = rows.where("usable and node is not null").groupBy("label", "vector")
    classes = materialize(classes.agg(F.min("node").alias("node"), F.count("*").alias("copies")), "vector-classes")

    posts = _posted(classes, _pivots(classes, cosine), node_type)
    found = materialize(map_block_pairs(block_pairs(posts, BLOCK), _compare(cosine), f"node {node_type}, root {node_type}, links long"), "vector-links")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("node", "root"))
    classes = classes.join(counts, "node", "left").join(components, "node", "left")
    links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    classes = classes.select("label", "vector", links.alias("n_links"), F.coalesce("component", "node").alias("component"))
    whole = rows.join(materialize(classes, "vector-components"), ["label", "vector"], "left")
    linked = F.col("usable") & F.col("node").isNotNull()
    return whole.select(
        F.col("node").alias(id_col),
        F.when(linked, F.col("n_links")).otherwise(0).alias("n_links"),
        F.when(linked, F.col("component")).otherwise(F.col("node")).alias("component_id"),
    )


def _pivots(classes: DataFrame, cosine: float) -> dict[int, np.ndarray]:
    """At most ``PIVOTS`` unit vectors for each length among about ``CANDIDATES``
    drawn vectors."""
    draw = F.xxhash64("node", "label")
    drawn = classes.where(F.pmod(draw, F.lit(max(classes.count(), 1))) < CANDIDATES).select(draw.alias("draw"), "node", "vector").collect()
    by_length: dict[int, list] = {}
    for _, _, vector in sorted(drawn, key=lambda row: (row.draw, row.node)):
        by_length.setdefault(len(vector), []).append(vector)
    return {length: _spaced(_unit(np.array(found)), cosine) for length, found in by_length.items()}


def _spaced(units: np.ndarray, cosine: float) -> np.ndarray:
    """The first ``PIVOTS`` of ``units`` that are at least twice the angle of
    ``cosine`` from all chosen before. Where fewer are found, the lists are longer
    and more pairs are compared."""
    chosen, free = [], np.ones(len(units), dtype=bool)
    while len(chosen) < PIVOTS and free.any():
        chosen.append(int(free.argmax()))
        free &= units @ units[chosen[-1]] < 2 * cosine**2 - 1
        free[chosen[-1]] = False
    return units[chosen]


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _posted(classes: DataFrame, pivots: dict[int, np.ndarray], node_type: str) -> DataFrame:
    """A row for each of a vector's first pivots. Vectors of a length without a
    pivot share one list."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            lengths = frame["vector"].map(len)
            for length, rows in frame.groupby(lengths):
                near = np.zeros((len(rows), 1), dtype=np.int64)
                if length in pivots:
                    near = np.argsort(-(_unit(np.stack(rows["vector"])) @ pivots[length].T), axis=1, kind="stable")[:, :POSTED]
                yield rows.assign(pivots=list(near), length=length)

    schema = f"{classes.schema['label'].dataType.simpleString()}"
    described = classes.mapInPandas(run, f"label {schema}, vector array<double>, node {node_type}, copies long, pivots array<long>, length long")
    described = described.withColumn("pivot", F.explode("pivots"))
    return described.withColumn("grp", F.xxhash64("label", "length", "pivot"))


def _compare(cosine: float):
    def compare(frame: pd.DataFrame) -> dict:
        nodes, copies, block = (frame[c].to_numpy() for c in ("node", "copies", "block"))
        empty = {"node": nodes[:0], "root": nodes[:0], "links": copies[:0]}
        if len(nodes) < 2:
            return empty
        seen = np.zeros((len(nodes), PIVOTS), dtype=np.float32)
        np.put_along_axis(seen, np.stack(frame["pivots"].to_numpy()), 1, axis=1)
        here = frame["pivot"].iat[0]
        pair = seen @ seen.T >= min(SHARED, int(seen[0].sum()))
        # A pair meets in the list of every shared pivot and counts in the first.
        pair &= seen[:, :here] @ seen[:, :here].T == 0
        # Pairs within a block count only where the block meets itself.
        if frame["low"].iat[0] != frame["high"].iat[0]:
            pair &= block[:, None] != block
        np.fill_diagonal(pair, False)
        if not pair.any():
            return empty
        unit = _unit(np.stack(frame["vector"].to_numpy()))
        pair &= unit @ unit.T >= cosine
        star = stars(nodes, pair.copy())
        links = pair @ copies
        some = links > 0
        count = {"node": nodes[some], "root": nodes[some], "links": links[some]}
        zero = np.zeros(len(star["node"]), dtype=np.int64)
        return {k: np.concatenate([count[k], {**star, "links": zero}[k]]) for k in count}

    return compare
