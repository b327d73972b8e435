"""Near-duplicate texts by an inverted join of MinHash coordinates.

Two texts are linked if the Jaccard similarity of their word-shingle sets reaches
a threshold. A signature holds one minimum for each of ``COORDINATES`` hash
functions, and two texts agree in a coordinate with the probability of their
similarity. Linked pairs therefore agree in at least ``least_matches`` of them,
but for a chance of ``MISS``. The steps:

1. One pass over the texts gives each a set size, a set digest and a signature.
   Texts with equal sets form a class; only its smallest id goes on.
2. Classes are posted under their coordinate-value pairs. Values that nobody
   shares are dropped, and so are texts with too few shared ones. Of the rest a
   text needs posting only under its rarest: the lists of very common values
   are skipped, without losing a pair.
3. Texts of one list that agree often enough are joined into clusters, comparing
   signatures in blocks. Lists with the same members are merged once.
4. Inside each cluster, the full shingle sets confirm or reject every pair.

Blocks report which texts hang together, never their pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.llm.components import connected_components
from sideline.llm.groups import block_pairs, map_block_pairs, stars
from sideline.llm.words import WordHasher, each_text, mix, shingles, tidy
from sideline.session import materialize

COORDINATES = 64
MISS = 1e-6
SIGNATURE_BLOCK = 512
SET_BLOCK = 256
SETS_TOGETHER = 512


def least_matches(similarity: float, coordinates: int = COORDINATES, miss: float = MISS) -> int:
    """The most agreeing coordinates that can be asked for while missing a pair
    of exactly ``similarity`` with a chance of ``miss`` at most."""
    below = 0.0
    for matches in range(coordinates + 1):
        below += math.comb(coordinates, matches) * similarity**matches * (1 - similarity) ** (coordinates - matches)
        if below > miss:
            return max(matches, 1)
    return coordinates


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """One row per row of ``docs``: the id, ``n_shingles`` and ``component_id``,
    the smallest id reachable over links.

    Null, empty and blank texts have no shingles and link with nothing. A text
    shorter than a shingle is one shingle. Rows that share an id count as one
    document. Rows with a null id keep it and get the component of the texts
    that equal theirs, or null. Other columns are ignored."""
    node_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("node"), F.col(text_col).alias("text"))
    marked = materialize(_signatures(texts, node_type, shingle_words), "signatures")
    classes = marked.where("n_shingles > 0 and node is not null").groupBy("set_key")
    classes = classes.agg(F.min("node").alias("node"), F.first("signature").alias("signature"))
    classes = materialize(classes, "classes")

    clusters = materialize(_clusters(classes, node_type, least_matches(similarity)), "clusters")
    sets = texts.join(clusters.select("node").distinct(), "node").select("text")
    sets = _shingle_sets(sets, shingle_words).join(clusters, "set_key")
    ratio = Fraction(similarity).limit_denominator(1_000_000)
    links = map_block_pairs(block_pairs(sets, SET_BLOCK), _confirm(ratio), f"node {node_type}, root {node_type}")
    # Classes that share an id are one document, so they hang together too.
    found = connected_components(links)
    classes = classes.join(found, "node", "left").select("set_key", F.coalesce("component", "node").alias("component"))
    whole = marked.drop("signature").join(materialize(classes, "class-components"), "set_key", "left")
    component = F.coalesce("component", "node").alias("component_id")
    return whole.select(F.col("node").alias(id_col), "n_shingles", component)


def _hash_functions() -> tuple[np.ndarray, np.ndarray]:
    seeds = mix(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64)).astype(np.uint32)
    return seeds[:COORDINATES] | np.uint32(1), seeds[COORDINATES:]


def _set_key(hashes: np.ndarray) -> bytes:
    """A 128-bit digest of a set of hashes."""
    return np.array([hashes.sum(dtype=np.uint64), mix(hashes).sum(dtype=np.uint64)]).tobytes()


def _text_shingles(texts, shingle_words: int) -> Iterator[np.ndarray]:
    for block in WordHasher().blocks(texts):
        for a, b in zip(block.first, block.first[1:], strict=False):
            yield shingles(block.hashes[a:b], shingle_words)


def _signatures(texts: DataFrame, node_type: str, shingle_words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times, plus = _hash_functions()
        place = np.arange(COORDINATES, dtype=np.int64) << 32
        for batch in batches:
            sizes, keys = [], []
            least = np.full((batch.num_rows, COORDINATES), 2**32 - 1, dtype=np.uint32)
            for row, found in enumerate(_text_shingles(each_text(batch["text"]), shingle_words)):
                sizes.append(len(found))
                keys.append(_set_key(found))
                short = (found >> np.uint64(32)).astype(np.uint32)[:, None]
                for k in range(0, len(short), 4096):
                    np.minimum(least[row], (short[k : k + 4096] * times + plus).min(axis=0), out=least[row])
            starts = np.arange(0, least.size + 1, COORDINATES, dtype=np.int32)
            signature = pa.ListArray.from_arrays(starts, (least.astype(np.int64) | place).ravel())
            columns = [batch["node"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), signature]
            yield pa.RecordBatch.from_arrays(columns, ["node", "n_shingles", "set_key", "signature"])

    return texts.mapInArrow(tidy(run), f"node {node_type}, n_shingles long, set_key binary, signature array<long>")


def _shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SETS_TOGETHER):
                found = list(_text_shingles(each_text(batch["text"].slice(start, SETS_TOGETHER)), shingle_words))
                columns = {"set_key": pa.array(map(_set_key, found), pa.binary()), "hashes": pa.array([x.tobytes() for x in found], pa.binary())}
                yield pa.RecordBatch.from_pydict(columns)

    return texts.mapInArrow(tidy(run), "set_key binary, hashes binary").dropDuplicates(["set_key"])


def _clusters(classes: DataFrame, node_type: str, least: int) -> DataFrame:
    """``set_key``, ``node`` and cluster ``grp`` of every class that may have a
    partner: some other class with ``least`` equal coordinates."""
    posts = classes.select("set_key", F.explode("signature").alias("value"))
    shared = posts.groupBy("value").agg(F.count("*").alias("uses")).where("uses > 1")
    ranked = posts.join(materialize(shared, "shared-values"), "value").groupBy("set_key")
    ranked = ranked.agg(F.sort_array(F.collect_list(F.struct("uses", "value"))).alias("ranked"))
    rarest = F.slice(F.col("ranked.value"), F.lit(1), F.size("ranked") - (least - 1))
    posts = materialize(ranked.where(F.size("ranked") >= least).select("set_key", F.explode(rarest).alias("value")), "posts")

    members = [F.count("*").alias("n"), F.bit_xor(F.xxhash64("set_key")).alias("all"), F.min("set_key").alias("one")]
    lists = posts.groupBy("value").agg(*members).where("n > 1")
    lists = materialize(lists.groupBy("n", "all", "one").agg(F.min("value").alias("value")).select("value"), "lists")
    posts = posts.join(lists, "value").join(classes, "set_key")
    posts = posts.select(F.col("value").alias("grp"), "node", "signature")

    def compare(frame: pd.DataFrame) -> dict:
        values = np.stack(frame["signature"].to_numpy())
        equal = np.zeros((len(values), len(values)), dtype=np.uint8)
        for column in values.T:
            equal += column[:, None] == column
        return stars(frame["node"].to_numpy(), equal >= least)

    links = map_block_pairs(block_pairs(posts, SIGNATURE_BLOCK), compare, f"node {node_type}, root {node_type}")
    found = connected_components(links).withColumnRenamed("component", "grp")
    return classes.join(found, "node").select("set_key", "node", "grp")


def _confirm(ratio: Fraction):
    """Compare full sets: shared elements are counted by products of 0/1 blocks."""

    def compare(frame: pd.DataFrame) -> dict:
        sets = [np.frombuffer(x, dtype=np.uint64) for x in frame["hashes"]]
        sizes = np.array([len(x) for x in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, place, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner, place = owner[uses[place] > 1], place[uses[place] > 1]
        order = np.argsort(place, kind="stable")
        owner, place = owner[order], place[order]
        place = np.cumsum(np.diff(place, prepend=place[:1]) != 0)
        both = np.zeros((len(sets), len(sets)), dtype=np.int64)
        width = 8192
        for start in range(0, int(place[-1]) + 1 if len(place) else 0, width):
            a, b = np.searchsorted(place, [start, start + width])
            held = np.zeros((len(sets), min(width, int(place[-1]) + 1 - start)), dtype=np.float32)
            held[owner[a:b], place[a:b] - start] = 1
            both += (held @ held.T).astype(np.int64)
        either = sizes[:, None] + sizes - both
        return stars(frame["node"].to_numpy(), both * ratio.denominator >= either * ratio.numerator)

    return compare
