"""Mixing sources to target weights, to the word.

A source's share of the budget is met by exact subset sums. Documents are counted
by length. Every length gives its even share, rounded up or down by a seeded draw,
and a bounded knapsack over the documents left fills the rest. If it misses the
target, it gets a larger part of the budget, up to all of it. Which documents of a
length are taken is drawn by a seeded hash, so reruns agree. Only counts by length
meet in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sideline.session import materialize

WEIGHTS = (3, 1, 2)
BUDGET = 1.5
MOST_COPIES = 2
SEED = 17
DRAW_BUCKETS = 256
KNAPSACK_WORDS = 1 << 16
MOST_KNAPSACK_WORDS = 1 << 25


def count_words(text: Column) -> Column:
    """Runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t\n\x0B\f\r]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], budget: float, most_copies: int) -> DataFrame:
    """``source``, its number ``source_no``, ``source_size`` and ``target``.

    The budget is shared by weight, but no source gets more than ``most_copies``
    times its size. So every target is its weight times one common level, or its
    limit; filling up the sources in the order in which they reach their limits
    gives that level. There is one row a source."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") - 1) % len(weights) + 1)
    sources = sources.withColumn("source_no", number).withColumn("weight", weight.cast("double"))
    sources = sources.withColumn("limit", F.col("source_size") * float(most_copies))
    whole = Window.partitionBy()
    order = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    left = F.sum("source_size").over(whole) * budget - F.sum("limit").over(order) + F.col("limit")
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    sources = sources.withColumn("level", left / open_weight)
    target = F.least(F.col("limit"), F.max("level").over(whole) * F.col("weight"))
    return sources.select("source", "source_no", "source_size", target.alias("target"))


def fill(lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = SEED) -> np.ndarray:
    """How many documents of each length to take so that their lengths add up to
    ``budget``, or as near below it as any choice comes. No count is exceeded.

    A budget above ``MOST_KNAPSACK_WORDS`` that no draw meets exactly is filled as
    near as the knapsack over that many words comes."""
    if budget >= int((lengths * counts).sum()):
        return counts.copy()
    draws = np.random.default_rng(seed % (1 << 64))
    least = budget % int(np.gcd.reduce(lengths[counts > 0]))
    best, best_left, words = np.zeros_like(counts), budget, KNAPSACK_WORDS
    while True:
        take = _even_share(lengths, counts, budget, words, draws)
        take += _knapsack(lengths, counts - take, budget - int((lengths * take).sum()), draws)
        left = budget - int((lengths * take).sum())
        if left < best_left:
            best, best_left = take, left
        if best_left <= least or words >= min(budget, MOST_KNAPSACK_WORDS):
            return best
        words *= 8


def _even_share(lengths: np.ndarray, counts: np.ndarray, budget: int, spare: int, draws: np.random.Generator) -> np.ndarray:
    """About the same share of each length, ``spare`` words short of ``budget``.
    What rounding a length adds or leaves is made up for by the shorter ones."""
    take, open_words, rest = np.zeros_like(counts), budget - spare, int((lengths * counts).sum())
    for i in np.argsort(-lengths, kind="stable"):
        length, count = int(lengths[i]), int(counts[i])
        if open_words <= 0 or not length * count:
            continue
        share = count * min(1.0, open_words / rest)
        take[i] = min(int(share + draws.random()), count, (open_words + spare) // length)
        open_words -= int(take[i]) * length
        rest -= count * length
    return take


def _knapsack(lengths: np.ndarray, counts: np.ndarray, budget: int, draws: np.random.Generator) -> np.ndarray:
    """Bounded subset sum. Bit s of ``reached`` says that a sum s can be made;
    ``last`` holds the item that made it first. Items come in drawn order, so no
    length is preferred."""
    items = []
    for i in np.flatnonzero((counts > 0) & (lengths > 0) & (lengths <= budget)):
        rest, part = min(int(counts[i]), budget // int(lengths[i])), 1
        while rest:
            part = min(part, rest)
            items.append((i, part))
            rest, part = rest - part, part * 2
    draws.shuffle(items)
    reached, mask = 1, (1 << (budget + 1)) - 1
    last = np.zeros(budget + 1, dtype=np.int32)
    for number, (i, part) in enumerate(items):
        new = (reached << (part * int(lengths[i]))) & mask & ~reached
        if new:
            bits = np.frombuffer(new.to_bytes(budget // 8 + 1, "little"), dtype=np.uint8)
            last[np.flatnonzero(np.unpackbits(bits, bitorder="little"))] = number
            reached |= new
        if reached >> budget:
            break
    take, at = np.zeros_like(counts), reached.bit_length() - 1
    while at:
        i, part = items[last[at]]
        take[i] += part
        at -= part * int(lengths[i])
    return take


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
    weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET, most_copies: int = MOST_COPIES, seed: int = SEED,
) -> DataFrame:
    """One row per row of ``docs``: the id, ``size`` in words, ``source_size``,
    ``target`` of the source and ``copies``, how often the mix takes the document.

    Sources weigh ``weights`` in turn, by code point, null last, and share
    ``budget`` times all words. A document without words is never taken. Rows that
    share an id are drawn one by one; a null id is an id like any other. Other
    columns are ignored."""
    sizes = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), count_words(F.col(text_col)).alias("size"))
    sizes = materialize(sizes, "sizes")
    sources = materialize(source_targets(sizes, weights, budget, most_copies), "sources")
    draw = F.xxhash64(F.lit(seed), "id")
    rows = sizes.join(sources, sizes["source"].eqNullSafe(sources["source"])).drop("source")
    rows = rows.withColumns({"draw": draw, "bucket": F.pmod(draw, F.lit(DRAW_BUCKETS))})

    def plan(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("size")
        lengths, counts = frame["size"].to_numpy(), frame["docs"].to_numpy()
        total, target = int((lengths * counts).sum()), round(frame["target"].iat[0])
        full = min(target // total, most_copies) if total else 0
        rest = target - full * total if full < most_copies else 0
        draw = seed + int(frame["source_no"].iat[0])
        taken = full * counts + (fill(lengths, counts, rest, draw) if total else 0)
        # With all documents in, a few very long ones may leave no way to the target.
        if min(target, most_copies * total) - int((lengths * taken).sum()) > target / 1000:
            taken = max(taken, fill(lengths, most_copies * counts, target, draw), key=lambda t: int((lengths * t).sum()))
        return frame.assign(full=taken // counts, picked=taken % counts)[["source_no", "size", "full", "picked"]]

    lengths = rows.where("size > 0").groupBy("source_no", "size").agg(F.count("*").alias("docs"), F.first("target").alias("target"))
    plans = lengths.groupBy("source_no").applyInPandas(plan, "source_no int, size long, full long, picked long")
    # Whole buckets of a length are taken in turn; only the last one is ranked.
    buckets = rows.groupBy("source_no", "size", "bucket").agg(F.count("*").alias("docs"))
    earlier = F.sum("docs").over(Window.partitionBy("source_no", "size").orderBy("bucket")) - F.col("docs")
    buckets = buckets.withColumn("earlier", earlier).join(materialize(plans, "length-plans"), ["source_no", "size"])
    buckets = buckets.select("source_no", "size", "bucket", "full", (F.col("picked") - F.col("earlier")).alias("open"))
    keys = ["source_no", "size", "bucket"]
    rows = rows.join(materialize(buckets, "drawn-buckets"), keys, "left")
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("draw", "id"))
    copies = F.coalesce(F.col("full") + (rank <= F.col("open")).cast("long"), F.lit(0))
    return rows.select(F.col("id").alias(id_col), "size", "source_size", "target", copies.alias("copies"))
