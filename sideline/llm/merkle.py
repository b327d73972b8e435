"""A Merkle manifest of a dataset: digests that prove what each row held.

Every row has a leaf digest. Within a group, runs of ``FAN_OUT`` consecutive nodes are
hashed to a node of the next level until one is left, the group's root; the roots of all
groups are hashed likewise to the root of the dataset. At each level, lag and lead columns
give every node its siblings, and the first node of a run, which sees all others ahead,
makes the parent. The siblings on the way up are a row's proof: folding them
with the row's digest gives the root again, unless the row was changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sideline.session import materialize

FAN_OUT = 16
# Nodes that one window holds: whole runs, and few enough for a small task.
WINDOW_NODES = 16 * FAN_OUT


def _framed(value: Column) -> Column:
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values, each as its length in bytes, a colon and its text, or as
    ``-`` if null: no two different rows are written alike."""
    return F.sha2(F.concat(*map(_framed, values)).cast("binary"), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings in ``path``."""
    return F.aggregate(path, leaf, lambda node, run: F.sha2(F.concat(run["left"], node, run["right"]).cast("binary"), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings in ``path``, from the leaf's own up to the root's."""
    return F.sha2(F.array_join(F.transform(path, lambda run: F.concat(run["left"], run["right"])), "").cast("binary"), 256)


def build_manifest(leaves: DataFrame, id_col: str = "doc_id", group_col: str = "source", leaf_col: str = "leaf") -> DataFrame:
    """One row per row of ``leaves``: ``row`` (all its columns), the group's ``subroot``, the
    dataset's ``root`` and ``path``, an array of the siblings ``left`` and ``right`` of the row
    and of the nodes above it, for ``fold``.

    Within a group rows ascend by id, null first; rows that share an id by their leaf. Groups
    ascend bytewise, null first. A single row is its group's root, and an empty table has
    no rows. Leaves must not be null."""
    rows = leaves.select(F.struct("*").alias("row"), F.col(group_col).alias("source"), F.col(id_col).alias("id"), F.col(leaf_col).alias("hash"))
    # Ranges are drawn in a pass of their own; written digests spare hashing the rows again.
    rows = materialize(rows.withColumn("grp", _framed(F.col("source"))), "merkle-digests")
    nodes = _numbered(rows, "source", "id", "hash")
    levels = _climb(nodes)
    groups = levels[-1].where("at = 0").select("grp", "hash").join(nodes.where("at = 0").select("grp", "source"), "grp")
    groups = groups.select(F.lit("").alias("grp"), F.struct(F.col("grp").alias("name"), F.col("hash").alias("subroot")).alias("row"), "source", "hash")
    upper = _climb(_numbered(groups, "source"))
    top = upper[-1].select("grp", F.lit(0).alias("at"), F.struct(F.col("hash").alias("root")).alias("top"), F.expr("cast(array() as array<struct<left: string, right: string>>)").alias("path"))
    groups = _descend(upper, top)
    tops = groups.select(F.col("row.name").alias("grp"), F.lit(0).alias("at"), F.struct("row.subroot", "top.root").alias("top"), "path")
    return _descend(levels, tops).select("row", "top.subroot", "top.root", "path")


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``at``, a row's place in its ``grp`` from 0, and the group's size ``n``. Rows are
    dealt by ranges of ``order`` (null first), so a large group is spread over many tasks."""
    by = [F.col(name).asc_nulls_first() for name in order]
    ranged = rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("line", F.monotonically_increasing_id())
    # The upper bits of a line number are those of its task.
    ranged = materialize(ranged.withColumn("part", F.shiftright("line", 33)), "merkle-leaves")
    parts = ranged.groupBy("grp", "part").agg(F.min("line").alias("first"), F.count("*").alias("rows"))
    group = Window.partitionBy("grp")
    earlier = F.sum("rows").over(group.orderBy("part")) - F.col("rows")
    parts = parts.select("grp", "part", (earlier - F.col("first")).alias("shift"), F.sum("rows").over(group).alias("n"))
    return ranged.join(parts, ["grp", "part"]).withColumn("at", F.col("line") + F.col("shift")).drop("line", "part", "shift")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add the digests before (``left``) and after (``right``) each node in its run."""
    slot = F.col("at") % FAN_OUT
    run = F.least(F.lit(FAN_OUT), F.col("n") - F.col("at") + slot)
    window = Window.partitionBy("grp", "block").orderBy("at")
    left = [F.when(slot >= k, F.lag("hash", k).over(window)) for k in range(FAN_OUT - 1, 0, -1)]
    right = [F.when(slot + k < run, F.lead("hash", k).over(window)) for k in range(1, FAN_OUT)]
    nodes = nodes.withColumn("block", F.floor(F.col("at") / WINDOW_NODES))
    return nodes.withColumns({"left": F.concat_ws("", *left), "right": F.concat_ws("", *right)}).drop("block")


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The levels above and with ``nodes``, up to one node in each group. A group that is
    down to one node earlier keeps it."""
    levels, most = [nodes], nodes.agg(F.max("n")).first()[0] or 0
    while most > 1:
        parent = F.when(F.col("n") > 1, F.sha2(F.concat("hash", "right").cast("binary"), 256)).otherwise(F.col("hash"))
        first = _with_siblings(levels[-1]).where(F.col("at") % FAN_OUT == 0)
        above = first.select("grp", F.floor(F.col("at") / FAN_OUT).alias("at"), F.ceil(F.col("n") / FAN_OUT).alias("n"), parent.alias("hash"))
        levels.append(materialize(above, "merkle-level"))
        most = -(-most // FAN_OUT)
    return levels


def _descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest of ``levels`` with the ``top`` of each group and the whole ``path``."""
    found = levels[-1].join(tops.drop("at"), "grp")
    for level in reversed(levels[:-1]):
        above = found.select("grp", F.col("at").alias("above"), "top", F.col("path").alias("rest"))
        own = F.when(F.col("n") > 1, F.array(F.struct("left", "right"))).otherwise(F.array())
        found = _with_siblings(level).withColumn("above", F.floor(F.col("at") / FAN_OUT)).join(above, ["grp", "above"])
        found = found.withColumn("path", F.concat(own, "rest")).drop("rest", "above", "left", "right")
    return found
