"""Dropping lines that repeat across documents, reversibly.

The state is a table of references: the line keys of each document. Exact counts
per key follow from it, so documents can be added and removed in any order and
the result is that of the documents that are left. In front of the counts stand
cuckoo filters, sharded by key, of the keys whose lines are to go. Most lines are
told apart by a probe, and only the others are looked up in the exact table. As
fingerprints can be deleted, a change of documents touches only the shards that
its keys fall in.

A key is the MD5 digest of a line without the ASCII white space at its ends and
with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.llm.cuckoo import CuckooFilter
from sideline.llm.sides import sent_if_small
from sideline.llm.words import each_text, tidy
from sideline.session import materialize

MIN_CHARS = 20
MIN_DOCS = 3
SHARD_KEYS = 1 << 16
BROADCAST_BYTES = 32 << 20
PROBED_ROWS = 1 << 18
TEXTS_TOGETHER = 512
_SPACE = " \t\n\x0b\x0c\r"
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def line_key(line: str, min_chars: int = MIN_CHARS) -> bytes | None:
    """The key of a line, or None below ``min_chars`` code points."""
    bare = line.strip(_SPACE)
    if len(bare) < min_chars:
        return None
    return md5(bare.encode("utf-8", "surrogatepass").translate(_LOWER), usedforsecurity=False).digest()


def references(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc_id`` and the distinct line ``keys`` of each document that has any.
    Rows with a null id are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_TOGETHER):
                part = batch.slice(start, TEXTS_TOGETHER)
                keys = [list({line_key(x, min_chars) for x in (text or "").split("\n")} - {None}) for text in each_text(part["text"])]
                rows = pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "keys": pa.array(keys, pa.list_(pa.binary()))})
                yield rows.filter(pa.array([bool(k) for k in keys], pa.bool_()))

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    return rows.mapInArrow(tidy(run), f"doc_id {docs.schema[id_col].dataType.simpleString()}, keys array<binary>")


def merge_repeated_ids(refs: DataFrame) -> DataFrame:
    """One row for each ``doc_id``, so that rows that share one count as one document."""
    repeated = materialize(refs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    merged = refs.join(repeated, "doc_id").groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list("keys"))).alias("keys"))
    return refs.join(repeated, "doc_id", "left_anti").unionByName(merged)


def add_documents(refs: DataFrame, new: DataFrame) -> DataFrame:
    """References after inserting those of other documents; a known id is replaced."""
    return remove_documents(refs, new).unionByName(new)


def remove_documents(refs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """References without the documents whose ``doc_id`` is listed."""
    return refs.join(doc_ids.select("doc_id"), "doc_id", "left_anti")


def repeated_keys(refs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Exact counts of the keys found in at least ``min_docs`` documents, with the
    largest id, which keeps its lines. Counts are combined before the shuffle."""
    uses = refs.select("doc_id", F.explode("keys").alias("key")).groupBy("key")
    return uses.agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper")).where(F.col("n_docs") >= min_docs)


def build_filters(repeated: DataFrame, shards: int) -> DataFrame:
    """One cuckoo filter for each shard of the repeated keys."""
    return change_filters(None, repeated, None, shards)


def change_filters(filters: DataFrame | None, added: DataFrame, removed: DataFrame | None, shards: int) -> DataFrame:
    """Filters after some keys began and others ceased to repeat. Shards without
    a change are passed on as they are."""
    changes = added.select("key", F.lit(True).alias("holds"))
    if removed is not None:
        changes = changes.union(removed.select("key", F.lit(False)))
    changes = changes.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards)))
    filters = changes.sparkSession.createDataFrame([], "shard long, filter binary") if filters is None else filters

    def change(old: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
        shard = (old if len(old) else keys)["shard"].iat[0]
        held = CuckooFilter.from_bytes(old["filter"].iat[0]) if len(old) else CuckooFilter(len(keys))
        held.remove(list(keys["key"][~keys["holds"]]))
        held.add(list(keys["key"][keys["holds"]]))
        return pd.DataFrame({"shard": [shard], "filter": [held.to_bytes()]})

    return filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(change, "shard long, filter binary")


def may_repeat(refs: DataFrame, filters: DataFrame, shards: int) -> DataFrame:
    """``doc_id`` and ``key`` of the references that the filters let pass.

    The filters go to every task while they are below ``BROADCAST_BYTES``.
    Beyond that each filter meets the references of its shard."""
    uses = refs.select("doc_id", F.explode("keys").alias("key")).withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards)))
    schema = refs.select("doc_id").schema.simpleString()[7:-1] + ", key binary"
    if (filters.agg(F.sum(F.length("filter"))).first()[0] or 0) > BROADCAST_BYTES:
        return _probe_by_shard(uses, filters, schema)
    held = refs.sparkSession.sparkContext.broadcast({s: bytes(f) for s, f in filters.collect()})

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tests = {shard: CuckooFilter.from_bytes(data) for shard, data in held.value.items()}
        for frame in frames:
            for shard, rows in frame.groupby("shard"):
                if shard in tests:
                    yield rows[tests[shard].contains(list(rows["key"]))][["doc_id", "key"]]

    return uses.mapInPandas(run, schema)


def _probe_by_shard(uses: DataFrame, filters: DataFrame, schema: str) -> DataFrame:
    """The rows of ``uses`` that the filter of their shard lets pass. A line found
    in most documents makes its shard large, so a shard is dealt by document into
    parts of about ``PROBED_ROWS``, each with a copy of the filter."""
    parts = uses.groupBy("shard").agg(F.ceil(F.count("*") / PROBED_ROWS).alias("parts"))
    parts = F.broadcast(materialize(parts, "shard-parts"))
    dealt = uses.join(parts, "shard").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts"))).drop("parts")
    copies = filters.join(parts, "shard").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")

    def probe(rows: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        rows = rows[["doc_id", "key"]]
        if rows.empty or held.empty:
            return rows[:0]
        return rows[CuckooFilter.from_bytes(held["filter"].iat[0]).contains(list(rows["key"]))]

    keys = ["shard", "part"]
    return dealt.groupBy(*keys).cogroup(copies.groupBy(*keys)).applyInPandas(probe, schema)


def drop_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = MIN_CHARS,
    min_docs: int = MIN_DOCS,
    refs: DataFrame | None = None,
) -> DataFrame:
    """``docs`` without the lines that repeat in ``min_docs`` documents or more,
    except in the largest id that holds them.

    ``refs`` are the references of the whole collection; without it, those of
    ``docs``. Adds ``n_lines`` (before dropping) and ``n_dropped``, replacing
    columns of these names. A null text is one empty line and comes back empty.
    Rows that share an id are kept or cut alike. Rows with a null id stay whole."""
    if refs is None:
        refs = merge_repeated_ids(materialize(references(docs, id_col, text_col, min_chars), "line-references"))
    repeated = materialize(repeated_keys(refs, min_docs), "repeated-lines")
    shards = 1 + repeated.count() // SHARD_KEYS
    filters = materialize(build_filters(repeated, shards), "line-filters")
    drops = may_repeat(refs, filters, shards).join(repeated, "key").where("doc_id != keeper")
    drops = drops.groupBy("doc_id").agg(F.collect_set("key").alias("drop"))

    cut_type = pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())])

    @F.arrow_udf("text string, n_lines long, n_dropped long")
    @tidy
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, drop in batches:
            for start in range(0, len(texts), TEXTS_TOGETHER):
                out = []
                for text, keys in zip(each_text(texts.slice(start, TEXTS_TOGETHER)), drop.slice(start, TEXTS_TOGETHER).to_pylist(), strict=True):
                    found = kept = (text or "").split("\n")
                    if keys is not None:
                        gone = set(keys)
                        kept = [x for x in found if line_key(x, min_chars) not in gone]
                    out.append({"text": "\n".join(kept), "n_lines": len(found), "n_dropped": len(found) - len(kept)})
                yield pa.array(out, cut_type)

    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc_id"))
    drops = sent_if_small(materialize(drops, "dropped-lines"), 16 * F.size("drop") + 16)
    rows = rows.join(drops, "doc_id", "left")
    rows = rows.select("row", cut(F.col("row").getField(text_col), "drop").alias("cut"))
    made = {text_col: "text", "n_lines": "n_lines", "n_dropped": "n_dropped"}
    old = [F.col("row").getField(c).alias(c) if c != text_col else F.col("cut.text").alias(c) for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return rows.select(*old, *(F.col(f"cut.{made[c]}").alias(c) for c in ("n_lines", "n_dropped")))
