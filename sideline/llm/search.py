"""Exact top-k search: BM25 over an inverted index with block-max pruning.

The index is a table of shards, each over a bounded number of postings. Within a
shard, documents with the same leading word lie together in blocks, and each term
keeps the highest impact it has in every block. A query adds these maxima up to a
bound for each block, scores the most promising blocks, and skips every other one
whose bound is below the k-th best score so far. Document frequencies and the mean
length are those of the whole collection, so the best of all shards are merged
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from sideline.llm.words import WordHasher, each_text, tidy
from sideline.session import materialize

K1, B = 1.2, 0.75
SHARD_POSTINGS = 1_000_000
BLOCK_DOCS = 64
QUERY_TERMS = 4_000_000
_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
_PARTS = {"terms": np.uint64, "entries": np.int32, "blocks": np.int32, "tops": np.float32, "posts": np.int32, "docs": np.int32, "impacts": np.float32}


def _counted(texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct terms of each text with their counts. A term is a run of ASCII
    letters, digits and other characters beyond ASCII, A-Z lower-cased."""
    for block in WordHasher(_SEPARATORS).blocks(texts):
        for a, b in zip(block.first, block.first[1:], strict=False):
            yield np.unique(block.hashes[a:b], return_counts=True)


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of several ranges, one after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def collection_statistics(texts: DataFrame) -> tuple[DataFrame, int, float]:
    """``term`` and ``df`` of every term, the number of texts and their mean length.
    Frequencies are summed for each batch before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, words = [], 0
            for terms, counts in _counted(each_text(batch["text"])):
                found.append(terms)
                words += int(counts.sum())
            terms, df = np.unique(np.concatenate(found), return_counts=True)
            n = len(terms)
            zeros = np.zeros(n + 1, dtype=np.int64)
            rows = {"term": np.append(terms.view(np.int64), 0), "df": np.append(df, 0), "texts": zeros.copy(), "words": zeros}
            rows["texts"][n], rows["words"][n] = batch.num_rows, words
            yield pa.RecordBatch.from_pydict(rows)

    counts = texts.select("text").mapInArrow(tidy(run), "term long, df long, texts long, words long")
    counts = materialize(counts.groupBy("term").agg(*(F.sum(c).alias(c) for c in ("df", "texts", "words"))), "term-counts")
    total, words = counts.agg(F.sum("texts"), F.sum("words")).first()
    return counts.where("df > 0").select("term", "df"), total or 0, (words or 0) / (total or 1) or 1.0


def build_index(docs: DataFrame, mean_length: float, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A row for each shard: its document ids and the arrays of its postings."""
    id_type = docs.schema[id_col].dataType.simpleString()
    parts = [(name, pa.binary()) for name in _PARTS]
    schema = pa.schema([("ids", pa.list_(to_arrow_type(docs.schema[id_col].dataType))), *parts])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, leads, found, size = [], [], [], 0
        for batch in batches:
            for doc, (terms, counts) in zip(batch["id"], _counted(each_text(batch["text"])), strict=True):
                ids.append(doc.as_py())
                leads.append(terms[counts.argmax()] if len(terms) else 0)
                found.append((terms, _impacts(counts, mean_length)))
                size += len(terms)
                if size >= SHARD_POSTINGS:
                    yield pa.RecordBatch.from_pylist([_shard(ids, leads, found)], schema)
                    ids, leads, found, size = [], [], [], 0
        if ids:
            yield pa.RecordBatch.from_pylist([_shard(ids, leads, found)], schema)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    return rows.mapInArrow(tidy(run), f"ids array<{id_type}>, " + ", ".join(f"{name} binary" for name in _PARTS))


def _impacts(counts: np.ndarray, mean_length: float) -> np.ndarray:
    """What each term of one document adds to a score, before the term's weight."""
    return (counts * (K1 + 1) / (counts + K1 * (1 - B + B * counts.sum() / mean_length))).astype(np.float32)


def _shard(ids: list, leads: list, found: list[tuple[np.ndarray, np.ndarray]]) -> dict:
    order = np.argsort(np.array(leads, dtype=np.uint64), kind="stable")
    found = [found[i] for i in order]
    doc = np.repeat(np.arange(len(found), dtype=np.int32), [len(t) for t, _ in found])
    term, impact = (np.concatenate(part) for part in zip(*found, strict=True))
    by_term = np.argsort(term, kind="stable")
    term, doc, impact = term[by_term], doc[by_term], impact[by_term]
    block = doc // BLOCK_DOCS
    posts = np.flatnonzero(np.concatenate([[True], (term[1:] != term[:-1]) | (block[1:] != block[:-1])])[: len(term)])
    firsts = np.flatnonzero(np.concatenate([[True], term[posts][1:] != term[posts][:-1]])[: len(posts)])
    parts = {
        "terms": term[posts][firsts],
        "entries": np.append(firsts, len(posts)),
        "blocks": block[posts],
        "tops": np.maximum.reduceat(impact, posts) if len(posts) else impact,
        "posts": np.append(posts, len(term)),
        "docs": doc,
        "impacts": impact,
    }
    return {"ids": [ids[i] for i in order], **{name: parts[name].astype(kind).tobytes() for name, kind in _PARTS.items()}}


class Shard:
    def __init__(self, ids, **parts: bytes):
        self._ids = np.asarray(ids)
        self._p = {name: np.frombuffer(parts[name], dtype=kind) for name, kind in _PARTS.items()}

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents that hold any of the terms;
        of equal scores, the smallest ids."""
        p = self._p
        at = np.searchsorted(p["terms"], terms)
        known = at < len(p["terms"])
        known[known] = p["terms"][at[known]] == terms[known]
        at, weights = at[known], weights[known]
        starts, ends = p["entries"][at], p["entries"][at + 1]
        entry, weight = _ranges(starts, ends), np.repeat(weights, ends - starts)
        block = p["blocks"][entry]
        bound = np.bincount(block, p["tops"][entry] * weight, minlength=1) * (1 + 1e-6)
        order = np.argsort(-bound, kind="stable")
        order = order[bound[order] > 0]
        docs, scores = np.zeros(0, dtype=np.int64), np.zeros(0)
        least, done, step = 0.0, 0, 8
        while done < len(order) and bound[order[done]] >= least:
            chosen = np.zeros(len(bound), dtype=bool)
            chosen[order[done : done + step]] = True
            mine = (chosen & (bound >= least))[block]
            begin, end = p["posts"][entry[mine]], p["posts"][entry[mine] + 1]
            post = _ranges(begin, end)
            sums = np.bincount(p["docs"][post], p["impacts"][post] * np.repeat(weight[mine], end - begin))
            hit = np.flatnonzero(sums > max(0.0, least * (1 - 1e-9)))
            docs, scores = np.concatenate([docs, hit]), np.concatenate([scores, sums[hit]])
            top = np.lexsort((self._ids[docs], -scores))[:k]
            docs, scores = docs[top], scores[top]
            least = scores[-1] if len(scores) == k else 0.0
            done, step = done + step, step * 4
        return self._ids[docs], scores


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", query_col: str = "query_id") -> DataFrame:
    """The ``k`` best documents of each query: ``query_id``, ``rank``, the document's
    id and its ``score``.

    ``queries`` holds ids and whole texts; each distinct term counts once. Null and
    empty queries and texts match nothing, so they are absent. Equal scores rank by
    id. Rows with a null id are left out; rows that share one rank each by itself."""
    id_type, query_type = docs.schema[id_col].dataType.simpleString(), queries.schema[query_col].dataType.simpleString()
    frequency, total, mean_length = collection_statistics(docs.select(F.col(text_col).alias("text")))
    # A shard is a large row. Parquet's writers and readers hold many rows at once, so each has a file.
    index = materialize(build_index(docs, mean_length, id_col, text_col), "search-index", rows_per_file=1)

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([t.view(np.int64) for t, _ in _counted(each_text(batch["text"]))], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict({"query": batch["query"], "term": found})

    asked = queries.select(F.col(query_col).alias("query"), F.col(text_col).alias("text")).where("query is not null")
    asked = asked.mapInArrow(tidy(terms), f"query {query_type}, term array<long>").select("query", F.explode("term").alias("term"))
    weight = F.log1p((F.lit(total) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    asked = asked.distinct().join(frequency, "term").groupBy("query").agg(F.sort_array(F.collect_list(F.struct("term", weight.alias("weight")))).alias("terms"))
    asked = materialize(asked.select("query", F.col("terms.term").alias("term"), F.col("terms.weight").alias("weight")), "queries")

    # Queries go to the shards in blocks of about QUERY_TERMS terms.
    blocks = 1 + (asked.agg(F.sum(F.size("term"))).first()[0] or 0) // QUERY_TERMS
    found = [_search_block(index, asked.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == b), k, id_type, query_type) for b in range(blocks)]
    merged = found[0]
    for part in found[1:]:
        merged = merged.union(part)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc"))
    merged = merged.withColumn("rank", rank).where(F.col("rank") <= k)
    return merged.select(F.col("query").alias(query_col), "rank", F.col("doc").alias(id_col), "score")


def _search_block(index: DataFrame, asked: DataFrame, k: int, id_type: str, query_type: str) -> DataFrame:
    rows = asked.toArrow().combine_chunks()
    queries = [column.chunk(0) if column.num_chunks else pa.array([], column.type) for column in rows.columns]
    held = index.sparkSession.sparkContext.broadcast(queries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, terms, weights = held.value
        cuts = terms.offsets.to_numpy()[1:-1]
        asked = [np.split(column.flatten().to_numpy(), cuts) for column in (terms, weights)]
        for batch in batches:
            for i in range(batch.num_rows if len(names) else 0):
                shard = Shard(batch["ids"][i].values.to_numpy(zero_copy_only=False), **{name: batch[name][i].as_buffer() for name in _PARTS})
                found = [shard.best(t.view(np.uint64), w, k) for t, w in zip(*asked, strict=True)]
                owner = np.repeat(np.arange(len(found)), [len(ids) for ids, _ in found])
                ids, scores = (np.concatenate(part) for part in zip(*found, strict=True))
                yield pa.RecordBatch.from_pydict({"query": names.take(pa.array(owner)), "doc": ids, "score": scores})

    return index.mapInArrow(tidy(run), f"query {query_type}, doc {id_type}, score double")
