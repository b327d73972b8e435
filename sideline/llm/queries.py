"""Corpus jobs: each applies one operator to a whole table of ``tables_dir``."""

from __future__ import annotations

import string
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline.llm import (
    bpe,
    html_text,
    line_dedup,
    merkle,
    mixing,
    near_text,
    near_vectors,
    packing,
    quality,
    search,
    toxicity,
    warc,
    whitening,
)
from sideline.session import new_run_dir

PREDICTED_FROM = 0.7


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(doc_id: Column, folds: int) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches, by BM25, of every fiftieth document among all."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    queries = docs.where(F.col("doc_id") % 50 == 0).withColumnRenamed("doc_id", "query_id")
    return search.search(docs, queries)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with one label and a cosine of 0.98 or more."""
    found = near_vectors.near_vectors(_table(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and offending spans of every document; a third of the labels
    is held out from training."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = _fold(F.col("doc_id"), 3) == 1
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("found"))
    score = F.col("found.score")
    return found.select("doc_id", "held_out", score.alias("score"), (score >= PREDICTED_FROM).cast("int").alias("predicted"), F.col("found.spans").alias("spans"))


def line_dedup_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without lines that repeat in three documents or more: how
    many lines it had and lost, and a digest of what it keeps."""
    kept = line_dedup.drop_repeated_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, tables_dir, "pages")
    found = pages.select("page_id", "url", html_text.main_text(F.col("html"), html_text.fit_extractor(spark)).alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of both."""
    ranks = bpe.read_ranks()
    ids = bpe.encode(F.col("text"), ranks)
    coded = _table(spark, tables_dir, "documents").select("doc_id", ids.alias("ids"))
    coded = coded.withColumn("decoded", bpe.decode(F.col("ids"), ranks))
    joined = F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(joined, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    found = near_text.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    mix = mixing.mix_sources(_table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back."""
    folder = new_run_dir(spark, "warc")
    warc.write_archives(_table(spark, tables_dir, "pages"), folder)
    found = warc.read_archives(spark, folder)
    ids = {name: F.col(name).try_cast("long") for name in ("record_id", "refers_to")}
    return found.select(ids["record_id"].alias("page_id"), "payload_bytes", "payload_digest", "record_type", ids["refers_to"].alias("refers_to"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = _fold(F.col("doc_id"), 4) == 2
    model = quality.fit_quality(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= PREDICTED_FROM).cast("int"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every tokenised document lies, with a checksum of its ids."""

    @F.arrow_udf("long")
    def checksum(tokens: pa.Array) -> pa.Array:
        ids, ends = tokens.values.to_numpy().astype("<u4"), tokens.offsets.to_numpy()
        return pa.array([zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:], strict=False)], pa.int64())

    packed = packing.pack(_table(spark, tables_dir, "documents"), packing.read_tokenizer())
    return packed.select("doc_id", "start", "length", checksum("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's digest and proof, and whether the proof notices a change: in a
    fifth of the documents the text is put in lower case before it is checked."""
    docs, doc_id = _table(spark, tables_dir, "documents"), F.col("doc_id")
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    found = F.when(_fold(doc_id, 5) == 0, lower).otherwise(F.col("text"))
    before, after = (merkle.row_digest(doc_id, F.col("source"), F.col("lang"), F.col("n_chars"), text) for text in (F.col("text"), found))
    proofs = merkle.build_manifest(docs.select("doc_id", "source", before.alias("leaf"), after.alias("found")))
    proofs = proofs.select("row.*", "subroot", "root", merkle.proof_digest(F.col("path")).alias("proof_sha256"), merkle.fold(F.col("row.found"), F.col("path")).alias("folded_root"))
    return proofs.drop("source", "found").withColumn("verified", F.col("folded_root") == F.col("root"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's value on each of the first 32 whitened components."""
    found, model, error = whitening.whiten(_table(spark, tables_dir, "embeddings"))
    shares = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    rows = found.select("vec_id", F.expr("try_cast(deviation as long)").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation",
        "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )
