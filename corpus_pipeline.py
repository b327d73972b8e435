"""From raw documents to a tokenised, mixed corpus.

Each stage takes the documents that the one before kept and returns a table of the
same columns; the last returns token ids. ``run`` writes every stage as Parquet
below the session's shared checkpoint folder and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline.llm import bpe, line_dedup, mixing, near_text, toxicity
from sideline.llm.sides import sent_if_small
from sideline.session import materialize

TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below ``TOXIC_FROM``, by a model fitted on the labels."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = toxicity.fit_toxicity(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels)
    return docs.where(toxicity.toxicity(F.col("text"), model).getField("score") < TOXIC_FROM)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that repeat in others."""
    kept = line_dedup.drop_repeated_lines(docs).select(*docs.columns)
    return kept.withColumn("n_chars", F.char_length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near-duplicates."""
    groups = near_text.near_duplicates(docs)
    gone = materialize(groups.where("doc_id != component_id").select("doc_id"), "near-duplicates")
    return docs.join(sent_if_small(gone, F.lit(16)), "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    copies = mixing.mix_sources(docs).groupBy(F.col("doc_id").alias("id")).agg(F.max("copies").alias("copies")).where("copies > 0")
    copies = sent_if_small(materialize(copies, "copies"), F.lit(24))
    mixed = docs.select(F.struct("*").alias("row")).join(copies, F.col("row.doc_id").eqNullSafe(F.col("id")))
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document and the text that they decode to.

    The ids are written before they are decoded. In one plan both steps would run at
    once, each with a Python worker for every task."""
    ranks = bpe.read_ranks()
    coded = docs.select("doc_id", "lang", "source", bpe.encode(F.col("text"), ranks).alias("ids"))
    coded = materialize(coded, "token-ids")
    return coded.withColumns({"n_tokens": F.size("ids"), "text": bpe.decode(F.col("ids"), ranks).cast("string")})


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
