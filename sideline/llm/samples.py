"""Bounded samples of labelled documents, to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``rows`` documents, drawn by a
    hash of their ids. Only ids and labels, so bounded, pass through the driver."""
    known = labels.where(F.col(label).isin(0, 1) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label"))
    drawn = known.orderBy(F.xxhash64("id"), "id", "label").limit(rows).collect()
    drawn = docs.sparkSession.createDataFrame(drawn, known.schema)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(drawn), "id").select("text", "label")
