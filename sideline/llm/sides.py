"""Joining what was decided about documents to their texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 32 << 20


def sent_if_small(side: DataFrame, row_bytes: Column) -> DataFrame:
    """``side``, to be sent to every task if its rows take ``BROADCAST_BYTES`` at most, so
    that the texts stay where they are. A larger side meets them by a shuffle."""
    size = side.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(side) if size <= BROADCAST_BYTES else side
