"""Order over a whole table: numbered rows and medians, without sorting in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sideline.session import materialize

# Ranges that a round of counting cuts a group's values into.
RANGES = 1024


def number_rows(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``position``: each row's place in ascending ``order``, from 1 without gaps.

    Rows are dealt by ranges of ``order`` and numbered within them; one count for each
    range gives the rest. Rows alike in ``order`` may change places between runs."""
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = materialize(ranged.withColumn("_line", F.monotonically_increasing_id()), "numbered-rows")
    # The upper bits of a line number are those of its range.
    part = F.shiftright("_line", 33)
    ranges = ranged.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"), F.min("_line").alias("_first"))
    # One row for each range.
    earlier = F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")
    ranges = ranges.select("_part", (earlier - F.col("_first") + 1).alias("_shift"))
    placed = ranged.withColumn("_part", part).join(F.broadcast(ranges), "_part")
    return placed.select((F.col("_line") + F.col("_shift")).alias("position"), *rows.columns)


def exact_medians(values: DataFrame, group: str, value: str, ranges: int = RANGES) -> DataFrame:
    """``group``, ``median`` and ``non_null`` of every group that has values.

    The middle value is closed in on by counting: its group's values are cut into equal
    ranges, and the range that holds it is cut again, until one value is left. A round
    sends at most ``ranges`` rows for each group, however many values there are, and only
    one row for each group reaches the driver. Of an even number of values the median is
    the mean of the middle two. ``values`` is read once a round; groups must be few."""
    spark, x = values.sparkSession, F.col(value).cast("double")
    values = values.select(F.col(group).alias("name"), x.alias("x")).filter("x is not null and name is not null")
    kind = values.schema["name"].dataType.simpleString()
    found = values.groupBy("name").agg(F.min("x").alias("low"), F.max("x").alias("high"), F.count("*").alias("n")).collect()
    counts = {row.name: row.n for row in found}
    # The rank, from 0, of the lower middle value among those from low to high.
    bounds = {row.name: (row.low, row.high, (row.n - 1) // 2) for row in found}
    while wide := [(name, *found) for name, found in bounds.items() if found[0] < found[1]]:
        sought = F.broadcast(spark.createDataFrame(wide, f"name {kind}, low double, high double, rank long"))
        part = F.least(F.floor((F.col("x") - F.col("low")) / (F.col("high") - F.col("low")) * ranges), F.lit(ranges - 1))
        inside = values.join(sought, "name").filter("x between low and high").groupBy("name", "rank", part.alias("part"))
        parts = inside.agg(F.min("x").alias("low"), F.max("x").alias("high"), F.count("*").alias("n"))
        earlier = F.sum("n").over(Window.partitionBy("name").orderBy("part")) - F.col("n")
        hit = parts.withColumn("earlier", earlier).filter("rank >= earlier and rank < earlier + n").collect()
        bounds |= {row.name: (row.low, row.high, row.rank - row.earlier) for row in hit}

    middle = F.broadcast(spark.createDataFrame([(name, found[0], counts[name]) for name, found in bounds.items()], f"name {kind}, middle double, non_null long"))
    after = F.min(F.when(F.col("x") > F.col("middle"), F.col("x")))
    upto = F.count(F.when(F.col("x") <= F.col("middle"), 1))
    lone = (F.col("non_null") % 2 == 1) | (upto > F.col("non_null") / 2)
    upper = F.when(lone, F.col("middle")).otherwise(after)
    return values.join(middle, "name").groupBy("name", "middle", "non_null").agg(((F.col("middle") + upper) / 2).alias("median")).select(
        F.col("name").alias(group), "median", "non_null"
    )
