"""Model encoding: sorted dictionaries, the 21-feature matrix, median filling,
the stratified train/test split and standardisation.

Dictionaries are numbered without funnelling values through one task: the
distinct values are range-partitioned and sorted, each partition numbers its
rows, and a per-partition offset (one row per partition) makes the numbers
global.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sideline.functions import lines
from sideline.operators import games as g
from sideline.operators.ordering import exact_medians
from sideline.session import materialize

FEATURES = [
    "schedule_season", "schedule_week_num", "is_playoff", "game_month", "game_dow",
    "home_team_id", "away_team_id", "favorite_team_id", "spread_favorite", "abs_spread",
    "over_under_line", "fav_implied_pts", "dog_implied_pts", "stadium_id", "stadium_neutral",
    "weather_temperature", "weather_wind_mph", "weather_humidity", "is_indoor", "is_rain", "is_snow",
]
LABEL = "home_win"
GAME_KEY = ["league_id", "game_date", "team_home", "team_away"]
DOUBLE_FEATURES = {
    "spread_favorite", "abs_spread", "over_under_line", "fav_implied_pts", "dog_implied_pts",
    "weather_temperature", "weather_wind_mph", "weather_humidity",
}

# Share of rows held out for testing, and the seed that picks them.
TEST_SHARE = 0.25
SPLIT_SEED = 42
# Hash buckets used to find the split cut without sorting all rows.
SPLIT_BUCKETS = 4096


def number_sorted(values: DataFrame, col: str, out: str) -> DataFrame:
    """Distinct non-null values of ``col`` numbered from 1 in ascending order."""
    distinct = values.select(col).where(F.col(col).isNotNull()).distinct()
    ranged = distinct.repartitionByRange(col).sortWithinPartitions(col)
    pos = ranged.select(
        col,
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    # Written once: a second evaluation could draw other range bounds, and rows
    # and offsets would no longer fit together.
    pos = materialize(pos.withColumn("_row", F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)), "numbered-values")
    sizes = pos.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    return pos.join(F.broadcast(offsets), "_part").select(
        col, (F.coalesce("_offset", F.lit(0)) + F.col("_row") + 1).cast("int").alias(out)
    )


def team_dictionary(scored: DataFrame) -> DataFrame:
    names = scored.select(F.explode(F.array("team_home", "team_away")).alias("team_name"))
    return number_sorted(names, "team_name", "team_num")


def favorite_dictionary(scored: DataFrame) -> DataFrame:
    fav = scored.select(F.col("team_favorite_id").alias("favorite_id")).where(
        ~F.col("favorite_id").isin("PICK", "PK")
    )
    return number_sorted(fav, "favorite_id", "favorite_num")


def stadium_dictionary(scored: DataFrame) -> DataFrame:
    return number_sorted(scored.select(F.col("stadium").alias("stadium_name")), "stadium_name", "stadium_num")


def _lookup(df: DataFrame, key: Column, dictionary: DataFrame, dict_key: str, dict_num: str, out: str) -> DataFrame:
    d = dictionary.select(F.col(dict_key).alias(f"_{out}_k"), F.col(dict_num).alias(f"_{out}_v"))
    joined = df.join(d, key == d[f"_{out}_k"], "left")
    return joined.withColumn(out, F.coalesce(f"_{out}_v", F.lit(0)).cast("int")).drop(f"_{out}_k", f"_{out}_v")


def raw_features(games: DataFrame, teams: DataFrame, favorites: DataFrame, stadiums: DataFrame) -> DataFrame:
    """The 21 features and label of each game, before filling."""
    s, line = F.col("spread_favorite"), F.col("over_under_line")
    games = g.with_weather_flags(g.with_calendar(games)).select(
        "*",
        lines.favorite_implied_points(line, s).alias("fav_implied_pts"),
        lines.underdog_implied_points(line, s).alias("dog_implied_pts"),
        F.abs(s).alias("abs_spread"),
    )
    games = _lookup(games, F.col("team_home"), teams, "team_name", "team_num", "home_team_id")
    games = _lookup(games, F.col("team_away"), teams, "team_name", "team_num", "away_team_id")
    games = _lookup(games, F.col("team_favorite_id"), favorites, "favorite_id", "favorite_num", "favorite_team_id")
    games = _lookup(games, F.col("stadium"), stadiums, "stadium_name", "stadium_num", "stadium_id")
    return games.select(
        *GAME_KEY,
        F.col("season").alias("schedule_season"),
        F.col("week_num").alias("schedule_week_num"),
        F.col("playoff").cast("int").alias("is_playoff"),
        "game_month", "game_dow", "home_team_id", "away_team_id", "favorite_team_id",
        "spread_favorite", "abs_spread", "over_under_line", "fav_implied_pts", "dog_implied_pts",
        "stadium_id",
        F.col("stadium_neutral").cast("int").alias("stadium_neutral"),
        "weather_temperature", "weather_wind_mph", "weather_humidity", "is_indoor", "is_rain", "is_snow",
        (F.col("score_home") > F.col("score_away")).cast("int").alias(LABEL),
    )


def _long_features(raw: DataFrame) -> DataFrame:
    """(feature, value) rows: every feature of every row, as double."""
    return raw.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in FEATURES
    ])))


def _per_feature(stats: DataFrame) -> DataFrame:
    """All features in published order, a feature without rows keeping nulls."""
    order = stats.sparkSession.createDataFrame([(f, i) for i, f in enumerate(FEATURES)], "feature string, _pos int")
    return order.join(stats, "feature", "left").orderBy("_pos").drop("_pos")


def feature_medians(raw: DataFrame) -> DataFrame:
    """Exact median and non-null count of every feature, one row per feature. ``raw``
    is read several times."""
    stats = exact_medians(_long_features(raw), "feature", "value")
    return _per_feature(stats).select("feature", "median", F.coalesce("non_null", F.lit(0)).alias("non_null"))


def feature_medians_approx(raw: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate medians (rank error at most n / accuracy) and exact counts."""
    stats = _long_features(raw).groupBy("feature").agg(
        F.percentile_approx("value", 0.5, accuracy).alias("median"), F.count("value").alias("non_null")
    )
    return _per_feature(stats).select("feature", "median", F.coalesce("non_null", F.lit(0)).alias("non_null"))


def fill_with_medians(raw: DataFrame, medians: DataFrame) -> DataFrame:
    """Each null feature replaced by its column's median (one broadcast row)."""
    wide = medians.groupBy().pivot("feature", FEATURES).agg(F.first("median"))
    wide = wide.select(*[F.col(f).alias(f"_med_{f}") for f in FEATURES])
    joined = raw.crossJoin(F.broadcast(wide))
    cols = []
    for f in FEATURES:
        filled = F.coalesce(F.col(f).cast("double"), F.col(f"_med_{f}"))
        cols.append((filled if f in DOUBLE_FEATURES else filled.cast("int")).alias(f))
    return joined.select(*GAME_KEY, *cols, LABEL)


def stratified_split(
    matrix: DataFrame, test_share: float = TEST_SHARE, seed: int = SPLIT_SEED, buckets: int = SPLIT_BUCKETS
) -> DataFrame:
    """Exactly ceil(test_share * n) test rows, shared out between the label
    classes in proportion (floor for class 0, the rest for class 1).

    Rows are ordered by a seeded hash of their key; per class the first rows
    in that order are test. The cut is found from per-(class, bucket) counts,
    so only a window inside each hash bucket is needed, never a global sort.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in GAME_KEY])
    keyed = matrix.select(*GAME_KEY, LABEL, h.alias("_h"))
    keyed = keyed.withColumn("_bucket", F.pmod(F.col("_h"), F.lit(buckets)))
    counts = keyed.groupBy(LABEL, "_bucket").agg(F.count("*").alias("_n"))
    totals = counts.groupBy().agg(F.sum("_n").alias("_all"))
    totals = totals.select(F.ceil(F.col("_all") * F.lit(test_share)).alias("_test_all"), "_all")
    per_class = counts.groupBy(LABEL).agg(F.sum("_n").alias("_class_n")).crossJoin(totals)
    quota = F.floor(F.col("_class_n") * F.col("_test_all") / F.col("_all"))
    per_class = per_class.select(
        LABEL,
        F.when(F.col(LABEL) == 0, quota).otherwise(
            F.col("_test_all") - F.floor((F.col("_all") - F.col("_class_n")) * F.col("_test_all") / F.col("_all"))
        ).alias("_quota"),
    )
    before = counts.select(
        LABEL, "_bucket",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy(LABEL).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_before"),
    ).join(per_class, LABEL)
    w = Window.partitionBy(LABEL, "_bucket").orderBy("_h", *GAME_KEY)
    ranked = keyed.join(F.broadcast(before), [LABEL, "_bucket"]).withColumn("_rank", F.row_number().over(w))
    split = F.when(F.col("_before") + F.col("_rank") <= F.col("_quota"), "test").otherwise("train")
    return ranked.select(*GAME_KEY, LABEL, split.alias("split"))


def standardize_stats(train: DataFrame) -> DataFrame:
    """Train mean and population deviation of every feature (1 when 0)."""
    aggs = []
    for f in FEATURES:
        value = F.col(f).cast("double")
        # A constant feature's computed deviation may be a rounding error instead of 0.
        spread = F.when(F.min(value) < F.max(value), F.stddev_pop(value)).otherwise(0.0)
        aggs += [F.avg(value).alias(f"m_{f}"), spread.alias(f"s_{f}")]
    row = train.agg(*aggs)
    return row.select(F.inline(F.array(*[
        F.struct(
            F.lit(f).alias("feature"),
            F.col(f"m_{f}").alias("mean"),
            F.when(F.col(f"s_{f}") == 0, F.lit(1.0)).otherwise(F.col(f"s_{f}")).alias("sd"),
        )
        for f in FEATURES
    ])))


def apply_standardize(rows: DataFrame, stats: DataFrame, keep: list[str]) -> DataFrame:
    """(x - mean) / sd for every feature, with the stats as one broadcast row."""
    wide = stats.groupBy().pivot("feature", FEATURES).agg(F.first(F.struct("mean", "sd")))
    wide = wide.select(*[F.col(f).alias(f"_st_{f}") for f in FEATURES])
    joined = rows.crossJoin(F.broadcast(wide))
    scaled = [((F.col(f).cast("double") - F.col(f"_st_{f}.mean")) / F.col(f"_st_{f}.sd")).alias(f) for f in FEATURES]
    return joined.select(*keep, *scaled)
