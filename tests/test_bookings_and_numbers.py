"""Double bookings with an unknown opponent, dictionary numbers, constant features."""

from datetime import date

from pyspark.sql import functions as F

from sideline.operators.encoding import FEATURES, number_sorted, standardize_stats
from sideline.operators.team_games import kept_games


def test_a_double_booking_counts_even_if_one_opponent_is_unknown(spark):
    rows = [("A", "B", "a", "b"), ("A", "X", "a", None), ("C", "D", "c", "d")]
    games = spark.createDataFrame(
        [(1, date(2010, 9, 5), *row) for row in rows],
        "league_id long, game_date date, team_home string, team_away string, team_home_id string, team_away_id string",
    )
    assert [r.team_home for r in kept_games(games).collect()] == ["C"]


def test_dictionary_numbers_have_no_gaps_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        values = spark.range(3_000_000).select(F.format_string("%08d", "id").alias("name"))
        found = number_sorted(values, "name", "number")
        told = found.agg(F.count("*"), F.count_distinct("number"), F.min("number"), F.max("number"))
        assert tuple(told.first()) == (3_000_000, 3_000_000, 1, 3_000_000)
        assert found.where("number != cast(name as int) + 1").isEmpty()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_a_constant_feature_has_deviation_one(spark):
    rows = spark.range(997).repartition(5).select(*(F.lit(2018.1).alias(f) for f in FEATURES))
    assert {r.sd for r in standardize_stats(rows).collect()} == {1.0}
