"""Deliveries as CSV, as batches of a stream, and in large partitions."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from sideline import jobs
from sideline.session import new_run_dir
from sideline.sinks.tables import write_table
from sideline.sources.feed import current_games
from sideline.sources.tables import GAME_FEED, TEAM_DIM, read_table


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_csv_folder_gives_the_same_current_games(spark, small_tables):
    folder = new_run_dir(spark, "csv-delivery")
    feed = read_table(spark, small_tables, "game_feed")
    turned = feed.select(*reversed(feed.columns))
    turned.repartition(3).write.option("header", True).option("nullValue", "NA").option(
        "timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).csv(f"{folder}/game_feed.csv")
    assert rows(jobs.current_games(spark, folder)) == rows(jobs.current_games(spark, small_tables))


def test_partitioned_table_keeps_every_row(spark):
    table = spark.range(10_000).select("id", F.when(F.col("id") < 9_000, 1).otherwise(F.col("id") % 7).alias("league_id"))
    written = write_table(table, new_run_dir(spark, "hot-partition"), ["league_id"])
    assert rows(written) == rows(table)


TEAMS = [("Ants", "ANT"), ("Bees", "BEE"), ("Cats", "CAT")]


@pytest.fixture(scope="module")
def team_dim(spark):
    made = spark.createDataFrame([(1, name, key) for name, key in TEAMS], "league_id long, team_name string, team_id string")
    return made.select(*[(F.col(f.name) if f.name in made.columns else F.lit(None).cast(f.dataType)).alias(f.name) for f in TEAM_DIM])


def delivery(spark, *games):
    """Delivered rows from (date, season, home, home score, away score, away, hour of delivery)."""
    made = [
        {"league_id": 1, "schedule_date": date, "schedule_season": season, "team_home": home, "score_home": a,
         "score_away": b, "team_away": away, "delivered_at": dt.datetime(2020, 1, 1, hour)}
        for date, season, home, a, b, away, hour in games
    ]
    return spark.createDataFrame([tuple(m.get(c) for c in GAME_FEED.fieldNames()) for m in made], GAME_FEED)
