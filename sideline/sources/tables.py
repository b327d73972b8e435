"""Declared schemas of the delivered tables and a reader that binds by name.

Tables are delivered as Parquet or as headered CSV. Columns are matched to the
declared schema by name, so the column order of a delivery never matters; a
missing column reads as null.
"""

from __future__ import annotations

import csv
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from sideline.session import path_exists

# How delivered CSV files write a missing value, besides leaving it empty.
CSV_NULL = "NA"


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, B, T = StringType(), IntegerType(), LongType(), BooleanType(), TimestampType()

GAME_FEED = _schema(
    ("league_id", L),
    ("schedule_date", S),
    ("schedule_season", I),
    ("schedule_week", S),
    ("schedule_playoff", B),
    ("team_home", S),
    ("score_home", I),
    ("score_away", I),
    ("team_away", S),
    ("team_favorite_id", S),
    ("spread_favorite", S),
    ("over_under_line", S),
    ("stadium", S),
    ("stadium_neutral", B),
    ("weather_temperature", S),
    ("weather_wind_mph", S),
    ("weather_humidity", S),
    ("weather_detail", S),
    ("source_file", S),
    ("delivered_at", T),
)

TEAM_DIM = _schema(
    ("team_name", S),
    ("team_name_short", S),
    ("team_id", S),
    ("team_id_pfr", S),
    ("team_conference", S),
    ("team_division", S),
    ("team_conference_pre2002", S),
    ("team_division_pre2002", S),
    ("league_id", L),
)

STADIUM_DIM = _schema(
    ("stadium_name", S),
    ("stadium_type", S),
    ("stadium_location", S),
    ("stadium_open", I),
    ("stadium_close", I),
    ("stadium_capacity", I),
    ("stadium_surface", S),
)

TEAM_SITES = _schema(("abbr", S), ("city", S), ("is_dome", B), ("league_id", L))

WEATHER_PAYLOADS = _schema(("payload_id", L), ("city", S), ("observed_at", T), ("payload", S))

PREDICT_REQUESTS = _schema(("request_id", L), ("received_at", T), ("body", S))

SCHEMAS = {
    "game_feed": GAME_FEED,
    "game_archive": GAME_FEED,
    "team_dim": TEAM_DIM,
    "stadium_dim": STADIUM_DIM,
    "team_sites": TEAM_SITES,
    "weather_payloads": WEATHER_PAYLOADS,
    "predict_requests": PREDICT_REQUESTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _files_by_header(spark: SparkSession, path: str) -> list[tuple[list[str], list[str]]]:
    """Each header among the CSV files at ``path``, with the files that have it."""
    lines = spark.read.option("pathGlobFilter", "*.csv*").option("recursiveFileLookup", True).text(path)
    # Line numbers rise within a file's first block, so its least one is the header.
    first = lines.select(
        "value", F.monotonically_increasing_id().alias("at"),
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
    ).filter("block = 0").groupBy("file").agg(F.min_by("value", "at").alias("header"))
    found = first.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).collect()
    return [(next(csv.reader([r["header"].lstrip("\ufeff")])), [unquote(f) for f in r["files"]]) for r in found]


def read_csv_table(spark: SparkSession, path: str, name: str, null_text: str = CSV_NULL) -> DataFrame:
    """Headered CSV, one file or a folder of files, as the table ``name``.

    Columns are found by each file's own header, so files may order them differently.
    Quotes within a quoted value are doubled. Text is kept as it is, but ``null_text``
    and an empty unquoted value read as null; so does a value that its column's type
    cannot hold. Raises FileNotFoundError when there is no CSV file.
    """
    parts = []
    for header, files in _files_by_header(spark, path):
        rows = spark.read.schema(StructType([StructField(c, S) for c in header])).csv(
            files, header=True, multiLine=True, escape='"', enforceSchema=True
        )
        parts.append(rows.select(*[
            (F.nullif(F.col(f"`{f.name}`"), F.lit(null_text)).try_cast(f.dataType) if f.name in header
             else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in SCHEMAS[name]
        ]))
    if not parts:
        raise FileNotFoundError(f"no CSV file in {path}")
    return reduce(DataFrame.unionByName, parts)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One delivered table with its declared schema: ``name``.parquet in the folder,
    or ``name``.csv where only that exists."""
    path, text_path = table_path(tables_dir, name), f"{tables_dir.rstrip('/')}/{name}.csv"
    if not path_exists(spark, path) and path_exists(spark, text_path):
        return read_csv_table(spark, text_path, name)
    return spark.read.schema(SCHEMAS[name]).parquet(path)
