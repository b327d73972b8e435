"""Team and stadium dimensions: cleaned tables and name lookups.

Dimensions arrive with exact repeats. Lookups collapse them with an
aggregation keyed on the lookup key, so a game row can never match twice.
The optimizer broadcasts a lookup when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a shuffled join
otherwise, so nothing is broadcast on trust.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clean_team_dim(team_dim: DataFrame) -> DataFrame:
    """Distinct team dimension rows, values kept exactly as delivered."""
    return team_dim.distinct()


def clean_stadium_dim(stadium_dim: DataFrame) -> DataFrame:
    """Distinct stadium dimension rows, values kept exactly as delivered."""
    return stadium_dim.distinct()


def team_lookup(team_dim: DataFrame) -> DataFrame:
    """(league_id, team_name) -> team_id and divisions, one row per name.

    Rows sharing (league_id, team_name) are exact copies, so a distinct over
    the lookup columns leaves one row per name; it runs as a hash
    aggregation with map-side reduction."""
    return team_dim.select(
        "league_id", "team_name", "team_id", "team_division", "team_division_pre2002"
    ).distinct()


def stadium_lookup(stadium_dim: DataFrame) -> DataFrame:
    """stadium_name -> stadium_type, one row per name (rows sharing a name are copies)."""
    return stadium_dim.select("stadium_name", "stadium_type").distinct()


def attach_team_columns(games: DataFrame, lookup: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Left-join the lookup on both sides by league and exact name.

    ``columns`` maps a lookup column to an output stem; the home side gets
    ``home_<stem>`` and the away side ``away_<stem>``.
    """
    for side, name_col in (("home", "team_home"), ("away", "team_away")):
        picked = [F.col(src).alias(f"{side}_{stem}") for src, stem in columns.items()]
        side_lookup = lookup.select(
            F.col("league_id").alias("_lk_league"),
            F.col("team_name").alias("_lk_name"),
            F.lit(True).alias(f"_{side}_matched"),
            *picked,
        )
        games = games.join(
            side_lookup,
            (games["league_id"] == side_lookup["_lk_league"]) & (games[name_col] == side_lookup["_lk_name"]),
            "left",
        ).drop("_lk_league", "_lk_name")
    return games
