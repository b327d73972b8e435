"""Team-games: each played game seen from both sides, and the sequence checks
that rating and the team windows depend on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.operators.games import with_results, with_spread_settlement, with_totals

TEAM_GAME_COLUMNS = [
    "league_id", "team", "game_date", "season", "week", "opponent", "venue", "score",
    "score_against", "score_margin", "spread", "overunder", "win_credit", "cover_credit",
    "over_credit",
]

SIDE_RATINGS = {"elo": ("home_elo_pre", "away_elo_pre"), "elo_post": ("home_elo_post", "away_elo_post")}


def settled_games(played: DataFrame) -> DataFrame:
    """Played games with results, totals and spread settlement (original rules)."""
    return with_spread_settlement(with_totals(with_results(played)))


def _sides(games: DataFrame) -> DataFrame:
    """(league_id, team id, game_date, game key) for each distinct team id of
    every game (a game against itself yields one row)."""
    return games.select(
        "league_id", "game_date", "team_home", "team_away",
        F.explode(F.array_distinct(F.array("team_home_id", "team_away_id"))).alias("team"),
    )


def double_bookings(games: DataFrame) -> DataFrame:
    """(league_id, team, game_date) of team ids with more than one game on a
    date. Game keys are unique, so counting side rows counts games."""
    return (
        _sides(games)
        .filter(F.col("team").isNotNull())
        .groupBy("league_id", "team", "game_date")
        .agg(F.count("*").alias("games"))
        .filter(F.col("games") > 1)
    )


def rateable_games(played: DataFrame) -> DataFrame:
    """Played games whose two team ids are known."""
    return played.filter(F.col("team_home_id").isNotNull() & F.col("team_away_id").isNotNull())


def kept_games(played: DataFrame, booked: DataFrame | None = None) -> DataFrame:
    """Rateable games minus those of a team id booked twice on one date, also
    where the other game's opponent is unknown. ``booked`` are the ``double_bookings``
    of these games, when they are known already.

    The double-booking set is an aggregate of the games; the two anti joins
    are broadcast by the optimizer while it is small and shuffled otherwise.
    """
    games = rateable_games(played)
    bad = (double_bookings(played) if booked is None else booked).select("league_id", "team", "game_date")
    for side in ("team_home_id", "team_away_id"):
        b = bad.withColumnRenamed("team", side)
        games = games.join(b, ["league_id", side, "game_date"], "left_anti")
    return games


def score_sides(games: DataFrame, side_columns: dict[str, tuple[str, str]] | None = None, carried: tuple[str, ...] = ()) -> DataFrame:
    """Team, venue and scores of both sides of every game, without the bets, so the games
    need not be settled. ``side_columns`` as for ``unpivot_sides``; ``carried`` are columns
    of the game."""
    columns = {"team": ("team_home_id", "team_away_id"), "score": ("score_home", "score_away"), "score_against": ("score_away", "score_home")}
    columns |= side_columns or {}
    sides = [
        F.struct(F.lit(venue).alias("venue"), *[F.col(pair[at]).alias(name) for name, pair in columns.items()])
        for at, venue in enumerate(("home", "away"))
    ]
    return games.select("league_id", "game_date", "team_home", "team_away", *carried, F.inline(F.array(*sides)))


def unpivot_sides(games: DataFrame, side_columns: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Two team-game rows per kept game, in one pass over the games.

    ``side_columns`` adds per-side values: output name -> (home column, away column).
    """
    extras = side_columns or {}

    def view(venue: str, team: str, opp: str, score: str, against: str, spread: str, win: str, cover: str):
        pick = 0 if venue == "home" else 1
        return F.struct(
            F.col(team).alias("team"),
            F.col(opp).alias("opponent"),
            F.lit(venue).alias("venue"),
            F.col(score).alias("score"),
            F.col(against).alias("score_against"),
            F.col(spread).alias("spread"),
            F.col(win).alias("win_credit"),
            F.col(cover).alias("cover_credit"),
            *[F.col(cols[pick]).alias(name) for name, cols in extras.items()],
        )

    home = view("home", "team_home_id", "team_away_id", "score_home", "score_away", "spread_home",
                "home_win_credit", "home_cover_credit")
    away = view("away", "team_away_id", "team_home_id", "score_away", "score_home", "spread_away",
                "away_win_credit", "away_cover_credit")
    rows = games.select(
        "league_id", "game_date", "season", "week", "team_home", "team_away",
        F.col("over_under_line").alias("overunder"), "over_credit",
        F.inline(F.array(home, away)),
    )
    return rows.withColumn("score_margin", F.col("score") - F.col("score_against"))


def team_game_log(played: DataFrame) -> DataFrame:
    """Team-game rows of the kept played games, with the game key kept for
    joining back (team_home, team_away)."""
    return unpivot_sides(kept_games(settled_games(played)))


def team_game_log_rated(kept_rated: DataFrame) -> DataFrame:
    """Team-game rows of kept games that carry pre- and post-game ratings,
    each row with its own side's rating as elo and elo_post."""
    return unpivot_sides(kept_rated, SIDE_RATINGS)


def check_game_sequence(played: DataFrame) -> DataFrame:
    """Faults in the played-game sequence: missing ids, self-play, double
    bookings, ids differing only in case and ids with a single game."""
    null_date = F.lit(None).cast("date")
    missing = played.select(
        "league_id",
        F.inline(F.array(
            F.struct(F.col("team_home_id").alias("id"), F.col("team_home").alias("name")),
            F.struct(F.col("team_away_id").alias("id"), F.col("team_away").alias("name")),
        )),
        "game_date",
    ).filter(F.col("id").isNull()).select(
        "league_id", F.lit("missing_id").alias("fault"), F.col("name").alias("team"), "game_date"
    )
    self_play = played.filter(F.col("team_home_id") == F.col("team_away_id")).select(
        "league_id", F.lit("self_play").alias("fault"), F.col("team_home_id").alias("team"), "game_date"
    )
    double = double_bookings(played).select(
        "league_id", F.lit("double_booked").alias("fault"), "team", "game_date"
    )
    sides = _sides(played).filter(F.col("team").isNotNull())
    per_id = sides.groupBy("league_id", "team").agg(
        F.count("*").alias("games"), F.min("game_date").alias("first_date")
    )
    single = per_id.filter(F.col("games") == 1).select(
        "league_id", F.lit("single_game").alias("fault"), "team", F.col("first_date").alias("game_date")
    )
    variants = (
        per_id.groupBy("league_id", F.upper("team").alias("folded"))
        .agg(F.collect_set("team").alias("ids"))
        .filter(F.size("ids") > 1)
        .select("league_id", F.explode("ids").alias("team"))
        .select("league_id", F.lit("case_variant").alias("fault"), "team", null_date.alias("game_date"))
    )
    return missing.unionByName(self_play).unionByName(double).unionByName(variants).unionByName(single)
