"""The shared game pipeline, built lazily from the delivered tables.

raw deliveries -> current games -> identified games -> played / forecast
-> settled -> kept (no double bookings) -> rated (Elo) -> team-games
-> team form -> latest team state -> pick games.

Each step is a DataFrame. Steps that several later ones read are written once as
tables below the checkpoint folder, with the columns that those need; each reader
then takes only its own columns. The Elo fold writes its ranges there too. Jobs take
the steps they need, and Catalyst plans the rest of each job as one query.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline.operators import elo as elo_ops
from sideline.operators import games as g
from sideline.functions.normal import win_probability
from sideline.operators import picks as p
from sideline.operators import team_games as tgo
from sideline.operators.form import rolling_points, team_form, unit_strength
from sideline.session import materialize
from sideline.sources.feed import CURRENT_GAME_COLUMNS, current_games, game_history
from sideline.sources.tables import read_table

KEY = ["league_id", "game_date", "team_home", "team_away"]


class GameData:
    """Lazily built steps of the game pipeline over one folder of tables."""

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        cutoff: dt.date | str | None = None,
        elo_run_dir: str | None = None,
        keep: bool = True,
    ):
        """``keep`` writes the steps that several later ones read as tables. Without it,
        for jobs that read each step once, Catalyst plans from the scan to the result
        and prunes columns and rows all the way."""
        self.spark = spark
        self.tables_dir = tables_dir
        self.cutoff = cutoff
        self.elo_run_dir = elo_run_dir
        self.keep = keep

    def _kept(self, rows: DataFrame, name: str) -> DataFrame:
        return materialize(rows, name) if self.keep else rows

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def feed(self) -> DataFrame:
        return self.table("game_feed")

    @cached_property
    def team_dim(self) -> DataFrame:
        return self.table("team_dim")

    @cached_property
    def stadium_dim(self) -> DataFrame:
        return self.table("stadium_dim")

    @cached_property
    def current(self) -> DataFrame:
        return current_games(self.feed)

    @cached_property
    def identified(self) -> DataFrame:
        """Games with franchise ids: played, forecast and the rating inputs all read them."""
        return self._kept(g.identify_games(self.current, self.team_dim), "identified-games")

    @cached_property
    def enriched(self) -> DataFrame:
        return g.with_stadium_type(self.identified, self.stadium_dim)

    @cached_property
    def played(self) -> DataFrame:
        return g.played_games(self.identified, self.cutoff)

    @cached_property
    def forecast(self) -> DataFrame:
        return g.forecast_games(self.identified, self.cutoff)

    @cached_property
    def settled(self) -> DataFrame:
        """Played games with results, totals and spread settlement."""
        return tgo.settled_games(self.played)

    @cached_property
    def double_booked(self) -> DataFrame:
        """Few rows, written first so that they can be sent to the games."""
        return self._kept(tgo.double_bookings(self.played), "double-bookings")

    @cached_property
    def elo(self) -> DataFrame:
        """Pre- and post-game ratings of every rateable played game."""
        return elo_ops.elo_ratings(tgo.rateable_games(self.played), run_dir=self.elo_run_dir)

    @cached_property
    def rated_played(self) -> DataFrame:
        """Rateable played games with both sides' ratings."""
        return tgo.rateable_games(self.played).join(self.elo, KEY, "inner")

    @cached_property
    def kept(self) -> DataFrame:
        """Played games with both ids known and no double-booked team."""
        return tgo.kept_games(self.played, self.double_booked)

    @cached_property
    def kept_rated(self) -> DataFrame:
        """Settled kept games with both sides' ratings. They are settled last, so that the
        join moves no derived columns."""
        return tgo.settled_games(self.kept.join(self.elo, KEY, "inner"))

    @cached_property
    def team_games(self) -> DataFrame:
        """Team-game rows (two per kept game), each with its side's ratings."""
        return tgo.team_game_log_rated(self.kept_rated)

    @cached_property
    def form(self) -> DataFrame:
        """Every team window per team-game."""
        return team_form(self.team_games)

    @cached_property
    def scoring_form(self) -> DataFrame:
        """Ratings, rolling points and unit types per team-game: the part of the form
        that the picks read, for the game pairs and again for the latest state. It needs no
        settled bets, which would make up most of the work."""
        rows = tgo.score_sides(self.kept.join(self.elo, KEY, "inner"), tgo.SIDE_RATINGS)
        return self._kept(unit_strength(rolling_points(rows)).drop("score", "score_against"), "scoring-form")

    @cached_property
    def team_state(self) -> DataFrame:
        return p.latest_team_state(self.scoring_form)

    def forecast_state(self, corrected: bool = False) -> DataFrame:
        return p.forecast_state(self.forecast, self.team_state, corrected)

    @cached_property
    def played_picks(self) -> DataFrame:
        """Kept played games with ratings, probabilities, form pairs and weather."""
        games = p.elo_by_side(self.kept_rated)
        games = games.join(p.game_form_pairs(self.scoring_form), KEY, "inner")
        games = games.withColumn("home_rating", F.col("home_elo_pre")).withColumn("away_rating", F.col("away_elo_pre"))
        return games.withColumn("game_set", F.lit("played"))

    @cached_property
    def forecast_picks(self) -> DataFrame:
        games = g.with_spreads(self.forecast_state())
        hp = win_probability(F.col("home_elo"), F.col("away_elo"), p.HOME_ADVANTAGE)
        return games.select(
            "*",
            hp.alias("home_win_prob"),
            (1 - hp).alias("away_win_prob"),
            F.col("home_elo").alias("home_rating"),
            F.col("away_elo").alias("away_rating"),
            F.lit("forecast").alias("game_set"),
        )

    @cached_property
    def pick_games(self) -> DataFrame:
        """Played and forecast games with every pick."""
        games = self.played_picks.unionByName(self.forecast_picks, allowMissingColumns=True)
        return p.form_total(p.total_pick(p.spread_pick(p.winner_pick(games))))


class GameHistoryData(GameData):
    """The same pipeline over the archived seasons and the later deliveries together."""

    @cached_property
    def current(self) -> DataFrame:
        return game_history(self.table("game_archive"), self.feed).select(*CURRENT_GAME_COLUMNS)
