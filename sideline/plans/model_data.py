"""Model inputs built on the game pipeline: dictionaries, medians, the filled
feature matrix, the split and the scaling statistics, plus the request-side
inputs (parsed requests, aliases, team weather)."""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.operators import encoding as enc
from sideline.operators import games as g
from sideline.operators import requests as rq
from sideline.plans.game_data import GameData
from sideline.session import materialize
from sideline.sources.feed import current_games
from sideline.sources.payloads import parse_requests, parse_weather_payloads


class ModelData(GameData):
    """GameData plus the model's encodings and the request-side inputs."""

    @cached_property
    def current(self) -> DataFrame:
        """Written once: the dictionaries, the features and the aliases all read it."""
        return self._kept(current_games(self.feed), "current-games")

    @cached_property
    def scored(self) -> DataFrame:
        return g.scored_games(self.current)

    @cached_property
    def team_dictionary(self) -> DataFrame:
        return enc.team_dictionary(self.scored)

    @cached_property
    def favorite_dictionary(self) -> DataFrame:
        return enc.favorite_dictionary(self.scored)

    @cached_property
    def stadium_dictionary(self) -> DataFrame:
        return enc.stadium_dictionary(self.scored)

    def raw_features(self, games: DataFrame) -> DataFrame:
        return enc.raw_features(games, self.team_dictionary, self.favorite_dictionary, self.stadium_dictionary)

    @cached_property
    def raw_matrix(self) -> DataFrame:
        """Written once: the medians read it several times, and filling once more."""
        return materialize(self.raw_features(self.scored), "raw-features")

    @cached_property
    def medians(self) -> DataFrame:
        return enc.feature_medians(self.raw_matrix)

    @cached_property
    def matrix(self) -> DataFrame:
        """The filled feature matrix, kept for the split, scaling and fits."""
        return enc.fill_with_medians(self.raw_matrix, self.medians).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def split(self) -> DataFrame:
        return enc.stratified_split(self.matrix)

    @cached_property
    def matrix_split(self) -> DataFrame:
        return self.matrix.join(self.split.select(*enc.GAME_KEY, "split"), enc.GAME_KEY, "inner")

    @cached_property
    def scale_stats(self) -> DataFrame:
        return enc.standardize_stats(self.matrix_split.filter(F.col("split") == "train"))

    @cached_property
    def summary(self) -> DataFrame:
        return g.dataset_summary(self.current)

    # ---- request side ----

    @cached_property
    def parsed_requests(self) -> DataFrame:
        """Parsed requests as a written table: the typed fields are wide
        expressions, and planning joins on top of them is cheaper from a scan."""
        return materialize(parse_requests(self.table("predict_requests")), "parsed-requests")

    @cached_property
    def parsed_weather(self) -> DataFrame:
        return parse_weather_payloads(self.table("weather_payloads"))

    @cached_property
    def aliases(self) -> DataFrame:
        return rq.team_aliases(self.team_dim, self.current)

    @cached_property
    def resolved_requests(self) -> DataFrame:
        return rq.resolve_request_teams(self.parsed_requests, self.aliases)

    @cached_property
    def city_weather(self) -> DataFrame:
        return rq.latest_city_weather(self.parsed_weather)

    @cached_property
    def team_weather(self) -> DataFrame:
        return rq.team_weather(self.table("team_sites"), self.city_weather)
