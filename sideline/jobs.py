"""Jobs: one function per published query, taking (spark, tables_dir).

Each job reads the delivered tables under ``tables_dir``, composes the
operators and returns a DataFrame with the published columns. Nothing is
collected; the caller decides where the result goes.
"""

from __future__ import annotations

from hashlib import md5

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline.functions.lines import win_credit
from sideline.models import betting as bet
from sideline.models import home_win as hw
from sideline.operators import dimensions as dims
from sideline.operators import elo
from sideline.operators import encoding as enc
from sideline.operators import form as fo
from sideline.operators import games as g
from sideline.operators import picks as p
from sideline.operators import requests as rq
from sideline.operators import reviews as rv
from sideline.operators import standings as st
from sideline.operators import team_games as tgo
from sideline.operators.ordering import number_rows
from sideline.plans import report, retrain
from sideline.plans.game_data import GameData, GameHistoryData
from sideline.plans.model_data import ModelData
from sideline.session import checkpoint_root, materialize, new_run_dir, path_exists
from sideline.sinks.csv import export_csv
from sideline.sinks.tables import write_table
from sideline.sources import feed as fd
from sideline.sources import landing
from sideline.sources.tables import read_table

KEY = ["league_id", "game_date", "team_home", "team_away"]
TEAM_KEY = ["league_id", "team", "game_date"]


def _read_once(spark: SparkSession, tables_dir: str) -> GameData:
    """The game pipeline for a job that reads each of its steps once."""
    return GameData(spark, tables_dir, keep=False)


# ---- ingestion and dimensions -------------------------------------------

def current_games(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One typed current row per game, latest delivery wins, written as the
    current games table (partitioned by league)."""
    table = _read_once(spark, tables_dir).current.select(*fd.CURRENT_GAME_COLUMNS)
    return write_table(table, out_dir or new_run_dir(spark, "current_games"), ["league_id"])


def game_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archived seasons and later deliveries as one games table (partitioned by league),
    with each season's first and last week flagged."""
    data = _read_once(spark, tables_dir)
    table = fd.game_history(data.table("game_archive"), data.feed)
    return write_table(table, out_dir or new_run_dir(spark, "game_history"), ["league_id"])


def rejected_game_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered rows with an unusable date, unchanged, with the reason."""
    return fd.rejected_game_rows(read_table(spark, tables_dir, "game_feed"))


def clean_team_dim(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The team dimension with its declared schema and repeats collapsed, written as a table."""
    table = dims.clean_team_dim(read_table(spark, tables_dir, "team_dim"))
    return write_table(table, out_dir or new_run_dir(spark, "team_dim"))


def clean_stadium_dim(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stadium dimension with its declared schema and repeats collapsed, written as a table."""
    table = dims.clean_stadium_dim(read_table(spark, tables_dir, "stadium_dim"))
    return write_table(table, out_dir or new_run_dir(spark, "stadium_dim"))


def enriched_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Franchise ids, stadium type and text game id of every current game."""
    return _read_once(spark, tables_dir).enriched.select(
        *KEY, "team_home_id", "team_away_id", "stadium_type", "game_id"
    )


# ---- game-level features and settlement ----------------------------------

def game_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.with_results(_read_once(spark, tables_dir).played).select(
        *KEY, "point_diff", "home_win", "tie", "winner_id", "loser_id",
        "home_result", "away_result", "home_win_credit", "away_win_credit",
    )


def settle_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.with_totals(_read_once(spark, tables_dir).played).select(
        *KEY, "over_under_line", "score_total", "over_under_result", "over_credit"
    )


_SPREAD_COLUMNS = [
    "spread_home", "spread_away", "home_spread_result", "away_spread_result",
    "home_cover_credit", "away_cover_credit",
]


def settle_spreads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.with_spread_settlement(_read_once(spark, tables_dir).played).select(*KEY, *_SPREAD_COLUMNS)


def settle_spreads_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.with_spread_settlement_corrected(_read_once(spark, tables_dir).played).select(*KEY, *_SPREAD_COLUMNS)


def line_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.with_line_categories(_read_once(spark, tables_dir).identified).select(
        *KEY, "spread_home", "spread_type", "spread_outlier", "total_outlier",
        "fav_implied_pts", "dog_implied_pts", "abs_spread",
    )


def division_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    data = _read_once(spark, tables_dir)
    return g.with_divisions(data.current, data.team_dim).select(
        *KEY, "home_division", "away_division", "division_game", "division_game_by_era"
    )


def game_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.with_calendar(_read_once(spark, tables_dir).current).select(
        *KEY, "game_month", "game_dow", "day_label", "month_label", "is_sunday",
        "week_num", "first_week", "last_week",
    )


def weather_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.with_weather_flags(_read_once(spark, tables_dir).current).select(
        *KEY, "is_indoor", "is_rain", "is_snow", "weather_cold", "weather_wind_bad",
        "weather_rain", "weather_snow", "weather_fog",
    )


def played_forecast_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.played_forecast_split(_read_once(spark, tables_dir).current)


def home_advantage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.home_advantage(_read_once(spark, tables_dir).played)


def home_advantage_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home-win share and its rating-point equivalent per league and season."""
    return g.home_advantage(_read_once(spark, tables_dir).played, by=("league_id", "season"))


def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.dataset_summary(_read_once(spark, tables_dir).current)


# ---- team-games and form ---------------------------------------------------

def team_game_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tgo.team_game_log(GameData(spark, tables_dir).played).select(*tgo.TEAM_GAME_COLUMNS)


def _tg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tgo.team_game_log(GameData(spark, tables_dir).played)


def career_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fo.career_rates(_tg(spark, tables_dir)).select(
        *TEAM_KEY, "win_pct", "cover_pct", "over_pct", "win_pct_prior", "cover_pct_prior", "over_pct_prior"
    )


def career_rates_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fo.career_rates_corrected(_tg(spark, tables_dir)).select(
        *TEAM_KEY, "win_pct", "cover_pct", "over_pct", "win_pct_prior", "cover_pct_prior", "over_pct_prior"
    )


def rolling_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fo.rolling_rates(_tg(spark, tables_dir)).select(
        *TEAM_KEY, "win_pct_last16", "cover_pct_last16", "over_pct_last16"
    )


def rolling_rates_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fo.rolling_rates_corrected(_tg(spark, tables_dir)).select(
        *TEAM_KEY, "win_pct_last16", "cover_pct_last16", "over_pct_last16"
    )


def career_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fo.career_points(_tg(spark, tables_dir)).select(*TEAM_KEY, "avg_pts_for", "avg_pts_against")


def rolling_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fo.rolling_points(_tg(spark, tables_dir)).select(
        *TEAM_KEY, "avg_pts_for_last16", "avg_pts_against_last16", "avg_pts_for_lag16", "avg_pts_against_lag16"
    )


def season_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fo.season_record(_tg(spark, tables_dir)).select(
        *TEAM_KEY, "season", "wins", "losses", "ties", "win_pct", "cover_pct", "over_pct",
        "avg_pts_for", "avg_pts_against", "total_pts_for", "total_pts_against",
    )


def rest_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fo.rest_days(_tg(spark, tables_dir)).select(
        *TEAM_KEY, "days_to_next_game", "days_since_last_game", "rest_class"
    )


def unit_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fo.unit_strength(fo.rolling_points(_tg(spark, tables_dir))).select(
        *TEAM_KEY, "offense_type", "defense_type"
    )


def season_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.season_standings(_tg(spark, tables_dir))


def season_standings_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.season_standings(_tg(spark, tables_dir), corrected=True)


TIMELINE_COLUMNS = [
    *tgo.TEAM_GAME_COLUMNS, "elo",
    "win_pct", "cover_pct", "over_pct", "win_pct_prior", "cover_pct_prior", "over_pct_prior",
    "win_pct_last16", "cover_pct_last16", "over_pct_last16",
    "avg_pts_for", "avg_pts_against", "avg_pts_for_last16", "avg_pts_against_last16",
    "avg_pts_for_lag16", "avg_pts_against_lag16",
    "season_wins", "season_losses", "season_ties", "season_win_pct", "season_cover_pct",
    "season_over_pct", "season_avg_pts_for", "season_avg_pts_against",
    "season_total_pts_for", "season_total_pts_against",
    "days_to_next_game", "days_since_last_game", "rest_class", "offense_type", "defense_type",
]


def team_form_timeline(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each team's full game-by-game form table, written as a table."""
    table = GameData(spark, tables_dir).form.select(*TIMELINE_COLUMNS)
    return write_table(table, out_dir or new_run_dir(spark, "team_form"))


def sorted_team_timeline(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The form table in order of league, team and date, with each row's ``position``. Every
    file holds an unbroken range of positions, so readers of one team or period skip most."""
    games = number_rows(GameData(spark, tables_dir).team_games.select(*tgo.TEAM_GAME_COLUMNS, "elo"), *TEAM_KEY)
    # Teams dealt by ranges serve the windows too, so the wide form rows are never shuffled.
    form = fo.team_form(games.repartitionByRange(*fo.TEAM)).select("position", *TIMELINE_COLUMNS)
    return write_table(form.sortWithinPartitions("position"), out_dir or new_run_dir(spark, "sorted_team_form"))


def game_form_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    data = GameData(spark, tables_dir)
    form = fo.unit_strength(fo.rolling_points(tgo.team_game_log(data.played)))
    return p.game_form_pairs(form).select(
        *KEY,
        "home_avg_pts_for_lag16", "home_avg_pts_against_lag16",
        "away_avg_pts_for_lag16", "away_avg_pts_against_lag16",
        "home_offense_type", "home_defense_type", "away_offense_type", "away_defense_type",
    )


def check_game_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tgo.check_game_sequence(GameData(spark, tables_dir).played)


# ---- ratings and picks -----------------------------------------------------

def elo_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pre- and post-game Elo ratings of every rateable played game."""
    return GameData(spark, tables_dir).elo


def elo_by_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    return p.elo_by_side(GameData(spark, tables_dir).rated_played).select(
        *KEY, "home_elo_pre", "away_elo_pre", "elo_diff_home", "elo_diff_away",
        "home_win_prob", "away_win_prob", "prob_diff",
    )


def latest_team_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return GameData(spark, tables_dir).team_state.select(
        "league_id", "team", "last_game_date", "elo", "elo_post",
        "avg_pts_for_lag16", "avg_pts_against_lag16", "offense_type", "defense_type",
    )


_STATE_SIDES = ["home_elo", "away_elo"]


def forecast_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return GameData(spark, tables_dir).forecast_state().select(
        *KEY, *_STATE_SIDES,
        "home_avg_pts_for_lag16", "home_avg_pts_against_lag16",
        "away_avg_pts_for_lag16", "away_avg_pts_against_lag16",
        "home_offense_type", "home_defense_type", "away_offense_type", "away_defense_type",
    )


def forecast_state_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return GameData(spark, tables_dir).forecast_state(corrected=True).select(
        *KEY, *_STATE_SIDES,
        "home_avg_pts_for", "home_avg_pts_against", "away_avg_pts_for", "away_avg_pts_against",
        "home_offense_type", "home_defense_type", "away_offense_type", "away_defense_type",
    )


def winner_picks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return GameData(spark, tables_dir).pick_games.select(
        *KEY, "game_set", "home_win_prob", "away_win_prob", "winner_pick_id", "winner_pick"
    )


def spread_picks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return GameData(spark, tables_dir).pick_games.select(
        *KEY, "spread_home", "spread_home_predicted", "spread_pick_id", "spread_pick"
    )


def total_picks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return GameData(spark, tables_dir).pick_games.select(
        *KEY, "total_predicted", "total_pick", "total_pick_label"
    )


def form_total_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return GameData(spark, tables_dir).pick_games.select(*KEY, "score_predicted")


def total_pick_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    picks = GameData(spark, tables_dir).pick_games.filter(F.col("game_set") == "played")
    return p.total_pick_crosstab(picks)


def pick_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit rates of the three picks per league and season, spread picks scored
    by each side's own margin."""
    data = GameData(spark, tables_dir)
    picks = data.pick_games.filter(F.col("game_set") == "played").select(
        *KEY, "season", "team_home_id", "team_away_id", "winner_id", "tie", "winner_pick_id",
        "spread_pick_id", "over_under_result", "total_pick",
    )
    corrected = g.with_spread_settlement_corrected(data.played).select(
        *KEY, "home_spread_result", "away_spread_result"
    )
    return p.pick_backtest(picks.join(corrected, KEY, "inner"))


# ---- reviews of ratings and lines -----------------------------------------------

def elo_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted against observed home-win rates, per league and band of probability."""
    return rv.elo_calibration(p.elo_by_side(g.with_results(GameData(spark, tables_dir).rated_played)))


def rating_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and spread of team ratings at each season's end, per league."""
    return rv.rating_drift(GameData(spark, tables_dir).rated_played)


def line_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each game's first and last delivered spread and total, and how far they moved."""
    data = _read_once(spark, tables_dir)
    return rv.line_movement(fd.line_versions(data.feed), data.team_dim)


def line_category_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often home sides cover and totals go over, per league and kind of line."""
    games = g.with_totals(g.with_line_categories(_read_once(spark, tables_dir).played))
    return rv.line_category_results(g.with_spread_settlement_corrected(games))


def resettled_bets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bets whose settlement changed when a game's score was corrected."""
    data = _read_once(spark, tables_dir)
    return rv.resettled_bets(data.played, fd.first_scores(data.feed))


def head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The all-time series of every two teams, from the archived seasons on."""
    return rv.head_to_head(GameHistoryData(spark, tables_dir, keep=False).played)


def elo_tuning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each rating step size and home advantage predicts results, per league."""
    return elo.elo_tuning(tgo.rateable_games(_read_once(spark, tables_dir).played))


def projected_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's wins so far plus the expected wins of its upcoming games."""
    data = GameData(spark, tables_dir)
    sides = tgo.score_sides(data.kept, carried=("season",))
    wins = sides.withColumn("win_credit", win_credit(F.col("score"), F.col("score_against")))
    return rv.projected_standings(data.forecast, data.team_state, wins)


# ---- encoding and the feature matrix ---------------------------------------

def team_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ModelData(spark, tables_dir).team_dictionary


def favorite_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ModelData(spark, tables_dir).favorite_dictionary


def stadium_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ModelData(spark, tables_dir).stadium_dictionary


def feature_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ModelData(spark, tables_dir).medians


def feature_medians_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enc.feature_medians_approx(ModelData(spark, tables_dir).raw_matrix)


def model_feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ModelData(spark, tables_dir).matrix


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ModelData(spark, tables_dir).split


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ModelData(spark, tables_dir).scale_stats


# ---- payloads and requests ---------------------------------------------------

def parse_weather_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ModelData(spark, tables_dir).parsed_weather


def parse_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ModelData(spark, tables_dir).parsed_requests


def team_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ModelData(spark, tables_dir).aliases


def resolve_request_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ModelData(spark, tables_dir).resolved_requests.select(
        "request_id", "home_league_id", "home_team_id", "home_team_name",
        "away_league_id", "away_team_id", "away_team_name", "favorite_team_id", "resolved",
    )


def team_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ModelData(spark, tables_dir).team_weather


def request_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    data = ModelData(spark, tables_dir)
    return rq.request_features(
        data.resolved_requests, data.team_weather, data.team_dictionary, data.favorite_dictionary, data.summary
    )


# ---- home-win models -----------------------------------------------------------

def _scaled_parts(data: ModelData) -> tuple[DataFrame, DataFrame]:
    keep = [*enc.GAME_KEY, enc.LABEL]
    scaled = enc.apply_standardize(data.matrix_split, data.scale_stats, keep + ["split"])
    scaled = scaled.persist(StorageLevel.MEMORY_AND_DISK)
    return scaled.filter(F.col("split") == "train"), scaled.filter(F.col("split") == "test")


def fit_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaled-feature logistic regression scored on the test rows."""
    train, test = _scaled_parts(ModelData(spark, tables_dir))
    return hw.score(hw.fit_logistic(train), test, [*enc.GAME_KEY, enc.LABEL])


def fit_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 300-tree forest on raw features scored on the test rows."""
    data = ModelData(spark, tables_dir)
    rows = data.matrix_split.persist(StorageLevel.MEMORY_AND_DISK)
    model = hw.fit_forest(rows.filter(F.col("split") == "train"))
    return hw.score(model, rows.filter(F.col("split") == "test"), [*enc.GAME_KEY, enc.LABEL])


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retrain.compare(ModelData(spark, tables_dir))[0]


def _bundle_root(spark: SparkSession, tables_dir: str) -> str:
    """Where the bundles trained on these tables are published."""
    return f"{checkpoint_root(spark)}/home-win-bundles/{md5(tables_dir.encode(), usedforsecurity=False).hexdigest()}"


def current_bundle(data: ModelData, tables_dir: str) -> hw.Bundle:
    """The published bundle of these tables, trained first if there is none."""
    root = _bundle_root(data.spark, tables_dir)
    if not path_exists(data.spark, f"{root}/published"):
        report_row = retrain.model_retrain(data, root).first()
        if not report_row["success"]:
            raise RuntimeError(report_row["message"])
    return hw.published_bundle(data.spark, root)


def model_retrain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retrain and publish a bundle below the checkpoint folder, where the scoring
    jobs on the same tables find it; the report row."""
    return retrain.model_retrain(ModelData(spark, tables_dir), _bundle_root(spark, tables_dir))


def batch_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every stored request with the published bundle."""
    data = ModelData(spark, tables_dir)
    return retrain.batch_predict(data, current_bundle(data, tables_dir))


def score_forecast_slate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every upcoming game with the published bundle."""
    data = ModelData(spark, tables_dir)
    return retrain.score_forecast_slate(data, current_bundle(data, tables_dir))


# ---- betting models --------------------------------------------------------------

def _betting_rows(data: GameData) -> DataFrame:
    """Betting-model rows, written once for the many passes a fit makes over them."""
    games = tgo.settled_games(data.played.join(data.elo, KEY, "inner"))
    games = g.with_divisions(g.with_weather_flags(g.with_calendar(games)), data.team_dim)
    games = games.join(p.game_form_pairs(data.scoring_form), KEY, "left")
    return materialize(bet.model_rows(games).select(*bet.MODEL_COLUMNS), "betting-rows")


def _fitting_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _betting_rows(GameData(spark, tables_dir))


def total_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bet.total_tree(_fitting_rows(spark, tables_dir))[1]


def cover_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bet.cover_tree(_fitting_rows(spark, tables_dir))[1]


def _history_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same rows with the archived seasons, so that training starts in 1980."""
    return _betting_rows(GameHistoryData(spark, tables_dir))


def betting_tree_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How both trees, trained on the seasons from 1980 to 2012, classify the later ones."""
    rows = _history_rows(spark, tables_dir)
    totals = bet.confusion_counts(bet.total_tree(rows)[1], "over_under_result", ["Over", "Under"])
    covers = bet.confusion_counts(bet.cover_tree(rows)[1], "favorite_result", ["Cover", "Did Not Cover", "Push"])
    models = totals.withColumn("model", F.lit("total_tree")).unionByName(covers.withColumn("model", F.lit("cover_tree")))
    return models.select("model", "actual", "predicted", "games", "accuracy")


def betting_tree_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kappa of both trees in the later seasons, and sensitivity and specificity per class."""
    return bet.class_statistics(betting_tree_tests(spark, tables_dir))


def betting_tree_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both trees as rules: one row per node with its condition, games and predicted class."""
    rows = _history_rows(spark, tables_dir)
    trees = {"total_tree": bet.total_tree(rows)[0], "cover_tree": bet.cover_tree(rows)[0]}
    nodes = [(name, *node) for name, tree in trees.items() for node in bet.tree_nodes(tree)]
    return spark.createDataFrame(nodes, "model string, node long, rule string, games long, predicted string, errors long, leaf boolean")


def margin_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bet.margin_regression(_fitting_rows(spark, tables_dir))[2]


def model_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tree depth, splits and importances; regression coefficients, errors, t, p and R^2."""
    rows = _fitting_rows(spark, tables_dir)
    total, _ = bet.total_tree(rows)
    cover, _ = bet.cover_tree(rows)
    margin_model, names, _ = bet.margin_regression(rows)
    out = (
        bet.tree_summary("total_tree", total)
        + bet.tree_summary("cover_tree", cover)
        + bet.regression_summary(margin_model, names)
    )
    return spark.createDataFrame(out, "model string, statistic string, term string, value double, detail string")


# ---- report and exports --------------------------------------------------------

def _report_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.report_games(GameData(spark, tables_dir))


def pickem_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes one headered CSV file (nulls as NA) and returns its rows."""
    rows = report.pickem_export(_report_games(spark, tables_dir))
    return export_csv(rows, out_dir or new_run_dir(spark, "pickem_export"))


def scores_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes one headered CSV file (nulls as NA) and returns its rows."""
    rows = report.scores_export(_report_games(spark, tables_dir))
    return export_csv(rows, out_dir or new_run_dir(spark, "scores_export"))


def elo_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes one headered CSV file (nulls as NA) and returns its rows."""
    rows = report.elo_export(_report_games(spark, tables_dir))
    return export_csv(rows, out_dir or new_run_dir(spark, "elo_export"))


def lines_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes one headered CSV file (nulls as NA) and returns its rows."""
    rows = report.lines_export(_report_games(spark, tables_dir))
    return export_csv(rows, out_dir or new_run_dir(spark, "lines_export"))


def weather_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes one headered CSV file (nulls as NA) and returns its rows."""
    rows = report.weather_export(_report_games(spark, tables_dir))
    return export_csv(rows, out_dir or new_run_dir(spark, "weather_export"))


def team_scoring_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes one headered CSV file (nulls as NA) and returns its rows."""
    rows = report.team_scoring_export(_report_games(spark, tables_dir))
    return export_csv(rows, out_dir or new_run_dir(spark, "team_scoring_export"))


def weekly_betting_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole report and write its eight CSV files below the checkpoint folder."""
    return report.weekly_betting_report(GameData(spark, tables_dir), new_run_dir(spark, "weekly-report"))


def select_source_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the first delivered corrections file, else of the first results file."""
    feed = read_table(spark, tables_dir, "game_feed")
    fallback = feed.filter(F.col("source_file").endswith("/results.csv")).agg(F.min("source_file")).first()[0]
    return landing.select_source_files(feed, "corrections", fallback or "")
