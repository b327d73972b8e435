"""Reviews of ratings and betting lines: how well probabilities match results, how
ratings drift, how lines move and pay out, which bets a correction changes, how teams
fare against each other, and where each team's season is heading."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sideline.functions import lines
from sideline.functions.normal import win_probability
from sideline.operators.dimensions import attach_team_columns, team_lookup
from sideline.operators import games as g
from sideline.operators.elo import ELO_START
from sideline.operators.picks import HOME_ADVANTAGE

GAME_KEY = ["league_id", "game_date", "team_home", "team_away"]
TEAM_SEASON = ["league_id", "team", "season"]
LINE_CATEGORIES = ["spread_type", "spread_outlier", "total_outlier"]


def elo_calibration(games: DataFrame) -> DataFrame:
    """Mean predicted and observed home-win rate per league and tenth of probability.

    ``games`` carries home_win_prob and home_win_credit. Band 5 starts at exactly 0.5;
    ties count half.
    """
    p = F.col("home_win_prob")
    # Compared with each border, as p * 10 can round up to the next band.
    band = sum((F.when(p >= k / 10, 1).otherwise(0) for k in range(1, 10)), F.lit(0))
    return games.groupBy("league_id", band.alias("band")).agg(
        F.count("*").alias("games"),
        F.avg(p).alias("predicted_rate"),
        F.avg("home_win_credit").alias("observed_rate"),
    )


def rating_drift(rated: DataFrame) -> DataFrame:
    """Number of teams, mean and population deviation of their ratings after their last
    rated game of each season."""
    def side(rank: int, team: str, rating: str):
        # The away side's rating is the one set last, should a team meet itself.
        return F.struct(F.col(team).alias("team"), F.col(rating).alias("elo"), F.lit(rank).alias("rank"))

    sides = rated.select(*GAME_KEY, "season", F.inline(F.array(
        side(0, "team_home_id", "home_elo_post"), side(1, "team_away_id", "away_elo_post"),
    )))
    order = F.struct("game_date", "team_home", "team_away", "rank")
    ends = sides.groupBy(*TEAM_SEASON).agg(F.max_by("elo", order).alias("elo"))
    return ends.groupBy("league_id", "season").agg(
        F.count("*").alias("teams"),
        F.avg("elo").alias("mean_elo"),
        F.when(F.min("elo") == F.max("elo"), 0.0).otherwise(F.stddev_pop("elo")).alias("sd_elo"),
    )


def line_movement(versions: DataFrame, team_dim: DataFrame) -> DataFrame:
    """Home spread and total of each game when first and last delivered, and the change.

    ``versions`` comes from line_versions. Without any line the columns are null.
    """
    games = attach_team_columns(versions, team_lookup(team_dim), {"team_id": "team_id"})

    def home_spread(version: str):
        return lines.spread_home(F.col(f"{version}.favorite"), F.col(f"{version}.spread"), F.col("home_team_id"))

    moved = games.select(
        *GAME_KEY,
        home_spread("spread_first").alias("spread_open"),
        home_spread("spread_last").alias("spread_close"),
        lines.zero_clean(F.col("total_first")).alias("total_open"),
        lines.zero_clean(F.col("total_last")).alias("total_close"),
    )
    return moved.select(
        *GAME_KEY,
        "spread_open", "spread_close", (F.col("spread_close") - F.col("spread_open")).alias("spread_move"),
        "total_open", "total_close", (F.col("total_close") - F.col("total_open")).alias("total_move"),
    )


def line_category_results(settled: DataFrame) -> DataFrame:
    """Spread and total results of played games per league and line category.

    A game counts once in each category it has a value for. Rates leave pushes out and
    are null without a decided bet.
    """
    categories = F.array(*[F.struct(F.lit(c).alias("category"), F.col(c).alias("value")) for c in LINE_CATEGORIES])
    rows = settled.select("league_id", "home_spread_result", "over_under_result", F.inline(categories))

    def having(column: str, result: str):
        return F.count(F.when(F.col(column) == result, 1))

    counts = rows.filter(F.col("value").isNotNull()).groupBy("league_id", "category", "value").agg(
        F.count("*").alias("games"),
        having("home_spread_result", lines.COVER).alias("home_covers"),
        having("home_spread_result", lines.NO_COVER).alias("home_misses"),
        having("home_spread_result", lines.PUSH).alias("spread_pushes"),
        having("over_under_result", "Over").alias("overs"),
        having("over_under_result", "Under").alias("unders"),
        having("over_under_result", "Push").alias("total_pushes"),
    )
    return counts.select(
        "*",
        F.try_divide("home_covers", F.col("home_covers") + F.col("home_misses")).alias("home_cover_rate"),
        F.try_divide("overs", F.col("overs") + F.col("unders")).alias("over_rate"),
    )


def projected_standings(upcoming: DataFrame, team_state: DataFrame, team_games: DataFrame) -> DataFrame:
    """Wins so far plus expected wins per team and season with upcoming games.

    Ratings are each team's latest and stay fixed; a team without one has the starting
    rating. The home side has an advantage except at neutral sites. Games with an
    unknown team, or of a team against itself, are left out.
    """
    games = upcoming.filter(F.col("team_home_id") != F.col("team_away_id"))
    for side in ("home", "away"):
        ratings = team_state.select("league_id", F.col("team").alias(f"team_{side}_id"), F.col("elo_post").alias(f"{side}_elo"))
        games = games.join(ratings, ["league_id", f"team_{side}_id"], "left")
    advantage = F.when(F.coalesce("stadium_neutral", F.lit(False)), 0).otherwise(HOME_ADVANTAGE)
    rating = {side: F.coalesce(f"{side}_elo", F.lit(ELO_START)) for side in ("home", "away")}
    games = games.withColumn("p", win_probability(rating["home"], rating["away"], advantage))
    sides = games.select("league_id", "season", F.inline(F.array(
        F.struct(F.col("team_home_id").alias("team"), F.col("p").alias("win")),
        F.struct(F.col("team_away_id").alias("team"), (1 - F.col("p")).alias("win")),
    )))
    ahead = sides.groupBy(*TEAM_SEASON).agg(F.count("*").alias("games_left"), F.sum("win").alias("expected_wins"))
    behind = team_games.groupBy(*TEAM_SEASON).agg(F.sum("win_credit").alias("wins"))
    won = F.coalesce("wins", F.lit(0.0))
    return ahead.join(behind, TEAM_SEASON, "left").select(
        *TEAM_SEASON, won.alias("wins_so_far"), "games_left", "expected_wins",
        (won + F.col("expected_wins")).alias("projected_wins"),
    )


def resettled_bets(played: DataFrame, first: DataFrame) -> DataFrame:
    """Winner, spread and total bets whose result differs between a game's first and its
    current score, one row each.

    ``first`` comes from first_scores. Both scores are settled on the current line, each
    side by its own margin; a bet without a line has no result and no row. Only games with
    a changed score are settled."""
    changed = (F.col("first_score_home") != F.col("score_home")) | (F.col("first_score_away") != F.col("score_away"))
    games = played.join(first, GAME_KEY).filter(changed)
    now = ["score_home", "score_away"]
    both = games.select("*", F.posexplode(F.array(
        F.struct(F.col("first_score_home").alias("home"), F.col("first_score_away").alias("away")),
        F.struct(F.col("score_home").alias("home"), F.col("score_away").alias("away")),
    )).alias("version", "score")).withColumns({f"now_{c}": F.col(c) for c in now})
    both = both.withColumns({"score_home": F.col("score.home"), "score_away": F.col("score.away")})
    settled = g.with_totals(g.with_results(g.with_spread_settlement_corrected(both)))
    bets = {"winner": "home_result", "spread": "home_spread_result", "total": "over_under_result"}
    rows = settled.select(
        *GAME_KEY, "first_score_home", "first_score_away", *[F.col(f"now_{c}").alias(c) for c in now], "delivered_at", "version",
        F.inline(F.array(*[F.struct(F.lit(bet).alias("bet"), F.col(c).alias("result")) for bet, c in bets.items()])),
    )
    kept = ["first_score_home", "first_score_away", *now]
    found = rows.groupBy(*GAME_KEY, "bet", *kept, F.col("delivered_at").alias("corrected_at")).agg(
        F.max(F.when(F.col("version") == 0, F.col("result"))).alias("first_result"),
        F.max(F.when(F.col("version") == 1, F.col("result"))).alias("result"),
    )
    return found.filter("first_result != result").select(*GAME_KEY, "bet", *kept, "first_result", "result", "corrected_at")


def head_to_head(games: DataFrame) -> DataFrame:
    """The series of every two teams that met: games, wins, ties, points, the last meeting
    and how many of the latest meetings its winner won in a row (null and 0 after a tie).

    ``games`` are scored games with team ids. Teams are ordered by id, whichever was at home.
    Two teams meet at most a few times a season, so a series is short."""
    home, away = F.col("team_home_id"), F.col("team_away_id")
    first = home < away
    games = games.filter(home != away).select(
        "league_id", F.least(home, away).alias("team_a"), F.greatest(home, away).alias("team_b"),
        F.when(first, F.col("score_home")).otherwise(F.col("score_away")).alias("points_a"),
        F.when(first, F.col("score_away")).otherwise(F.col("score_home")).alias("points_b"),
        F.struct("game_date", "team_home", "team_away").alias("order"),
    )
    a, b = F.col("points_a"), F.col("points_b")
    pair = ["league_id", "team_a", "team_b"]
    latest = Window.partitionBy(*pair).orderBy(F.desc("order"))
    games = games.withColumn("winner", F.when(a > b, F.col("team_a")).when(a < b, F.col("team_b")))
    games = games.withColumn("streak_team", F.first("winner").over(latest))
    # False from the first meeting back that another team won or nobody did.
    same = F.coalesce(F.col("winner") == F.col("streak_team"), F.lit(False))
    games = games.withColumn("in_streak", F.min(same).over(latest))
    return games.groupBy(*pair).agg(
        F.count("*").alias("games"),
        F.count(F.when(a > b, 1)).alias("wins_a"), F.count(F.when(a < b, 1)).alias("wins_b"), F.count(F.when(a == b, 1)).alias("ties"),
        F.sum(a.cast("long")).alias("points_a"), F.sum(b.cast("long")).alias("points_b"),
        F.max("order.game_date").alias("last_game_date"),
        F.max("streak_team").alias("streak_team"), F.count(F.when(F.col("in_streak"), 1)).alias("streak"),
    )
