"""Betting-line expressions: home and away spreads, line bands and bet settlement.

``s`` is the favorite's spread (zero or negative), H and A the home and away
scores. Every function takes and returns Columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Favorite ids that mean no favorite.
NO_FAVORITE = ["PICK", "PK"]

# Spread outlier bands on |spread|, checked from the widest: (above, label).
SPREAD_OUTLIER_BANDS = [(14.1, "2TD+"), (10.1, "1TD1FG+"), (7.1, "1TD+")]
# Total-line bands: below 33, below 37, above 50, above 46.
TOTAL_UNDER_BANDS = [(33, "Under 2sd"), (37, "Under 1sd")]
TOTAL_OVER_BANDS = [(50, "Over 2sd"), (46, "Over 1sd")]

COVER, PUSH, NO_COVER = "Cover", "Push", "Did Not Cover"


def zero_clean(x: Column) -> Column:
    """Negative zero printed and compared as 0."""
    return F.when(x == 0, F.lit(0.0)).otherwise(x)


def is_pick(favorite_id: Column) -> Column:
    return F.coalesce(favorite_id.isin(*NO_FAVORITE), F.lit(False))


def home_is_favorite(favorite_id: Column, home_id: Column) -> Column:
    """True when the favorite id names the home team; a null either side is false."""
    return F.coalesce(favorite_id == home_id, F.lit(False))


def has_line(favorite_id: Column, spread: Column) -> Column:
    return favorite_id.isNotNull() & spread.isNotNull()


def spread_home(favorite_id: Column, spread: Column, home_id: Column) -> Column:
    """The home side's spread: ``s`` when home is the favorite side, else ``-s``."""
    value = F.when(home_is_favorite(favorite_id, home_id), spread).otherwise(-spread)
    return F.when(has_line(favorite_id, spread), zero_clean(value))


def spread_away(spread_home_col: Column) -> Column:
    return zero_clean(-spread_home_col)


def spread_type(spread_home_col: Column) -> Column:
    return (
        F.when(spread_home_col == 0, "Pick")
        .when(spread_home_col > 0, "Home Underdog")
        .when(spread_home_col < 0, "Home Favorite")
    )


def spread_outlier(spread: Column) -> Column:
    size = F.abs(spread)
    out = F.when(spread.isNull(), F.lit(None).cast("string"))
    for above, label in SPREAD_OUTLIER_BANDS:
        out = out.when(size > above, label)
    return out.otherwise("No Outlier")


def total_outlier(line: Column) -> Column:
    out = F.when(line.isNull(), F.lit(None).cast("string"))
    for below, label in TOTAL_UNDER_BANDS:
        out = out.when(line < below, label)
    for above, label in TOTAL_OVER_BANDS:
        out = out.when(line > above, label)
    return out.otherwise("No Outlier")


def favorite_implied_points(line: Column, spread: Column) -> Column:
    return line / 2 - spread / 2


def underdog_implied_points(line: Column, spread: Column) -> Column:
    return line / 2 + spread / 2


def total_result(score_total: Column, line: Column) -> Column:
    return F.when(score_total > line, "Over").when(score_total == line, "Push").when(score_total < line, "Under")


def over_credit(result: Column) -> Column:
    return F.when(result == "Over", 1.0).when(result == "Push", 0.5).when(result == "Under", 0.0)


def cover_credit(result: Column) -> Column:
    """Cover 1, Push 0.5, anything else (null too) 0."""
    return F.when(result == COVER, 1.0).when(result == PUSH, 0.5).otherwise(0.0)


def win_credit(own: Column, other: Column) -> Column:
    return F.when(own > other, 1.0).when(own == other, 0.5).otherwise(0.0)


def side_results_as_listed(
    favorite_id: Column, spread: Column, home_id: Column, home_score: Column, away_score: Column
) -> tuple[Column, Column]:
    """(home, away) spread results by the original push rules.

    The favorite side is home when the favorite id names it, otherwise away
    (PICK too). Push tests compare A - H (favorite side) and H - A (underdog
    side) with ``s`` whichever side is favorite.
    """
    home_fav = home_is_favorite(favorite_id, home_id)
    pick = is_pick(favorite_id)
    fav_score = F.when(pick, 0).when(home_fav, home_score).otherwise(away_score)
    dog_score = F.when(pick, 0).when(home_fav, away_score).otherwise(home_score)
    fav_beats = fav_score + spread > dog_score
    favorite_side = (
        F.when(away_score - home_score == spread, PUSH).when(fav_beats, COVER).otherwise(NO_COVER)
    )
    underdog_side = (
        F.when(home_score - away_score == spread, PUSH).when(fav_beats, NO_COVER).otherwise(COVER)
    )
    line = has_line(favorite_id, spread)
    home = F.when(line, F.when(home_fav, favorite_side).otherwise(underdog_side))
    away = F.when(line, F.when(home_fav, underdog_side).otherwise(favorite_side))
    return home, away


def side_result_by_margin(own_score: Column, other_score: Column, own_spread: Column) -> Column:
    """Spread result of one side from its own margin plus its own spread."""
    edge = own_score - other_score + own_spread
    return F.when(edge > 0, COVER).when(edge == 0, PUSH).when(edge < 0, NO_COVER)
