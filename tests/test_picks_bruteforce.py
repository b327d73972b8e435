"""Rating-based picks against the rules restated in plain Python.

Inputs come from the SQL pipeline's kept games; ratings from a plain fold;
form from per-team lists. Spark's picks must agree."""

import math
from collections import defaultdict

import pytest

from sideline import jobs
from sideline.sql import over_shared_steps
from tests.compare import duckdb_over

CUTOFF_GAMES = "SELECT * FROM {} ORDER BY league_id, game_date, team_home, team_away"


def phi(x):
    return 0.5 * math.erfc(-x / math.sqrt(2))



@pytest.fixture(scope="module")
def restated(small_tables):
    con = duckdb_over(small_tables)

    def fetch(view):
        res = con.execute(over_shared_steps(CUTOFF_GAMES.format(view)))
        names = [d[0] for d in res.description]
        return [dict(zip(names, r)) for r in res.fetchall()]

    rateable, kept, tg = fetch("rateable"), fetch("kept"), fetch("tg")
    forecast = con.execute(over_shared_steps(
        "SELECT * FROM enriched WHERE game_date > DATE '2018-12-31'")).fetchall()
    names = [d[0] for d in con.execute(over_shared_steps("SELECT * FROM enriched LIMIT 0")).description]
    forecast = [dict(zip(names, r)) for r in forecast]

    ratings, elo = {}, {}
    for g in rateable:
        h, a = (g["league_id"], g["team_home_id"]), (g["league_id"], g["team_away_id"])
        rh, ra = ratings.get(h, 1000), ratings.get(a, 1000)
        s = 1.0 if g["score_home"] > g["score_away"] else 0.5 if g["score_home"] == g["score_away"] else 0.0
        shift = 100 * (s - phi((rh - ra) / (200 * math.sqrt(2))))
        ratings[h], ratings[a] = round(rh + shift), round(ra - shift)
        elo[(g["league_id"], g["game_date"], g["team_home"], g["team_away"])] = (rh, ra, ratings[h], ratings[a])

    per_team = defaultdict(list)
    for r in tg:
        per_team[(r["league_id"], r["team"])].append(r)
    form, latest = {}, {}
    for team, games in per_team.items():
        games.sort(key=lambda r: r["game_date"])
        for i, r in enumerate(games):
            prev = games[max(0, i - 16):i]
            pf = sum(x["score"] for x in prev) / 16 if len(prev) == 16 else None
            pa = sum(x["score_against"] for x in prev) / 16 if len(prev) == 16 else None
            off = "neutral" if pf is None else "strong" if pf > 24 else "weak" if pf < 18 else "neutral"
            dfn = "neutral" if pa is None else "weak" if pa > 24 else "strong" if pa < 18 else "neutral"
            key = (r["league_id"], r["game_date"], r["team_home"], r["team_away"])
            pre = elo[key][0] if r["venue"] == "home" else elo[key][1]
            form[(r["league_id"], r["team"], r["game_date"])] = (pf, pa, off, dfn)
            latest[team] = (pre, pf, pa, off, dfn)
    return kept, forecast, elo, form, latest


def expected_picks(kept, forecast, elo, form, latest):
    out = {}
    units = {"home_offense_type": (3.495672, -1.387331), "away_defense_type": (-1.880359, 1.888973),
             "away_offense_type": (2.691029, -1.176916), "home_defense_type": (-1.867485, 2.280479)}
    rows = [(g, "played") for g in kept] + [(g, "forecast") for g in forecast]
    for g, game_set in rows:
        key = (g["league_id"], g["game_date"], g["team_home"], g["team_away"])
        hid, aid = g["team_home_id"], g["team_away_id"]
        if game_set == "played":
            h, a = elo[key][0], elo[key][1]
            adv = 0 if g["stadium_neutral"] else 55
            fh, fa = form[(g["league_id"], hid, g["game_date"])], form[(g["league_id"], aid, g["game_date"])]
        else:
            sh_state = latest.get((g["league_id"], hid)) if hid is not None else None
            sa_state = latest.get((g["league_id"], aid)) if aid is not None else None
            h = sh_state[0] if sh_state else None
            a = sa_state[0] if sa_state else None
            adv = 55
            fh = sh_state[1:] if sh_state else (None, None, None, None)
            fa = sa_state[1:] if sa_state else (None, None, None, None)
        hp = None if h is None or a is None else phi((h + adv - a) / (200 * math.sqrt(2)))
        if hp is None:
            wid = None
        elif abs(hp - 0.5) < 1e-12:
            wid = "PICK"
        else:
            wid = hid if hp > 0.5 else aid
        pred = -2.5 if h is None or a is None else round((-0.343262 - 0.023827 * h + 0.021341 * a) * 2) / 2
        terms = {"home_offense_type": fh[2], "home_defense_type": fh[3], "away_offense_type": fa[2], "away_defense_type": fa[3]}
        if h is None or a is None or any(v is None for v in terms.values()):
            total = None
        else:
            total = 34.7 + 0.001934 * h + 0.004540 * a
            for col, (strong, weak) in units.items():
                total += strong if terms[col] == "strong" else weak if terms[col] == "weak" else 0.0
            total = round(total, 1) if game_set == "played" else float(round(total))
        out[key] = (game_set, hp, wid, pred, total)
    return out


def test_winner_spread_total_picks(spark, small_tables, restated):
    expected = expected_picks(*restated)
    winners = {(r["league_id"], r["game_date"], r["team_home"], r["team_away"]): r
               for r in jobs.winner_picks(spark, small_tables).collect()}
    spreads = {(r["league_id"], r["game_date"], r["team_home"], r["team_away"]): r
               for r in jobs.spread_picks(spark, small_tables).collect()}
    totals = {(r["league_id"], r["game_date"], r["team_home"], r["team_away"]): r
              for r in jobs.total_picks(spark, small_tables).collect()}
    assert set(winners) == set(expected)
    for key, (game_set, hp, wid, pred, total) in expected.items():
        w = winners[key]
        assert w["game_set"] == game_set
        if hp is None:
            assert w["home_win_prob"] is None
        else:
            assert w["home_win_prob"] == pytest.approx(hp, abs=1e-6)
            assert w["winner_pick_id"] == wid
        assert spreads[key]["spread_home_predicted"] == pred
        if total is None:
            assert totals[key]["total_predicted"] is None
        else:
            assert totals[key]["total_predicted"] == pytest.approx(total, abs=1e-9)


def test_latest_team_state(spark, small_tables, restated):
    latest = restated[4]
    got = {(r["league_id"], r["team"]): r for r in jobs.latest_team_state(spark, small_tables).collect()}
    assert set(got) == set(latest)
    for team, (pre, pf, pa, off, dfn) in latest.items():
        r = got[team]
        assert (r["elo"], r["offense_type"], r["defense_type"]) == (pre, off, dfn)
        assert r["avg_pts_for_lag16"] == (pytest.approx(pf) if pf is not None else None)
