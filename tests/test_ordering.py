"""Positions and medians over a whole table."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from sideline import jobs
from sideline.operators.ordering import exact_medians, number_rows


def test_positions_follow_the_order_without_gaps(spark):
    rng = random.Random(1)
    rows = [(rng.choice([1, 1, 1, 2]), rng.choice(["Z", "a", "é", None]), i, "x") for i in range(500)]
    rng.shuffle(rows)
    made = spark.createDataFrame(rows, "league int, team string, day int, other string").repartition(7)
    found = sorted(tuple(r) for r in number_rows(made, "league", "team", "day").select("position", "league", "team", "day").collect())
    wanted = sorted((r[:3] for r in rows), key=lambda r: (r[0], r[1] is not None, (r[1] or "").encode(), r[2]))
    assert found == [(i + 1, *row) for i, row in enumerate(wanted)]
    assert number_rows(made.limit(0), "day").count() == 0


def test_numbering_sends_the_ranges_to_the_rows(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = number_rows(spark.range(100), "id")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("ranges", [2, 1024])
def test_medians_match_sorting(spark, ranges):
    rng = random.Random(2)
    groups = {
        "odd": [3.5, 1.0, 2.0], "even": [1, 2, 3, 4], "one": [7], "equal": [5] * 10, "two": [-1, 2], "none": [None, None],
        "ties": [0] * 50 + [1] * 50, "more": [0] * 51 + [1] * 49, "wide": [10.0**k for k in range(-200, 200, 7)],
        "many": [rng.gauss(0, 1000) for _ in range(3000)], "near": [1 + k * 2**-52 for k in range(9)],
    }
    rows = [(name, float(x) if x is not None else None) for name, values in groups.items() for x in [*values, None]]
    rng.shuffle(rows)
    found = {r.g: (r.median, r.non_null) for r in exact_medians(spark.createDataFrame(rows, "g string, v double"), "g", "v", ranges).collect()}
    assert found == {name: (statistics.median(values), len(values)) for name, values in groups.items() if name != "none"}


def test_sorted_timeline_files_hold_unbroken_ranges(spark, small_tables):
    found = jobs.sorted_team_timeline(spark, small_tables)
    n = found.count()
    assert found.count() == jobs.team_form_timeline(spark, small_tables).count()
    files = found.groupBy(F.input_file_name().alias("file")).agg(F.min("position"), F.max("position"), F.count("*"))
    spans = sorted(tuple(r)[1:] for r in files.collect())
    assert [b - a + 1 for a, b, _ in spans] == [rows for _, _, rows in spans] and sum(s[2] for s in spans) == n
    order = [tuple(r) for r in found.orderBy("position").select("league_id", "team", "game_date").collect()]
    assert order == sorted(order)


def test_sorted_timeline_numbers_games_before_the_windows_widen_them(spark, small_tables, monkeypatch):
    numbered = []
    monkeypatch.setattr(jobs, "number_rows", lambda rows, *order: numbered.append(rows.columns) or number_rows(rows, *order))
    jobs.sorted_team_timeline(spark, small_tables)
    assert len(numbered) == 1 and not {"win_pct", "season_win_pct", "offense_type"} & set(numbered[0])
