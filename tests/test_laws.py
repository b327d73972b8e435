"""Laws the published results obey on the given tables."""

from pyspark.sql import functions as F

from sideline import jobs
from sideline.operators import encoding as enc
from sideline.plans.model_data import ModelData


def test_team_game_log_doubles_kept_games(spark, small_tables):
    tg = jobs.team_game_log(spark, small_tables)
    per_league = tg.groupBy("league_id").agg(F.count("*").alias("rows"), F.sum("win_credit").alias("wins"))
    for r in per_league.collect():
        assert r["rows"] % 2 == 0 and r["wins"] == r["rows"] / 2


def test_standings_wins_equal_losses(spark, small_tables):
    st = jobs.season_standings(spark, small_tables)
    bad = st.groupBy("league_id", "season").agg(F.sum("w").alias("w"), F.sum("l").alias("l")).filter("w != l")
    assert bad.count() == 0


def test_dictionaries_are_dense_and_sorted(spark, small_tables):
    data = ModelData(spark, small_tables)
    names = sorted({r[0] for r in data.scored.select(F.explode(F.array("team_home", "team_away"))).collect()})
    got = data.team_dictionary.orderBy("team_num").collect()
    assert [r["team_name"] for r in got] == names
    assert [r["team_num"] for r in got] == list(range(1, len(names) + 1))


def test_stratified_split_shares(spark, small_tables):
    data = ModelData(spark, small_tables)
    split = data.split
    n = split.count()
    test_total = split.filter("split = 'test'").count()
    assert test_total == -(-n // 4)
    for r in split.groupBy("home_win").agg(F.count("*").alias("c"), F.sum((F.col("split") == "test").cast("int")).alias("t")).collect():
        share = r["c"] * test_total / n
        assert int(share) <= r["t"] <= int(share) + 1
    again = {tuple(r) for r in enc.stratified_split(data.matrix.repartition(3)).collect()}
    assert again == {tuple(r) for r in split.collect()}


def test_scaled_train_features_have_unit_deviation(spark, small_tables):
    data = ModelData(spark, small_tables)
    train = data.matrix_split.filter("split = 'train'")
    scaled = enc.apply_standardize(train, data.scale_stats, ["league_id"])
    for f in ["schedule_season", "spread_favorite", "weather_temperature"]:
        r = scaled.agg(F.avg(f).alias("m"), F.stddev_pop(f).alias("s")).first()
        assert abs(r["m"]) < 1e-9 and (abs(r["s"] - 1) < 1e-9 or r["s"] == 0)


def test_matrix_has_no_nulls(spark, small_tables):
    m = jobs.model_feature_matrix(spark, small_tables)
    nulls = m.select([F.sum(F.col(f).isNull().cast("int")).alias(f) for f in enc.FEATURES]).first()
    assert all(v == 0 for v in nulls)


def test_approximate_medians_within_rank_error(spark, small_tables):
    data = ModelData(spark, small_tables)
    approx = {r["feature"]: r for r in enc.feature_medians_approx(data.raw_matrix).collect()}
    columns = data.raw_matrix.select(*enc.FEATURES).collect()
    for i, f in enumerate(enc.FEATURES):
        values = sorted(float(row[i]) for row in columns if row[i] is not None)
        n, got = len(values), approx[f]
        assert got["non_null"] == n
        if n == 0:
            assert got["median"] is None
            continue
        ranks = [k + 1 for k, v in enumerate(values) if v == got["median"]]
        lo, hi = 0.5 * n - 0.01 * n, 0.5 * n + 0.01 * n
        middle = {(n + 1) // 2, n // 2 + 1}
        assert any(lo <= r <= hi or r in middle for r in ranks), (f, got["median"])
