import math

from rinklab.operators import prep


def test_mode_ties_and_dropped_level(spark):
    df = spark.createDataFrame([(1, i, v, "a", 1.0, 1.0) for i, v in enumerate(["b", "a", "b", "a", "c"])],
                               "game_id bigint, play_idx int, shot_type string, last_event_type string, x_coord double, y_coord double")
    _, modes = prep.fit_imputation(df.selectExpr("*", "0.0 AS distance_from_net", "0.0 AS angle_from_net",
                                                 "0.0 AS time_from_last_event", "0.0 AS distance_from_last_event"))
    assert modes["shot_type"] == "a"
    hot = prep.one_hot(df)
    assert sorted({r.level for r in hot.filter("column_name = 'shot_type'").collect()}) == ["b", "c"]


def test_population_scaling_example(spark):
    df = spark.createDataFrame([(1, i, float(v)) for i, v in enumerate([1, 2, 3])], "game_id bigint, play_idx int, v double")
    stats = df.selectExpr("avg(v) AS m", "stddev_pop(v) AS s").collect()[0]
    z = [(r.v - stats.m) / stats.s for r in df.collect()]
    assert [round(x, 4) for x in z] == [-1.2247, 0.0, 1.2247]


def test_split_depends_only_on_key(spark):
    df = spark.range(20000).selectExpr("id DIV 100 AS game_id", "CAST(id % 100 AS INT) AS play_idx")
    a = {(r.game_id, r.play_idx): r.split for r in prep.train_validation_split(df, 42).collect()}
    b = {(r.game_id, r.play_idx): r.split for r in prep.train_validation_split(df.repartition(7), 42).collect()}
    assert a == b
    share = sum(1 for s in a.values() if s == "validation") / len(a)
    assert abs(share - 0.2) < 0.01


def test_null_profile_flags(spark):
    df = spark.createDataFrame([(1, None, float("nan")), (2, None, 1.0), (3, 5, 2.0)], "a bigint, b bigint, c double")
    rows = {r.column_name: r for r in prep.null_profile(df, ["a", "b", "c"]).collect()}
    assert rows["b"].missing == 2 and rows["b"].flagged is True
    assert rows["c"].missing == 1 and math.isclose(rows["c"].ratio, 0.5) and rows["c"].flagged is False
    assert rows["*"].missing == 3 and rows["*"].present == 6


def test_design_matrix_matches_long_z_scores(spark, data_dir):
    from rinklab.plans.games import game_features
    from rinklab.session import read_table

    feats = game_features(read_table(spark, f"{data_dir}/sf0.01", "game_files")).cache()
    rows, fitted = prep.design_matrix(feats, "compact")
    long = {(r.game_id, r.play_idx, r.feature): r.z for r in prep.standardize(feats, "compact").collect()}
    names = fitted.features
    for r in rows.limit(50).collect():
        want = [long[(r.game_id, r.play_idx, n)] for n in names]
        assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) for a, b in zip(r.features, want))
    assert names[:2] == ["distance_from_net", "angle_from_net"]
