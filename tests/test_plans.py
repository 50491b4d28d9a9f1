"""Physical plan checks: the feature chain stays in the JVM and shares one exchange."""

from rinklab.plans.expected_goals import game_team_expected_goals
from rinklab.plans.games import game_features
from tests.conftest import game_files_frame, worked_document


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _frames(spark):
    files = game_files_frame(spark, [
        ("raw/2020/game_2020020001.json", "2024-01-01 00:00:00", worked_document()),
        ("raw/2021/game_2021020005.json", "2024-01-01 00:00:00", worked_document(game_id=2021020005)),
    ])
    registry = spark.createDataFrame(
        [("t/xg-logit-distance-angle:1", "xg-logit-distance-angle", 1, ["distance_from_net", "angle_from_net"], [-0.04, -0.001], -0.5)],
        "model_ref string, model_name string, version int, features array<string>, weights array<double>, intercept double",
    )
    return files, registry


def test_feature_chain_has_no_python_evaluation(spark):
    files, _ = _frames(spark)
    plan = _plan(game_features(files))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_team_xg_uses_one_exchange(spark):
    files, registry = _frames(spark)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(game_team_expected_goals(files, registry))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 1
    assert "SinglePartition" not in plan
