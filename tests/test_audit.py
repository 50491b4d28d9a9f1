from rinklab.operators.audit import audit_live_shots

SHOT = "game_id bigint, event_id bigint, play_idx int, event_type string, team_id bigint, x_coord double, y_coord double, shot_type string"


def test_statuses_and_changed_fields(spark):
    live = spark.createDataFrame([
        (1, 10, 0, "goal", 5, 1.0, 2.0, None),
        (1, 11, 1, "goal", 5, 1.0, 2.0, "wrist"),
        (1, 12, 2, "goal", None, 1.0, 2.0, "wrist"),
        (2, 10, 0, "goal", 5, 1.0, 2.0, "wrist"),
    ], SHOT)
    stored = spark.createDataFrame([
        (1, 10, 0, "goal", 5, 1.0, 2.0, None),
        (1, 12, 7, "goal", None, 1.0, 2.0, "wrist"),
        (1, 12, 3, "shot-on-goal", 6, 1.0, None, "Wrist"),
        (1, 13, 4, "goal", 5, 1.0, 2.0, "wrist"),
        (1, None, 5, "goal", 5, 1.0, 2.0, "wrist"),
        (3, 10, 0, "goal", 5, 1.0, 2.0, "wrist"),
    ], SHOT)
    got = {(r.game_id, r.event_id): (r.status, r.changed_fields) for r in audit_live_shots(live, stored).collect()}
    assert got == {
        (1, 10): ("same", []),
        (1, 11): ("live_only", None),
        (1, 12): ("changed", ["event_type", "team_id", "y_coord", "shot_type"]),
        (1, 13): ("stored_only", None),
    }
    assert audit_live_shots(live.limit(0), stored).count() == 0
