import math

import pytest

from rinklab.operators.features import attacking_net, complex_features, shot_distances, simple_features
from rinklab.operators.plays import tidy_shots
from rinklab.plans.games import game_features, game_plays
from tests.conftest import game_files_frame, worked_document

EXPECTED = {
    # event_id: game_seconds, net_x, distance, angle, dt, dist_last, rebound, d_angle, speed
    51: (10, -90, 80, 0, None, None, False, None, None),
    9: (25, 90, 50, 53.1301, 5, 20.1246, False, None, None),
    10: (25, 90, 5, -36.8699, 1, 50.2494, True, -90, 50.2494),
    12: (1198, -90, 125, -16.2602, 898, None, False, None, None),
    13: (1202, -90, 5, 36.8699, 4, 129.6919, True, 53.1301, 32.4230),
    14: (None, 90, 100, 0, None, 84.0536, True, 0.9341, None),
    15: (2460, -90, None, None, None, None, True, None, None),
}


@pytest.fixture(scope="module")
def worked(spark):
    return game_files_frame(spark, [("raw/2020/game_2020020001.json", "2024-01-01 00:00:00", worked_document())])


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(float(a), float(b), abs_tol=1e-4)


def test_worked_game_complex_features(worked):
    rows = {r["event_id"]: r for r in game_features(worked).collect()}
    assert set(rows) == set(EXPECTED)
    for eid, exp in EXPECTED.items():
        r = rows[eid]
        got = (r.game_seconds, r.net_x, r.distance_from_net, r.angle_from_net, r.time_from_last_event,
               r.distance_from_last_event, r.rebound, r.change_in_shot_angle, r.speed)
        for g, e in zip(got, exp):
            assert close(g, e) if not isinstance(e, bool) else g is e, (eid, got, exp)


def test_tidy_keeps_null_team_and_shooter_fallback(worked):
    shots = {r.event_id: r for r in tidy_shots(game_plays(worked)).collect()}
    assert 16 in shots and shots[16].team_id is None
    assert shots[10].shooter_id == 102  # scorer stands in for a missing shooter
    assert shots[12].shooter_id is None  # shooter 0 falls back to a missing scorer
    assert shots[13].empty_net is True and shots[9].empty_net is False


def test_attacking_net_and_shot_distances(worked):
    shots = tidy_shots(game_plays(worked))
    nets = {(r.team_id, r.period): (r.net_x, r.deciding_play_idx) for r in attacking_net(shots).collect()}
    assert nets[(2, 1)] == (-90, 5)
    assert nets[(2, 2)] == (90, None)
    assert nets[(1, 3)] == (-90, 8)
    dist = {r.event_id: r.distance for r in shot_distances(simple_features(shots)).collect()}
    assert dist[14] is None and close(dist[51], 80)


def test_rink_turn_keeps_geometry(spark, worked):
    import json

    doc = worked_document()
    turned = json.loads(json.dumps(doc))
    for p in turned["plays"]:
        d = p.get("details", {})
        if "xCoord" in d:
            d["xCoord"] = -d["xCoord"]
            d["yCoord"] = -d["yCoord"]
    other = game_files_frame(spark, [("raw/2020/game_2020020001.json", "2024-01-01 00:00:00", turned)])
    a = {r.event_id: (r.distance_from_net, r.angle_from_net) for r in game_features(worked).collect()}
    b = {r.event_id: (r.distance_from_net, r.angle_from_net) for r in game_features(other).collect()}
    for eid in (9, 10, 12, 13, 15):  # segments decided by a shot with non-zero x
        assert close(a[eid][0], b[eid][0]) and close(a[eid][1], b[eid][1])


def test_repartitioning_changes_nothing(worked):
    plays = game_plays(worked)
    a = sorted(map(tuple, complex_features(plays).collect()), key=lambda r: r[1])
    b = sorted(map(tuple, complex_features(plays.repartition(7, "play_idx")).collect()), key=lambda r: r[1])
    assert a == b
