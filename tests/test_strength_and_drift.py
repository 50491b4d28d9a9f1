import random

import pytest

from rinklab.operators.drift import feature_drift
from rinklab.operators.plays import PLAY_COLUMNS
from rinklab.operators.prep import CATEGORICAL, FEATURE_SETS
from rinklab.operators.strength import shot_strength


def plays(spark, rows):
    """Made-up plays of one game: (play_idx, event_id, event_type, clock, team_id)."""
    full = [{"game_id": 1, "play_idx": i, "event_id": e, "event_type": t, "period": 1, "time_in_period": c, "team_id": team} for i, e, t, c, team in rows]
    schema = ", ".join(f"{c} {'string' if c in TEXT else 'bigint'}" for c in PLAY_COLUMNS)
    return spark.createDataFrame([tuple(r.get(c) for c in PLAY_COLUMNS) for r in full], schema)


TEXT = {"event_type", "period_type", "time_in_period", "time_remaining", "home_defending_side", "zone_code", "shot_type"}


def test_running_penalties_decide_strength(spark):
    rows = [
        (0, 1, "shot-on-goal", "01:00", 5), (1, 2, "penalty", "01:00", 5), (2, 3, "shot-on-goal", "01:00", 5), (3, 4, "goal", "02:59", 6),
        (4, 5, "shot-on-goal", "03:00", 6), (5, 6, "penalty", "04:00", 6), (6, 6, "penalty", "04:00", 6), (7, 7, "penalty", "04:10", 5),
        (8, 8, "goal", "04:20", 5), (9, None, "penalty", "04:30", 6), (10, None, "penalty", "04:30", 6), (11, 9, "shot-on-goal", "04:40", 5),
        (12, 10, "shot-on-goal", "bad", 5), (13, 11, "penalty", "05:00", None), (14, 12, "goal", "03:50", 6), (15, 13, "shot-on-goal", "05:00", None),
    ]
    got = {r.play_idx: (r.is_goal, r.strength, r.power_play) for r in shot_strength(plays(spark, rows)).collect()}
    assert got == {
        0: (0, "even", False), 2: (0, "short_handed", False), 3: (1, "power_play", True), 4: (0, "even", False), 8: (1, "even", False),
        11: (0, "power_play", True), 12: (0, None, None), 14: (1, "even", False),
    }
    assert shot_strength(plays(spark, rows).limit(0)).count() == 0


def test_drift_matches_its_definition(spark):
    rng = random.Random(3)
    names = [*FEATURE_SETS["full"][0], *CATEGORICAL]
    value = lambda c: None if rng.random() < 0.2 else rng.choice("abA") if c in CATEGORICAL else rng.randrange(6) * 1.5
    rows = [(rng.choice([2001, 2003, 2004]), *[value(c) if c != "speed" or k > 300 else None for c in names]) for k in range(400)]
    rows = [r if r[0] != 2001 else (*r[:3], None, *r[4:]) for r in rows]
    types = ", ".join(f"{c} {'string' if c in CATEGORICAL else 'double'}" for c in names)
    table = spark.createDataFrame(rows, f"season int, {types}")
    got = {(r.season, r.feature): tuple(r)[2:] for r in feature_drift(table).collect()}
    want = {}
    for season in (2003, 2004):
        for i, name in enumerate(names, 1):
            now, before = [r[i] for r in rows if r[0] == season], [r[i] for r in rows if r[0] < season]
            a, b = [v for v in now if v is not None], [v for v in before if v is not None]
            if not a or not b:
                drift = None
            elif name in CATEGORICAL:
                drift = sum(abs(a.count(v) / len(a) - b.count(v) / len(b)) for v in {*a, *b}) / 2
            else:
                drift = max(abs(sum(x <= v for x in a) / len(a) - sum(x <= v for x in b) / len(b)) for v in {*a, *b})
            want[season, name] = (len(a), len(b), 1 - len(a) / len(now), 1 - len(b) / len(before), drift)
    assert got.keys() == want.keys() and any(w[-1] is None for w in want.values())
    for key, w in want.items():
        assert got[key] == pytest.approx(w), key
    assert feature_drift(table.where("season = 2003")).count() == 0
