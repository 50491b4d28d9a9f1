import numpy as np

from rinklab.functions.binning import width_bins
from rinklab.operators import density as dens
from rinklab.operators import summaries as sm
from pyspark.sql import functions as F


def test_width_bins_edges(spark):
    df = spark.createDataFrame([(v, 0) for v in [0.0, 5.0, 5.1, 10.0, 10.4]], "distance double, is_goal int").withColumn("g", F.lit(1))
    out = {r.bin_lo: r.shots for r in width_bins(df, "distance", ["g"], {"shots": F.lit(1)}).collect()}
    assert out == {0.0: 1, 5.0: 2}


def test_angle_bins_origin_from_min(spark):
    vals = [-12.3, -7.0, 0.0, 3.0, 14.9]
    df = spark.createDataFrame([(1, 2, float(v), 0) for v in vals], "game_id bigint, play_idx int, angle_from_net double, is_goal int")
    rows = sorted(sm.goal_rate_by_angle(df).collect(), key=lambda r: r.bin_lo)
    # trunc(min) - 5 = -17; edges stop before trunc(max) + 5 = 19.
    assert rows[0].bin_lo == -17 and rows[-1].bin_hi == 18
    assert sum(r.shots for r in rows) == 5


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(5)
    vals = np.round(rng.random(500) * 87.3, 3)
    labels = (rng.random(500) < 0.1).astype(int)
    df = spark.createDataFrame([(float(v), int(y)) for v, y in zip(vals, labels)], "distance_from_net double, is_goal int")
    out = sm.shot_histogram(df).collect()
    for y in (0, 1):
        expected, _ = np.histogram(vals[labels == y], bins=30, range=(vals.min(), vals.max()))
        got = [r.shots for r in sorted((r for r in out if r.is_goal == y), key=lambda r: r.bin)]
        assert got == list(expected)


def test_density_matches_direct_sum(spark):
    rng = np.random.default_rng(7)
    pts = np.column_stack([rng.integers(0, 90, 60), rng.integers(-40, 40, 60)]).astype(float)
    df = spark.createDataFrame([(2020, 5, float(x), float(y)) for x, y in pts], "season int, team_id bigint, x double, y double")
    got = dens.kernel_density(df, ["season", "team_id"], grid_size=12, bw=0.5, chunk_points=16).collect()
    h = 0.25 * np.cov(pts.T)
    inv = np.linalg.inv(h)
    gx = np.linspace(-100, 100, 12)
    gy = np.linspace(-42.5, 42.5, 12)
    for r in got:
        g = np.array([gx[r.ix], gy[r.iy]])
        d = g - pts
        q = np.einsum("pi,ij,pj->p", d, inv, d)
        expect = np.exp(-0.5 * q).sum() / (2 * np.pi * len(pts) * np.sqrt(np.linalg.det(h)))
        assert np.isclose(r.density, expect, rtol=1e-9, atol=1e-300)
    assert len(got) == 144


def test_density_null_for_single_point(spark):
    df = spark.createDataFrame([(2020, 5, 10.0, 3.0)], "season int, team_id bigint, x double, y double")
    got = dens.kernel_density(df, ["season", "team_id"], grid_size=4).collect()
    assert len(got) == 16 and all(r.density is None for r in got)


def test_season_maps_rebuild_only_changed_seasons(spark, tmp_path):
    from rinklab.operators.features import normalize_coordinates
    from rinklab.plans.games import game_simple_features
    from rinklab.plans.maps import season_shot_maps
    from tests.conftest import game_files_frame, worked_document

    first = game_files_frame(spark, [("raw/2020/game_2020020001.json", "2024-01-01 00:00:00", worked_document())])
    out = str(tmp_path / "maps")
    a = season_shot_maps(normalize_coordinates(game_simple_features(first)), out)
    rows_2020 = sorted(map(tuple, a.filter("season = 2020").collect()), key=repr)
    # A rerun with nothing new rebuilds nothing; adding a season leaves 2020 unchanged.
    season_shot_maps(normalize_coordinates(game_simple_features(first)), out)
    more = first.unionByName(game_files_frame(spark, [
        ("raw/2021/game_2021020005.json", "2024-02-01 00:00:00", worked_document(game_id=2021020005))
    ]))
    b = season_shot_maps(normalize_coordinates(game_simple_features(more)), out)
    assert sorted(map(tuple, b.filter("season = 2020").collect()), key=repr) == rows_2020
    assert b.filter("season = 2021").count() == a.filter("season = 2020").count()
    assert b.filter("season = 2020 AND team_id IS NULL").count() == 10000
