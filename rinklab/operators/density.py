"""Two-dimensional Gaussian kernel density of shot locations on a fixed rink grid.

For a group (a season, optionally a team) with n points, the kernel covariance is
``H = bw^2 * sample covariance`` and the density at grid point g is
``sum_p exp(-0.5 (g - p)' H^-1 (g - p)) / (2 pi n sqrt(det H))``.

Plan: points are first reduced to distinct ``(x, y)`` weights per group (map-side partial
aggregation; with whole-foot coordinates at most 201 x 85 per group however many shots
there are). Each group's distinct points are split into chunks of bounded size by a hash
of the point, a Pandas UDF evaluates the kernel of one chunk on the whole grid with NumPy,
and Spark sums the partial surfaces per cell. No task ever holds more than one chunk, and
no (point, cell) pair is materialised as a row.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rinklab.session import checkpoint_root

GRID_SIZE = 100
BANDWIDTH = 0.5
X_RANGE = (-100.0, 100.0)
Y_RANGE = (-42.5, 42.5)
CHUNK_POINTS = 4096


def grid_axis(lo: float, hi: float, size: int) -> np.ndarray:
    return np.linspace(lo, hi, size)


def _axis_column(index: F.Column, lo: float, hi: float, size: int) -> F.Column:
    step = (hi - lo) / (size - 1)
    return F.when(index == size - 1, F.lit(hi)).otherwise(index * F.lit(step) + F.lit(lo))


def kernel_stats(points: DataFrame, by: Sequence[str], bw: float = BANDWIDTH) -> DataFrame:
    """Per group: n, the inverse kernel covariance (a, b, c) and the normalising constant.

    ``valid`` is false when n < 2 or H is singular; such groups get null densities.
    """
    s = points.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.var_samp("x").alias("vx"),
        F.var_samp("y").alias("vy"),
        F.covar_samp("x", "y").alias("cxy"),
    )
    bw2 = float(bw) ** 2
    hxx, hyy, hxy = F.col("vx") * bw2, F.col("vy") * bw2, F.col("cxy") * bw2
    det = hxx * hyy - hxy * hxy
    # Treat a determinant lost in rounding (collinear points) as singular.
    valid = (F.col("n") >= 2) & F.col("vx").isNotNull() & (det > F.lit(1e-12) * F.abs(hxx * hyy))
    return s.select(
        *by, "n",
        F.when(valid, hyy / det).alias("ia"),
        F.when(valid, -hxy / det).alias("ib"),
        F.when(valid, hxx / det).alias("ic"),
        F.when(valid, F.lit(1.0) / (F.lit(2 * np.pi) * F.col("n") * F.sqrt(det))).alias("norm"),
        valid.alias("valid"),
    )


def _surface_function(grid_size: int, key_names: list[str]):
    """The per-chunk kernel sum, built from plain values only.

    The returned function refers to nothing but NumPy, pandas and its closure, so it is
    shipped to Python workers by value and needs no library installed there.
    """
    gx = np.linspace(X_RANGE[0], X_RANGE[1], grid_size)
    gy = np.linspace(Y_RANGE[0], Y_RANGE[1], grid_size)
    ix, iy = np.meshgrid(np.arange(grid_size, dtype="int32"), np.arange(grid_size, dtype="int32"), indexing="ij")
    ix, iy = ix.ravel(), iy.ravel()
    names = list(key_names)

    def chunk_surface(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        a, b, c = float(pdf["ia"].iloc[0]), float(pdf["ib"].iloc[0]), float(pdf["ic"].iloc[0])
        norm = float(pdf["norm"].iloc[0])
        px = pdf["x"].to_numpy(float)
        py = pdf["y"].to_numpy(float)
        w = pdf["w"].to_numpy(float)
        total = np.zeros((grid_size, grid_size))
        step = 64
        for s0 in range(0, len(px), step):
            dx = gx[None, :] - px[s0:s0 + step, None]  # points x grid-x
            dy = gy[None, :] - py[s0:s0 + step, None]  # points x grid-y
            q = (a * dx * dx)[:, :, None] + (2.0 * b) * dx[:, :, None] * dy[:, None, :] + (c * dy * dy)[:, None, :]
            total += np.einsum("p,pij->ij", w[s0:s0 + step], np.exp(-0.5 * q))
        out = pd.DataFrame({"ix": ix, "iy": iy, "partial": total.ravel() * norm})
        for pos, name in enumerate(names):
            out.insert(pos, name, key[pos])
        return out

    return chunk_surface


def kernel_density(
    points: DataFrame,
    by: Sequence[str],
    grid_size: int = GRID_SIZE,
    bw: float = BANDWIDTH,
    chunk_points: int = CHUNK_POINTS,
) -> DataFrame:
    """Density on the grid for every group of ``points`` (columns ``by``, ``x``, ``y``).

    One row per group and cell: ``by``, ``ix``, ``iy``, ``x``, ``y``, ``density`` (null for
    groups with fewer than two points or a singular covariance).
    """
    by = list(by)
    pts = points.filter(
        F.col("x").isNotNull() & F.col("y").isNotNull() & ~F.isnan("x") & ~F.isnan("y")
        & (F.abs("x") != float("inf")) & (F.abs("y") != float("inf"))
    )
    # The points feed three branches (covariance, weights, cells); materialise them once.
    # The per-group statistics over them are small and cheap to recompute.
    checkpoint_root(points.sparkSession)
    pts = pts.checkpoint(eager=True)
    stats = kernel_stats(pts, by, bw)
    weighted = pts.groupBy(*by, "x", "y").agg(F.count(F.lit(1)).cast("double").alias("w"))
    # Chunks follow the distinct points, which the rink bounds however many shots there are.
    distinct = weighted.groupBy(*by).agg(F.count(F.lit(1)).alias("n_distinct"))
    chunked = weighted.join(distinct, by).join(stats.filter("valid").select(*by, "n", "ia", "ib", "ic", "norm"), by).withColumn(
        "_chunk", F.pmod(F.xxhash64("x", "y"), F.greatest(F.lit(1), F.ceil(F.col("n_distinct") / F.lit(chunk_points))))
    )
    key_fields = [f for f in chunked.schema.fields if f.name in by]
    ordered = [f.name for f in key_fields]
    out_schema = T.StructType(
        [T.StructField(f.name, f.dataType) for f in key_fields]
        + [T.StructField("ix", T.IntegerType()), T.StructField("iy", T.IntegerType()), T.StructField("partial", T.DoubleType())]
    )
    chunk_surface = _surface_function(grid_size, ordered)

    partial = (
        chunked.select(*ordered, "_chunk", "x", "y", "w", "ia", "ib", "ic", "norm")
        .groupBy(*ordered, "_chunk")
        .applyInPandas(chunk_surface, out_schema)
    )
    # Valid groups: every chunk emits the whole grid, already normalised; sum per cell.
    surface = partial.groupBy(*ordered, "ix", "iy").agg(F.sum("partial").alias("density"))
    # Groups without a density (fewer than two points, singular covariance): null cells.
    empty = stats.filter(~F.col("valid")).select(
        *by, F.explode(F.sequence(F.lit(0), F.lit(grid_size * grid_size - 1))).alias("_cell")
    ).select(
        *by,
        (F.col("_cell") / grid_size).cast("int").alias("ix"),
        (F.col("_cell") % grid_size).cast("int").alias("iy"),
        F.lit(None).cast("double").alias("density"),
    )
    out = surface.unionByName(empty)
    return out.select(
        *by, "ix", "iy",
        _axis_column(F.col("ix"), *X_RANGE, grid_size).alias("x"),
        _axis_column(F.col("iy"), *Y_RANGE, grid_size).alias("y"),
        "density",
    )


def shot_points(normalized: DataFrame) -> DataFrame:
    """Normalised shots as density points with season and team."""
    return normalized.select(
        F.floor(F.col("game_id") / F.lit(1000000)).cast("int").alias("season"),
        "team_id",
        F.col("x_coord").alias("x"),
        F.col("y_coord").alias("y"),
    )


def shot_density(
    normalized: DataFrame, season: int, team_id: int | None = None, grid_size: int = GRID_SIZE, bw: float = BANDWIDTH
) -> DataFrame:
    """Density surface of one season for the league (``team_id`` None) or one team."""
    pts = shot_points(normalized).filter(F.col("season") == season)
    if team_id is None:
        pts = pts.withColumn("team_id", F.lit(None).cast("bigint"))
    else:
        pts = pts.filter(F.col("team_id") == team_id)
    return _surfaces(pts, grid_size, bw)


def _surfaces(pts: DataFrame, grid_size: int, bw: float) -> DataFrame:
    """Surfaces per (season, team_id); a null team_id is kept as its own group (the league)."""
    keyed = pts.withColumn("_league", F.col("team_id").isNull()).withColumn("_team", F.coalesce("team_id", F.lit(-1)))
    dens = kernel_density(keyed.select("season", "_team", "_league", "x", "y"), ["season", "_team", "_league"], grid_size, bw)
    return dens.select(
        "season",
        F.when(~F.col("_league"), F.col("_team")).cast("bigint").alias("team_id"),
        "ix", "iy", "x", "y", "density",
    )


def league_and_team_surfaces(
    normalized: DataFrame, seasons: Sequence[int] | None = None, grid_size: int = GRID_SIZE, bw: float = BANDWIDTH
) -> DataFrame:
    """League (team_id null) and team surfaces of every season in one job."""
    pts = shot_points(normalized)
    if seasons is not None:
        pts = pts.filter(F.col("season").isin(list(seasons)))
    teams = pts.filter(F.col("team_id").isNotNull())
    league = pts.withColumn("team_id", F.lit(None).cast("bigint"))
    return _surfaces(teams.unionByName(league), grid_size, bw)


def density_vs_league(surfaces: DataFrame) -> DataFrame:
    """Team minus league per cell, the percentage form, and each team's largest |difference|."""
    checkpoint_root(surfaces.sparkSession)
    surfaces = surfaces.checkpoint(eager=True)
    league = surfaces.filter(F.col("team_id").isNull()).select(
        "season", "ix", "iy", F.col("density").alias("league_density")
    )
    teams = surfaces.filter(F.col("team_id").isNotNull()).select(
        "season", "team_id", "ix", "iy", F.col("density").alias("team_density")
    )
    j = teams.join(league, ["season", "ix", "iy"])
    diff = F.col("team_density") - F.col("league_density")
    denom = F.when(F.col("league_density") == 0, F.lit(1e-6)).otherwise(F.col("league_density"))
    j = j.withColumns({"diff": diff, "pct_diff": F.lit(100.0) * diff / denom})
    w = Window.partitionBy("season", "team_id")
    return j.select(
        "season", "team_id", "ix", "iy", "team_density", "league_density", "diff", "pct_diff",
        F.max(F.abs("diff")).over(w).alias("max_abs_diff"),
    )


def season_maps(surfaces: DataFrame) -> DataFrame:
    """Team comparison rows plus one league row per season and cell (team_id null)."""
    checkpoint_root(surfaces.sparkSession)
    surfaces = surfaces.checkpoint(eager=True)
    league = surfaces.filter(F.col("team_id").isNull()).select(
        "season", "team_id", "ix", "iy",
        F.col("density").alias("team_density"),
        F.col("density").alias("league_density"),
        F.lit(None).cast("double").alias("diff"),
        F.lit(None).cast("double").alias("pct_diff"),
        F.lit(None).cast("double").alias("max_abs_diff"),
    )
    return density_vs_league(surfaces).unionByName(league)
