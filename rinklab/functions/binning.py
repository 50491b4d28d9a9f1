"""Binning helpers shared by the summaries.

Two conventions are used:

* Width bins (right-closed ``(lo, hi]``, integer edges ``origin, origin + w, ...`` stopping
  before ``trunc(max) + w``). Because every edge is an integer, a value's bin depends only on
  ``ceil(value)``; rows are pre-aggregated by that key in one pass (map-side partial
  aggregation), and bins are assigned on the tiny aggregate.
* Equal-width histograms over ``[min, max]`` (left-closed, the last bin also holding the
  maximum), the convention of array histogram routines, including their correction of the
  computed index against the edges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinklab.session import checkpoint_root


def trunc(c: Column) -> Column:
    """Round toward zero."""
    return F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c))


def width_bins(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    sums: dict[str, Column],
    width: int = 5,
    origin_from_min: bool = False,
    edges_by: Sequence[str] | None = None,
) -> DataFrame:
    """Counts per right-closed width bin, empty bins included.

    ``sums`` maps output names to additive per-row expressions (for example
    ``{"shots": F.lit(1), "goals": F.col("is_goal")}``). Edges are computed per
    ``edges_by`` groups (default ``by``); ``by`` may add finer keys that share those edges.
    Returns ``by`` columns, ``bin`` (1-based), ``bin_lo``, ``bin_hi`` and the sums (0 when
    empty). Values outside the edges are dropped.
    """
    by = list(by)
    edges_by = list(by if edges_by is None else edges_by)
    rows = df.filter(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
    pre = rows.groupBy(*by, F.ceil(F.col(value)).alias("_c")).agg(
        *[F.sum(expr).alias(name) for name, expr in sums.items()],
        F.max(value).alias("_max"),
        F.min(value).alias("_min"),
    )
    # The pre-aggregate is small and feeds the edges, the counts and the bin frame:
    # materialise it so the input is read once.
    checkpoint_root(df.sparkSession)
    pre = pre.checkpoint(eager=True)
    limits = pre.groupBy(*edges_by).agg(F.max("_max").alias("_max"), F.min("_min").alias("_min"))
    origin = (trunc(F.col("_min")) - width) if origin_from_min else F.lit(0)
    n_edges = F.ceil((trunc(F.col("_max")) + width - origin) / F.lit(width))
    limits = limits.select(*edges_by, origin.cast("bigint").alias("_origin"), (n_edges - 1).cast("int").alias("_nbins"))
    binned = (
        pre.drop("_max", "_min")
        .join(limits, edges_by)
        .withColumn("bin", F.ceil((F.col("_c") - F.col("_origin")) / F.lit(width)).cast("int"))
        .filter((F.col("bin") >= 1) & (F.col("bin") <= F.col("_nbins")))
        .groupBy(*by, "bin")
        .agg(*[F.sum(name).alias(name) for name in sums])
    )
    keys = [k for k in by if k not in edges_by]
    frame = limits.filter(F.col("_nbins") >= 1).withColumn("bin", F.explode(F.sequence(F.lit(1), F.col("_nbins"))))
    if keys:
        frame = frame.join(pre.select(*by).distinct(), edges_by)
    out = frame.join(binned, [*by, "bin"], "left")
    return out.select(
        *by,
        "bin",
        (F.col("_origin") + (F.col("bin") - 1) * width).cast("double").alias("bin_lo"),
        (F.col("_origin") + F.col("bin") * width).cast("double").alias("bin_hi"),
        *[F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name) for name in sums],
    )


def histogram_edges(lo: float, hi: float, bins: int) -> tuple[float, float]:
    """The range of an equal-width histogram; a zero-width range is widened by 0.5 each way."""
    if lo == hi:
        return lo - 0.5, hi + 0.5
    return lo, hi


def histogram_bin(value: Column, lo: Column | float, hi: Column | float, bins: int = 30) -> Column:
    """1-based equal-width bin over [lo, hi]: left-closed, the last bin holds ``hi``.

    The index is computed as ``floor((v - lo) * bins / (hi - lo))`` and then corrected
    against the edges ``lo + i * (hi - lo) / bins``, so values on an edge land where an
    array histogram routine puts them.
    """
    lo = F.lit(lo) if not isinstance(lo, Column) else lo
    hi = F.lit(hi) if not isinstance(hi, Column) else hi
    step = (hi - lo) / F.lit(float(bins))
    norm = F.lit(float(bins)) / (hi - lo)
    raw = F.floor((value - lo) * norm)
    idx = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))

    def edge(i: Column) -> Column:
        return F.when(i >= bins, hi).otherwise(lo + i * step)

    down = F.when(value < edge(idx), idx - 1).otherwise(idx)
    up = F.when((value >= edge(down + 1)) & (down != bins - 1), down + 1).otherwise(down)
    inside = (value >= lo) & (value <= hi)
    return F.when(inside, (up + 1).cast("int"))


def histogram_bin_lo(bin_col: Column, lo: Column | float, hi: Column | float, bins: int = 30) -> Column:
    lo = F.lit(lo) if not isinstance(lo, Column) else lo
    hi = F.lit(hi) if not isinstance(hi, Column) else hi
    return lo + (bin_col - 1) * ((hi - lo) / F.lit(float(bins)))


def histogram_bin_hi(bin_col: Column, lo: Column | float, hi: Column | float, bins: int = 30) -> Column:
    lo = F.lit(lo) if not isinstance(lo, Column) else lo
    hi = F.lit(hi) if not isinstance(hi, Column) else hi
    return F.when(bin_col == bins, hi).otherwise(lo + bin_col * ((hi - lo) / F.lit(float(bins))))


__all__ = ["trunc", "width_bins", "histogram_bin", "histogram_edges", "histogram_bin_lo", "histogram_bin_hi"]
