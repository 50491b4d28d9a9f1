"""Distributed running totals and ranks over a total order.

A window without ``partitionBy`` runs in a single task. Instead, Spark deals the rows into ranges of
the full ordering key, so even one score value shared by a third of the rows is split by its tie-break
columns. The number of ranges follows the number of rows. Each range gets one extra row per group that
carries the totals of all earlier ranges, and a window inside the range adds it to the rows after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinklab.session import checkpoint_root


def _key_struct(df: DataFrame, group: Sequence[str], order: Sequence[tuple[str, bool]]) -> tuple[DataFrame, list[str]]:
    """Add ascending sort-key columns ``_k0..`` (descending numeric keys are negated)."""
    names = []
    cols = {}
    for i, g in enumerate(group):
        cols[f"_k{i}"] = F.col(g)
        names.append(f"_k{i}")
    for j, (c, ascending) in enumerate(order):
        name = f"_k{len(group) + j}"
        cols[name] = F.col(c) if ascending else (-F.col(c) + F.lit(0))
        names.append(name)
    return df.withColumns(cols), names


def running_totals(
    df: DataFrame,
    order: Sequence[tuple[str, bool]],
    sums: Sequence[str] = (),
    group: Sequence[str] = (),
    rows_per_range: int = 100_000,
    materialize: bool = True,
) -> DataFrame:
    """Add ``_rank`` (1-based row number) and ``_cum_<s>`` (inclusive running sum) per group.

    ``order`` lists ``(column, ascending)`` pairs and must be a total order within a group
    (add key columns as tie-breaks). ``sums`` columns must be non-null numbers. With
    ``materialize`` the input is checkpointed once, so the count, sampling, totals and
    window passes do not recompute an expensive upstream plan. Inputs of at most
    ``rows_per_range`` rows take a single window partition (per group).
    """
    keyed, keys = _key_struct(df, group, order)
    of_group = keys[: len(group)]
    checkpoint_root(df.sparkSession)
    if materialize:
        # Counting, sampling and the window then read the narrow rows, not the upstream plan.
        keyed = keyed.checkpoint(eager=True)
    n = keyed.count()
    if n <= rows_per_range:
        # Small enough for one window partition: no ranges or carried totals needed.
        w = Window.partitionBy(*of_group).orderBy(*keys[len(group):]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return keyed.withColumns(
            {"_rank": F.count(F.lit(1)).over(w), **{f"_cum_{s}": F.sum(s).over(w) for s in sums}}
        ).drop(*keys)
    # Stored, because another run of the sampling could draw other boundaries.
    ranges = -(-n // rows_per_range)
    placed = keyed.repartitionByRange(ranges, *keys).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    added = {"_add": F.lit(1).cast("bigint"), **{f"_add_{s}": F.col(s) for s in sums}}
    placed = placed.withColumns({"_carried": F.lit(False), **added})

    # One row for each range and group that meet, with the totals of the group's earlier ranges.
    totals = placed.groupBy("_range", *of_group).agg(*[F.sum(a).alias(a) for a in added])
    earlier = Window.partitionBy(*of_group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select("_range", *of_group, F.lit(True).alias("_carried"),
                            *[F.coalesce(F.sum(a).over(earlier), F.lit(0)).alias(a) for a in added])
    w = Window.partitionBy("_range", *of_group).orderBy(F.desc("_carried"), *keys[len(group):]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = placed.unionByName(carried, allowMissingColumns=True).withColumns(
        {"_rank": F.sum("_add").over(w), **{f"_cum_{s}": F.sum(f"_add_{s}").over(w) for s in sums}}
    )
    return running.where("NOT _carried").drop(*keys, "_range", "_carried", *added)
