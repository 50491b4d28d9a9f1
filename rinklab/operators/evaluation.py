"""Model evaluation on scored tables: ROC, AUC, quantile goal rates, cumulative goals, calibration.

Inputs are tables with a 0/1 ``label`` and a ``score`` (rows with a null score are skipped),
optionally with grouping columns such as the model. Curves that need a global order use
the distributed running totals in :mod:`rinklab.functions.ranking`; everything else is a
single partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinklab.functions.ranking import running_totals
from rinklab.session import checkpoint_root

EPS = 1e-15


def labelled(scored: DataFrame, label: str = "is_goal", score: str = "probability", keep: Sequence[str] = (),
             materialize: bool = False) -> DataFrame:
    """The evaluation input: ``label`` (int), ``score`` (double), non-null scores only.

    With ``materialize`` these narrow rows are checkpointed, so curves that need several
    passes (counts, ranks, edges) read them instead of recomputing the scoring plan.
    """
    rows = scored.filter(F.col(score).isNotNull() & ~F.isnan(score)).select(
        *keep, F.coalesce(F.col(label).cast("int"), F.lit(0)).alias("label"), F.col(score).cast("double").alias("score")
    )
    if materialize:
        checkpoint_root(rows.sparkSession)
        rows = rows.checkpoint(eager=True)
    return rows


def score_counts(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Positives and negatives per distinct score (and group)."""
    return rows.groupBy(*by, "score").agg(
        F.sum("label").cast("bigint").alias("pos"), F.sum(1 - F.col("label")).cast("bigint").alias("neg")
    )


def _ranked_scores(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    counts = score_counts(rows, by)
    return running_totals(counts, [("score", False)], ["pos", "neg"], group=by)


def _class_totals(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    return rows.groupBy(*by).agg(
        F.sum("label").cast("bigint").alias("n_pos"), F.sum(1 - F.col("label")).cast("bigint").alias("n_neg")
    )


def _with_totals(df: DataFrame, totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Attach per-group class totals: a key join for groups, two literals for a whole table."""
    if by:
        return df.join(totals, list(by))
    t = totals.collect()[0]
    return df.withColumns({"n_pos": F.lit(t["n_pos"] or 0), "n_neg": F.lit(t["n_neg"] or 0)})


def roc_curve(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(0, 0) with a null threshold, then (fpr, tpr) at each distinct score, highest first."""
    by = list(by)
    ranked = _with_totals(_ranked_scores(rows, by), _class_totals(rows, by), by)
    pts = ranked.select(
        *by,
        F.col("score").alias("threshold"),
        F.try_divide(F.col("_cum_neg").cast("double"), F.col("n_neg").cast("double")).alias("fpr"),
        F.try_divide(F.col("_cum_pos").cast("double"), F.col("n_pos").cast("double")).alias("tpr"),
    )
    origin = _class_totals(rows, by).select(
        *by, F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")
    )
    return origin.unionByName(pts)


def roc_auc(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Area under the ROC curve (ties count one half), with class counts; null if a class is empty."""
    by = list(by)
    ranked = _ranked_scores(rows, by)
    # Each negative at score s is beaten by positives above s and tied with those at s.
    j = ranked.groupBy(*by).agg(
        F.sum(F.col("neg").cast("double") * (F.col("_cum_pos") - F.col("pos")) + F.col("neg").cast("double") * F.col("pos") * F.lit(0.5)).alias("_u"),
        F.sum("pos").cast("bigint").alias("n_pos"),
        F.sum("neg").cast("bigint").alias("n_neg"),
    )
    if not by:
        # A whole table always gives one row, also when it is empty.
        spark = rows.sparkSession
        r = j.collect()
        vals = (r[0]["_u"], r[0]["n_pos"] or 0, r[0]["n_neg"] or 0) if r else (None, 0, 0)
        j = spark.createDataFrame([vals], "_u double, n_pos bigint, n_neg bigint")
    denom = F.col("n_pos").cast("double") * F.col("n_neg").cast("double")
    return j.select(
        *by,
        F.when(denom > 0, F.col("_u") / denom).alias("auc"),
        "n_pos",
        "n_neg",
    )


def _group_key(by: Sequence[str]):
    """One string per group, for map lookups of per-group literals."""
    if not by:
        return F.lit("")
    return F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in by])


def _row_key(row, by: Sequence[str]) -> str:
    return "\u0001".join("\u0000" if row[c] is None else str(row[c]) for c in by)


def _lerp(a: float, b: float, frac: float) -> float:
    """Linear interpolation written as array libraries do, from the nearer end."""
    if frac == 0:
        return a
    return b - (b - a) * (1 - frac) if frac >= 0.5 else a + (b - a) * frac


def quantile_edges_by(rows: DataFrame, q: int = 100, by: Sequence[str] = ()) -> dict[str, list[float]]:
    """Exact k/q quantiles per group (linear interpolation between order statistics), deduplicated.

    The order statistics at the needed ranks are found from per-score cumulative counts, so
    at most 2 (q + 1) scores per group reach the driver.
    """
    by = list(by)
    sizes = {_row_key(r, by): r["n"] for r in rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return {}
    positions = {g: [k / q * (n - 1) for k in range(q + 1)] for g, n in sizes.items()}
    wanted = {g: sorted({int(p // 1) for p in ps} | {min(sizes[g] - 1, int(p // 1) + 1) for p in ps})
              for g, ps in positions.items()}
    counts = rows.groupBy(*by, "score").agg(F.count(F.lit(1)).alias("c"))
    ranked = running_totals(counts, [("score", True)], ["c"], group=by)
    lookup = F.create_map(*[x for g, rs in wanted.items() for x in (F.lit(g), F.array(*[F.lit(r) for r in rs]))])
    hit = ranked.withColumn("_g", _group_key(by)).filter(
        F.exists(lookup[F.col("_g")], lambda r: (r >= F.col("_cum_c") - F.col("c")) & (r < F.col("_cum_c")))
    ).select("_g", "score", (F.col("_cum_c") - F.col("c")).alias("first"), F.col("_cum_c").alias("end")).collect()
    found: dict[str, list] = {}
    for h in hit:
        found.setdefault(h["_g"], []).append((h["first"], h["end"], float(h["score"])))
    out = {}
    for g, ps in positions.items():
        spans = found.get(g, [])

        def at(r: int) -> float:
            for first, end, score in spans:
                if first <= r < end:
                    return score
            raise ValueError(r)

        n = sizes[g]
        edges = [_lerp(at(int(p // 1)), at(min(n - 1, int(p // 1) + 1)), p - int(p // 1)) for p in ps]
        out[g] = sorted(set(edges))
    return out


def quantile_edges(rows: DataFrame, q: int = 100) -> list[float]:
    """Exact k/q quantiles of the whole table, duplicates removed."""
    return quantile_edges_by(rows, q).get("", [])


def approx_quantile_edges(rows: DataFrame, q: int = 100, accuracy: int = 10_000) -> list[float]:
    """k/q quantiles within about 1/accuracy of rank, from one mergeable sketch aggregate."""
    probs = [k / q for k in range(q + 1)]
    r = rows.agg(F.percentile_approx("score", probs, accuracy).alias("e")).collect()[0]["e"]
    return sorted(set(r or []))


def goal_rate_by_edges(rows: DataFrame, edges: list[float]) -> DataFrame:
    """Shots, goals and goal rate per bucket: 1 + number of interior edges strictly below the score."""
    spark = rows.sparkSession
    if len(edges) < 2:
        return spark.createDataFrame([], "bucket int, shots bigint, goals bigint, goal_rate double")
    interior = F.array(*[F.lit(float(e)) for e in edges[1:-1]]) if len(edges) > 2 else F.array().cast("array<double>")
    bucket = (F.size(F.filter(interior, lambda e: e < F.col("score"))) + 1).cast("int")
    return rows.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("shots"), F.sum("label").cast("bigint").alias("goals")
    ).withColumn("goal_rate", F.col("goals") / F.col("shots"))


def goal_rate_by_percentile(rows: DataFrame, q: int = 100, by: Sequence[str] = ()) -> DataFrame:
    """Goal rate in up to q exact quantile buckets of the score (per group)."""
    by = list(by)
    if not by:
        return goal_rate_by_edges(rows, quantile_edges(rows, q))
    edges = {g: e for g, e in quantile_edges_by(rows, q, by).items() if len(e) >= 2}
    if not edges:
        return rows.limit(0).select(*by, F.lit(0).alias("bucket"), F.lit(0).cast("bigint").alias("shots"),
                                    F.lit(0).cast("bigint").alias("goals"), F.lit(0.0).alias("goal_rate"))
    inner = F.create_map(*[x for g, e in edges.items()
                           for x in (F.lit(g), F.array(*[F.lit(float(v)) for v in e[1:-1]]).cast("array<double>"))])
    keyed = rows.withColumn("_inner", inner[_group_key(by)]).filter(F.col("_inner").isNotNull())
    bucket = (F.size(F.filter(F.col("_inner"), lambda e: e < F.col("score"))) + 1).cast("int")
    return keyed.groupBy(*by, bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("shots"), F.sum("label").cast("bigint").alias("goals")
    ).withColumn("goal_rate", F.col("goals") / F.col("shots"))


def goal_rate_by_percentile_approx(rows: DataFrame, q: int = 100, accuracy: int = 10_000) -> DataFrame:
    """Goal rate in about q buckets whose edges come from an approximate quantile sketch."""
    return goal_rate_by_edges(rows, approx_quantile_edges(rows, q, accuracy))


def cumulative_goals(rows: DataFrame, key: Sequence[str] = ("game_id", "play_idx"), by: Sequence[str] = ()) -> DataFrame:
    """Share of all goals captured going down the score ranking (ties by key), per rank."""
    key, by = list(key), list(by)
    ranked = running_totals(
        rows.select(*by, *key, "label", "score"), [("score", False), *[(k, True) for k in key]], ["label"], group=by
    )
    totals = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.sum("label").alias("_goals"))
    if by:
        j = ranked.join(totals, by)
    else:
        t = totals.collect()[0]
        j = ranked.withColumns({"_n": F.lit(t["_n"]), "_goals": F.lit(t["_goals"] or 0)})
    pct = F.when(F.col("_n") == 1, F.lit(100.0)).otherwise(
        F.lit(100.0) * (F.lit(1.0) - (F.col("_rank") - 1).cast("double") / (F.col("_n") - 1).cast("double"))
    )
    return j.select(
        *by,
        *key,
        F.col("_rank").cast("bigint").alias("rank"),
        pct.alias("percentile"),
        F.when(F.col("_goals") > 0, F.col("_cum_label").cast("double") / F.col("_goals")).alias("cum_goal_share"),
    )


def calibration_curve(rows: DataFrame, bins: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Mean score and goal rate in uniform right-closed score bins; a score of 0 is in bin 1."""
    edges = F.array(*[F.lit(k / bins) for k in range(1, bins)])
    b = (F.size(F.filter(edges, lambda e: e < F.col("score"))) + 1).cast("int")
    return rows.groupBy(*by, b.alias("bin")).agg(
        F.count(F.lit(1)).alias("shots"),
        F.avg("score").alias("mean_score"),
        F.avg("label").alias("goal_rate"),
    )


def classification_metrics(rows: DataFrame, by: Sequence[str] = (), threshold: float = 0.5) -> DataFrame:
    """Accuracy, clipped log loss, precision, recall and F1 at ``score >= threshold``."""
    pred = (F.col("score") >= threshold).cast("int")
    y = F.col("label")
    p = F.least(F.greatest(F.col("score"), F.lit(EPS)), F.lit(1 - EPS))
    loss = -(y * F.log(p) + (1 - y) * F.log(1 - p))
    agg = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(pred == y).alias("_correct"),
        F.avg(loss).alias("log_loss"),
        F.count_if((pred == 1) & (y == 1)).alias("_tp"),
        F.count_if((pred == 1) & (y == 0)).alias("_fp"),
        F.count_if((pred == 0) & (y == 1)).alias("_fn"),
    )
    tp, fp, fn = (F.col(c).cast("double") for c in ("_tp", "_fp", "_fn"))
    return agg.select(
        *by,
        "n",
        F.try_divide("_correct", "n").alias("accuracy"),
        "log_loss",
        F.try_divide(tp, tp + fp).alias("precision"),
        F.try_divide(tp, tp + fn).alias("recall"),
        F.try_divide(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )
