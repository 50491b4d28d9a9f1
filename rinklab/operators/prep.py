"""Data quality and model preparation: null profiles, cleaning, imputation, encoding, scaling.

Fitting reduces the fit rows to a handful of numbers (means, modes, levels, deviations)
with one aggregate each; applying them is a set of SQL expressions with those numbers
as literals. The same expressions become a ``SQLTransformer`` stage, so a saved model
carries its own preparation.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rinklab.operators.features import FEATURE_COLUMNS
from rinklab.operators.scoring import uniform_hash
from rinklab.session import checkpoint_root

ZERO_FILL = ("change_in_shot_angle", "speed")
MEAN_FILL = ("x_coord", "y_coord", "distance_from_net", "angle_from_net", "time_from_last_event", "distance_from_last_event")
MODE_FILL = ("shot_type", "last_event_type")
CATEGORICAL = MODE_FILL

_COMPACT_NUMERIC = [
    "distance_from_net", "angle_from_net", "game_seconds", "period", "x_coord", "y_coord",
    "time_from_last_event", "distance_from_last_event", "rebound", "change_in_shot_angle", "speed",
]
_FULL_NUMERIC = _COMPACT_NUMERIC + ["last_x_coord", "last_y_coord"]
_SELECTED_DROP = {"period", "x_coord", "last_x_coord", "change_in_shot_angle"}

FEATURE_SETS: dict[str, tuple[list[str], bool]] = {
    # name: (numeric columns in order, whether categoricals are one-hot encoded)
    "distance": (["distance_from_net"], False),
    "angle": (["angle_from_net"], False),
    "distance_angle": (["distance_from_net", "angle_from_net"], False),
    "compact": (_COMPACT_NUMERIC, True),
    "full": (_FULL_NUMERIC, True),
    "selected": ([c for c in _FULL_NUMERIC if c not in _SELECTED_DROP], True),
}

RAW_SETS = ("distance", "angle", "distance_angle")


def is_missing(name: str, dtype: T.DataType):
    c = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


# Quality ---------------------------------------------------------------------------------


def null_profile(features: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Missing (null or NaN) count, present count, ratio and flag per column, plus a total row."""
    types = {f.name: f.dataType for f in features.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(is_missing(c, types[c])).alias(f"m{i}") for i, c in enumerate(columns)
    ]
    wide = features.agg(*aggs)
    stack = ", ".join(f"'{c}', m{i}" for i, c in enumerate(columns))
    per_col = wide.selectExpr("_rows", f"stack({len(columns)}, {stack}) as (column_name, missing)")
    total = wide.select(
        F.lit("*").alias("column_name"),
        sum((F.col(f"m{i}") for i in range(len(columns))), F.lit(0)).alias("missing"),
        (F.col("_rows") * len(columns)).alias("_cells"),
    )
    cols = per_col.select("column_name", "missing", (F.col("_rows") - F.col("missing")).alias("present"))
    cols = cols.unionByName(total.select("column_name", "missing", (F.col("_cells") - F.col("missing")).alias("present")))
    ratio = F.when(F.col("present") > 0, F.col("missing") / F.col("present"))
    flagged = F.when(F.col("present") == 0, F.col("missing") > 0).otherwise(ratio > 1)
    return cols.select(
        "column_name", F.col("missing").cast("bigint"), F.col("present").cast("bigint"),
        ratio.alias("ratio"), flagged.alias("flagged"),
    )


def null_cells(features: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS, key: Sequence[str] = ("game_id", "play_idx")) -> DataFrame:
    """One row per (shot, column) whose value is null or NaN."""
    types = {f.name: f.dataType for f in features.schema.fields}
    names = F.array(*[F.when(is_missing(c, types[c]), F.lit(c)) for c in columns])
    return features.select(*key, F.explode(F.filter(names, lambda n: n.isNotNull())).alias("column_name"))


def clean_non_finite(features: DataFrame) -> DataFrame:
    """Rows with finite coordinates; +infinity speed becomes -1."""
    def finite(c):
        return F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))

    kept = features.filter(finite("x_coord") & finite("y_coord"))
    return finite_speed(kept) if "speed" in features.columns else kept


def finite_speed(features: DataFrame) -> DataFrame:
    """Infinite speed as -1."""
    return features.withColumn("speed", F.when(F.col("speed") == float("inf"), F.lit(-1.0)).otherwise(F.col("speed")))


# Split -------------------------------------------------------------------------------------


def train_validation_split(features: DataFrame, seed: int = 42, validation_fraction: float = 0.2) -> DataFrame:
    """Add ``split`` ('train' / 'validation') from a seeded hash of (game_id, play_idx)."""
    u = uniform_hash(seed, "train-validation-split", "game_id", "play_idx")
    return features.withColumn("split", F.when(u < validation_fraction, "validation").otherwise("train"))


# Fitted preparation ------------------------------------------------------------------------


def _sql_str(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_num(v: float) -> str:
    return f"CAST('{float(v)!r}' AS DOUBLE)"


@dataclass
class Preparation:
    """Fitted preparation of one feature set: fills, one-hot levels, scaling and feature order."""

    feature_set: str
    numeric: list[str]
    encode: bool
    means: dict[str, float | None] = field(default_factory=dict)
    modes: dict[str, str | None] = field(default_factory=dict)
    levels: dict[str, list[str]] = field(default_factory=dict)
    centers: dict[str, float] = field(default_factory=dict)
    scales: dict[str, float] = field(default_factory=dict)
    # Numeric columns whose missing values get an indicator of their own.
    missing: list[str] = field(default_factory=list)

    # Names and expressions -----------------------------------------------------------
    @property
    def features(self) -> list[str]:
        names = list(self.numeric)
        if self.encode:
            names += [f"{c}_missing" for c in self.missing]
            for c in CATEGORICAL:
                names += [f"{c}={lvl}" for lvl in self.levels.get(c, [])]
        return names

    def imputed_sql(self, c: str) -> str:
        if c in ZERO_FILL:
            return f"coalesce(CAST({c} AS DOUBLE), CAST(0 AS DOUBLE))"
        if c in MEAN_FILL and self.means.get(c) is not None:
            return f"coalesce(CAST({c} AS DOUBLE), {_sql_num(self.means[c])})"
        if c in MODE_FILL:
            m = self.modes.get(c)
            return f"coalesce({c}, {_sql_str(m)})" if m is not None else c
        return f"CAST({c} AS DOUBLE)"

    def raw_sql(self) -> list[tuple[str, str]]:
        """(feature name, unscaled SQL expression) in feature order."""
        if not self.encode:
            return [(c, f"CAST({c} AS DOUBLE)") for c in self.numeric]
        out = [(c, self.imputed_sql(c)) for c in self.numeric]
        out += [(f"{c}_missing", f"CASE WHEN {c} IS NULL THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END") for c in self.missing]
        for c in CATEGORICAL:
            v = self.imputed_sql(c)
            out += [(f"{c}={lvl}", f"CASE WHEN {v} = {_sql_str(lvl)} THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END")
                    for lvl in self.levels.get(c, [])]
        return out

    def feature_sql(self) -> list[tuple[str, str]]:
        """(feature name, final SQL expression): scaled, with remaining nulls as 0."""
        if not self.encode:
            return self.raw_sql()
        out = []
        for name, expr in self.raw_sql():
            sd = self.scales.get(name)
            if sd is None or sd == 0 or not math.isfinite(sd):
                z = "CAST(0 AS DOUBLE)"
            else:
                z = f"(({expr}) - {_sql_num(self.centers[name])}) / {_sql_num(sd)}"
            out.append((name, f"coalesce({z}, CAST(0 AS DOUBLE))"))
        return out

    def column_name(self, i: int) -> str:
        return f"f{i:03d}"

    def statement(self, keep: Sequence[str] = ()) -> str:
        """A ``SQLTransformer`` statement adding one ``fNNN`` column per feature and ``label``."""
        cols = [f"{e} AS {self.column_name(i)}" for i, (_, e) in enumerate(self.feature_sql())]
        return "SELECT *, " + ", ".join(cols + ["coalesce(CAST(is_goal AS INT), 0) AS label"]) + " FROM __THIS__"

    def apply(self, df: DataFrame) -> DataFrame:
        """Feature columns ``fNNN`` and ``label`` added to ``df`` (raw sets drop rows with nulls)."""
        out = df.selectExpr("*", *[f"{e} AS {self.column_name(i)}" for i, (_, e) in enumerate(self.feature_sql())],
                            "coalesce(CAST(is_goal AS INT), 0) AS label")
        if not self.encode:
            cond = F.lit(True)
            for i in range(len(self.numeric)):
                cond = cond & F.col(self.column_name(i)).isNotNull() & ~F.isnan(self.column_name(i))
            out = out.filter(cond)
        return out

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "Preparation":
        return Preparation(**json.loads(text))


def _fit_stats(fit: DataFrame) -> tuple[dict, dict, dict]:
    """Means, modes (ties to the smallest) and sorted distinct levels, in one aggregate.

    Levels are the distinct values after the mode fill; categorical columns have few.
    """
    aggs = [F.avg(c).alias(f"mean_{c}") for c in MEAN_FILL if c in fit.columns]
    aggs += [F.mode(c, True).alias(f"mode_{c}") for c in MODE_FILL if c in fit.columns]
    aggs += [F.array_sort(F.collect_set(c)).alias(f"levels_{c}") for c in MODE_FILL if c in fit.columns]
    aggs += [F.max(F.col(c).isNull().cast("int")).alias(f"nulls_{c}") for c in MODE_FILL if c in fit.columns]
    row = fit.agg(*aggs).collect()[0].asDict()
    means = {c: row.get(f"mean_{c}") for c in MEAN_FILL}
    modes = {c: row.get(f"mode_{c}") for c in MODE_FILL}
    levels = {}
    for c in MODE_FILL:
        vals = set(row.get(f"levels_{c}") or [])
        if row.get(f"nulls_{c}") and modes.get(c) is not None:
            vals.add(modes[c])
        levels[c] = sorted(vals, key=lambda v: v.encode("utf-8"))[1:]
    return means, modes, levels


def fit_imputation(fit: DataFrame) -> tuple[dict[str, float | None], dict[str, str | None]]:
    """Means of the mean-filled columns and modes (ties to the smallest) of the categoricals."""
    means, modes, _ = _fit_stats(fit)
    return means, modes


def fit_preparation(fit: DataFrame, feature_set: str, missing: Sequence[str] = ()) -> Preparation:
    """Fit fills, levels and population scaling of a feature set on the fit rows.

    The fit rows are materialised once; fitting then takes two aggregates over them.
    """
    numeric, encode = FEATURE_SETS[feature_set]
    prep = Preparation(feature_set, list(numeric), encode, missing=list(missing))
    if not encode:
        return prep
    needed = [c for c in dict.fromkeys(list(numeric) + list(MEAN_FILL) + list(MODE_FILL) + list(ZERO_FILL)) if c in fit.columns]
    checkpoint_root(fit.sparkSession)
    fit = fit.select(*needed).checkpoint(eager=True)
    prep.means, prep.modes, prep.levels = _fit_stats(fit)
    raw = prep.raw_sql()
    stats = fit.selectExpr(*[f"{e} AS v{i}" for i, (_, e) in enumerate(raw)]).agg(
        *[F.avg(f"v{i}").alias(f"a{i}") for i in range(len(raw))],
        *[F.stddev_pop(f"v{i}").alias(f"s{i}") for i in range(len(raw))],
    ).collect()[0]
    for i, (name, _) in enumerate(raw):
        prep.centers[name] = stats[f"a{i}"]
        prep.scales[name] = stats[f"s{i}"]
    return prep


def impute(df: DataFrame, fit: DataFrame | None = None) -> DataFrame:
    """Fill change_in_shot_angle and speed with 0, six numeric columns with fit means, and the
    categoricals with fit modes; a null is_goal becomes 0."""
    means, modes = fit_imputation(df if fit is None else fit)
    prep = Preparation("impute", [], True, means=means, modes=modes)
    cols = {}
    for c in ZERO_FILL + MEAN_FILL + MODE_FILL:
        cols[c] = F.expr(prep.imputed_sql(c))
    cols["is_goal"] = F.coalesce(F.col("is_goal").cast("int"), F.lit(0))
    return df.withColumns(cols)


def one_hot(imputed: DataFrame, fit: DataFrame | None = None, key: Sequence[str] = ("game_id", "play_idx")) -> DataFrame:
    """Long-form indicators of shot_type and last_event_type, first level (byte order) dropped."""
    fit = imputed if fit is None else fit
    row = fit.agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in CATEGORICAL]).collect()[0]
    levels = {c: sorted(row[c] or [], key=lambda v: v.encode("utf-8"))[1:] for c in CATEGORICAL}
    parts = []
    for c in CATEGORICAL:
        if not levels[c]:
            continue
        lv = F.array(*[F.lit(v) for v in levels[c]])
        parts.append(
            imputed.select(*key, F.lit(c).alias("column_name"), F.col(c).alias("_v"), F.explode(lv).alias("level"))
            .select(*key, "column_name", "level", F.coalesce((F.col("_v") == F.col("level")).cast("int"), F.lit(0)).alias("value"))
        )
    # With a single level in each column nothing is kept.
    out = parts[0] if parts else imputed.limit(0).select(
        *key, F.lit("").alias("column_name"), F.lit("").alias("level"), F.lit(0).alias("value")
    )
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def design_matrix(df: DataFrame, feature_set: str, fit: DataFrame | None = None, prep: Preparation | None = None,
                  key: Sequence[str] = ("game_id", "play_idx")) -> tuple[DataFrame, Preparation]:
    """(key, label, features array) rows for a feature set, with the fitted preparation."""
    rows = clean_non_finite(df)
    numeric, _ = FEATURE_SETS[feature_set]
    needed = [c for c in dict.fromkeys([*key, "is_goal", *numeric, *MEAN_FILL, *MODE_FILL, *ZERO_FILL]) if c in rows.columns]
    # Fitting and applying read the same rows: materialise them once.
    checkpoint_root(rows.sparkSession)
    rows = rows.select(*needed).checkpoint(eager=True)
    if prep is None:
        prep = fit_preparation(clean_non_finite(fit) if fit is not None else rows, feature_set)
    applied = prep.apply(rows)
    names = [prep.column_name(i) for i in range(len(prep.features))]
    return applied.select(*key, "label", F.array(*[F.col(n) for n in names]).alias("features")), prep


def standardize(df: DataFrame, feature_set: str = "compact", fit: DataFrame | None = None,
                key: Sequence[str] = ("game_id", "play_idx")) -> DataFrame:
    """Long-form z-scores (population deviation; constant features give 0) of a feature set."""
    rows = clean_non_finite(df)
    numeric, _ = FEATURE_SETS[feature_set]
    needed = [c for c in dict.fromkeys([*key, "is_goal", *numeric, *MEAN_FILL, *MODE_FILL, *ZERO_FILL]) if c in rows.columns]
    checkpoint_root(rows.sparkSession)
    rows = rows.select(*needed).checkpoint(eager=True)
    prep = fit_preparation(clean_non_finite(fit) if fit is not None else rows, feature_set)
    feats = prep.feature_sql() if prep.encode else prep.raw_sql()
    if not prep.encode:
        stats = rows.selectExpr(*[f"{e} AS v{i}" for i, (_, e) in enumerate(feats)]).agg(
            *[F.avg(f"v{i}").alias(f"a{i}") for i in range(len(feats))],
            *[F.stddev_pop(f"v{i}").alias(f"s{i}") for i in range(len(feats))],
        ).collect()[0]
        for i, (name, _) in enumerate(feats):
            prep.centers[name], prep.scales[name] = stats[f"a{i}"], stats[f"s{i}"]
        scaled = []
        for name, e in feats:
            sd = prep.scales[name]
            z = "CAST(0 AS DOUBLE)" if not sd else f"(({e}) - {_sql_num(prep.centers[name])}) / {_sql_num(sd)}"
            scaled.append((name, z))
        feats = scaled
    pairs = ", ".join(f"{_sql_str(n)}, {e}" for n, e in feats)
    return rows.selectExpr(*key, f"stack({len(feats)}, {pairs}) AS (feature, z)")
