"""Training, evaluating and versioning the goal-model families on the shot feature table."""

from __future__ import annotations

import datetime as dt
import math
import threading
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from rinklab.operators import evaluation as ev
from rinklab.operators import models as ml
from rinklab.operators.prep import train_validation_split
from rinklab.session import scratch_path

KEY = ("game_id", "play_idx")
OFTEN_MISSING = ("game_seconds", "last_x_coord", "last_y_coord", "change_in_shot_angle", "speed")

# The models that train_xg_models saves.
MODEL_NAMES = (
    "logistic_distance", "logistic_angle", "logistic_distance_angle", "naive_bayes", "decision_tree",
    "boosted_full", "boosted_selected", "neural_network",
)

GRID_324 = {
    "max_depth": [3, 4, 5, 6],
    "learning_rate": [0.01, 0.1, 0.2],
    "n_estimators": [50, 100, 200],
    "subsample": [0.6, 0.8, 1.0],
    "colsample": [0.6, 0.8, 1.0],
}


def split_rows(features: DataFrame, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Training and validation rows of the seeded hash split."""
    s = train_validation_split(features, seed)
    return s.filter(F.col("split") == "train").drop("split"), s.filter(F.col("split") == "validation").drop("split")


@dataclass
class SavedModel:
    """A model as loaded from its folder, with the preparation that was saved with it."""

    ref: str
    pipeline: PipelineModel
    prepared: ml.Prepared

    def score(self, features: DataFrame, keep: Sequence[str] = (*KEY, "team_id", "is_goal")) -> DataFrame:
        """Goal probability of every scorable row of raw features.

        Rows the model cannot take (non-finite coordinates, or missing raw features) are left out.
        """
        return ml.goal_probability(self.pipeline, self.prepared.rows(features), keep)


class ModelStore:
    """Versioned model folders ``{root}/{name}/v{n}`` and a table listing every version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._saving = threading.Lock()

    def versions(self) -> DataFrame:
        try:
            return self.spark.read.parquet(f"{self.root}/_versions")
        except AnalysisException:
            return self.spark.createDataFrame([], "model string, version int, path string, feature_set string, saved_at timestamp")

    def next_version(self, name: str) -> int:
        v = self.versions().filter(F.col("model") == name).agg(F.max("version")).collect()[0][0]
        return 1 if v is None else int(v) + 1

    def save(self, name: str, model, prepared: ml.Prepared, extra: dict | None = None) -> tuple[int, str]:
        # Models that are fitted side by side take their versions one after the other.
        with self._saving:
            version = self.next_version(name)
            path = f"{self.root}/{name}/v{version}"
            ml.save_model(self.spark, model, prepared, path, {"model": name, "version": version, **(extra or {})})
            row = [(name, version, path, prepared.prep.feature_set, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
            self.spark.createDataFrame(row, "model string, version int, path string, feature_set string, saved_at timestamp") \
                .write.mode("append").parquet(f"{self.root}/_versions")
        return version, path

    def path_of(self, name: str, version: int | None = None) -> str:
        """Folder of a saved model version (default: its latest)."""
        if version is None:
            return self.latest_path(name)
        rows = self.versions().filter((F.col("model") == name) & (F.col("version") == int(version))).collect()
        if not rows:
            raise LookupError(f"no saved model {name!r} version {version}")
        return rows[0]["path"]

    def load(self, name: str, version: int | None = None) -> SavedModel:
        """A saved model by name and version (default: its latest)."""
        path = self.path_of(name, version)
        manifest = ml.read_manifest(self.spark, path)
        prepared = ml.Prepared(ml.Preparation.from_json(manifest["preparation"]))
        return SavedModel(f"{name}:{manifest.get('version', version)}", ml.load_model(path), prepared)

    def score(self, features: DataFrame, name: str, version: int | None = None) -> DataFrame:
        """Goal probability of every scorable shot under a saved model, by name and version."""
        model = self.load(name, version)
        return model.score(features).withColumn("model_ref", F.lit(model.ref))

    def latest_path(self, name: str) -> str:
        rows = self.versions().filter(F.col("model") == name).orderBy(F.col("version").desc()).limit(1).collect()
        if not rows:
            raise LookupError(f"no saved model {name!r}")
        return rows[0]["path"]


def validation_metrics(name: str, scored: DataFrame) -> DataFrame:
    """One metrics row (model, n_validation, auc, accuracy, log_loss) for validation scores."""
    rows = ev.labelled(scored).withColumn("model", F.lit(name))
    auc = ev.roc_auc(rows, ["model"])
    cls = ev.classification_metrics(rows, ["model"])
    return cls.join(auc, "model").select(
        "model", F.col("n").alias("n_validation"), "auc", "accuracy", "log_loss"
    )


def fit_logistic(train: DataFrame, feature_set: str):
    prepared = ml.prepare(train, feature_set)
    n = prepared.rows(train).count()
    return ml.fit_pipeline(prepared, train, ml.logistic(n)), prepared, n


def logistic_models(train: DataFrame, store: ModelStore | None = None) -> DataFrame:
    """Three unscaled logistic models: distance, angle, and both."""
    spark = train.sparkSession
    out = []
    for name in ("distance", "angle", "distance_angle"):
        model, prepared, n = fit_logistic(train, name)
        lr = model.stages[-1]
        out.append((name, [float(c) for c in lr.coefficients], float(lr.intercept), int(n)))
        if store is not None:
            store.save(f"logistic_{name}", model, prepared)
    return spark.createDataFrame(out, "model string, coefficients array<double>, intercept double, n_rows bigint")


def naive_bayes(train: DataFrame, store: ModelStore | None = None, valid: DataFrame | None = None):
    """Gaussian naive Bayes on the compact set; returns (statistics rows, model, prepared).

    With ``valid`` and a store, the validation rows' probabilities are written beside the model.
    """
    spark = train.sparkSession
    prepared = ml.prepare(train, "compact")
    model = ml.fit_pipeline(prepared, train, ml.naive_bayes())
    nb = model.stages[-1]
    pi = nb.pi.toArray()
    theta = nb.theta.toArray()
    sigma = nb.sigma.toArray()
    rows = []
    for li, label in enumerate(nb.labels if hasattr(nb, "labels") else [0.0, 1.0]):
        for j in range(theta.shape[1]):
            rows.append((int(label), j, float(math.exp(pi[li])), float(theta[li, j]), float(sigma[li, j])))
    if store is not None:
        _, path = store.save("naive_bayes", model, prepared)
        if valid is not None:
            scored_validation(model, valid, prepared).write.mode("overwrite").parquet(f"{path}/validation_scores")
    stats = spark.createDataFrame(rows, "label int, feature_index int, prior double, mean double, variance double")
    return stats, model, prepared


def best_tree(train: DataFrame, store: ModelStore | None = None):
    """Cross-validated tree search on the full set, refit of the best candidate."""
    spark = train.sparkSession
    prepared = ml.prepare(train, "full")
    rows, best = ml.decision_tree_search(train, prepared)
    model = ml.fit_pipeline(prepared, train, ml.tree(best[0], best[1], best[2]))
    if store is not None:
        store.save("decision_tree", model, prepared, {"criterion": best[0], "max_features": best[1], "max_depth": best[2]})
    table = spark.createDataFrame(rows, "criterion string, max_features string, max_depth int, mean_cv_accuracy double, best boolean")
    return table, model, prepared


def boosted_baseline(train: DataFrame, store: ModelStore | None = None):
    prepared = ml.prepare(train, "distance_angle")
    model = ml.fit_pipeline(prepared, train, ml.boosted())
    if store is not None:
        store.save("boosted_baseline", model, prepared)
    return model, prepared


def boosted_cv(train: DataFrame, feature_set: str = "full", store: ModelStore | None = None, name: str = "boosted_cv",
               prepared: ml.Prepared | None = None):
    """Rounds chosen by 5-fold log loss, and a fit of as many on all training rows.

    That fit runs beside those of the folds, with as many trees as they have, and then keeps its first ones.
    """
    spark = train.sparkSession
    prepared = prepared or ml.prepare(train, feature_set)
    fits = {}

    def fit_all(rows: DataFrame, trees: int) -> None:
        fits[trees] = ml.boosted(maxIter=trees, **ml.BOOSTED_CV).fit(rows)

    rounds = ml.boosted_rounds(train, prepared, beside=fit_all)
    chosen = next(r for r, _, c in rounds if c)
    longest = max(fits, default=0)
    if longest >= chosen:
        model = PipelineModel([*prepared.stages(), ml.first_trees(fits[longest], chosen)])
    else:
        model = ml.fit_pipeline(prepared, train, ml.boosted(maxIter=chosen, **ml.BOOSTED_CV))
    if store is not None:
        store.save(name, model, prepared, {"rounds": chosen})
    table = spark.createDataFrame(rounds, "rounds int, cv_logloss double, chosen boolean")
    return table, model, prepared


def neural_network(train: DataFrame, store: ModelStore | None = None, valid: DataFrame | None = None):
    """The 128-64-32 network on the compact set. With ``valid``, the validation log loss,
    accuracy and AUC of this very model are written beside it."""
    prepared = ml.prepare(train, "compact")
    model = ml.fit_pipeline(prepared, train, ml.neural_network(len(prepared.prep.features)))
    if store is not None:
        _, path = store.save("neural_network", model, prepared)
        if valid is not None:
            validation_metrics("neural_network", scored_validation(model, valid, prepared)).write.mode(
                "overwrite").parquet(f"{path}/validation_metrics")
    return model, prepared


def boosted_missing_values(train: DataFrame, valid: DataFrame, store: ModelStore) -> DataFrame:
    """Boosted trees that know which previous-play, rebound and clock values are missing, and their validation scores.

    No row is dropped. ``missing_inputs`` names the missing values of a row among ``OFTEN_MISSING``.
    """
    prepared = ml.prepare(train, "full", OFTEN_MISSING)
    _, model, _ = boosted_cv(train, store=store, name="boosted_missing_values", prepared=prepared)
    named = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in OFTEN_MISSING])
    rows = valid.withColumn("missing_inputs", F.filter(named, lambda c: c.isNotNull()))
    return ml.goal_probability(model, prepared.rows(rows), keep=(*KEY, "label", "missing_inputs"))


def margin_scores(model, rows: DataFrame) -> DataFrame:
    """``(game_id, play_idx, label, decision, prediction)`` under a support vector machine."""
    scored = model.transform(rows).select(*KEY, "label", vector_to_array("rawPrediction")[1].alias("decision"))
    return scored.withColumn("prediction", (F.col("decision") > 0).cast("int"))


def support_vector_machine(train: DataFrame, valid: DataFrame, store: ModelStore) -> DataFrame:
    """Validation decisions of a support vector machine with a curved boundary, on the compact set.

    Goals and misses weigh the same in total, as goals are rare. The metrics are written beside the saved model.
    """
    prepared = ml.prepare(train, "compact")
    rows = prepared.rows(train)
    goal = F.coalesce(F.col("is_goal"), F.lit(0)) == 1
    n, goals = rows.agg(F.count(F.lit(1)), F.count_if(goal)).first()
    weighted = rows.withColumn("weight", F.when(goal, F.lit(n / 2 / max(1, goals))).otherwise(F.lit(n / 2 / max(1, n - goals))))
    model = ml.fit_pipeline(prepared, weighted, ml.curved_margin())
    _, path = store.save("support_vector_machine", model, prepared)
    margin_scores(model, prepared.rows(valid)).write.parquet(f"{path}/validation_scores")
    scored = train.sparkSession.read.parquet(f"{path}/validation_scores")
    (auc,) = ev.roc_auc(ev.labelled(scored, "label", "decision")).collect()
    by_prediction = ev.classification_metrics(ev.labelled(scored, "label", "prediction")).drop("log_loss")
    by_prediction.withColumn("auc", F.lit(auc["auc"]).cast("double")).write.parquet(f"{path}/validation_metrics")
    return scored


def importance(spark: SparkSession, model, prepared: ml.Prepared, scratch: str) -> DataFrame:
    """Split count, mean gain and mean cover per feature of a fitted boosted pipeline."""
    return ml.feature_importance(spark, model.stages[-1], prepared.prep.features, scratch)


def select_features(imp: DataFrame, prepared: ml.Prepared, top: int = 6) -> DataFrame:
    """Rank numeric features by gain, weight and cover; keep those in the top ``top`` on any."""
    spark = imp.sparkSession
    numeric = list(prepared.prep.numeric)
    got = {r["feature"]: r for r in imp.collect()}

    def ranks(measure: str) -> dict[str, int]:
        vals = {f: (got[f][measure] if f in got else None) for f in numeric}
        out = {}
        for f in numeric:
            v = vals[f]
            if v is None:
                out[f] = 1 + sum(1 for g in numeric if vals[g] is not None)
            else:
                out[f] = 1 + sum(1 for g in numeric if vals[g] is not None and vals[g] > v)
        return out

    rg, rw, rc = ranks("gain"), ranks("weight"), ranks("cover")
    rows = [(f, rg[f], rw[f], rc[f], min(rg[f], rw[f], rc[f]) <= top) for f in numeric]
    return spark.createDataFrame(rows, "feature string, rank_gain int, rank_weight int, rank_cover int, kept boolean")


def boosted_selected(train: DataFrame, full_model, full: ml.Prepared, store: ModelStore):
    """Boosted trees on the features that matter to ``full_model``; returns (ranks, model, prepared)."""
    imp = importance(train.sparkSession, full_model, full, scratch_path(train.sparkSession, "importance"))
    ranks = select_features(imp, full).cache()
    kept = {r["feature"] for r in ranks.filter("kept").collect()}
    selected = ml.prepare(train, "full")
    selected.prep.numeric = [c for c in selected.prep.numeric if c in kept]
    selected.prep.feature_set = "selected_by_importance"
    _, model, prepared = boosted_cv(train, store=store, name="boosted_selected", prepared=selected)
    return ranks, model, prepared


def scored_validation(model, valid: DataFrame, prepared: ml.Prepared) -> DataFrame:
    return ml.goal_probability(model, prepared.rows(valid), keep=(*KEY, "is_goal"))


def train_xg_models(features: DataFrame, root: str, seed: int = 42) -> DataFrame:
    """Every model family on one split; each saved with a new version; validation metrics."""
    spark = features.sparkSession
    store = ModelStore(spark, root)
    train, valid = split_rows(features, seed)
    train = train.cache()
    valid = valid.cache()
    # Every model is measured on the same validation shots: those all sets can score.
    common = ml.Prepared(ml.prepare(train, "distance_angle").prep).rows(valid).cache()

    def measured(name, model, prepared) -> DataFrame:
        return validation_metrics(name, scored_validation(model, common, prepared))

    def plain_models() -> list[DataFrame]:
        found = []
        for name in ("distance", "angle", "distance_angle"):
            model, prepared, _ = fit_logistic(train, name)
            store.save(f"logistic_{name}", model, prepared)
            found.append(measured(f"logistic_{name}", model, prepared))
        return [*found, measured("naive_bayes", *naive_bayes(train, store)[1:])]

    def single_tree() -> list[DataFrame]:
        return [measured("decision_tree", *best_tree(train, store)[1:])]

    def boosted_trees() -> list[DataFrame]:
        _, model, prepared = boosted_cv(train, "full", store, "boosted_full")
        selected = boosted_selected(train, model, prepared, store)[1:]
        return [measured("boosted_full", model, prepared), measured("boosted_selected", *selected)]

    def network() -> list[DataFrame]:
        return [measured("neural_network", *neural_network(train, store))]

    # These families don't need each other. Their fits are many short jobs, which leave most cores idle.
    with ThreadPoolExecutor(max_workers=4) as pool:
        fits = [pool.submit(family) for family in (boosted_trees, single_tree, network, plain_models)]
        metrics = [rows for fit in fits for rows in fit.result()]
    out = metrics[0]
    for m in metrics[1:]:
        out = out.unionByName(m)
    result = out.cache()
    result.write.mode("overwrite").parquet(f"{root}/_validation_metrics")
    return spark.read.parquet(f"{root}/_validation_metrics")


def grid_score_pivot(results: DataFrame, p1: str, p2: str, score: str = "mean_test_score") -> DataFrame:
    """Mean score per (p1, p2) value pair over the cross product of their distinct values."""
    v1, v2 = F.col(p1).cast("double"), F.col(p2).cast("double")
    means = results.groupBy(v1.alias("v1"), v2.alias("v2")).agg(F.avg(score).alias("score"))
    # The distinct values of each parameter are the grid's own few settings.
    values = results.agg(F.array_sort(F.collect_set(v1)).alias("a"), F.array_sort(F.collect_set(v2)).alias("b"))
    pairs = values.select(F.explode("a").alias("v1"), "b").select("v1", F.explode("b").alias("v2"))
    return pairs.join(means, ["v1", "v2"], "left")


class GridSearch:
    """A search over boosted-tree settings that can be stopped at any time and goes on where it was.

    Every fit, of one setting on all folds but one, stores its log loss after each tree under ``root``. A fit is only
    repeated if its rows have changed or more trees are asked for. Fewer trees are read off the same fit, so
    a setting's score doesn't depend on which others are searched.
    """

    FIT = "data bigint, max_depth int, learning_rate double, subsample double, colsample double, fold int, losses array<double>"
    KEY = ("max_depth", "learning_rate", "subsample", "colsample")

    def __init__(self, train: DataFrame, root: str, grid: dict[str, Sequence] | None = None, k: int = 3):
        self.spark, self.train, self.root, self.k = train.sparkSession, train, root.rstrip("/"), k
        self.grid = {name: sorted(set(values)) for name, values in (GRID_324 if grid is None else grid).items()}
        self.data = train.agg(F.coalesce(F.sum(F.xxhash64(*KEY, "is_goal") % F.lit(1 << 40)), F.lit(0))).first()[0]

    def fits(self) -> DataFrame:
        """Finished fits on these rows."""
        try:
            stored = self.spark.read.schema(self.FIT).option("recursiveFileLookup", True).parquet(f"{self.root}/fits")
        except AnalysisException:
            stored = self.spark.createDataFrame([], self.FIT)
        enough = F.size("losses") >= max(self.grid["n_estimators"])
        return stored.filter((F.col("data") == self.data) & enough).dropDuplicates([*self.KEY, "fold"])

    def run(self, max_fits: int | None = None, parallelism: int = 8) -> int:
        """Make the missing fits, ``max_fits`` at most; returns how many are still missing."""
        done = {tuple(r) for r in self.fits().select(*self.KEY, "fold").collect()}
        settings = product(*[self.grid[name] for name in self.KEY], range(self.k))
        missing = [s for s in settings if s not in done]
        now = missing[:max_fits]
        if now:
            assembled = ml.packed(ml.assembled_folds(self.train, ml.prepare(self.train, "full"), self.k))

            def fit(setting: tuple) -> None:
                *values, fold = setting
                losses = ml.fold_log_losses(assembled, fold, *values, max(self.grid["n_estimators"]))
                row = self.spark.createDataFrame([(self.data, *values, fold, losses)], self.FIT)
                # A folder for each fit, as several are written at the same time.
                row.coalesce(1).write.mode("append").parquet(f"{self.root}/fits/{'-'.join(map(str, (self.data, *setting)))}")

            # Fits are independent Spark jobs; submitting several lets the scheduler overlap them.
            with ThreadPoolExecutor(max_workers=parallelism) as pool:
                jobs = [pool.submit(fit, setting) for setting in now]
                try:
                    for job in jobs:
                        job.result()
                finally:
                    pool.shutdown(cancel_futures=True)
        return len(missing) - len(now)

    def results(self) -> DataFrame:
        """Minus the mean log loss over the folds and the rank of every setting whose folds are all finished."""
        wanted = F.lit(True)
        for name in self.KEY:
            wanted = wanted & F.col(name).isin(self.grid[name])
        fits = self.fits().filter(wanted & (F.col("fold") < self.k))
        trees = fits.withColumn("n_estimators", F.explode(F.array(*[F.lit(int(t)) for t in self.grid["n_estimators"]])))
        means = trees.groupBy(*self.KEY, "n_estimators").agg(
            F.count(F.lit(1)).alias("folds"), (-F.avg(F.element_at("losses", F.col("n_estimators")))).alias("mean_test_score")
        ).filter(F.col("folds") == self.k)
        # One row per setting of the grid.
        return means.select(
            *[F.col(name).alias(f"param_{name}") for name in ("max_depth", "learning_rate", "n_estimators", "subsample", "colsample")],
            "mean_test_score", F.rank().over(Window.orderBy(F.desc("mean_test_score"))).alias("rank"),
        )


def boosted_grid_search(train: DataFrame, root: str, grid: dict[str, Sequence] | None = None, k: int = 3,
                        max_fits: int | None = None) -> DataFrame:
    """Settings ranked by k-fold log loss (default: all 324), after going on with the search under ``root``."""
    search = GridSearch(train, root, grid, k)
    search.run(max_fits)
    return search.results()
