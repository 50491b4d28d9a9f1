"""Goal models trained with Spark MLlib, saved with their preparation and feature list.

Every trained model is a ``PipelineModel`` of three stages: a ``SQLTransformer`` holding the
fitted preparation (fills, one-hot levels and scaling as literals), a ``VectorAssembler``
and the classifier. Loading the folder therefore scores raw feature rows directly.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark import SparkContext
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.feature import PolynomialExpansion, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinklab.functions.ranking import running_totals
from rinklab.operators.prep import Preparation, clean_non_finite, finite_speed, fit_preparation
from rinklab.operators.scoring import uniform_hash
from rinklab.session import checkpoint_root, scratch_path

KEY = ("game_id", "play_idx")


@dataclass
class Prepared:
    """A feature set fitted on training rows, ready to train on or to score."""

    prep: Preparation

    @property
    def inputs(self) -> list[str]:
        return [self.prep.column_name(i) for i in range(len(self.prep.features))]

    def stages(self) -> list:
        return [
            SQLTransformer(statement=self.prep.statement()),
            VectorAssembler(inputCols=self.inputs, outputCol="features", handleInvalid="keep"),
        ]

    def rows(self, df: DataFrame) -> DataFrame:
        """Rows the set can score: finite coordinates, and no null raw feature for raw sets.

        A set with indicators of missing values can score every row.
        """
        if self.prep.missing:
            return finite_speed(df)
        rows = clean_non_finite(df)
        if not self.prep.encode:
            for c in self.prep.numeric:
                rows = rows.filter(F.col(c).isNotNull() & ~F.isnan(c))
        return rows


def prepare(train: DataFrame, feature_set: str, missing: Sequence[str] = ()) -> Prepared:
    """Fit the preparation of ``feature_set`` on the training rows; ``missing`` columns get indicators of missing values."""
    rows = finite_speed(train) if missing else clean_non_finite(train)
    return Prepared(fit_preparation(rows, feature_set, missing))


# Rows that one task of a fit takes.
ROWS_PER_TASK = 50_000


def packed(rows: DataFrame) -> DataFrame:
    """``rows`` as a checkpoint in as few partitions as their number needs, in a fixed order.

    A fit runs thousands of short jobs over its rows. Each starts a task for every partition and ships it the rows'
    whole plan, of which a checkpoint leaves nothing.
    """
    checkpoint_root(rows.sparkSession)
    parts = -(-rows.count() // ROWS_PER_TASK)
    return rows.repartition(max(1, parts), *KEY).sortWithinPartitions(*KEY).checkpoint(eager=True)


def fit_pipeline(prepared: Prepared, train: DataFrame, estimator) -> PipelineModel:
    """Preparation stages plus ``estimator``, fitted on the training rows."""
    return Pipeline(stages=prepared.stages() + [estimator]).fit(packed(prepared.rows(train)))


def goal_probability(model: PipelineModel, df: DataFrame, keep: Sequence[str] = (*KEY, "is_goal")) -> DataFrame:
    """``keep`` columns plus ``probability`` of a goal under a fitted or loaded pipeline."""
    out = model.transform(df)
    return out.select(*keep, vector_to_array("probability")[1].alias("probability"))


def save_model(spark, model: PipelineModel, prepared: Prepared, path: str, extra: dict | None = None) -> str:
    """Save the pipeline, and its feature list and preparation as a one-row JSON table."""
    model.write().overwrite().save(f"{path}/pipeline")
    doc = {"feature_set": prepared.prep.feature_set, "features": prepared.prep.features, "preparation": prepared.prep.to_json()}
    doc.update(extra or {})
    spark.createDataFrame([(json.dumps(doc),)], "manifest string").coalesce(1).write.mode("overwrite").text(f"{path}/manifest")
    return path


def read_manifest(spark, path: str) -> dict:
    """The feature list and preparation saved with a model."""
    return json.loads(spark.read.text(f"{path}/manifest").collect()[0][0])


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(f"{path}/pipeline")


# Model families ------------------------------------------------------------------------------


def logistic(n_rows: int) -> LogisticRegression:
    """L2 strength 1 on the summed log loss (``regParam = 1 / n``), inputs unscaled."""
    return LogisticRegression(regParam=1.0 / max(1, n_rows), elasticNetParam=0.0, standardization=False,
                              maxIter=200, tol=1e-10)


def naive_bayes() -> NaiveBayes:
    return NaiveBayes(modelType="gaussian")


def boosted(**kw) -> GBTClassifier:
    return GBTClassifier(seed=42, **kw)


def neural_network(n_features: int, seed: int = 42, max_iter: int = 200) -> MultilayerPerceptronClassifier:
    return MultilayerPerceptronClassifier(layers=[n_features, 128, 64, 32, 2], seed=seed, maxIter=max_iter)


def curved_margin(degree: int = 2) -> Pipeline:
    """A support vector machine on the products of up to ``degree`` features, so its boundary curves in the features.

    It takes each training row's ``weight``.
    """
    products = PolynomialExpansion(inputCol="features", outputCol="products", degree=degree)
    return Pipeline(stages=[products, LinearSVC(featuresCol="products", weightCol="weight", regParam=0.01, maxIter=100)])


def tree(criterion: str, max_features: str, max_depth: int) -> RandomForestClassifier:
    """A single unbagged decision tree."""
    return RandomForestClassifier(
        numTrees=1, bootstrap=False, impurity=criterion, featureSubsetStrategy=max_features,
        maxDepth=max_depth, seed=42, subsamplingRate=1.0,
    )


# Folds ------------------------------------------------------------------------------------------


def stratified_folds(df: DataFrame, k: int = 5, seed: int = 42, label: str = "is_goal") -> DataFrame:
    """Add ``fold`` 0..k-1: rows of each label, in seeded hash order, dealt round-robin."""
    keyed = df.withColumns({"_h": uniform_hash(seed, "folds", *KEY), "_lab": F.coalesce(F.col(label).cast("int"), F.lit(0)),
                            "_one": F.lit(1)})
    ranked = running_totals(keyed, [("_h", True), ("game_id", True), ("play_idx", True)], ["_one"], group=["_lab"])
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % k).cast("int")).drop("_h", "_lab", "_one", "_rank", "_cum__one")


def fold_split(df: DataFrame, fold: int) -> tuple[DataFrame, DataFrame]:
    return df.filter(F.col("fold") != fold), df.filter(F.col("fold") == fold)


# Searches -----------------------------------------------------------------------------------------

TREE_CRITERIA = ("gini", "entropy")
TREE_FEATURES = ("sqrt", "log2", "all")
TREE_DEPTHS = (3, 5, 10, 20, 30)


def depth_accuracies(training: DataFrame, held_out: DataFrame, criterion: str, max_features: str, depths: Sequence[int]) -> list[float]:
    """Accuracy on ``held_out`` of single trees limited to each of ``depths``, read off one tree of the largest depth.

    Trees grow level by level, so a tree with a lower limit is the top of the same tree, whose inner nodes have predictions too.
    """
    model = tree(criterion, max_features, max(depths)).setLeafCol("leaf").fit(training)
    scratch = scratch_path(training.sparkSession, "tree")
    model.write().save(scratch)
    columns = "nodeData struct<id int, prediction double, leftChild int, rightChild int>"
    by_id = {n["id"]: n for n in training.sparkSession.read.schema(columns).parquet(f"{scratch}/data").select("nodeData.*").collect()}
    # The predictions on the way to each leaf; leaves are numbered from left to right.
    paths, stack = [], [(0, ())]
    while stack:
        at, above = stack.pop()
        node = by_id[at]
        path = (*above, node["prediction"])
        if node["leftChild"] == -1:
            paths.append(path)
        else:
            stack += [(node["rightChild"], path), (node["leftChild"], path)]
    leaf = vector_to_array("leaf")[0].cast("int").alias("leaf")
    counts = model.transform(held_out).select(leaf, "label").groupBy("leaf", "label").count().collect()
    total = sum(r["count"] for r in counts)
    return [sum(r["count"] for r in counts if paths[r["leaf"]][: d + 1][-1] == r["label"]) / total for d in depths]


def decision_tree_search(train: DataFrame, prepared: Prepared, k: int = 5, parallelism: int = 8):
    """Cross-validated accuracy of 30 single trees; returns (results rows, best params)."""
    assembled = packed(assembled_folds(train, prepared, k))
    kinds = list(product(TREE_CRITERIA, TREE_FEATURES))

    def accuracies(fit: tuple) -> list[float]:
        (criterion, max_features), fold = fit
        return depth_accuracies(*fold_split(assembled, fold), criterion, max_features, TREE_DEPTHS)

    # Fits are independent Spark jobs; submitting several lets the scheduler overlap them.
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        found = list(pool.map(accuracies, product(kinds, range(k))))
    rows = []
    for i, kind in enumerate(kinds):
        for depth, scores in zip(TREE_DEPTHS, zip(*found[i * k : (i + 1) * k])):
            rows.append((*kind, depth, sum(scores) / k))
    best = max(range(len(rows)), key=lambda i: (rows[i][3], -i))
    out = [(c, f, d, s, i == best) for i, (c, f, d, s) in enumerate(rows)]
    return out, rows[best]


BOOSTED_CV = {"maxDepth": 6, "stepSize": 0.1, "subsamplingRate": 0.8, "featureSubsetStrategy": "0.8"}


def log_losses(model, rows: DataFrame) -> list[float]:
    """Mean log loss of a boosted model's probabilities after each of its trees.

    The library's own loss is twice the log loss, as its labels are -1 and 1.
    """
    return [loss / 2 for loss in model.evaluateEachIteration(rows)]


def first_trees(model: GBTClassificationModel, rounds: int) -> GBTClassificationModel:
    """The boosted model that a fit of only ``rounds`` trees gives: the first trees don't depend on how many follow."""
    jvm = SparkContext._active_spark_context._jvm
    trees = model._new_java_array([t._java_obj for t in model.trees[:rounds]], jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel)
    weights = model._new_java_array(model.treeWeights[:rounds], jvm.double)
    kind = "org.apache.spark.ml.classification.GBTClassificationModel"
    shorter = GBTClassificationModel(model._new_java_obj(kind, model.uid, trees, weights, model.numFeatures, model.numClasses))
    return model._copyValues(shorter, {model.maxIter: rounds})


def rounds_until_patience(losses: Sequence[float], patience: int) -> tuple[int, int | None]:
    """Index of the best loss, and of the one at which ``patience`` ran out (None if it didn't)."""
    best = 0
    for r, loss in enumerate(losses):
        if loss < losses[best]:
            best = r
        if r - best >= patience:
            return best, r
    return best, None


def boosted_rounds(train: DataFrame, prepared: Prepared, k: int = 5, max_rounds: int = 100, patience: int = 10,
                   settings: dict | None = None, first_rounds: int = 60,
                   beside: Callable[[DataFrame, int], object] | None = None) -> list[tuple[int, float, bool]]:
    """Mean validation log loss after each round over k folds, with early stopping.

    The loss after every prefix of rounds comes from ``evaluateEachIteration``. Rounds stop
    ``patience`` after the best one. Folds train ``first_rounds`` trees; only if patience lasts
    longer do they train ``max_rounds``, whose first trees are the same. ``beside`` gets the rows of all folds
    and the number of trees, and runs while the folds train as many.
    """
    settings = dict(BOOSTED_CV if settings is None else settings)
    assembled = packed(assembled_folds(train, prepared, k))

    def mean_losses(rounds: int) -> list[float]:
        def fold_losses(f: int) -> list[float]:
            tr, va = fold_split(assembled, f)
            return log_losses(boosted(maxIter=rounds, **settings).fit(tr), va)

        # Folds are independent Spark jobs; submitting them together lets the scheduler overlap them.
        with ThreadPoolExecutor(max_workers=k + 1) as pool:
            other = pool.submit(beside, assembled, rounds) if beside else None
            mean = [sum(losses) / k for losses in zip(*pool.map(fold_losses, range(k)))]
            if other:
                other.result()
            return mean

    mean = mean_losses(min(first_rounds, max_rounds))
    best, last = rounds_until_patience(mean, patience)
    if last is None and first_rounds < max_rounds:
        mean = mean_losses(max_rounds)
        best, last = rounds_until_patience(mean, patience)
    kept = mean if last is None else mean[: last + 1]
    return [(r + 1, float(loss), r == best) for r, loss in enumerate(kept)]


def assembled_folds(train: DataFrame, prepared: Prepared, k: int) -> DataFrame:
    """Keys, ``features`` and ``label`` of the training rows with their ``fold``."""
    folded = stratified_folds(prepared.rows(train), k)
    assembled = Pipeline(stages=prepared.stages()).fit(folded).transform(folded)
    return assembled.select(*KEY, "fold", "features", F.col("label").cast("double").alias("label"))


def fold_log_losses(assembled: DataFrame, fold: int, max_depth: int, learning_rate: float, subsample: float, colsample: float,
                    trees: int) -> list[float]:
    """Log loss on one fold after each tree of a model boosted on the others."""
    training, held_out = fold_split(assembled, fold)
    model = boosted(maxIter=trees, maxDepth=max_depth, stepSize=learning_rate, subsamplingRate=subsample,
                    featureSubsetStrategy="all" if colsample >= 1.0 else str(colsample)).fit(training)
    return log_losses(model, held_out)


def feature_importance(spark, gbt_model, feature_names: Sequence[str], scratch: str) -> DataFrame:
    """Split count, mean gain and mean cover per feature over all split nodes of all trees.

    The ensemble is saved once; its node table is then an ordinary Parquet table.
    """
    gbt_model.write().overwrite().save(scratch)
    nodes = spark.read.parquet(f"{scratch}/data").select("nodeData.*")
    splits = nodes.filter(F.col("leftChild") != -1)
    names = F.array(*[F.lit(n) for n in feature_names])
    return splits.groupBy(F.col("split.featureIndex").alias("_i")).agg(
        F.count(F.lit(1)).alias("weight"), F.avg("gain").alias("gain"), F.avg("rawCount").cast("double").alias("cover")
    ).select(F.element_at(names, F.col("_i") + 1).alias("feature"), "weight", "gain", "cover")
