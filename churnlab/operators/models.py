"""Churn models: stratified split, three MLlib classifiers, exact metrics, importances.

Fitting uses MLlib estimators on a ``VectorAssembler`` column. Evaluation is
exact: ROC AUC is a rank-sum over distinct scores (ties count half), not the
binned curve of ``BinaryClassificationEvaluator``.
"""

from __future__ import annotations

import hashlib
import inspect
import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.errors import AnalysisException
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.config import MODEL_FEATURES
from churnlab.functions.columns import draw, safe_ratio
from churnlab.functions.ranking import ranked
from churnlab.session import checkpoint_root, staged

log = logging.getLogger(__name__)

#: Labelled customers a candidate is fitted on at most (about), drawn by a hash of the customer.
FIT_ROWS = 200_000
#: Training rows times trees of a deep forest whose nodes the driver holds at once.
TREE_ROWS = 1_000_000
CANDIDATES = ("logistic_regression", "random_forest", "boosted_trees")


# --- split ----------------------------------------------------------------
def _test_sizes(n0: int, n1: int, test_fraction: float) -> tuple[int, int]:
    """Per-class test sizes summing to ceil(f n), each within 1 of f times its class size (exact rationals)."""
    f = Fraction(test_fraction).limit_denominator(1_000_000)
    n = n0 + n1
    total = -(-(f.numerator * n) // f.denominator)
    t1 = (f.numerator * n1) // f.denominator
    if (total - f * n) + (f * n1 - t1) >= 1:
        t1 += 1
    t1 = min(t1, n1)
    return total - t1, t1


def stratified_split(features: DataFrame, seed: int = 42, test_fraction: float = 0.2, label: str = "churned") -> DataFrame:
    """customer_id, churned, split ('train'/'test'): exactly ceil(0.2 n) test customers, class shares kept.

    Within each class customers are ordered by a seeded hash draw and the first
    t_c go to test, so the split does not depend on partitioning.
    """
    counts = {r[label]: r["n"] for r in features.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n0, n1 = counts.get(0, 0), counts.get(1, 0)
    if n0 < 2 or n1 < 2:
        raise ValueError(f"stratified split needs at least 2 customers per class, got {n0} and {n1}")
    t0, t1 = _test_sizes(n0, n1, test_fraction)
    u = draw(seed, "split", F.col("customer_id").cast("string"))
    base = features.select("customer_id", F.col(label).cast("int").alias(label), u.alias("_u"))
    r = ranked(base, [F.col(label).asc(), F.col("_u").asc(), F.col("customer_id").asc()], row_number="_rn")
    within = F.when(F.col(label) == 1, F.col("_rn") - F.lit(n0)).otherwise(F.col("_rn"))
    cut = F.when(F.col(label) == 1, F.lit(t1)).otherwise(F.lit(t0))
    return r.select("customer_id", label, F.when(within <= cut, F.lit("test")).otherwise(F.lit("train")).alias("split"))


# --- fitting --------------------------------------------------------------
def feature_vector(cols=MODEL_FEATURES, out: str = "features_vec") -> VectorAssembler:
    """The nine model inputs as one vector column (NULLs kept, features are already filled)."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="keep")


def standardizer(train: DataFrame, cols=MODEL_FEATURES) -> SQLTransformer:
    """Z-scores from train means and population deviations (deviation 0 -> scale 1), as a pipeline stage.

    The fitted numbers are written into the statement, so the stage is saved
    and loaded with the model.
    """
    stats = train.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    terms = []
    for c in cols:
        m, s = stats[f"m_{c}"] or 0.0, stats[f"s_{c}"] or 0.0
        terms.append(f"(`{c}` - CAST('{m!r}' AS DOUBLE)) / CAST('{(s if s > 0 else 1.0)!r}' AS DOUBLE) AS `z_{c}`")
    return SQLTransformer(statement="SELECT *, " + ", ".join(terms) + " FROM __THIS__")


@dataclass
class FittedModel:
    name: str
    model: PipelineModel

    def probability(self, df: DataFrame) -> DataFrame:
        """Input rows with churn_probability = P(churned = 1)."""
        out = self.model.transform(df)
        p = vector_to_array(F.col("probability")).getItem(1)
        return out.select(*df.columns, p.alias("churn_probability"))

    def importances(self) -> list[float]:
        stage = self.model.stages[-1]
        if hasattr(stage, "featureImportances"):
            return [float(v) for v in stage.featureImportances.toArray()]
        if hasattr(stage, "coefficients"):
            return [abs(float(v)) for v in stage.coefficients.toArray()]
        return [0.0] * len(MODEL_FEATURES)


def training_partitions(spark, n_rows: int, rows_per_partition: int = 50_000) -> int:
    """Partitions for a training set: every core busy on small sets, more partitions as rows grow."""
    return max(spark.sparkContext.defaultParallelism, n_rows // rows_per_partition + 1)


def candidate_partitions(spark, n_rows: int) -> int:
    """Half of :func:`training_partitions`, for candidates that are fitted at the same time.

    Boosting runs over a thousand short jobs one after another. If the long
    tasks of the forest held every core, each of these jobs would wait for one
    of them to end.
    """
    return max(1, training_partitions(spark, n_rows) // 2)


def fit_logistic(train: DataFrame, max_iter: int = 1200, c: float = 1.0) -> FittedModel:
    """L2 logistic regression on standardised inputs; penalty strength C as in 0.5||w||^2 + C sum(loss).

    MLlib minimises mean loss + regParam/2 ||w||^2, so regParam = 1 / (C n).
    """
    n = train.count()
    z = [f"z_{col}" for col in MODEL_FEATURES]
    lr = LogisticRegression(featuresCol="features_vec", labelCol="churned", maxIter=max_iter, regParam=1.0 / (c * n),
                            elasticNetParam=0.0, standardization=False, fitIntercept=True)
    stages = [standardizer(train), feature_vector(z), lr]
    data = train.repartition(candidate_partitions(train.sparkSession, n))
    return FittedModel("logistic_regression", Pipeline(stages=stages).fit(data))


def fit_forest(train: DataFrame, trees: int = 250, seed: int = 42, max_depth: int = 30, max_bins: int = 64,
               node_memory_mb: int = 1024) -> FittedModel:
    """Random forest, sqrt(features) per split, grown to the deepest depth MLlib allows.

    Deep trees have many open nodes per level: a larger node-statistics budget
    means fewer passes over the data, and cached node ids spare re-walking the trees for every row
    at every level.
    """
    rf = RandomForestClassifier(featuresCol="features_vec", labelCol="churned", numTrees=trees, maxDepth=max_depth,
                                featureSubsetStrategy="sqrt", seed=seed, maxBins=max_bins, minInstancesPerNode=1,
                                maxMemoryInMB=node_memory_mb, cacheNodeIds=True, checkpointInterval=10)
    data = train.repartition(candidate_partitions(train.sparkSession, train.count()))
    return FittedModel("random_forest", Pipeline(stages=[feature_vector(), rf]).fit(data))


def fit_boosted(train: DataFrame, rounds: int = 250, seed: int = 42) -> FittedModel:
    """Gradient-boosted trees on log loss: rate 0.05, depth 5, 90% rows and features per tree."""
    checkpoint_root(train.sparkSession)
    gbt = GBTClassifier(featuresCol="features_vec", labelCol="churned", maxIter=rounds, stepSize=0.05, maxDepth=5,
                        subsamplingRate=0.9, featureSubsetStrategy="0.9", seed=seed, lossType="logistic",
                        checkpointInterval=10)
    data = train.repartition(candidate_partitions(train.sparkSession, train.count()))
    return FittedModel("boosted_trees", Pipeline(stages=[feature_vector(), gbt]).fit(data))


FITTERS = {"logistic_regression": fit_logistic, "random_forest": fit_forest, "boosted_trees": fit_boosted}


# --- metrics --------------------------------------------------------------
def classification_counts(scored: DataFrame, label: str = "churned", score: str = "churn_probability",
                          threshold: float = 0.5) -> DataFrame:
    """tp, fp, fn, tn, precision, recall, f1 predicting churn when score >= threshold."""
    pred = F.col(score) >= threshold
    y = F.col(label) == 1
    agg = scored.agg(
        F.count(F.when(pred & y, 1)).alias("tp"), F.count(F.when(pred & ~y, 1)).alias("fp"),
        F.count(F.when(~pred & y, 1)).alias("fn"), F.count(F.when(~pred & ~y, 1)).alias("tn"),
    )
    precision = safe_ratio(F.col("tp").cast("double"), F.col("tp") + F.col("fp"))
    recall = safe_ratio(F.col("tp").cast("double"), F.col("tp") + F.col("fn"))
    out = agg.select("tp", "fp", "fn", "tn", precision.alias("precision"), recall.alias("recall"))
    return out.withColumn(
        "f1", safe_ratio(F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    )


def roc_auc(scored: DataFrame, label: str = "churned", score: str = "churn_probability", check: bool = True) -> DataFrame:
    """positives, negatives and exact ROC AUC (ties count one half).

    Scores are grouped into (score, positives, negatives); ranking the distinct
    scores gives, for each, the negatives below it. AUC = sum(pos * (neg_below
    + neg / 2)) / (P N).
    """
    y = F.col(label) == 1
    by_score = scored.groupBy(F.col(score).alias("_s")).agg(
        F.count(F.when(y, 1)).alias("_pos"), F.count(F.when(~y, 1)).alias("_neg")
    )
    r = ranked(by_score, [F.col("_s").asc_nulls_first()], running={"_cneg": F.col("_neg")}, row_number="_rn")
    agg = r.agg(
        F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"),
        F.sum(F.col("_pos") * ((F.col("_cneg") - F.col("_neg")) + F.col("_neg") / F.lit(2.0))).alias("_u"),
    )
    out = agg.select(
        F.coalesce(F.col("positives"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.col("negatives"), F.lit(0)).cast("long").alias("negatives"),
        F.try_divide(F.col("_u"), F.col("positives").cast("double") * F.col("negatives")).alias("roc_auc"),
    )
    if check:
        row = out.first()
        if not row["positives"] or not row["negatives"]:
            raise ValueError(f"ROC AUC needs both classes, got {row['positives']} positives and {row['negatives']} negatives")
    return out


# --- training run ---------------------------------------------------------
@dataclass
class TrainedModels:
    split: DataFrame
    fitted: dict
    test_scores: dict
    metrics: DataFrame
    best: str
    table: DataFrame | None = None  # metrics with the candidate order, as stored

    @property
    def best_model(self) -> FittedModel:
        return self.fitted[self.best]


def train_and_test(features: DataFrame, split: DataFrame, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """The rows that candidates are fitted on and those they are tested on, written once for all candidates."""
    cols = ["customer_id", "churned", *MODEL_FEATURES]
    rows = staged(features.select(*cols).join(split.select("customer_id", "split"), "customer_id"), "labelled")
    train, test = (rows.where(F.col("split") == which).drop("split") for which in ("train", "test"))
    return staged(train.where(draw(seed, "fit", F.col("customer_id")) * train.count() < FIT_ROWS), "train"), test


def fit_candidate(name: str, train: DataFrame, test: DataFrame, seed: int = 42) -> tuple[FittedModel, DataFrame]:
    """Fit one candidate on ``train``; return it and the rows of ``test`` as customer_id, churned, churn_probability."""
    fitter = FITTERS[name]
    model = fitter(train, seed=seed) if name != "logistic_regression" else fitter(train)
    scores = model.probability(test).select("customer_id", "churned", "churn_probability")
    return model, scores


def forest_votes(train: DataFrame, later: DataFrame, seed: int = 42, trees: int = 250, tree_rows: int = TREE_ROWS) -> DataFrame:
    """The rows of ``later`` with the ``churn_probability`` that a forest of ``trees`` fitted on ``train`` gives them.

    Where customers can't be told apart well, a full-grown tree has nearly as
    many nodes as there are rows, and the driver can't hold all trees. So they
    are grown a few at a time, each few with a seed of their own, and only
    their votes are kept; the mean over all trees is that of one forest.
    """
    few = max(1, tree_rows // max(1, train.count()))
    votes = []
    for first in range(0, trees, few):
        n = min(few, trees - first)
        scored = fit_forest(train, trees=n, seed=seed + first).probability(later)
        votes.append(staged(scored.select("customer_id", "churned", (F.col("churn_probability") * n).alias("votes")), "votes"))
    total = reduce(DataFrame.unionByName, votes).groupBy("customer_id", "churned").agg(F.sum("votes").alias("votes"))
    return total.select("customer_id", "churned", (F.col("votes") / trees).alias("churn_probability"))


def backtest(known: DataFrame, later: DataFrame, seed: int = 42, candidates=CANDIDATES) -> DataFrame:
    """Fit each candidate on all customers of ``known`` and score all of ``later``: model, customer_id, churned, churn_probability.

    Both carry the model inputs and ``churned``, what the customers did after
    the day they are described as of. As in :func:`fit_candidate`, about
    ``FIT_ROWS`` customers drawn by hash are fitted on at most.
    """
    cols = ["customer_id", "churned", *MODEL_FEATURES]
    train = known.select(*cols)
    train = staged(train.where(draw(seed, "fit", F.col("customer_id")) * train.count() < FIT_ROWS), "backtest_train")
    later = staged(later.select(*cols), "backtest_later")

    def fit(name: str) -> DataFrame:
        if name == "random_forest":
            scored = forest_votes(train, later, seed)
        else:
            model = FITTERS[name](train, seed=seed) if name != "logistic_regression" else FITTERS[name](train)
            scored = model.probability(later)
        p = F.least(F.greatest("churn_probability", F.lit(0.0)), F.lit(1.0))
        return scored.select(F.lit(name).alias("model"), "customer_id", "churned", p.alias("churn_probability"))

    with ThreadPoolExecutor(max_workers=len(candidates)) as pool:
        return reduce(DataFrame.unionByName, pool.map(fit, candidates))


def model_metrics(scored: DataFrame, candidates=CANDIDATES) -> DataFrame:
    """ROC AUC, precision, recall and F1 per ``model`` of :func:`backtest` rows."""
    rows = [_metrics_row(name, i, scored.where(F.col("model") == name)).drop("_order") for i, name in enumerate(candidates)]
    return reduce(DataFrame.unionByName, rows)


def calibration(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Predicted and observed churn per ``split`` and tenth of its customers by ``churn_probability``.

    A customer's decile follows from how many of the split have a strictly
    lower probability, so equal probabilities share one. Customers are first
    counted per probability, and those counts are ranked, so a probability that
    a third of all customers share is one row.
    """
    p = F.col("churn_probability")
    groups = scored.groupBy("split", p.alias("p")).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("churned").cast("long")).alias("churned"))
    order = ranked(groups, [F.col("split").asc(), F.col("p").asc()], running={"upto": F.col("n")})
    sizes = order.groupBy("split").agg(F.sum("n").alias("size"), F.min(F.col("upto") - F.col("n")).alias("before"))  # one row a split
    below = F.col("upto") - F.col("n") - F.col("before")
    placed = order.join(F.broadcast(sizes), "split").withColumn("decile", (F.lit(1) + F.floor(below * bins / F.col("size"))).cast("int"))
    found = placed.groupBy("split", "decile").agg(
        F.sum("n").alias("customers"), (F.sum(F.col("p") * F.col("n")) / F.sum("n")).alias("mean_probability"), F.sum("churned").alias("churned_customers"))
    return found.withColumn("churn_share", F.col("churned_customers") / F.col("customers"))


def parameters_key(seed: int, candidates) -> str:
    """Short key of everything but the data that a fit depends on."""
    settings = [seed, FIT_ROWS, *(f"{c}{inspect.signature(FITTERS[c])}" for c in candidates)]
    return hashlib.sha1(repr(settings).encode()).hexdigest()[:12]


def features_fingerprint(features: DataFrame) -> str:
    """Content key of a feature table: row count and an order-free sum of row hashes."""
    cols = ["customer_id", "churned", *MODEL_FEATURES]
    row = features.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("h")).first()
    return f"{row['n']}_{str(row['h']).replace('-', 'm')}"


def _fit_all(features: DataFrame, seed: int, candidates) -> TrainedModels:
    """Fit the candidates concurrently (one thread each submits its own Spark jobs), then evaluate."""
    split = stratified_split(features, seed).checkpoint(eager=True)
    train, test = train_and_test(features, split, seed)

    def fit(name):
        model, test_scores = fit_candidate(name, train, test, seed)
        return name, model, test_scores.checkpoint(eager=True)

    with ThreadPoolExecutor(max_workers=len(candidates)) as pool:
        results = list(pool.map(fit, candidates))
    fitted, scores, rows = {}, {}, None
    for order, (name, model, test_scores) in enumerate(results):
        fitted[name], scores[name] = model, test_scores
        row = _metrics_row(name, order, test_scores)
        rows = row if rows is None else rows.unionByName(row)
    return _ranked_models(split, fitted, scores, rows.checkpoint(eager=True))


def _metrics_row(name: str, order: int, test_scores: DataFrame) -> DataFrame:
    auc = roc_auc(test_scores).select("roc_auc").scalar()
    return classification_counts(test_scores).select(
        F.lit(name).alias("model"), F.lit(order).alias("_order"), auc.alias("roc_auc"), "precision", "recall", "f1"
    )


def _ranked_models(split, fitted, scores, table) -> TrainedModels:
    ordered = table.orderBy(F.col("roc_auc").desc_nulls_last(), "_order").select("model").collect()
    best = ordered[0]["model"]
    rank = {r["model"]: i + 1 for i, r in enumerate(ordered)}
    rank_col = F.element_at(F.create_map(*[x for m, k in rank.items() for x in (F.lit(m), F.lit(k))]), F.col("model"))
    metrics = table.select("model", rank_col.cast("int").alias("rank"), "roc_auc", "precision", "recall", "f1")
    return TrainedModels(split, fitted, scores, metrics, best, table)


_LOADED: dict = {}
_LOADED_MAX = 8


class StoredModels(Mapping):
    """Fitted pipelines of one store entry, loaded on first use.

    Entries are keyed by a content fingerprint, so a loaded pipeline is kept in
    a small per-process cache and never reloaded while it stays there.
    """

    def __init__(self, where: str, names):
        self.where, self.names = where, tuple(names)

    def __getitem__(self, name: str) -> FittedModel:
        if name not in self.names:
            raise KeyError(name)
        path = f"{self.where}/model_{name}"
        if path not in _LOADED:
            if len(_LOADED) >= _LOADED_MAX:
                _LOADED.pop(next(iter(_LOADED)))
            _LOADED[path] = FittedModel(name, PipelineModel.load(path))
        return _LOADED[path]

    def __iter__(self):
        return iter(self.names)

    def __len__(self) -> int:
        return len(self.names)


def train_churn_models(features: DataFrame, seed: int = 42, candidates=CANDIDATES, store: str | None = None) -> TrainedModels:
    """Fit each candidate on one split, evaluate on the test rows, rank by AUC (ties to the earlier).

    With ``store``, the split, fitted pipelines, test scores and metrics are
    saved under ``store/<fingerprint of the features>``; a later call on a
    feature table with the same content, seed and parameters loads them instead
    of refitting.
    """
    spark = features.sparkSession
    if store is None:
        return _fit_all(features, seed, candidates)
    key = f"{store.rstrip('/')}/{features_fingerprint(features)}-{parameters_key(seed, candidates)}"
    found = _stored_version(spark, key)
    if found is None:
        # A new version folder each time; its metrics table is written last and marks it complete.
        found = f"version-{uuid.uuid4().hex}"
        trained = _fit_all(features, seed, candidates)
        trained.split.write.parquet(f"{key}/{found}/split")
        for c in candidates:
            trained.fitted[c].model.save(f"{key}/{found}/model_{c}")
            trained.test_scores[c].write.parquet(f"{key}/{found}/test_{c}")
        trained.table.withColumn("version", F.lit(found)).write.parquet(f"{key}/{found}/metrics_table")
        return trained
    where = f"{key}/{found}"
    table = spark.read.parquet(f"{where}/metrics_table").drop("version")
    split = spark.read.parquet(f"{where}/split")
    scores = {c: spark.read.parquet(f"{where}/test_{c}") for c in candidates}
    return _ranked_models(split, StoredModels(where, candidates), scores, table)


def _stored_version(spark, key: str) -> str | None:
    """The first complete version of a store entry; None if there is none yet."""
    try:
        return spark.read.parquet(f"{key}/*/metrics_table").agg(F.min("version")).first()[0]
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def churn_predictions(trained: TrainedModels, features: DataFrame) -> DataFrame:
    """All columns of ``features`` with the best model's ``churn_probability`` for every customer (no refit on all data)."""
    scored = trained.best_model.probability(features)
    return scored.withColumn("churn_probability", F.least(F.greatest(F.col("churn_probability"), F.lit(0.0)), F.lit(1.0)))


def feature_importance(trained: TrainedModels) -> DataFrame:
    """Nine rows: feature, importance of the best model, rank (descending, ties by name)."""
    spark = trained.metrics.sparkSession
    values = trained.best_model.importances()
    ordered = sorted(zip(MODEL_FEATURES, values), key=lambda fv: (-fv[1], fv[0]))
    rows = [(f, float(v), i + 1) for i, (f, v) in enumerate(ordered)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")
