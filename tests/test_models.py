"""Split, metrics and fitted churn models."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlab.operators import models as M
from churnlab.plans import jobs


def test_test_sizes_are_exact():
    for n0, n1 in itertools.product(range(2, 40), range(2, 40)):
        t0, t1 = M._test_sizes(n0, n1, 0.2)
        assert t0 + t1 == -(-(n0 + n1) // 5)
        assert abs(t0 - 0.2 * n0) < 1 and abs(t1 - 0.2 * n1) < 1


def test_split_is_stratified_and_independent_of_partitioning(spark):
    rows = [(f"C{i:04d}", 1 if i % 7 == 0 else 0) for i in range(503)]
    df = spark.createDataFrame(rows, "customer_id string, churned int")
    a = {r["customer_id"]: r["split"] for r in M.stratified_split(df.repartition(1)).collect()}
    b = {r["customer_id"]: r["split"] for r in M.stratified_split(df.repartition(6)).collect()}
    assert a == b
    test = [c for c, s in a.items() if s == "test"]
    assert len(test) == -(-503 // 5)
    pos = sum(1 for c in test if int(c[1:]) % 7 == 0)
    assert abs(pos - 0.2 * 72) < 1


def test_split_needs_two_per_class(spark):
    df = spark.createDataFrame([("a", 0), ("b", 0), ("c", 1)], "customer_id string, churned int")
    with pytest.raises(ValueError):
        M.stratified_split(df)


def test_roc_auc_matches_pair_count(spark):
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 2, 200)
    scores = np.round(rng.random(200), 1)  # coarse scores: many ties
    df = spark.createDataFrame([(int(y), float(s)) for y, s in zip(labels, scores)], "churned int, churn_probability double")
    got = M.roc_auc(df).first()
    pos, neg = scores[labels == 1], scores[labels == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    assert got["positives"] == len(pos) and got["negatives"] == len(neg)
    assert got["roc_auc"] == pytest.approx(wins / (len(pos) * len(neg)))


def test_roc_auc_needs_both_classes(spark):
    df = spark.createDataFrame([(1, 0.3), (1, 0.4)], "churned int, churn_probability double")
    with pytest.raises(ValueError):
        M.roc_auc(df)


def test_classification_counts_zero_denominators(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.2)], "churned int, churn_probability double")
    r = M.classification_counts(df).first()
    assert (r["tp"], r["fp"], r["fn"], r["tn"]) == (0, 0, 0, 2)
    assert r["precision"] == 0.0 and r["recall"] == 0.0 and r["f1"] == 0.0


def test_trained_models_on_smallest_tables(spark, sf001):
    metrics = {r["model"]: r for r in jobs.train_churn_models(spark, sf001).collect()}
    assert set(metrics) == set(M.CANDIDATES)
    assert sorted(r["rank"] for r in metrics.values()) == [1, 2, 3]
    best = min(metrics.values(), key=lambda r: r["rank"])
    assert best["roc_auc"] >= 0.75
    preds = jobs.churn_predictions(spark, sf001)
    assert preds.agg(F.min("churn_probability"), F.max("churn_probability")).first() >= (0.0, 0.0)
    assert preds.where(~F.col("churn_probability").between(0, 1)).count() == 0
    assert preds.count() == jobs.churn_features(spark, sf001).count()
    imp = jobs.feature_importance(spark, sf001).collect()
    assert len(imp) == 9 and [r["rank"] for r in sorted(imp, key=lambda r: r["rank"])] == list(range(1, 10))
    if best["model"] != "logistic_regression":
        assert sum(r["importance"] for r in imp) == pytest.approx(1.0)


def test_candidates_share_written_training_rows(spark):
    rows = [(f"C{i:03}", i % 2, *[float(i)] * len(M.MODEL_FEATURES)) for i in range(50)]
    features = spark.createDataFrame(rows, ["customer_id", "churned", *M.MODEL_FEATURES])
    split = M.stratified_split(features)
    train, test = M.train_and_test(features, split)
    for which, part in (("train", train), ("test", test)):
        assert {r.customer_id for r in part.collect()} == {r.customer_id for r in split.where(F.col("split") == which).collect()}
        assert "Join" not in part._jdf.queryExecution().executedPlan().toString()


def test_candidates_fitted_together_share_the_cores(spark, monkeypatch):
    taken = {}

    class NoFit:
        def __init__(self, stages):
            self.name = type(stages[-1]).__name__

        def fit(self, data):
            taken[self.name] = data.rdd.getNumPartitions()

    monkeypatch.setattr(M, "Pipeline", NoFit)
    train = spark.createDataFrame([(f"C{i}", i % 2, *[float(i)] * len(M.MODEL_FEATURES)) for i in range(20)], ["customer_id", "churned", *M.MODEL_FEATURES])
    M.fit_forest(train)
    M.fit_boosted(train)
    assert len(taken) == 2 and sum(taken.values()) <= spark.sparkContext.defaultParallelism
