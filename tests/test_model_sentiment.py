"""Classifier scoring of texts, and keyword scoring without a classifier. All texts are made up for the tests."""

import datetime as dt

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from churnlab.operators import sentiment as S
from churnlab.operators.models import roc_auc
from churnlab.plans import jobs


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [("good kind service", 1.0), ("kind and good", 1.0), ("bad rude answer", 0.0), ("rude, bad", 0.0), (None, 1.0)] * 5
    return S.fit_text_classifier(spark.createDataFrame(rows, "text string, label double"))


@pytest.fixture(scope="module")
def texts(spark):
    rows = [("a", dt.date(2026, 1, 1), "Good service"), ("a", dt.date(2026, 1, 2), "rude"), ("b", dt.date(2026, 1, 3), None), ("b", dt.date(2026, 1, 4), "KIND")]
    return spark.createDataFrame(rows, "customer_id string, date date, text string").repartition(3)


def test_classifier_scores_and_customer_stats(texts, classifier, tmp_path):
    classifier.save(str(tmp_path / "model"))
    scored, engine = S.score_texts(texts, PipelineModel.load(str(tmp_path / "model")))
    got = [(r.text, r.sentiment_score) for r in sorted(scored.collect(), key=lambda r: r.date)]
    assert engine == "classifier" and [t for t, _ in got] == ["Good service", "rude", None, "KIND"]
    assert got[0][1] >= 0.5 and got[1][1] <= -0.5 and got[2][1] == 0 and got[3][1] >= 0.5
    stats = {r.customer_id: r for r in S.customer_sentiment_from_scores(scored).collect()}
    assert stats["a"].sentiment_mean == pytest.approx((got[0][1] + got[1][1]) / 2)


def test_keywords_without_a_classifier(texts):
    scored, engine = S.score_texts(texts)
    assert engine == "keyword" and "sentiment_score" in scored.columns


def test_a_classifier_that_will_not_load_leaves_it_to_keywords(texts, tmp_path):
    assert S.load_text_classifier(str(tmp_path / "nothing")) is None
    assert S.score_texts(texts, S.load_text_classifier(str(tmp_path / "nothing")))[1] == "keyword"


def test_words_with_keywords_are_taken_out(spark):
    rows = spark.createDataFrame([("Dissatisfied, SLOW reply: unresolved!",), ("Steadfastly kind",)], "text string")
    assert [r[0].split() for r in rows.select(S.without_keywords(F.col("text"))).collect()] == [[",", "reply:", "!"], ["kind"]]


def test_fitting_reads_the_texts_once(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def count(rows):
        for r in rows:
            seen.add(1)
            yield r

    rows = [("good kind service", 1.0), ("bad rude answer", 0.0)] * 10
    S.fit_text_classifier(spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).mapPartitions(count), "text string, label double"))
    assert seen.value == len(rows)


def test_held_out_texts_are_told_apart_without_their_keywords(spark, sf01):
    """Fitted on one half of the distinct texts, the classifier ranks the other half's mood with all keywords masked."""
    every = S.keyword_labels(S.text_events(*(spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("support_tickets", "social_mentions")))).distinct()
    half = F.xxhash64("text") % 2 == 0
    judged, _ = S.score_texts(every.where(~half), S.fit_text_classifier(every.where(half)))
    auc = roc_auc(judged, "label", "sentiment_score").first()["roc_auc"]
    assert auc >= 0.8


def test_job_agrees_with_most_clear_keywords(spark, sf001):
    scored = jobs.model_sentiment(spark, sf001)
    both = S.keyword_sentiment(scored.select("customer_id", "date", "text", scored.sentiment_score.alias("by_model"))).where("sentiment_score <> 0")
    rows = both.select("by_model", "sentiment_score").collect()
    assert sum((r.by_model > 0) == (r.sentiment_score > 0) for r in rows) >= 0.8 * len(rows)
