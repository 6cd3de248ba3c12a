"""Reporting queries on a few made-up rows, against values worked out by hand."""

import datetime as dt

import pytest

from churnlab.operators import analysis as AN
from churnlab.operators import models as MO
from churnlab.operators import sentiment as S
from churnlab.sources import tweets as T

COLUMNS = """customer_id string, health_segment string, score_confidence string, next_best_action string, top_driver string, health_score double,
clv double, sentiment_mean double, expected_clv_saved double, expected_net_value double, expected_roi double, final_action_cost double,
intervention_cost double, priority_score double, churn_probability double, frequency long, monetary_total double"""


@pytest.fixture(scope="module")
def actions(spark):
    # The 75th percentiles are 400 for clv and 4.0 for ROI.
    rows = [
        ("a", "Critical", "High", "call", "x", 10.0, 500.0, 0.0, 100.0, 90.0, 9.0, 10.0, 5.0, 0.9, 0.8, 3, 50.0),
        ("b", "Critical", "Low", "call", "x", 20.0, 100.0, 0.0, 30.0, 20.0, 2.0, 10.0, 5.0, 0.8, 0.6, 2, 20.0),
        ("c", "At Risk", "High", "offer", "y", 50.0, 400.0, -0.3, 50.0, 40.0, 4.0, 10.0, 5.0, 0.7, 0.5, 1, 10.0),
        ("d", "At Risk", "High", "offer", "y", 60.0, 300.0, -0.2, 10.0, 0.0, 0.0, 10.0, 5.0, 0.7, 0.4, 0, 0.0),
        ("e", "Healthy", "Low", "mail", "z", 90.0, 200.0, 0.5, 13.0, 12.0, 4.0, 3.0, 1.0, None, 0.1, 9, 90.0),
    ]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def tiered(actions):
    return AN.strategic_segments(actions).cache()


def test_tiers(tiered):
    assert [r.strategic_segment[:6] for r in tiered.orderBy("customer_id").collect()] == ["Tier A", "Tier B", "Tier C", "Tier D", "Tier E"]


def test_summary_and_pivot(tiered):
    rows = {r.strategic_segment[:6]: r for r in AN.strategic_summary(tiered).collect()}
    a = rows["Tier A"]
    assert (a.next_best_action, a.customers, a.avg_churn_probability, a.avg_expected_net_value, a.total_expected_net_value, a.avg_action_cost) == (
        "call", 1, 0.8, 90.0, 90.0, 10.0)
    assert [rows[f"Tier {t}"].value_rank for t in "ACBED"] == [1, 2, 3, 4, 5]
    grid = {r.strategic_segment[:6]: (r.High, r.Medium, r.Low) for r in AN.tier_confidence_pivot(tiered).collect()}
    assert grid["Tier A"] == (90.0, 0.0, 0.0) and grid["Tier E"] == (0.0, 0.0, 12.0)


def test_counts_kpis_and_top_customers(actions):
    assert sorted(map(tuple, AN.segment_counts(actions).collect())) == [("At Risk", 2), ("Critical", 2), ("Healthy", 1)]
    assert tuple(AN.portfolio_kpis(actions).first()) == (5, 203.0, 162.0, pytest.approx(3.8))
    top = AN.top_priority(actions, 4).collect()
    assert [(r.priority_rank, r.customer_id) for r in sorted(top)] == [(1, "a"), (2, "b"), (3, "c"), (4, "d")]  # c and d tie; e has no priority


def test_action_mix_and_summary(actions, tiered):
    mix = {r.next_best_action: tuple(r)[1:] for r in AN.action_mix(actions).collect()}
    assert mix == {"call": (2, 110.0, 5.5), "offer": (2, 40.0, 2.0), "mail": (1, 12.0, 4.0)}
    line = AN.executive_summary(AN.strategic_summary(tiered), AN.budget_plan(actions), AN.action_mix(actions)).first()
    assert line.top_strategic_segment.startswith("Tier A") and (line.best_budget, line.top_action) == (5000.0, "call")


def test_recent_texts_count_from_the_latest(spark):
    day = dt.date(2026, 2, 20)
    rows = [("a", day, "fast"), ("b", day - dt.timedelta(30), "slow"), ("c", day - dt.timedelta(31), "slow"), (None, day - dt.timedelta(1), None)]
    found = S.recent_texts(S.keyword_sentiment(spark.createDataFrame(rows, "customer_id string, date date, text string")))
    assert {(r.customer_id, r.sentiment_score) for r in found.collect()} == {("a", 1.0), ("b", -1.0), (None, 0.0)}


def test_tweets_as_mentions(spark):
    tweet = spark.createDataFrame([("17", dt.datetime(2025, 10, 31, 23, 30), "@Help slow")], "author_id string, created_at timestamp, text string")
    assert tuple(T.tweets_to_mentions(tweet).first()) == ("TW-17", dt.date(2025, 10, 31), "twitter", "@Help slow")


def test_metrics_at_the_threshold(spark):
    rows = [(1, 0.9), (1, 0.5), (1, 0.49), (0, 0.5), (0, 0.1), (0, None)]
    r = MO.classification_counts(spark.createDataFrame(rows, "churned int, churn_probability double")).first()
    assert (r.tp, r.fp, r.fn, r.precision, r.recall) == (2, 1, 1, pytest.approx(2 / 3), pytest.approx(2 / 3)) and r.f1 == pytest.approx(2 / 3)
