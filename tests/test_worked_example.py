"""A four-customer example through every stage, against values worked out by hand.

The customers, texts and probabilities are made up for the test. E writes a
ticket but never buys, so E is not a customer.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnlab.operators import actions as A
from churnlab.operators import features as FE
from churnlab.operators import health as H
from churnlab.operators import rfm as R
from churnlab.operators import sentiment as S
from churnlab.operators import value as V

D = dt.date


@pytest.fixture(scope="module")
def example(spark):
    purchases = spark.createDataFrame(
        [("A", D(2026, 2, 20), 100.0), ("A", D(2026, 1, 10), 200.0), ("A", D(2025, 12, 1), 300.0),
         ("B", D(2025, 10, 1), 400.0), ("B", D(2025, 9, 1), 400.0), ("C", D(2025, 11, 21), 50.0),
         ("D", D(2026, 3, 3), 0.5)],
        "customer_id string, date date, amount double")
    tickets = spark.createDataFrame(
        [("A", D(2026, 2, 25), "Great and fast", 4.0), ("B", D(2026, 1, 26), "Terrible, slow", 40.0),
         ("B", D(2025, 12, 1), "Still unresolved", 20.0), ("E", D(2026, 1, 1), "slow", 1.0)],
        "customer_id string, date date, text string, resolution_time_hours double")
    mentions = spark.createDataFrame(
        [("A", D(2025, 6, 1), "Invoice please"), ("C", D(2026, 1, 25), "fast but slow with bugs")],
        "customer_id string, date date, text string")
    base = R.rfm_base(purchases, tickets, mentions, "2026-03-01")
    sentiment = S.customer_sentiment(S.text_events(tickets, mentions))
    features = FE.churn_features(base, sentiment)
    probs = spark.createDataFrame([("A", 0.1), ("B", 0.9), ("C", 0.6), ("D", 0.2)], "customer_id string, churn_probability double")
    health = H.health_scores(features.join(probs, "customer_id"))
    value = V.customer_value(health)
    actions = A.customer_actions(value)
    rows = {r["customer_id"]: r for r in actions.collect()}
    return rows, A.campaign_scenarios(actions).collect()


EXPECTED = {
    "recency_days": (9, 151, 100, -2),
    "frequency": (3, 2, 1, 1),
    "monetary_avg": (200, 400, 50, 0.5),
    "ticket_volume": (1, 2, 0, 0),
    "resolution_time_avg": (4, 30, 0, 0),
    "social_mentions_count": (1, 0, 1, 0),
    "sentiment_mean": (0.5, -0.5, -1 / 3, 0),
    "sentiment_trend": (0.5, -0.5, 0, 0),
    "clv": (1200, 1600, 100, 2),
    "churned": (0, 1, 1, 0),
    "health_score": (90.63, 17.5, 26.12, 59.0),
    "retention_uplift_prob": (0.02, 0.27, 0.76 / 3, 0.16),
    "expected_clv_saved": (2.4, 388.8, 15.2, 0.064),
    "expected_net_value": (-5.6, 343.8, -29.8, -19.936),
    "final_action_cost": (3, 55, 25, 3),
    "priority_score": (0.239545, 0.855, 0.394545, 0.224545),
}


@pytest.mark.parametrize("column", sorted(EXPECTED))
def test_numbers(example, column):
    rows, _ = example
    for cid, want in zip("ABCD", EXPECTED[column]):
        assert rows[cid][column] == pytest.approx(want, abs=1e-6), (cid, column)


def test_labels(example):
    rows, _ = example
    assert set(rows) == {"A", "B", "C", "D"}
    assert [rows[c]["health_segment"] for c in "ABCD"] == ["Healthy", "Critical", "Critical", "At Risk"]
    assert [rows[c]["score_confidence"] for c in "ABCD"] == ["High", "High", "Medium", "Low"]
    assert rows["B"]["next_best_action"] == "Executive retention outreach"
    assert rows["C"]["next_best_action"] == "Priority support callback"
    assert rows["A"]["next_best_action"] == "Automated check-in email"


def test_scenarios_target_the_only_positive_customer(example):
    _, scenarios = example
    assert [s["scenario"] for s in scenarios] == ["Top 5%", "Top 10%", "Top 20%"]
    for s in scenarios:
        assert s["customers_targeted"] == 1
        assert s["expected_net_value"] == pytest.approx(343.8)
        assert s["total_action_cost"] == 55.0


def test_no_positive_customers_gives_three_empty_scenarios(spark):
    actions = spark.createDataFrame(
        [("A", -1.0, 0.5, 3.0, 0.1, -0.2, 1.0)],
        "customer_id string, expected_net_value double, priority_score double, final_action_cost double, "
        "churn_probability double, expected_roi double, expected_clv_saved double")
    rows = A.campaign_scenarios(actions).collect()
    assert len(rows) == 3
    for r in rows:
        assert r["customers_targeted"] == 0 and r["expected_net_value"] == 0.0
        assert r["avg_expected_roi"] is None and r["avg_churn_probability"] is None


def test_keyword_rules(spark):
    # Made-up texts covering substring hits, case and nulls.
    texts = ["unresolved", "DISSATISFIED", "Great, FAST and quickly solved", None, "", "slow slow slow", "ünresolved great"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in df.select(S.keyword_score(F.col("text"))).collect()]
    assert got == pytest.approx([0.0, 1.0, 1.0, 0.0, 0.0, -1.0, 1.0])
