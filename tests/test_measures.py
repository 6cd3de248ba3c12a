"""BI measures on a made-up mart: slicers, ties at the budget line, tied best scenario."""

import pytest

from churnlab.operators import analysis as AN

MART = ("customer_id string, health_segment string, score_confidence string, next_best_action string, "
        "top_driver string, health_score double, intervention_cost double, expected_clv_saved double, "
        "expected_net_value double, expected_roi double, final_action_cost double, priority_score double, "
        "churn_probability double")


@pytest.fixture(scope="module")
def mart(spark):
    # Made-up customers: b and c tie on priority right at the 5,000 budget line.
    rows = [
        ("a", "Critical", "High", "Priority support callback", "x", 20.0, 45.0, 100.0, 55.0, 1.2, 4000.0, 0.9, 0.8),
        ("b", "At Risk", "Medium", "Targeted retention offer", "y", 50.0, 20.0, 50.0, 30.0, 1.5, 1000.0, 0.5, 0.4),
        ("c", "At Risk", "Low", "Targeted retention offer", "y", 55.0, 20.0, 10.0, -10.0, -0.5, 1000.0, 0.5, 0.3),
        ("d", "Healthy", "High", "Automated check-in email", "z", 80.0, 8.0, 1.0, -7.0, -0.9, 3.0, 0.1, 0.1),
    ]
    return spark.createDataFrame(rows, MART)


def test_prefix_budget_plan_splits_the_tie(mart):
    rows = {r["budget"]: r for r in AN.budget_plan(mart).collect()}
    # Positive net only (a, b); a then b by priority: 4,000 then 5,000.
    assert rows[5000.0]["customers_targeted"] == 2
    assert rows[5000.0]["avg_expected_roi"] == pytest.approx(1.35)


def test_budget_below_first_cost(spark):
    rows = [("a", "Critical", "High", "x", "x", 1.0, 45.0, 9000.0, 8000.0, 3.0, 6000.0, 0.9, 0.9)]
    plan = {r["budget"]: r for r in AN.budget_plan(spark.createDataFrame(rows, MART)).collect()}
    assert plan[5000.0]["customers_targeted"] == 0 and plan[5000.0]["avg_expected_roi"] == 0.0
