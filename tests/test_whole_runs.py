"""Whole batches from raw events to published tables."""

from churnlab.plans import jobs

ONE_MODEL = ("logistic_regression",)


def test_tweet_run_passes_its_checks(spark, sf001):
    checks = {r["rule"]: r["passed"] for r in jobs.tweet_retention_run(spark, sf001, ONE_MODEL).collect()}
    assert len(checks) == 12 and checks["raw_rows"] and checks["scenario_count"] and checks["features_null_ids"]


def test_synthetic_run_has_the_customers_asked_for(spark, sf001):
    rows = {r["table"]: r["rows"] for r in jobs.synthetic_retention_run(spark, sf001, n=800, candidates=ONE_MODEL).collect()}
    assert rows["HealthScores"] == rows["TransactionsSummary"] == 800 and rows["ModelMetrics"] == 1
