"""Results stay complete while other runs on the same input write their own stage tables."""

from concurrent.futures import ThreadPoolExecutor

from churnlab.plans import jobs


def test_result_survives_a_later_run(spark, sf001):
    first = jobs.churn_features(spark, sf001)
    jobs.health_scores(spark, sf001).collect()
    assert first.count() == first.select("customer_id").distinct().count() > 0


def test_runs_started_together_equal_a_lone_run(spark, sf001):
    alone = sorted(map(tuple, jobs.health_scores(spark, sf001).collect()))
    with ThreadPoolExecutor(4) as pool:
        together = list(pool.map(lambda _: sorted(map(tuple, jobs.health_scores(spark, sf001).collect())), range(4)))
    assert all(rows == alone for rows in together)
