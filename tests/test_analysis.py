"""Analysis operators against brute force, laws and allowed error bounds."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlab.operators import analysis as AN
from churnlab.plans import jobs


@pytest.fixture(scope="module")
def actions(spark, sf001):
    return jobs.retention_run(spark, sf001).actions


def test_budget_plan_law_and_prefix(actions):
    rows = sorted(AN.budget_plan(actions).collect(), key=lambda r: r["budget"])
    for a, b in zip(rows, rows[1:]):
        for c in ("customers_targeted", "total_action_cost", "expected_clv_saved", "expected_net_value"):
            assert b[c] >= a[c] - 1e-9
    for r in rows:
        assert r["total_action_cost"] <= r["budget"]
    pdf = actions.where(F.col("expected_net_value") > 0).select("customer_id", "priority_score", "final_action_cost").toPandas()
    pdf = pdf.sort_values(["priority_score", "customer_id"], ascending=[False, True])
    run = pdf["final_action_cost"].cumsum()
    for r in rows:
        assert r["customers_targeted"] == int((run <= r["budget"]).sum())


def test_bootstrap_interval_within_resampling_bounds(actions):
    ci = {r["score_confidence"]: r for r in AN.bootstrap_ci(actions).collect()}
    pdf = actions.select("score_confidence", "expected_net_value").toPandas()
    rng = np.random.default_rng(0)
    for bucket, grp in pdf.groupby("score_confidence"):
        x = grp["expected_net_value"].to_numpy()
        means = x[rng.integers(0, len(x), (4000, len(x)))].mean(axis=1)
        r = ci[bucket]
        assert r["customers"] == len(x)
        assert r["mean_expected_net_value"] == pytest.approx(x.mean())
        assert np.quantile(means, 0.005) <= r["ci_low_95"] <= np.quantile(means, 0.045)
        assert np.quantile(means, 0.955) <= r["ci_high_95"] <= np.quantile(means, 0.995)
    assert sorted(r["rank"] for r in ci.values()) == list(range(1, len(ci) + 1))


def test_density_matches_direct_sum(spark, sf001):
    health = jobs.retention_run(spark, sf001).health
    got = sorted(AN.health_density(health).collect(), key=lambda r: r["point"])
    x = np.array([r[0] for r in health.select("health_score").collect()])
    n, s = len(x), x.std(ddof=1)
    h = s * n ** (-0.2)
    grid = np.linspace(x.min(), x.max(), 200)
    want = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    assert [r["point"] for r in got] == list(range(1, 201))
    assert np.allclose([r["x"] for r in got], grid)
    assert np.allclose([r["density"] for r in got], want, rtol=1e-9)


def test_histogram_law(spark, sf001):
    health = jobs.retention_run(spark, sf001).health
    rows = AN.health_histogram(health).collect()
    assert len(rows) == 30 and sum(r["customers"] for r in rows) == health.count()


def test_histogram_of_a_constant(spark):
    df = spark.createDataFrame([(50.0,), (50.0,)], "health_score double")
    rows = sorted(AN.health_histogram(df).collect(), key=lambda r: r["bin"])
    assert rows[0]["bin_start"] == pytest.approx(49.5) and rows[-1]["bin_end"] == pytest.approx(50.5)
    assert sum(r["customers"] for r in rows) == 2


def test_approx_percentiles_rank_error(spark, sf001):
    features = jobs.retention_run(spark, sf001).features
    clv = np.sort(np.array([r[0] for r in features.select("clv").collect()]))
    n = len(clv)
    for r in AN.approx_clv_percentiles(features).collect():
        assert r["clv_value"] in clv
        lo, hi = np.searchsorted(clv, r["clv_value"], "left"), np.searchsorted(clv, r["clv_value"], "right")
        target = r["quantile"] * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_distinct_within_two_percent(spark, sf01):
    got = {r["table"]: r["distinct_customers"] for r in jobs.approx_distinct_customers(spark, sf01).collect()}
    for t, v in got.items():
        exact = spark.read.parquet(f"{sf01}/{t}.parquet").where(F.col("customer_id").isNotNull()) \
            .select("customer_id").distinct().count()
        assert abs(v - exact) <= 0.02 * exact


def test_resamples_are_as_large_as_their_bucket(spark, monkeypatch):
    # Twenty buckets of the same made-up values, each split into several groups: twenty seeds in one run.
    monkeypatch.setattr(AN, "_GROUP_ROWS", 40)
    rng = np.random.default_rng(3)
    x = rng.lognormal(0, 1, 250)
    rows = [(f"b{b}", f"{b}-{i}", float(v), 1.0) for b in range(20) for i, v in enumerate(x)]
    df = spark.createDataFrame(rows, "bucket string, id string, value double, one double")
    runs = AN.resampled_means(df, "bucket", "id", "value", 400, 1).toPandas()
    assert len(runs) == 20 * 400
    assert runs["mean"].mean() == pytest.approx(x.mean(), rel=0.01)
    means = np.sort(x[rng.integers(0, len(x), (20_000, len(x)))].mean(axis=1))
    for tail in (0.025, 0.975):
        ends = np.searchsorted(means, runs.groupby("bucket")["mean"].quantile(tail)) / len(means)
        assert np.mean(np.abs(ends - tail) <= 0.02) >= 0.9
    again = AN.resampled_means(df.repartition(7), "bucket", "id", "value", 400, 1).toPandas()
    assert sorted(map(tuple, again.values)) == sorted(map(tuple, runs.values))
