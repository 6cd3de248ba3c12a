"""Distributed ranking and exact quantiles against brute force on made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlab.functions import ranking
from churnlab.functions.ranking import exact_quantiles, exact_quantiles_of, ranked


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_ranked_matches_sorted_running_sum(spark, parts):
    rng = np.random.default_rng(5)
    # Many ties on the score and a few NULLs, broken by the unique id.
    rows = [(i, float(rng.integers(0, 5)) if i % 11 else None, float(rng.integers(1, 9))) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, score double, cost double").repartition(parts)
    out = ranked(df, [F.col("score").desc_nulls_last(), F.col("id").asc()], running={"run": F.col("cost")}, row_number="rn")
    got = sorted((r["rn"], r["id"], r["run"]) for r in out.collect())
    order = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    run, want = 0.0, []
    for i, r in enumerate(order, start=1):
        run += r[2]
        want.append((i, r[0], run))
    assert got == want


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    values = [float(v) for v in rng.integers(0, 50, 300)] + [1e6] * 100 + [None] * 5
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(4)
    qs = {"a": 0.0, "b": 0.33, "c": 0.5, "d": 0.66, "e": 0.75, "f": 1.0}
    got = exact_quantiles(df, F.col("v"), qs).first().asDict()
    clean = np.array([v for v in values if v is not None])
    for k, q in qs.items():
        assert got[k] == pytest.approx(float(np.quantile(clean, q)))


def test_exact_quantiles_empty_is_null(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert exact_quantiles(df, F.col("v"), {"q": 0.5}).first()["q"] is None


def test_quantiles_of_several_measures_do_not_mix(spark):
    df = spark.createDataFrame([(1, 10.0, None), (2, None, None), (4, 30.0, None)], "a int, b double, c double")
    got = exact_quantiles_of(df, [(F.col("a"), {"a50": 0.5, "a75": 0.75}), (F.col("c"), {"c50": 0.5}), (F.col("b"), {"b0": 0.0, "b50": 0.5})])
    assert got.first().asDict() == {"a50": 2.0, "a75": 3.0, "c50": None, "b0": 10.0, "b50": 20.0}


@pytest.mark.parametrize("shape", ["skewed", "ties", "tiny"])
def test_quantiles_without_sorting_match_numpy(spark, monkeypatch, shape):
    # A coarse sketch, so that brackets hold many values and some miss.
    monkeypatch.setattr(ranking, "_ACCURACY", 20)
    monkeypatch.setattr(ranking, "_INSIDE", 10**9)
    rng = np.random.default_rng(11)
    values = {"skewed": rng.lognormal(0, 4, 5000), "ties": rng.integers(0, 3, 5000) * 1.5, "tiny": np.array([3.0, -1.0])}[shape]
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)] * 4000, "v double").repartition(5)
    qs = {f"q{i}": q for i, q in enumerate((0.0, 0.001, 0.33, 0.5, 0.66, 0.75, 0.999, 1.0))}
    got = exact_quantiles(df, F.col("v"), qs).first().asDict()
    assert got == pytest.approx({k: float(np.quantile(values, q)) for k, q in qs.items()}, rel=1e-12)
