"""Spend of amounts finer than a cent, and of infinite ones. All rows are made up for the test."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from churnlab.functions.columns import exact_sum
from churnlab.operators.rfm import rfm, transactions_summary


def test_amounts_are_summed_as_they_are(spark):
    day, inf = dt.date(2026, 1, 1), float("inf")
    amounts = {"a": [0.125, 0.125], "b": [0.004], "c": [0.1] * 10, "d": [inf, 1.0], "e": [None, float("nan")], "f": [1e300, 1.0]}
    rows = spark.createDataFrame([(c, day, v) for c, vs in amounts.items() for v in vs], "customer_id string, date date, amount double")
    want = {"a": 0.25, "b": 0.004, "c": 1.0, "d": inf, "e": 0.0, "f": 1e300}
    assert {r.customer_id: r.monetary_total for r in rfm(rows).collect()} == want
    assert {r.customer_id: r.total_spend for r in transactions_summary(rows).collect()} == want


def test_everyday_and_other_amounts_add_up_exactly(spark):
    draw = random.Random(5)
    kinds = [lambda: round(draw.uniform(-500, 500), 2), lambda: round(draw.uniform(0, 3), 9), lambda: round(draw.uniform(1e5, 1e9), 2), lambda: -0.0]
    rows = [(g, draw.choice(kinds[:g + 1])()) for g in range(4) for _ in range(300)]
    found = spark.createDataFrame(rows, "g int, v double").repartition(5).groupBy("g").agg(exact_sum(F.col("v")).alias("total"))
    assert {r.g: r.total for r in found.collect()} == {g: float(sum(Decimal(repr(v)) for k, v in rows if k == g)) for g in range(4)}
