"""Decision analysis over scored customers: KPIs, tiers, budgets, bootstrap, distributions."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlab.config import CONFIDENCES, PLAN_BUDGETS, TIERS
from churnlab.functions.ranking import exact_quantiles_of, ranked
from churnlab.functions.stats import lit, scalars
from churnlab.operators.actions import PLAN_COLUMNS, priority_order


def portfolio_kpis(value: DataFrame) -> DataFrame:
    """One row: distinct customers, total value saved, total net value, mean ROI."""
    return value.agg(
        F.count_distinct("customer_id").alias("total_customers"),
        F.sum("expected_clv_saved").alias("expected_clv_saved"),
        F.sum("expected_net_value").alias("expected_net_value"),
        F.avg("expected_roi").alias("avg_expected_roi"),
    )


def segment_counts(health: DataFrame) -> DataFrame:
    """Distinct customers per health segment present."""
    return health.groupBy("health_segment").agg(F.count_distinct("customer_id").alias("customers"))


def top_priority(actions: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers with the highest priority (ties by id, NULL last), ranked 1..k.

    ``orderBy().limit()`` plans as a distributed top-k; the rank window then
    runs over at most ``k`` rows.
    """
    top = actions.orderBy(*priority_order()).limit(k)
    rank = F.row_number().over(Window.orderBy(*priority_order())).cast("int")
    return top.select(
        rank.alias("priority_rank"), "customer_id", "health_segment", "next_best_action", "top_driver",
        "expected_net_value", "priority_score",
    )


def strategic_segments(actions: DataFrame) -> DataFrame:
    """Place each customer in one of six tiers from segment, clv, sentiment and ROI.

    ``actions`` must carry sentiment_mean. The clv and ROI cut-offs are exact
    75th percentiles over all customers.
    """
    cuts = exact_quantiles_of(actions, [(F.col("clv"), {"clv": 0.75}), (F.col("expected_roi"), {"roi": 0.75})]).first()
    clv_p75, roi_p75 = lit(cuts["clv"]), lit(cuts["roi"])
    seg = F.col("health_segment")
    tier = (
        F.when((seg == "Critical") & (F.col("clv") >= clv_p75), F.lit(TIERS[0]))
        .when(seg == "Critical", F.lit(TIERS[1]))
        .when((seg == "At Risk") & (F.col("sentiment_mean") < -0.2), F.lit(TIERS[2]))
        .when(seg == "At Risk", F.lit(TIERS[3]))
        .when((seg == "Healthy") & (F.col("expected_roi") >= roi_p75), F.lit(TIERS[4]))
        .otherwise(F.lit(TIERS[5]))
    )
    return actions.withColumn("strategic_segment", tier)


def strategic_summary(tiered: DataFrame) -> DataFrame:
    """Customers, mean risk, mean and total net value, mean action cost per (tier, action).

    The rank window runs over the grouped result, at most tiers x actions rows.
    """
    g = tiered.groupBy("strategic_segment", "next_best_action").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("churn_probability").alias("avg_churn_probability"),
        F.avg("expected_net_value").alias("avg_expected_net_value"),
        F.sum("expected_net_value").alias("total_expected_net_value"),
        F.avg("final_action_cost").alias("avg_action_cost"),
    )
    order = Window.orderBy(F.col("total_expected_net_value").desc(), "strategic_segment", "next_best_action")
    return g.withColumn("value_rank", F.row_number().over(order).cast("int"))


def tier_confidence_pivot(tiered: DataFrame) -> DataFrame:
    """Mean net value per tier (rows) and confidence (columns); 0 where a tier has none."""
    p = tiered.groupBy("strategic_segment").pivot("score_confidence", list(CONFIDENCES)).avg("expected_net_value")
    return p.fillna(0.0, subset=list(CONFIDENCES)).select("strategic_segment", *CONFIDENCES)


def budget_plan(actions: DataFrame, budgets=PLAN_BUDGETS) -> DataFrame:
    """What each budget buys: positive-value customers in priority order while the running cost fits.

    A prefix, not a knapsack: after the first customer that does not fit,
    nobody later is added. One ranking with a running cost, then one
    aggregation pass with a conditional sum per budget.
    """
    positive = actions.where(F.col("expected_net_value") > 0).select(*PLAN_COLUMNS)
    r = ranked(positive, priority_order(), running={"running_cost": F.col("final_action_cost")}, row_number="_rn")
    aggs, rows = [], []
    for i, b in enumerate(budgets):
        inside = F.col("running_cost") <= F.lit(float(b))
        aggs += [
            F.count(F.when(inside, F.lit(1))).alias(f"c{i}"),
            F.coalesce(F.sum(F.when(inside, F.col("final_action_cost"))), F.lit(0.0)).alias(f"t{i}"),
            F.coalesce(F.sum(F.when(inside, F.col("expected_clv_saved"))), F.lit(0.0)).alias(f"s{i}"),
            F.coalesce(F.sum(F.when(inside, F.col("expected_net_value"))), F.lit(0.0)).alias(f"v{i}"),
            F.coalesce(F.avg(F.when(inside, F.col("expected_roi"))), F.lit(0.0)).alias(f"r{i}"),
        ]
        rows.append(F.struct(
            F.lit(float(b)).alias("budget"), F.col(f"c{i}").alias("customers_targeted"),
            F.col(f"t{i}").cast("double").alias("total_action_cost"), F.col(f"s{i}").alias("expected_clv_saved"),
            F.col(f"v{i}").alias("expected_net_value"), F.col(f"r{i}").alias("avg_expected_roi"),
        ))
    return r.agg(*aggs).select(F.inline(F.array(*rows)))


#: Customers of a group that resamples draw from together, and the most groups a bucket is split into.
_GROUP_ROWS, _GROUPS = 20_000, 1024


def resampled_means(values: DataFrame, bucket: str, key: str, value: str, resamples: int, seed: int) -> DataFrame:
    """``bucket``, ``run`` and ``mean`` of resamples, each as large as its bucket and drawn from it with replacement.

    A bucket's rows are split into groups by a hash of ``key``. For every run,
    its draws are first shared out among the groups by their sizes, and each
    group then makes its part of the draws. So nothing but a group's sums
    leaves it, and the draws depend on neither partitions nor order.
    """
    rows = values.select(bucket, F.xxhash64(F.lit(seed), key).alias("_hash"), F.col(value).alias("_value")).where(F.col("_value").isNotNull())
    groups = F.least(F.ceil(F.count(F.lit(1)) / _GROUP_ROWS), F.lit(_GROUPS)).cast("long")
    split = rows.groupBy(bucket).agg(groups.alias("_groups"))  # one row a bucket
    rows = rows.join(F.broadcast(split), bucket).withColumn("_group", F.pmod("_hash", "_groups"))
    sizes: dict[str, list] = {}
    for name, group, n in sorted(rows.groupBy(bucket, "_group").agg(F.count(F.lit(1))).collect()):
        sizes.setdefault(name, []).append((group, n))
    shares = []
    for name, found in sizes.items():
        total = sum(n for _, n in found)
        drawn = np.random.default_rng([seed, *name.encode()]).multinomial(total, [n / total for _, n in found], resamples)
        shares += [(name, group, drawn[:, i].tolist()) for i, (group, _) in enumerate(found)]
    shares = values.sparkSession.createDataFrame(shares, f"`{bucket}` string, _group long, _draws array<long>")

    def sums(group: tuple, mine: pa.Table, share: pa.Table) -> pa.Table:
        pool = np.sort(mine["_value"].to_numpy())
        source = np.random.default_rng([seed, group[1].as_py(), *group[0].as_py().encode()])
        totals = [float(pool[source.integers(0, len(pool), n)].sum()) for n in share["_draws"][0].as_py()]
        return pa.table({bucket: [group[0].as_py()] * resamples, "run": range(resamples), "total": totals, "n": share["_draws"][0].as_py()})

    schema = f"`{bucket}` string, run long, total double, n long"
    parts = rows.groupBy(bucket, "_group").cogroup(shares.groupBy(bucket, "_group")).applyInArrow(sums, schema)
    return parts.groupBy(bucket, "run").agg((F.sum("total") / F.sum("n")).alias("mean"))


def bootstrap_ci(actions: DataFrame, resamples: int = 400, seed: int = 42, level: float = 0.95) -> DataFrame:
    """Percentile bootstrap interval of mean net value per confidence bucket, see :func:`resampled_means`."""
    runs = resampled_means(actions, "score_confidence", "customer_id", "expected_net_value", resamples, seed)
    tail = (1.0 - level) / 2.0
    ci = runs.groupBy("score_confidence").agg(F.percentile("mean", tail).alias("ci_low_95"), F.percentile("mean", 1.0 - tail).alias("ci_high_95"))
    means = actions.groupBy("score_confidence").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("expected_net_value").alias("mean_expected_net_value")
    )
    out = means.join(ci, "score_confidence", "left")
    order = Window.orderBy(F.col("mean_expected_net_value").desc(), "score_confidence")
    return out.select(
        "score_confidence", "customers", "mean_expected_net_value", "ci_low_95", "ci_high_95",
        F.row_number().over(order).cast("int").alias("rank"),
    )


def action_mix(actions: DataFrame) -> DataFrame:
    """Customers, total net value and mean ROI per recommended action."""
    return actions.groupBy("next_best_action").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("expected_net_value").alias("total_expected_net_value"),
        F.avg("expected_roi").alias("avg_expected_roi"),
    )


def executive_summary(summary: DataFrame, plan: DataFrame, mix: DataFrame) -> DataFrame:
    """One row: top strategic tier, best budget (ties to the smallest), most valuable action."""
    tier = summary.agg(F.min_by("strategic_segment", "value_rank")).scalar()
    action = mix.agg(
        F.min_by("next_best_action", F.struct(-F.col("total_expected_net_value"), F.col("next_best_action")))
    ).scalar()
    best = plan.agg(F.min_by("budget", F.struct(-F.col("expected_net_value"), F.col("budget"))).alias("best_budget"))
    return best.select(tier.alias("top_strategic_segment"), "best_budget", action.alias("top_action"))


def health_histogram(health: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width bins of health_score from min to max, the last closed; empty bins kept."""
    spark = health.sparkSession
    stats = scalars(health, lo=F.min("health_score"), hi=F.max("health_score"))
    lo0, hi0 = lit(stats["lo"]), lit(stats["hi"])
    lo = F.when(lo0 == hi0, lo0 - 0.5).otherwise(lo0)
    hi = F.when(lo0 == hi0, hi0 + 0.5).otherwise(hi0)
    width = (hi - lo) / F.lit(float(bins))
    x = F.col("health_score")
    guess = F.least(F.greatest(F.floor((x - lo) / width).cast("int") + 1, F.lit(1)), F.lit(bins))

    def start(b):
        return lo + (b - 1) * width

    # Settle values that land on a rounded edge against the edges as reported.
    fixed = (
        F.when((guess > 1) & (x < start(guess)), guess - 1)
        .when((guess < bins) & (x >= start(guess + 1)), guess + 1)
        .otherwise(guess)
    )
    counts = health.where(x.isNotNull()).groupBy(fixed.alias("bin")).agg(F.count(F.lit(1)).alias("customers"))
    frame = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    out = frame.join(F.broadcast(counts), "bin", "left")
    b = F.col("bin")
    return out.select(
        "bin", start(b).alias("bin_start"), (lo + b * width).alias("bin_end"),
        F.coalesce(F.col("customers"), F.lit(0)).cast("long").alias("customers"),
    )


def health_density(health: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density of health_score on an even grid, Scott's bandwidth s n^(-1/5).

    Scores are first collapsed to (score, count); each distinct score then
    emits one partial term per grid point, summed per point with a map-side
    partial aggregation. No rows when n < 2 or the deviation is 0.
    """
    x = F.col("health_score")
    stats = scalars(health.where(x.isNotNull()), n=F.count(F.lit(1)), s=F.stddev_samp(x), lo=F.min(x), hi=F.max(x))
    n, s = lit(stats["n"], "long"), lit(stats["s"])
    lo, hi = lit(stats["lo"]), lit(stats["hi"])
    h = s * F.pow(n.cast("double"), F.lit(-0.2))
    distinct = health.where(x.isNotNull()).groupBy(x.alias("xi")).agg(F.count(F.lit(1)).alias("cnt"))
    distinct = distinct.where((n >= 2) & (s > 0))
    grid = distinct.select("xi", "cnt", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    gx = lo + (F.col("point") - 1) * (hi - lo) / F.lit(float(points - 1))
    z = (gx - F.col("xi")) / h
    term = F.col("cnt") * F.exp(F.lit(-0.5) * z * z) / F.lit(math.sqrt(2.0 * math.pi))
    dens = grid.groupBy("point").agg(F.sum(term).alias("_sum"))
    return dens.select(
        F.col("point").cast("int").alias("point"), gx.alias("x"), (F.col("_sum") / (n * h)).alias("density")
    )


def approx_clv_percentiles(features: DataFrame, quantiles=(0.25, 0.5, 0.75, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna style approximate percentiles of clv (rank error about n / accuracy)."""
    q = features.agg(F.percentile_approx("clv", list(quantiles), accuracy).alias("v"))
    return q.select(F.posexplode("v").alias("i", "clv_value")).select(
        F.element_at(F.array(*[F.lit(float(x)) for x in quantiles]), F.col("i") + 1).alias("quantile"), "clv_value"
    )
