"""Next-best action per customer, risk drivers, priority score and campaign scenarios."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.config import (
    ACTION_RULES, DRIVER_LABELS, FALLBACK_ACTION, NO_DRIVER_LABEL, SCENARIOS, UNKNOWN_ACTION_COST, ActionRules,
)
from churnlab.functions.columns import lookup, round_half_even
from churnlab.functions.ranking import exact_quantile_values, exact_quantiles_of, ranked
from churnlab.functions.stats import lit, scalars
from churnlab.operators.value import signal_volume

#: What campaigns and budgets are planned from; only these columns pass through their global sort.
PLAN_COLUMNS = (
    "customer_id", "priority_score", "final_action_cost", "expected_clv_saved", "expected_net_value", "expected_roi",
    "churn_probability",
)
ACTION_COLUMNS = (
    "customer_id", "health_segment", "health_score", "churn_probability", "clv", "expected_clv_saved",
    "expected_net_value", "expected_roi", "score_confidence", "next_best_action", "action_reason",
    "top_driver", "final_action_cost", "priority_score",
)
SCENARIO_COLUMNS = (
    "scenario", "customers_targeted", "total_action_cost", "expected_clv_saved", "expected_net_value",
    "avg_expected_roi", "avg_churn_probability",
)


def policy_cutoffs(actions: DataFrame, rules: ActionRules = ActionRules()) -> DataFrame:
    """One row: exact quantiles the policy and tiering compare against."""
    return exact_quantiles_of(actions, [
        (F.col("clv"), {"clv_p75": rules.high_value_quantile}), (F.col("expected_roi"), {"roi_p75": 0.75}),
        (signal_volume(), {"volume_q33": 0.33, "volume_q66": 0.66}),
    ])


def action_cost(action: Column) -> Column:
    """Cost of an action; unknown actions cost 10."""
    costs = {a: c for _, _, a, _, c in ACTION_RULES}
    costs[FALLBACK_ACTION[0]] = FALLBACK_ACTION[2]
    return lookup(action, costs, UNKNOWN_ACTION_COST).cast("double")


def next_best_action(clv_p75: Column, rules: ActionRules = ActionRules()) -> Column:
    """First matching rule as struct(action, reason)."""
    conditions = {
        "high_value": F.col("clv") >= clv_p75,
        "negative_sentiment": F.col("sentiment_mean") < rules.negative_sentiment_below,
        "lapsing": F.col("recency_days") > rules.lapsing_recency_above,
        None: F.lit(True),
    }
    expr = None
    for segment, cond, action, reason, _ in ACTION_RULES:
        test = (F.col("health_segment") == segment) & conditions[cond]
        value = F.struct(F.lit(action).alias("action"), F.lit(reason).alias("reason"))
        expr = F.when(test, value) if expr is None else expr.when(test, value)
    fallback = F.struct(F.lit(FALLBACK_ACTION[0]).alias("action"), F.lit(FALLBACK_ACTION[1]).alias("reason"))
    return expr.otherwise(fallback)


def top_driver(rules: ActionRules = ActionRules()) -> Column:
    """The first ``max_drivers`` risk drivers that hold, joined by '; '; else 'Stable behavior'."""
    tests = (
        F.col("churn_probability") >= rules.driver_probability_at,
        F.col("sentiment_mean") <= rules.driver_sentiment_at,
        F.col("recency_days") >= rules.driver_recency_at,
        F.col("ticket_volume") >= rules.driver_tickets_at,
        F.col("social_mentions_count") >= rules.driver_mentions_at,
    )
    held = F.array_compact(F.array(*[F.when(t, F.lit(label)) for t, label in zip(tests, DRIVER_LABELS)]))
    first = F.slice(held, 1, rules.max_drivers)
    return F.when(F.size(first) == 0, F.lit(NO_DRIVER_LABEL)).otherwise(F.concat_ws("; ", first))


def customer_actions(value: DataFrame, rules: ActionRules = ActionRules()) -> DataFrame:
    """Add next_best_action, action_reason, final_action_cost, top_driver and priority_score.

    The clv quantile and then the largest net value and action cost are each
    one aggregation, used as literals.
    """
    clv_p75 = lit(exact_quantile_values(value, F.col("clv"), {"clv_p75": rules.high_value_quantile})["clv_p75"])
    out = value.withColumn("_nba", next_best_action(clv_p75, rules))
    out = out.withColumn("next_best_action", F.col("_nba.action")).withColumn("action_reason", F.col("_nba.reason"))
    out = out.drop("_nba").withColumn("final_action_cost", action_cost(F.col("next_best_action")))
    out = out.withColumn("top_driver", top_driver(rules))
    largest = scalars(out, net=F.max("expected_net_value"), cost=F.max("final_action_cost"))
    max_net, max_cost = lit(largest["net"]), lit(largest["cost"])
    w = lookup(F.col("score_confidence"), rules.confidence_weight, rules.default_confidence_weight)
    priority = (
        F.lit(rules.w_probability) * F.col("churn_probability")
        + F.lit(rules.w_net_value) * F.greatest(F.col("expected_net_value"), F.lit(0.0))
        / F.greatest(max_net, F.lit(1.0))
        + F.lit(rules.w_confidence) * w
        - F.lit(rules.w_cost) * F.col("final_action_cost") / F.greatest(max_cost, F.lit(1.0))
    )
    return out.withColumn("priority_score", priority)


def priority_order() -> list[Column]:
    """Priority descending, NULL last, ties by customer id: the campaign order."""
    return [F.col("priority_score").desc_nulls_last(), F.col("customer_id").asc()]


def campaign_scenarios(actions: DataFrame, scenarios=SCENARIOS) -> DataFrame:
    """Top 5/10/20% of positive-value customers by priority: size, cost, value, means.

    A scenario takes the first max(1, floor(n * pct / 100)) of the n customers
    with positive net value (none when n = 0). One ranking, then one
    aggregation pass with a conditional sum per scenario; the three rows are
    always present and nest.
    """
    positive = actions.where(F.col("expected_net_value") > 0).select(*PLAN_COLUMNS)
    n = lit(scalars(positive, n=F.count(F.lit(1)))["n"], "long")
    r = ranked(positive, priority_order(), row_number="_rn")
    aggs, rows = [], []
    for i, (label, pct) in enumerate(scenarios):
        k = F.when(n == 0, F.lit(0)).otherwise(F.greatest(F.lit(1), F.floor(n * F.lit(pct) / F.lit(100))))
        inside = F.col("_rn") <= k
        aggs += [
            F.count(F.when(inside, F.lit(1))).alias(f"c{i}"),
            F.coalesce(F.sum(F.when(inside, F.col("final_action_cost"))), F.lit(0.0)).alias(f"t{i}"),
            F.coalesce(F.sum(F.when(inside, F.col("expected_clv_saved"))), F.lit(0.0)).alias(f"s{i}"),
            F.coalesce(F.sum(F.when(inside, F.col("expected_net_value"))), F.lit(0.0)).alias(f"v{i}"),
            F.avg(F.when(inside, F.col("expected_roi"))).alias(f"r{i}"),
            F.avg(F.when(inside, F.col("churn_probability"))).alias(f"p{i}"),
        ]
        rows.append(
            F.struct(
                F.lit(label).alias("scenario"),
                F.col(f"c{i}").alias("customers_targeted"),
                F.col(f"t{i}").cast("double").alias("total_action_cost"),
                round_half_even(F.col(f"s{i}"), 2).alias("expected_clv_saved"),
                round_half_even(F.col(f"v{i}"), 2).alias("expected_net_value"),
                round_half_even(F.col(f"r{i}"), 4).alias("avg_expected_roi"),
                round_half_even(F.col(f"p{i}"), 4).alias("avg_churn_probability"),
            )
        )
    return r.agg(*aggs).select(F.inline(F.array(*rows)))
