"""Expected value of intervening with each customer, and the confidence of the score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.config import ValueRules
from churnlab.functions.columns import lookup
from churnlab.functions.ranking import exact_quantiles
from churnlab.functions.stats import lit

VALUE_COLUMNS = (
    "customer_id", "health_segment", "health_score", "churn_probability", "clv", "intervention_cost",
    "retention_uplift_prob", "expected_clv_saved", "expected_net_value", "expected_roi", "score_confidence",
)


def signal_volume() -> Column:
    """Tickets + mentions + priced purchases: how much evidence a customer's score rests on."""
    return (
        F.coalesce(F.col("ticket_volume"), F.lit(0))
        + F.coalesce(F.col("social_mentions_count"), F.lit(0))
        + F.coalesce(F.col("frequency"), F.lit(0))
    )


def volume_cutoffs(customers: DataFrame, rules: ValueRules = ValueRules()) -> DataFrame:
    """One row: exact interpolated quantiles q33 and q66 of the signal volume."""
    return exact_quantiles(
        customers, signal_volume(), {"volume_q33": rules.medium_quantile, "volume_q66": rules.high_quantile}
    )


def customer_value(health: DataFrame, rules: ValueRules = ValueRules()) -> DataFrame:
    """Add intervention cost, uplift, expected CLV saved, net value, ROI and confidence.

    ``health`` carries health_segment, churn_probability, clv, sentiment_mean
    and the activity counts. The volume quantiles are computed once here and
    used as literals.
    """
    seg = F.col("health_segment")
    cost = lookup(seg, rules.intervention_cost, rules.default_cost).cast("double")
    base = lookup(seg, rules.uplift_base, rules.default_uplift)
    effect = F.least(
        F.greatest(F.lit(rules.sentiment_effect) * F.coalesce(F.col("sentiment_mean"), F.lit(0.0)),
                   F.lit(rules.sentiment_effect_low)),
        F.lit(rules.sentiment_effect_high),
    )
    uplift = F.least(F.greatest(base + effect, F.lit(rules.uplift_low)), F.lit(rules.uplift_high))
    saved = F.coalesce(F.col("churn_probability"), F.lit(0.0)) * F.col("retention_uplift_prob") * F.coalesce(
        F.col("clv"), F.lit(0.0)
    )
    cuts = volume_cutoffs(health, rules).first()
    q33, q66 = lit(cuts["volume_q33"]), lit(cuts["volume_q66"])
    v = signal_volume()
    confidence = F.when(v >= q66, F.lit("High")).when(v >= q33, F.lit("Medium")).otherwise(F.lit("Low"))
    out = health.withColumn("intervention_cost", cost).withColumn("retention_uplift_prob", uplift)
    out = out.withColumn("expected_clv_saved", saved)
    out = out.withColumn("expected_net_value", F.col("expected_clv_saved") - F.col("intervention_cost"))
    out = out.withColumn(
        "expected_roi",
        F.when(F.col("intervention_cost") > 0, F.col("expected_net_value") / F.col("intervention_cost")).otherwise(
            F.lit(0.0)
        ),
    )
    return out.withColumn("score_confidence", confidence)
