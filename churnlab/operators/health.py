"""Health score 0-100 from churn risk, sentiment and RFM, and its segment."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.config import HealthRules
from churnlab.functions.columns import round_half_even
from churnlab.functions.ranking import exact_quantile_values
from churnlab.functions.stats import lit, scalars

HEALTH_COLUMNS = (
    "customer_id", "health_score", "health_segment", "churn_probability",
    "sentiment_mean", "recency_days", "frequency", "monetary_avg", "clv",
)


def minmax(c: str, lo: Column, hi: Column) -> Column:
    """(x - min) / (max - min); 0.5 for everyone when the column is constant."""
    return F.when(hi == lo, F.lit(0.5)).otherwise((F.col(c) - lo) / (hi - lo))


def health_segment(score: Column, rules: HealthRules = HealthRules()) -> Column:
    return (
        F.when(score >= rules.healthy_at, F.lit("Healthy"))
        .when(score >= rules.at_risk_at, F.lit("At Risk"))
        .otherwise(F.lit("Critical"))
    )


#: What the health score scales between the population's smallest and largest value.
SCALED = ("recency_days", "frequency", "monetary_avg", "sentiment_mean")


def bounds() -> dict[str, Column]:
    """Aggregates that :func:`with_health` needs, by name: the smallest and largest value of each scaled column."""
    return {f"{end}_{c}": f(c).cast("double") for c in SCALED for end, f in (("lo", F.min), ("hi", F.max))}


def with_health(scored: DataFrame, limits: Mapping[str, Column], rules: HealthRules = HealthRules()) -> DataFrame:
    """Add health_score (2 decimals, halves to even) and health_segment, given the ``limits`` of :func:`bounds`."""
    mm = {c: minmax(c, limits[f"lo_{c}"], limits[f"hi_{c}"]) for c in SCALED}
    rfm_part = (
        F.lit(rules.w_recency) * (F.lit(1.0) - mm["recency_days"])
        + F.lit(rules.w_frequency) * mm["frequency"]
        + F.lit(rules.w_monetary) * mm["monetary_avg"]
    )
    raw = F.lit(100.0) * (
        F.lit(rules.w_churn) * (F.lit(1.0) - F.col("churn_probability"))
        + F.lit(rules.w_sentiment) * mm["sentiment_mean"]
        + F.lit(rules.w_rfm) * rfm_part
    )
    out = scored.withColumn("health_score", round_half_even(raw, 2))
    return out.withColumn("health_segment", health_segment(F.col("health_score"), rules))


def health_scores(scored: DataFrame, rules: HealthRules = HealthRules()) -> DataFrame:
    """Add health_score and health_segment to every customer.

    ``scored`` carries the feature columns and ``churn_probability``; a
    missing probability falls back to the churn label, and a missing recency to
    the median one. The limits of the scaled columns come from one aggregation.
    """
    limits = scalars(scored, **bounds(), missing=F.count_if(F.col("recency_days").isNull()))
    if limits.pop("missing"):
        median = exact_quantile_values(scored, F.col("recency_days"), {"median": 0.5})["median"]
        days = lit(median or 0.0).cast(scored.schema["recency_days"].dataType)
        scored = scored.withColumn("recency_days", F.coalesce("recency_days", days))
    p = F.coalesce(F.col("churn_probability"), F.col("churned").cast("double"))
    return with_health(scored.withColumn("churn_probability", p), {name: lit(v) for name, v in limits.items()}, rules)
