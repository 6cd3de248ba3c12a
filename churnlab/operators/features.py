"""Customer feature table: RFM base, sentiment, lifetime value and the churn label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from churnlab.config import FeatureRules
from churnlab.functions.columns import clamp, clean_number
from churnlab.functions.stats import lit
from churnlab.operators.rfm import BASE_COLUMNS
from churnlab.operators.sentiment import SENTIMENT_COLUMNS

FEATURE_COLUMNS = BASE_COLUMNS + SENTIMENT_COLUMNS + ("avg_purchase_value", "purchase_frequency", "clv", "churned")


def join_sentiment(base: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Left join of per-customer sentiment onto the base; customers without text get 0."""
    out = base.join(sentiment.select("customer_id", *SENTIMENT_COLUMNS), "customer_id", "left")
    return out.fillna(0.0, subset=list(SENTIMENT_COLUMNS))


def churn_rate(customers: DataFrame, rules: FeatureRules = FeatureRules()) -> DataFrame:
    """One row: max(share of lapsed customers with negative sentiment, floor)."""
    flag = (F.col("recency_days") > rules.rate_recency_days) & (F.col("sentiment_mean") < rules.rate_sentiment_below)
    share = F.avg(F.coalesce(flag, F.lit(False)).cast("double"))
    return customers.agg(F.greatest(share, F.lit(rules.rate_floor)).alias("churn_rate"))


def churn_label(rules: FeatureRules = FeatureRules()) -> Column:
    lapsed_negative = (F.col("recency_days") > rules.label_recency_days) & (
        F.col("sentiment_mean") < rules.label_sentiment_below
    )
    long_gone_busy = (F.col("recency_days") > rules.label_long_recency_days) & (
        F.col("ticket_volume") > rules.label_ticket_volume_above
    )
    return F.when(lapsed_negative | long_gone_busy, F.lit(1)).otherwise(F.lit(0)).cast("int")


def churn_features(base: DataFrame, sentiment: DataFrame, rules: FeatureRules = FeatureRules()) -> DataFrame:
    """Base + sentiment + avg_purchase_value, purchase_frequency, clv and churned.

    clv = max(monetary_avg, 1) * max(frequency, 1) / churn rate, and 0 when the
    customer has no priced purchase. Finally every NULL, NaN or infinite number
    becomes 0. The churn rate is one aggregation over the joined customers,
    used as a literal.
    """
    joined = join_sentiment(base, sentiment)
    rate = lit(churn_rate(joined, rules).first()["churn_rate"])
    priced = F.col("monetary_avg").isNotNull()
    apv = F.when(priced, F.greatest(F.col("monetary_avg"), F.lit(1.0))).otherwise(F.lit(0.0))
    pf = F.greatest(F.col("frequency"), F.lit(1)).cast("long")
    out = joined.select(
        *BASE_COLUMNS,
        *SENTIMENT_COLUMNS,
        apv.alias("avg_purchase_value"),
        pf.alias("purchase_frequency"),
        F.when(priced, apv * pf / rate).otherwise(F.lit(0.0)).alias("clv"),
        churn_label(rules).alias("churned"),
    )
    fixed = []
    for f in out.schema.fields:
        if isinstance(f.dataType, NumericType) and f.dataType.typeName() in ("double", "float"):
            fixed.append(clean_number(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, NumericType):
            fixed.append(F.coalesce(F.col(f.name), F.lit(0)).cast(f.dataType).alias(f.name))
        else:
            fixed.append(F.col(f.name))
    return out.select(*fixed)


def standin_probability(
    base: float = 0.05, recency_cap: int = 365, recency_scale: float = 730.0,
    sentiment_weight: float = 0.3, ticket_weight: float = 0.02,
) -> Column:
    """Closed-form churn probability used where a fitted model is not wanted.

    clamp(0.05 + clamp(recency_days, 0, 365) / 730 - 0.3 sentiment_mean + 0.02 ticket_volume, 0.01, 0.99).
    """
    p = (
        F.lit(base)
        + clamp(F.col("recency_days"), 0, recency_cap) / F.lit(recency_scale)
        - F.lit(sentiment_weight) * F.col("sentiment_mean")
        + F.lit(ticket_weight) * F.col("ticket_volume")
    )
    return clamp(p, 0.01, 0.99)
