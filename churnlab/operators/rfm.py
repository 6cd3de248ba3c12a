"""Recency, frequency and spend per customer, and activity counts from texts.

Money is summed in decimal arithmetic, so totals are exact and do not depend on
partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlab.config import DEFAULT_AS_OF
from churnlab.functions.columns import exact_sum, nan_to_null
from churnlab.functions.ranking import ranked

RFM_COLUMNS = ("customer_id", "last_purchase", "frequency", "monetary_total", "monetary_avg", "recency_days")
BASE_COLUMNS = RFM_COLUMNS + ("ticket_volume", "resolution_time_avg", "social_mentions_count")


def _known(df: DataFrame) -> DataFrame:
    return df.where(F.col("customer_id").isNotNull())


def _has_text(text: Column) -> Column:
    return F.when(text.isNotNull() & (text != F.lit("")), F.lit(1))


def rfm(purchases: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per non-null customer_id: last purchase, priced purchases, total and mean spend.

    Repeated rows count each time; NaN amounts count as missing; nothing after
    ``as_of`` is cut off, so recency can be negative.
    """
    agg = _known(purchases).groupBy("customer_id").agg(
        F.max("date").alias("last_purchase"),
        F.count(nan_to_null(F.col("amount"))).alias("frequency"),
        exact_sum(F.col("amount")).alias("_total"),
    )
    return agg.select(
        "customer_id",
        "last_purchase",
        "frequency",
        F.coalesce(F.col("_total"), F.lit(0.0)).alias("monetary_total"),
        F.when(F.col("frequency") > 0, F.col("_total") / F.col("frequency")).alias("monetary_avg"),
        F.datediff(F.lit(as_of).cast("date"), F.col("last_purchase")).alias("recency_days"),
    )


def ticket_stats(tickets: DataFrame) -> DataFrame:
    """Tickets with a non-empty text, and mean resolution hours (NaN skipped), per customer.

    A table without ``resolution_time_hours`` gives a NULL mean.
    """
    if "resolution_time_hours" in tickets.columns:
        hours = nan_to_null(F.col("resolution_time_hours").cast("double"))
    else:
        hours = F.lit(None).cast("double")
    return _known(tickets).groupBy("customer_id").agg(
        F.count(_has_text(F.col("text"))).alias("ticket_volume"),
        F.avg(hours).alias("resolution_time_avg"),
    )


def mention_counts(mentions: DataFrame) -> DataFrame:
    """Mentions with a non-empty text per customer, every platform included."""
    return _known(mentions).groupBy("customer_id").agg(
        F.count(_has_text(F.col("text"))).alias("social_mentions_count")
    )


def rfm_base(purchases: DataFrame, tickets: DataFrame, mentions: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """RFM of every buyer with ticket and mention activity; missing activity is 0.

    All three inputs are aggregated before they are joined, so the joins see
    one row per customer and a hot customer costs nothing extra.
    """
    base = rfm(purchases, as_of)
    out = base.join(ticket_stats(tickets), "customer_id", "left").join(mention_counts(mentions), "customer_id", "left")
    out = out.fillna(0, subset=["ticket_volume", "social_mentions_count"]).fillna(0.0, subset=["resolution_time_avg"])
    return out.select(*BASE_COLUMNS)


def lapsed_customers(purchases: DataFrame, as_of: str = DEFAULT_AS_OF, quiet_days: int = 90) -> DataFrame:
    """Customers silent for more than ``quiet_days``, ranked by total spend (ties by id)."""
    quiet = rfm(purchases, as_of).where(F.col("recency_days") > quiet_days)
    out = ranked(quiet, [F.col("monetary_total").desc(), F.col("customer_id").asc()], row_number="spend_rank")
    return out.select("customer_id", "last_purchase", "recency_days", "monetary_total", "spend_rank")


def transactions_summary(purchases: DataFrame) -> DataFrame:
    """Total spend and number of priced purchases per customer, for reporting."""
    return _known(purchases).groupBy("customer_id").agg(
        F.coalesce(exact_sum(F.col("amount")), F.lit(0.0)).alias("total_spend"),
        F.count(nan_to_null(F.col("amount"))).alias("purchases"),
    )


def approx_distinct_customers(tables: dict[str, DataFrame], lg_k: int = 16) -> DataFrame:
    """HyperLogLog sketch estimate of distinct non-null ids per table.

    With 2^16 buckets the relative standard error is about 0.4%. The sketch is
    one binary buffer per task, merged after the partial aggregation.
    """
    parts = [
        df.agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).cast("double").alias("distinct_customers"))
        .select(F.lit(name).alias("table"), "distinct_customers")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def retention_cohorts(purchases: DataFrame) -> DataFrame:
    """Monthly cohorts by first purchase month, with the share of each cohort buying in each later month.

    Purchases are first reduced to distinct (customer, month) pairs with a
    partial aggregation, so a customer with many rows contributes at most one
    row per month; the cohort of each customer is the minimum of those months.
    """
    month = F.trunc(F.col("date"), "month")
    active = _known(purchases).groupBy("customer_id", month.alias("month")).agg(F.count(F.lit(1)).alias("_rows"))
    cohort = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    joined = active.join(cohort, "customer_id")
    offset = F.months_between(F.col("month"), F.col("cohort_month")).cast("int")
    counts = joined.groupBy("cohort_month", offset.alias("months_since")).agg(F.count(F.lit(1)).alias("customers"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    out = counts.join(sizes, "cohort_month")
    return out.select(
        "cohort_month", "months_since", "customers", "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("retention_share"),
    )


def purchases_until(days: DataFrame, asked: DataFrame) -> DataFrame:
    """What each customer had bought by the end of each ``(customer_id, date)`` of ``asked``; without purchases by then, no row.

    ``days`` has one row per customer and day with its ``purchases`` and what
    was ``spent``. The sums run along a customer's days, so the work per
    customer is bounded by the calendar, not by the number of purchases.
    """
    questions = asked.select("customer_id", "date").distinct().withColumn("asked", F.lit(True))
    until = Window.partitionBy("customer_id").orderBy("date")
    both = days.withColumn("bought", F.col("date")).unionByName(questions, allowMissingColumns=True)
    running = both.select(
        "customer_id", "date", "asked", F.sum("purchases").over(until).alias("purchases_before"),
        F.coalesce(exact_sum(F.col("spent"), until), F.lit(0.0)).alias("spent_before"), F.max("bought").over(until).alias("last_purchase"))
    return running.where("asked AND purchases_before > 0").drop("asked")
