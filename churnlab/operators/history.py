"""Customers over time: their health at each of several dates, and whether they went quiet after a contact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlab.config import HealthRules
from churnlab.functions.columns import nan_to_null
from churnlab.functions.stats import distinct_rows, lit, scalars, spread
from churnlab.operators.features import standin_probability
from churnlab.operators.health import bounds, with_health
from churnlab.operators.sentiment import SCORE_UNIT, keyword_score, keyword_units
from churnlab.sources.tables import EventTables


def month_starts(first: str, count: int) -> list[str]:
    """``count`` month starts from ``first`` on, as ISO dates."""
    year, month = int(first[:4]), int(first[5:7]) - 1
    return [f"{year + (month + i) // 12}-{(month + i) % 12 + 1:02}-01" for i in range(count)]


# --- health at several dates ----------------------------------------------------
def states(events: EventTables, days: Sequence[str]) -> DataFrame:
    """The inputs of the health score of every customer as of each of the ascending ``days``, from the first purchase on.

    One pass over the events: each is added to the first day on or after it,
    those sums run up over a customer's days, and a day without events takes
    over what the one before it had.
    """
    last = F.lit(days[-1]).cast("date")
    at = sum((F.col("date") > F.lit(d).cast("date")).cast("int") for d in days).alias("at")
    key = ["customer_id", at]

    def rows(df: DataFrame) -> DataFrame:
        return df.where(F.col("customer_id").isNotNull() & (F.col("date") <= last))

    paid = nan_to_null(F.col("amount"))
    bought = rows(events.purchases).select(*key, F.col("date").alias("last"), paid.alias("paid"), paid.try_cast("decimal(28,9)").alias("exact"))
    units = keyword_units(F.col("text")).alias("units")
    written = (F.col("text").isNotNull() & (F.col("text") != "")).cast("int").alias("tickets")
    texts = rows(spread(events.support_tickets)).select(*key, units, written).unionByName(
        rows(spread(events.social_mentions)).select(*key, units), allowMissingColumns=True)
    sums = bought.unionByName(texts, allowMissingColumns=True).groupBy("customer_id", "at").agg(
        F.max("last").alias("last"), F.count("paid").alias("n_paid"), F.count("exact").alias("n_exact"), F.sum("paid").alias("paid"),
        F.sum("exact").alias("exact"), F.sum("tickets").alias("tickets"), F.sum("units").alias("units"), F.count("units").alias("n_texts"))

    order = Window.partitionBy("customer_id").orderBy("at")  # a customer has one row a day at most
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = [F.max("last").over(upto).alias("last"), *[F.sum(c).over(upto).alias(c) for c in sums.columns[3:]]]
    sums = sums.select("customer_id", "at", *running, F.lead("at", 1, len(days)).over(order).alias("next")).where(F.col("last").isNotNull())
    every = sums.withColumn("at", F.explode(F.sequence("at", F.col("next") - 1)))

    total = F.when(F.col("n_exact") == F.col("n_paid"), F.col("exact").cast("double")).otherwise(F.col("paid"))
    day = F.element_at(F.array(*[F.lit(d).cast("date") for d in days]), F.col("at") + 1)
    return every.select(
        "customer_id", day.alias("day"), F.datediff(day, F.col("last")).alias("recency_days"), F.col("n_paid").alias("frequency"),
        F.when(F.col("n_paid") > 0, total / F.col("n_paid")).otherwise(F.lit(0.0)).alias("monetary_avg"),
        F.coalesce("tickets", F.lit(0)).alias("ticket_volume"),
        F.when(F.col("n_texts") > 0, F.col("units").cast("double") / (F.lit(float(SCORE_UNIT)) * F.col("n_texts"))).otherwise(F.lit(0.0)).alias("sentiment_mean"))


def health_over_time(customers: DataFrame, rules: HealthRules = HealthRules()) -> DataFrame:
    """``customer_id``, ``day``, health score and segment; scaled between the limits that :func:`states` has on that day."""
    limits = customers.groupBy("day").agg(*[c.alias(name) for name, c in bounds().items()])  # one row a day
    scored = customers.withColumn("churn_probability", standin_probability()).join(F.broadcast(limits), "day")
    return with_health(scored, {name: F.col(name) for name in bounds()}, rules).select("customer_id", "day", "health_score", "health_segment")


def segment_moves(health: DataFrame) -> DataFrame:
    """How many customers went from one health segment to another between each day and the one before it, stayers included.

    Customers who had not bought by the earlier day come from ``New``.
    """
    first = health.agg(F.min("day")).scalar()
    earlier = F.lag("health_segment", 1, "New").over(Window.partitionBy("customer_id").orderBy("day"))
    moves = health.select("day", earlier.alias("from_segment"), F.col("health_segment").alias("to_segment")).where(F.col("day") > first)
    return moves.groupBy(F.col("day").alias("month"), "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))


# --- quiet after a contact ------------------------------------------------------
def purchase_days(purchases: DataFrame) -> DataFrame:
    """``customer_id`` and ``bought``: the days with a purchase as one bit each, in words of 64 days.

    However many purchases a customer has, this is one small row, and
    :func:`bought_between` answers from it without looking at the purchases again.
    """
    day = F.unix_date("date")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(day, F.lit(64)).cast("int"))
    words = purchases.where(F.col("customer_id").isNotNull()).groupBy("customer_id", F.floor(day / 64).cast("int").alias("word")).agg(F.bit_or(bit).alias("bits"))
    return words.groupBy("customer_id").agg(F.collect_list(F.struct("word", "bits")).alias("bought"))


def bought_between(bought: Column, first: Column, last: Column) -> Column:
    """Whether a day from ``first`` to ``last`` (dates, both included) is among :func:`purchase_days`."""

    def hit(w: Column) -> Column:
        low, high = (F.unix_date(d) - w["word"] * 64 for d in (first, last))
        low, high = F.greatest(low, F.lit(0)), F.least(high, F.lit(63))
        ones = F.call_function("shiftrightunsigned", F.lit(-1).cast("long"), (63 - high + low).cast("int"))
        return (low <= high) & (w["bits"].bitwiseAND(F.call_function("shiftleft", ones, low.cast("int"))) != 0)

    return F.exists(bought, hit)


def lapse_after_contact(events: EventTables, until: str, quiet_days: int = 90) -> DataFrame:
    """Per source and mood of a contact: contacts with active customers, and how many of those then bought nothing.

    A contact dated on or before ``until`` counts if its customer bought on that
    day or in the ``quiet_days`` before it; it is lapsed if nothing was bought
    in the ``quiet_days`` after it. Equal contacts are counted before they meet
    the purchases, so a customer with many brings few rows. Days are compared in
    the sums: as a filter they would move into the join, and Spark's sort-merge
    join can't evaluate them there.
    """
    score = keyword_score(F.col("text"))
    mood = F.when(score < 0, F.lit("negative")).when(score > 0, F.lit("positive")).otherwise(F.lit("neutral"))

    def contacts(name: str) -> DataFrame:
        rows = getattr(events, name).where(F.col("customer_id").isNotNull() & (F.col("date") <= F.lit(until).cast("date")))
        return spread(rows).select(F.lit(name).alias("source"), "customer_id", "date", mood.alias("mood"))

    counted = contacts("support_tickets").unionByName(contacts("social_mentions"))
    counted = counted.groupBy("source", "customer_id", "date", "mood").agg(F.count(F.lit(1)).alias("n"))
    met = counted.join(purchase_days(events.purchases), "customer_id")
    active = bought_between(F.col("bought"), F.date_sub("date", quiet_days), F.col("date"))
    later = bought_between(F.col("bought"), F.date_add("date", 1), F.date_add("date", quiet_days))
    found = met.groupBy("source", "mood").agg(
        F.sum(F.when(active, F.col("n")).otherwise(0)).alias("contacts"), F.sum(F.when(active & ~later, F.col("n")).otherwise(0)).alias("lapsed_contacts"))
    return found.where("contacts > 0").withColumn("lapse_share", F.col("lapsed_contacts") / F.col("contacts"))


# --- words of customers who leave -----------------------------------------------
#: Different words of a text, about; it sets the number of tasks only.
TEXT_WORDS = 10


def lapse_words(events: EventTables, until: str, days: int = 90) -> DataFrame:
    """How often customers used each word in the ``days`` + 1 days up to ``until``, and how many of them then bought nothing for ``days`` days.

    Customers wrote and bought in the first period. A word is an unbroken run of
    letters in the lower-cased text, and a customer counts once for it. ``lift``
    compares its lapsed share with that of all these customers; it is null if
    nobody lapsed.
    """
    end = F.lit(until).cast("date")
    now, next_days = F.col("date").between(F.date_sub(end, days), end), F.col("date").between(F.date_add(end, 1), F.date_add(end, days))
    buyers = events.purchases.where(F.col("customer_id").isNotNull() & (now | next_days)).groupBy("customer_id").agg(
        F.bool_or(now).alias("active"), (~F.bool_or(next_days)).cast("int").alias("lapsed")).where("active").drop("active")
    texts = [getattr(events, t).where(F.col("text").isNotNull() & now).select("customer_id", "text") for t in ("support_tickets", "social_mentions")]
    said = spread(texts[0].unionByName(texts[1])).where(F.col("customer_id").isNotNull())
    everyone = scalars(buyers.join(said.select("customer_id").distinct(), "customer_id", "left_semi"), share=F.avg("lapsed"))["share"]
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    used = said.join(buyers, "customer_id").select("customer_id", "lapsed", F.explode(words).alias("word")).where("word <> ''")
    used = distinct_rows(used, said.count() * TEXT_WORDS)
    counts = used.groupBy("word").agg(F.count(F.lit(1)).alias("customers"), F.sum("lapsed").alias("lapsed_customers"))
    share = F.col("lapsed_customers") / F.col("customers")
    return counts.withColumn("lapse_share", share).withColumn("lift", F.try_divide(share, lit(everyone)))
