"""Adapter from a raw customer-support tweet dump to the three event tables.

Customer tweets become both support tickets and social mentions, and
stand-in purchases are generated per tweeting customer, sized by activity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.functions.columns import draw, draw_int, utc_date, whole_days_between
from churnlab.session import materialize

TWEET_COLUMNS = ("tweet_id", "author_id", "inbound", "created_at", "text", "response_tweet_id", "in_response_to_tweet_id")
CLEAN_COLUMNS = ("tweet_id", "author_id", "inbound", "created_at", "text", "in_response_to_tweet_id")
TICKET_COLUMNS = ("customer_id", "date", "text", "channel", "resolution_time_hours", "author")
MENTION_COLUMNS = ("customer_id", "date", "platform", "text")
PURCHASE_COLUMNS = ("customer_id", "date", "amount", "product", "purchase_freq_hint")
# Product names of stand-in purchases.
PRODUCTS = ("Core", "Plus", "Premium", "AddOn")
# Twitter time layout after the weekday, e.g. "Oct 31 22:10:47 +0000 2025".
TWEET_TIME_PATTERN = "MMM dd HH:mm:ss Z yyyy"
WEEKDAY_PREFIX = r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) "


def tweet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read the dump (Parquet or CSV with a header)."""
    if path.endswith(".csv"):
        df = spark.read.csv(path, header=True, multiLine=True, escape='"')
        df = df.withColumn("tweet_id", F.col("tweet_id").cast("long")).withColumn(
            "in_response_to_tweet_id", F.col("in_response_to_tweet_id").cast("long"))
    else:
        df = spark.read.parquet(path)
    return df.select(*[c for c in TWEET_COLUMNS if c in df.columns])


def parse_tweet_time(s: Column) -> Column:
    """Twitter 'Tue Oct 31 22:10:47 +0000 2025' text -> timestamp (offset honoured); NULL if unparsable."""
    body = F.substr(s, F.lit(5))
    parsed = F.try_to_timestamp(body, F.lit(TWEET_TIME_PATTERN))
    return F.when(s.rlike(WEEKDAY_PREFIX), parsed)


def response_times(clean: DataFrame) -> DataFrame:
    """Every inbound tweet with its first support reply and the hours until then; nulls where there is none.

    A reply is an outbound tweet that answers this one and is not earlier. The
    first is the earliest, ties to the lowest id. Replies are reduced to one
    per answered tweet before the join.
    """
    asked = clean.where("inbound").select("tweet_id", "author_id", "created_at")
    answers = clean.where(~F.col("inbound") & F.col("in_response_to_tweet_id").isNotNull()).select(
        F.col("in_response_to_tweet_id").alias("tweet_id"), F.struct(F.col("created_at").alias("at"), F.col("tweet_id").alias("id"), F.col("author_id").alias("by")).alias("reply"))
    timed = answers.join(asked.select("tweet_id", F.col("created_at").alias("_asked")), "tweet_id").where("reply.at >= _asked")
    first = timed.groupBy("tweet_id").agg(F.min("reply").alias("reply"))
    hours = (F.unix_micros("reply.at") - F.unix_micros("created_at")) / F.lit(3.6e9)
    return asked.join(first, "tweet_id", "left").select(
        "tweet_id", F.concat(F.lit("TW-"), "author_id").alias("customer_id"), "created_at", F.col("reply.id").alias("reply_tweet_id"),
        F.col("reply.by").alias("support_account"), hours.alias("response_hours"))


def strip_text(s: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(s, r"(?U)^\s+|\s+$", "")


def parse_inbound(s: Column) -> Column:
    low = F.lower(s)
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def clean_tweets(tweets: DataFrame) -> DataFrame:
    """Keep tweets with a parsable time, an author, a non-blank text and a true/false inbound flag."""
    out = tweets.select(
        "tweet_id", "author_id",
        parse_inbound(F.col("inbound")).alias("inbound"),
        parse_tweet_time(F.col("created_at")).alias("created_at"),
        strip_text(F.col("text")).alias("text"),
        F.col("in_response_to_tweet_id").cast("long").alias("in_response_to_tweet_id"),
    )
    return out.where(
        F.col("created_at").isNotNull() & F.col("author_id").isNotNull() & F.col("text").isNotNull()
        & (F.col("text") != "") & F.col("inbound").isNotNull()
    )


def inbound_tweets(clean: DataFrame, check: bool = True) -> DataFrame:
    """Customer-written tweets; with ``check`` an empty result is an error."""
    out = clean.where(F.col("inbound"))
    if check and out.isEmpty():
        raise ValueError("no inbound customer tweets remain after cleaning")
    return out


def tweet_customer_id() -> Column:
    return F.concat(F.lit("TW-"), F.col("author_id"))


def tweets_to_tickets(inbound: DataFrame) -> DataFrame:
    return inbound.select(
        tweet_customer_id().alias("customer_id"), utc_date(F.col("created_at")).alias("date"), "text",
        F.lit("twitter").alias("channel"), F.lit(24.0).alias("resolution_time_hours"), F.col("author_id").alias("author"),
    )


def tweets_to_mentions(inbound: DataFrame) -> DataFrame:
    return inbound.select(
        tweet_customer_id().alias("customer_id"), utc_date(F.col("created_at")).alias("date"),
        F.lit("twitter").alias("platform"), "text",
    )


def author_activity(inbound: DataFrame) -> DataFrame:
    """Per tweeting customer: number of tweets, first and last tweet time."""
    return inbound.groupBy(tweet_customer_id().alias("customer_id")).agg(
        F.count("tweet_id").alias("interactions"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
    )


def proxy_transactions(activity: DataFrame, seed: int = 42) -> DataFrame:
    """Seeded stand-in purchases per tweeting customer, at most 18 rows each.

    rows = clamp(interactions div 3 + r, 1, 18), r in 1..4; base = 30 + min(240, 1.8 i);
    date = first day + d, d in 0..span (span = max(1, whole days first -> last));
    amount = base x U(0.55, 1.25) to 2 decimals. Draws hash (seed, customer, row),
    so they do not depend on partitioning.
    """
    cid = F.col("customer_id")
    i = F.col("interactions")
    rows = F.least(F.greatest(F.floor(i / 3) + draw_int(seed, "rows", 1, 4, cid), F.lit(1)), F.lit(18)).cast("int")
    base = F.lit(30.0) + F.least(F.lit(240.0), F.lit(1.8) * i)
    span = F.greatest(F.lit(1), whole_days_between(F.col("first_seen"), F.col("last_seen")))
    expanded = activity.select(
        "customer_id", base.alias("_base"), span.alias("_span"), utc_date(F.col("first_seen")).alias("_first"),
        F.explode(F.sequence(F.lit(1), rows)).alias("_j"),
    )
    j = F.col("_j")
    day = F.floor(draw(seed, "day", cid, j) * (F.col("_span") + 1)).cast("int")
    factor = F.lit(0.55) + F.lit(0.70) * draw(seed, "amount", cid, j)
    product = F.element_at(F.array(*[F.lit(p) for p in PRODUCTS]), draw_int(seed, "product", 1, len(PRODUCTS), cid, j).cast("int"))
    hint = F.round(F.lit(0.05) + F.lit(0.95) * draw(seed, "hint", cid, j), 3)
    return expanded.select(
        "customer_id", F.date_add(F.col("_first"), day).alias("date"), F.round(F.col("_base") * factor, 2).alias("amount"),
        product.alias("product"), hint.alias("purchase_freq_hint"),
    )


def adapt_tweets(spark: SparkSession, source: str, raw_zone: str, seed: int = 42) -> DataFrame:
    """Clean the dump once, write the three raw event tables under ``raw_zone``, report row counts."""
    try:
        tweets = tweet_scan(spark, source)
        tweets.schema  # resolves the path
    except Exception as exc:
        raise FileNotFoundError(f"tweet source not found or unreadable: {source}") from exc
    stage = f"{raw_zone.rstrip('/')}/_clean_tweets"
    clean = materialize(clean_tweets(tweets), stage)
    inbound = inbound_tweets(clean)
    tickets = materialize(tweets_to_tickets(inbound), f"{raw_zone}/support_tickets")
    mentions = materialize(tweets_to_mentions(inbound), f"{raw_zone}/social_mentions")
    purchases = materialize(proxy_transactions(author_activity(inbound), seed), f"{raw_zone}/purchases")
    counts = clean.agg(F.count(F.lit(1)).alias("clean_rows"), F.count(F.when(F.col("inbound"), 1)).alias("inbound_rows"))
    return counts.select(
        tweets.agg(F.count(F.lit(1))).scalar().alias("source_rows"), "clean_rows", "inbound_rows",
        tickets.agg(F.count(F.lit(1))).scalar().alias("ticket_rows"),
        mentions.agg(F.count(F.lit(1))).scalar().alias("mention_rows"),
        purchases.agg(F.count(F.lit(1))).scalar().alias("purchase_rows"),
    )
