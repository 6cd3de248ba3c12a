"""Support tweets put back together into conversations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.functions.graph import components
from churnlab.operators.sentiment import SCORE_UNIT, keyword_units
from churnlab.sources.tweets import clean_tweets


def support_conversations(tweets: DataFrame) -> DataFrame:
    """One row per conversation: its size, its span, the customer's first and last mood and who had the last word.

    Every tweet is tied to the one that it answers, even where either is
    missing or unusable, so a deleted tweet does not cut a conversation in two.
    The figures are taken over the clean tweets only. A conversation is named
    for the lowest id among them; first and last go by time, then by id.
    """
    links = tweets.select(F.col("tweet_id").alias("a"), F.col("in_response_to_tweet_id").cast("long").alias("b")).dropna()
    clean = clean_tweets(tweets).select("tweet_id", "author_id", "inbound", "created_at", keyword_units(F.col("text")).alias("units"))
    threads = components(links).select(F.col("node").alias("tweet_id"), "root")
    said = F.struct("created_at", "tweet_id", "inbound", "units")
    asked = F.when(F.col("inbound"), said)
    per_unit = F.lit(float(SCORE_UNIT))
    found = clean.join(threads, "tweet_id", "left").groupBy(F.coalesce("root", "tweet_id").alias("thread")).agg(
        F.min("tweet_id").alias("conversation_id"), F.count(F.lit(1)).alias("tweets"), F.count_if("inbound").alias("customer_tweets"),
        F.countDistinct(F.when(F.col("inbound"), F.col("author_id"))).alias("customers"),
        F.min("created_at").alias("started_at"), F.max("created_at").alias("ended_at"),
        F.min(asked).alias("first"), F.max(asked).alias("last"), F.max(said).alias("end"))
    return found.select(
        "conversation_id", "tweets", "customer_tweets", "customers", "started_at", "ended_at",
        (F.col("first.units") / per_unit).alias("first_sentiment"), (F.col("last.units") / per_unit).alias("last_sentiment"),
        (~F.col("end.inbound")).alias("support_last"))
