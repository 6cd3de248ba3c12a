"""Tweet cleaning and the adapter on made-up odd rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnlab.sources.tweets import response_times
from churnlab.sources import tweets as T

SCHEMA = ("tweet_id long, author_id string, inbound string, created_at string, text string, "
          "response_tweet_id string, in_response_to_tweet_id long")


def test_clean_tweets_rules(spark):
    # All rows are made up for the test: odd flags, times, authors and white space.
    rows = [
        (1, "11", "True", "Tue Oct 31 22:10:47 +0000 2025", "  hello ", None, None),
        (2, "11", "FALSE", "Wed Nov 01 01:00:00 +0200 2025", "reply", None, 1),
        (3, "12", "yes", "Tue Oct 31 22:10:47 +0000 2025", "junk flag", None, None),
        (4, None, "true", "Tue Oct 31 22:10:47 +0000 2025", "no author", None, None),
        (5, "13", "true", "31/10/2025 22:10", "bad time", None, None),
        (6, "13", "true", None, "no time", None, None),
        (7, "14", "true", "Tue Oct 31 22:10:47 +0000 2025", " \t　 ", None, None),
        (8, "15", "true", "Tue Oct 31 22:10:47 +0000 2025", None, None, None),
        (9, "16", None, "Tue Oct 31 22:10:47 +0000 2025", "null flag", None, None),
    ]
    out = {r["tweet_id"]: r for r in T.clean_tweets(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(out) == {1, 2}
    assert out[1]["text"] == "hello" and out[1]["inbound"] is True
    assert out[2]["inbound"] is False
    # +0200 is honoured: 01:00 local is 23:00 UTC the day before.
    assert out[2]["created_at"] == dt.datetime(2025, 10, 31, 23, 0, 0)


def test_tickets_use_the_utc_day(spark):
    rows = [(1, "11", "true", "Wed Nov 01 01:00:00 +0200 2025", "late night", None, None)]
    clean = T.clean_tweets(spark.createDataFrame(rows, SCHEMA))
    t = T.tweets_to_tickets(T.inbound_tweets(clean)).first()
    assert t["customer_id"] == "TW-11" and t["date"] == dt.date(2025, 10, 31)
    assert t["channel"] == "twitter" and t["resolution_time_hours"] == 24.0 and t["author"] == "11"


def test_no_inbound_is_an_error(spark):
    rows = [(1, "Brand_Help", "False", "Tue Oct 31 22:10:47 +0000 2025", "hi", None, None)]
    with pytest.raises(ValueError):
        T.inbound_tweets(T.clean_tweets(spark.createDataFrame(rows, SCHEMA)))


def test_proxy_transactions_bounds_and_determinism(spark, odd):
    clean = T.clean_tweets(spark.read.parquet(f"{odd}/tweets.parquet"))
    activity = T.author_activity(T.inbound_tweets(clean))
    a = T.proxy_transactions(activity.repartition(1))
    b = T.proxy_transactions(activity.repartition(5))
    key = ["customer_id", "date", "amount", "product", "purchase_freq_hint"]
    assert sorted(a.select(*key).collect()) == sorted(b.select(*key).collect())
    joined = a.groupBy("customer_id").agg(F.count(F.lit(1)).alias("m"), F.min("date").alias("d0"), F.max("date").alias("d1"),
                                          F.min("amount").alias("a0"), F.max("amount").alias("a1")) \
        .join(activity, "customer_id")
    for r in joined.collect():
        i = r["interactions"]
        lo, hi = min(max(i // 3 + 1, 1), 18), min(max(i // 3 + 4, 1), 18)
        assert lo <= r["m"] <= hi
        base = 30 + min(240, 1.8 * i)
        assert base * 0.55 - 0.01 <= r["a0"] and r["a1"] <= base * 1.25 + 0.01
        first_day = r["first_seen"].date()
        span = max(1, int((r["last_seen"] - r["first_seen"]).total_seconds() // 86400))
        assert first_day <= r["d0"] and (r["d1"] - first_day).days <= span
    assert a.where(~F.col("product").isin("Core", "Plus", "Premium", "AddOn")).count() == 0
    assert a.where(~F.col("purchase_freq_hint").between(0.05, 1.0)).count() == 0


def test_adapt_tweets_counts(spark, odd, tmp_path):
    report = T.adapt_tweets(spark, f"{odd}/tweets.parquet", str(tmp_path / "raw")).first()
    assert report["ticket_rows"] == report["mention_rows"] == report["inbound_rows"]
    assert report["source_rows"] >= report["clean_rows"] >= report["inbound_rows"] > 0
    assert report["purchase_rows"] == spark.read.parquet(str(tmp_path / "raw" / "purchases")).count()


def test_missing_source_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        T.adapt_tweets(spark, str(tmp_path / "absent.parquet"), str(tmp_path / "raw"))


def test_response_times_take_the_first_later_reply(spark):
    """Tweets made up for the test: 1 has two replies and an earlier one, 2 only a follow-up by its author, 3 none."""
    rows = [(1, "7", True, 10, None), (2, "8", True, 10, None), (3, "9", True, 10, None), (4, "help", False, 12, 1), (5, "help", False, 11, 1),
            (6, "help", False, 9, 1), (7, "8", True, 13, 2), (8, "help", False, 11, 1), (9, "help", False, 12, 99)]
    clean = spark.createDataFrame(rows, "tweet_id long, author_id string, inbound boolean, hour int, in_response_to_tweet_id long")
    clean = clean.selectExpr("*", "make_timestamp(2026, 1, 1, hour, 30, 0) AS created_at")
    got = {r.tweet_id: (r.customer_id, r.reply_tweet_id, r.support_account, r.response_hours) for r in response_times(clean).collect()}
    assert got == {1: ("TW-7", 5, "help", 1.0), 2: ("TW-8", None, None, None), 3: ("TW-9", None, None, None), 7: ("TW-8", None, None, None)}
