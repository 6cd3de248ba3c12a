"""Support conversations on made-up tweets."""

import datetime as dt

from pyspark.sql import functions as F

from churnlab.operators.conversations import support_conversations

SCHEMA = "tweet_id long, author_id string, inbound string, created_at string, text string, in_response_to_tweet_id long"


def _at(hour):
    return f"Tue Mar 03 {hour:02d}:00:00 +0000 2026"


def test_conversations_by_hand(spark):
    """All tweets are made up: a thread with an unusable middle, two answers to a missing tweet, a loop, and one alone."""
    rows = [
        (10, "7", "True", _at(1), "terrible and slow", None), (11, "Help", "False", None, "time is missing", 10),
        (12, "7", "True", _at(3), "great, solved", 11), (13, "Help", "False", _at(4), "welcome", 12),
        (20, "8", "True", _at(5), "bugs", 99), (21, "9", "True", _at(5), "fast", 99),
        (30, "Help", "False", _at(6), "hello", 31), (31, "Help", "False", _at(7), "hello again", 30),
        (40, "8", "True", _at(8), "great but slow", None), (50, None, "True", _at(9), "no author", None),
    ]
    found = support_conversations(spark.createDataFrame(rows, SCHEMA))
    t = lambda hour: dt.datetime(2026, 3, 3, hour)
    want = {
        (10, 3, 2, 1, t(1), t(4), -1.0, 1.0, True), (20, 2, 2, 2, t(5), t(5), -1.0, 1.0, False),
        (30, 2, 0, 0, t(6), t(7), None, None, True), (40, 1, 1, 1, t(8), t(8), 0.0, 0.0, False)}
    assert set(map(tuple, found.collect())) == want
    assert found.count() == len(want)


def test_a_long_thread_is_one_conversation(spark):
    """A made-up thread of 300 tweets, each answering the next one, in shuffled order."""
    tweets = spark.range(1, 301).selectExpr(
        "id AS tweet_id", "'7' AS author_id", "'true' AS inbound", f"'{_at(1)}' AS created_at", "'hi' AS text",
        "IF(id < 300, id + 1, NULL) AS in_response_to_tweet_id").orderBy(F.xxhash64("tweet_id"))
    assert [(r.conversation_id, r.tweets) for r in support_conversations(tweets).collect()] == [(1, 300)]


def test_no_tweets_give_no_conversations(spark):
    assert support_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
