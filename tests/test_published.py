"""Versions of published tables: switching, failing midway, and readers of an older one."""

import pytest

from churnlab.plans import jobs
from churnlab.session import materialize
from churnlab.sources.published import create_views, latest, publish, read_published, versions


def _numbers(spark, n):
    def write(folder):
        materialize(spark.range(n), f"{folder}/first")
        return materialize(spark.range(n + 1), f"{folder}/second")

    return write


def test_address_gives_the_latest_version_and_old_readers_go_on(spark, tmp_path):
    address = str(tmp_path / "numbers")
    with pytest.raises(FileNotFoundError):
        latest(spark, address)
    assert publish(spark, address, _numbers(spark, 3)).count() == 4
    old = read_published(spark, address, "first")
    publish(spark, address, _numbers(spark, 5))
    assert old.count() == 3
    assert [read_published(spark, address, t).count() for t in ("first", "second")] == [5, 6]
    assert sorted(r.number for r in versions(spark, address).collect()) == [1, 2]


def test_a_run_that_dies_midway_changes_nothing(spark, tmp_path):
    address = str(tmp_path / "numbers")
    publish(spark, address, _numbers(spark, 3))

    def dies(folder):
        materialize(spark.range(9), f"{folder}/first")
        raise RuntimeError("lost between two tables")

    with pytest.raises(RuntimeError):
        publish(spark, address, dies)
    assert [read_published(spark, address, t).count() for t in ("first", "second")] == [3, 4]


def test_views_follow_when_created_anew(spark, tmp_path):
    address = str(tmp_path / "numbers")
    for n in (2, 4):
        publish(spark, address, _numbers(spark, n))
        create_views(spark, address, ["first", "second"])
        assert spark.table("first").count() == n
    spark.sql("DROP VIEW first")
    spark.sql("DROP VIEW second")


def test_jobs_replace_their_tables(spark, sf001):
    address = jobs.published_address(spark, sf001, "rfm_base")
    jobs.rfm_base(spark, sf001, as_of="2025-12-01")
    rows = jobs.rfm_base(spark, sf001).select("customer_id", "recency_days")
    published = read_published(spark, address, "rfm_base").select("customer_id", "recency_days")
    assert sorted(published.collect()) == sorted(rows.collect())
    for job, name in ((jobs.ingest_event_files, "raw"), (jobs.adapt_tweets, "tweet_events")):
        job(spark, sf001)
        before = latest(spark, jobs.published_address(spark, sf001, name))
        job(spark, sf001)
        assert latest(spark, jobs.published_address(spark, sf001, name)) != before
