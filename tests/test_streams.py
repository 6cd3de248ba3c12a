"""Streams against their batch results, with input arriving in pieces and a restart in between."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from churnlab.plans import jobs
from churnlab.sources.tweets import clean_tweets, tweets_to_tickets


def _pieces(src_file: str, folder: str, parts: int) -> list:
    """Cut a Parquet table into ``parts`` files, in row order, in a staging folder beside ``folder``.

    ``folder`` (the stream's input) is created empty; pieces enter it with :func:`_arrive`.
    """
    os.makedirs(folder)
    staging = folder + "-staging"
    os.makedirs(staging)
    table = pq.read_table(src_file)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(staging, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), p)
        paths.append(p)
    return paths


def _arrive(paths, folder):
    """Move staged pieces into the stream's input folder."""
    for p in paths:
        os.rename(p, os.path.join(folder, os.path.basename(p)))


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="churnlab-stream-")


def test_replaced_input_is_read_again(spark, scratch):
    path = os.path.join(scratch, "purchases.parquet")
    for rows in ([("A", 5.0)], [("A", 2.0), ("B", 3.0)]):  # made-up purchases; the second table replaces the first
        frame = spark.createDataFrame(rows, "customer_id string, amount double").selectExpr("*", "date'2026-01-02' AS date")
        pq.write_table(frame.toArrow(), path)
        got = jobs.rfm_stream(spark, scratch).select("customer_id", "monetary_total").collect()
        assert sorted(map(tuple, got)) == rows
