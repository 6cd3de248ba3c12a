"""Repairing event tables. Rows are made up for the tests."""

import datetime as dt

from churnlab.functions import stats
from churnlab.plans import jobs
from churnlab.sources.published import latest
from churnlab.sources.repair import repair_table

DAY = dt.date(2026, 1, 1)
NAN = float("nan")


def test_equal_rows_are_one_posting(spark, tmp_path):
    rows = [("A", DAY, 1.0), (" a ", DAY, 1.0), ("a", DAY, 1.0), ("A", DAY, None), ("A", DAY, None), ("A", DAY, NAN), ("A", DAY, NAN),
            ("A", DAY, 0.0), ("A", DAY, -0.0), ("é b", DAY, 1.0), (None, DAY, 1.0), (" \t", DAY, 1.0), (None, DAY, 1.0)]
    table = spark.createDataFrame(rows, "customer_id string, date date, amount double").repartition(4)
    report = repair_table(table, "purchases", str(tmp_path / "one")).first()
    assert tuple(report) == ("purchases", 13, 3, 3, 5, 5, 2)
    assert spark.read.parquet(str(tmp_path / "one/quarantine/purchases")).count() == 3
    again = repair_table(spark.read.parquet(str(tmp_path / "one/purchases")), "purchases", str(tmp_path / "two")).first()
    assert tuple(again) == ("purchases", 5, 0, 0, 0, 5, 2)
    assert {r.customer_id for r in spark.read.parquet(str(tmp_path / "two/purchases")).collect()} == {"A", "é B"}


def test_all_tables_and_a_second_run(spark, odd, tmp_path):
    first = jobs.repair_event_tables(spark, odd).collect()
    assert all(r.rows_read == r.rows_quarantined + r.repeats_removed + r.rows_written for r in first)
    folder = latest(spark, jobs.published_address(spark, odd, "repaired_events"))
    for r in first:
        again = repair_table(spark.read.parquet(f"{folder}/{r.table}"), r.table, str(tmp_path)).first()
        assert tuple(again) == (r.table, r.rows_written, 0, 0, 0, r.rows_written, r.customers)


def test_larger_tables_are_repaired_in_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stats, "TASK_ROWS", 10)
    table = spark.createDataFrame([(f"C{i % 90}", DAY, float(i % 90)) for i in range(180)], "customer_id string, date date, amount double")
    assert tuple(repair_table(table, "purchases", str(tmp_path)).first()) == ("purchases", 180, 0, 0, 90, 90, 90)
    assert len(list((tmp_path / "purchases").glob("part-*"))) > 10
