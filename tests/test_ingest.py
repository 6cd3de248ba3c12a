"""Landing event files: validation errors, dates and row counts."""

import pytest

from churnlab.sources import files as FI
from churnlab.plans import jobs


def _write(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)


def test_ingest_keeps_every_row(spark, odd, tmp_path):
    paths = {t: f"{odd}/{t}.parquet" for t in ("purchases", "support_tickets", "social_mentions")}
    report = {r["table"]: r["rows"] for r in FI.ingest_event_files(spark, paths, str(tmp_path / "raw")).collect()}
    for t, p in paths.items():
        assert report[t] == spark.read.parquet(p).count()


def test_missing_column_names_the_file(spark, tmp_path):
    _write(spark, [("A", "2026-01-01")], "customer_id string, date string", str(tmp_path / "p"))
    df = spark.read.parquet(str(tmp_path / "p"))
    with pytest.raises(ValueError, match="purchases.*amount"):
        FI.validate_columns("purchases", df)


def test_bad_date_rejects_the_file(spark, tmp_path):
    _write(spark, [("A", "2026-01-01 10:00:00", 1.0), ("B", "not a date", 2.0)],
           "customer_id string, date string, amount double", str(tmp_path / "p"))
    df = spark.read.parquet(str(tmp_path / "p"))
    with pytest.raises(ValueError, match="purchases"):
        FI.normalize_dates("purchases", df)


def test_time_of_day_is_dropped(spark, tmp_path):
    _write(spark, [("A", "2026-01-01 23:59:00", 1.0)], "customer_id string, date string, amount double", str(tmp_path / "p"))
    out = FI.normalize_dates("purchases", spark.read.parquet(str(tmp_path / "p"))).first()
    assert str(out["date"]) == "2026-01-01"


def test_missing_file(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        FI.scan(spark, str(tmp_path / "nothing.parquet"))


def test_csv_round_trip(spark, tmp_path):
    # Made-up rows with a quoted comma, a line break and a null token.
    rows = [("A", "2026-01-01", "fast, really\nfast"), ("B", "2026-01-02", "NA")]
    spark.createDataFrame(rows, "customer_id string, date string, text string").coalesce(1) \
        .write.option("header", True).option("escape", '"').csv(str(tmp_path / "t"))
    back = FI.csv_scan(spark, str(tmp_path / "t"), multi_line=True)
    got = sorted(back.collect(), key=lambda r: r["customer_id"])
    assert got[0]["text"] == "fast, really\nfast" and got[1]["text"] is None


def test_line_breaks_in_fields_need_the_option(spark, tmp_path):
    # Made-up uploads; one ticket's text spans two lines.
    texts = {"purchases": "customer_id,date,amount\nA,2026-01-01,1\n", "social_mentions": "customer_id,date,text\nA,2026-01-01,hi\n",
             "support_tickets": 'customer_id,date,text\nA,2026-01-01,"slow,\nvery slow"\n'}
    paths = {name: str(tmp_path / f"{name}.csv") for name in texts}
    for name, text in texts.items():
        (tmp_path / f"{name}.csv").write_text(text)
    with pytest.raises(ValueError, match="support_tickets.*date"):
        FI.ingest_event_files(spark, paths, str(tmp_path / "raw"))
    FI.ingest_event_files(spark, paths, str(tmp_path / "raw"), multi_line=True).collect()
    assert spark.read.parquet(str(tmp_path / "raw/support_tickets")).first()["text"] == "slow,\nvery slow"


def test_csv_sink_can_be_read_again(spark, tmp_path):
    # Made-up rows with the characters that CSV has to quote.
    rows = [("A", 'say "hi", twice'), ("B", "two\nlines"), ("C", None)]
    FI.write_table(spark.createDataFrame(rows, "id string, text string"), str(tmp_path / "out"), "csv")
    assert sorted(map(tuple, FI.csv_scan(spark, str(tmp_path / "out"), multi_line=True).collect())) == rows
    with pytest.raises(ValueError, match="xlsx"):
        FI.write_table(spark.range(1), str(tmp_path / "out"), "xlsx")


def test_csv_numbers_land_as_numbers(spark, tmp_path):
    # Made-up uploads; the last one has a word for an amount.
    heads = {"purchases": "customer_id,date,amount\nA,2026-01-01,12.50\nB,2026-01-02,NA\n",
             "support_tickets": "customer_id,date,text,resolution_time_hours\nA,2026-01-01,12,3\n", "social_mentions": "customer_id,date,text\nA,2026-01-01,hi\n"}
    paths = {name: str(tmp_path / f"{name}.csv") for name in heads}
    for name, text in heads.items():
        (tmp_path / f"{name}.csv").write_text(text)
    FI.ingest_event_files(spark, paths, str(tmp_path / "raw")).collect()
    assert [r.amount for r in spark.read.parquet(str(tmp_path / "raw/purchases")).orderBy("customer_id").collect()] == [12.5, None]
    ticket = spark.read.parquet(str(tmp_path / "raw/support_tickets")).first()
    assert (ticket["text"], ticket.resolution_time_hours) == ("12", 3.0)
    (tmp_path / "purchases.csv").write_text("customer_id,date,amount\nA,2026-01-01,twelve\n")
    with pytest.raises(ValueError, match="purchases.*amount"):
        FI.ingest_event_files(spark, paths, str(tmp_path / "other"))


def test_synthetic_tables_are_written(spark, sf001):
    rows = {r["table"]: r for r in jobs.synthetic_event_tables(spark, sf001, n=50).collect()}
    assert rows["purchases"]["customers"] == 50 and 150 <= rows["purchases"]["rows"] <= 1000
