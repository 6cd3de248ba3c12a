"""Taking rows out of a table without moving their texts. Rows are made up for the test."""

import pytest
from pyspark.sql import functions as F

from churnlab.llm import rows as R


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "t")
    spark.range(1000).select("id", F.concat(F.lit("text "), "id").alias("text"), F.lit(1).alias("a.b")).repartition(9).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("most", [2_000_000, 3])
def test_rows_are_taken_out_without_a_shuffle(docs, monkeypatch, most):
    monkeypatch.setattr(R, "BROADCAST_PLACES", most)
    placed = R.placed(docs)
    dropped = placed.where("doc.id % 7 = 0").select(*R.PLACE)
    left = R.without(placed, dropped)
    plan = left._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == (1 if most > 3 else plan.count("Scan parquet") // 2) > 0
    assert "hashpartitioning" not in plan and "SortMergeJoin" not in plan
    assert sorted(r.id for r in left.collect()) == [i for i in range(1000) if i % 7]
    assert sorted(r.id for r in R.at_places(placed, dropped, inside=True).select("doc.id").collect()) == list(range(0, 1000, 7))
    assert left.columns == docs.columns


@pytest.fixture
def one_file_a_partition(spark):
    """Otherwise the number of partitions depends on how many small files a read packs together."""
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_each_slice_reads_its_own_files(docs, one_file_a_partition):
    docs = docs.select("*")
    placed = R.placed(docs)
    files = [placed.where(F.pmod("_file", F.lit(4)) == k).select("doc.text").rdd.getNumPartitions() for k in range(4)]
    assert sum(files) <= docs.rdd.getNumPartitions() + 4
    assert sum(files) >= 9


def test_rows_made_in_the_session(spark):
    rows = spark.createDataFrame([(1, 2, 3), (1, 2, 3), (4, 5, 6)], "`a.b` int, _metadata int, _row int")
    placed = R.placed(rows)
    assert placed.select(*R.PLACE).distinct().count() == 3
    assert R.without(placed, placed.where("doc._metadata = 5")).collect() == rows.limit(2).collect()
