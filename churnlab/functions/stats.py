"""Population statistics as literals, and spreading thin inputs over the cluster.

A stage's statistics (min/max, rates, quantiles, maxima) are computed in one
aggregation job and come back as one row; later expressions use them as
literals. Plans stay flat: no scalar subquery carries another stage's plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scalars(df: DataFrame, **aggs: Column) -> dict:
    """Run one aggregation over ``df`` and return its single row as a dict."""
    return df.agg(*[c.alias(k) for k, c in aggs.items()]).first().asDict()


def lit(value, dtype: str = "double") -> Column:
    """A typed literal; NULL stays a typed NULL."""
    return F.lit(value).cast(dtype)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the session's parallelism when it has fewer partitions.

    For CPU-heavy row work (text scoring) on inputs stored in few files; large
    inputs already have more partitions than cores and pass through unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


#: Rows that one task of :func:`distinct_rows` compares, about.
TASK_ROWS = 1_000_000


def distinct_rows(df: DataFrame, rows: int) -> DataFrame:
    """``df.distinct()`` of a table of about ``rows`` rows, in so many tasks that the memory of each stays the same as tables grow.

    Copies of a row first meet in up to 16 tasks, by the task that read them,
    and what is left of them then in one, so a row with very many copies is no
    burden to a single task.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, rows // TASK_ROWS + 1)
    keyed = df.select("*", F.xxhash64(*df.columns).alias("_key"), F.pmod(F.spark_partition_id(), F.lit(16)).alias("_reader"))
    fewer = keyed.repartition(tasks, "_key", "_reader").distinct().drop("_reader")
    return fewer.repartition(tasks, "_key").distinct().drop("_key")
