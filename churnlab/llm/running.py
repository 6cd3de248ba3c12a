"""Running sums within keys of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlab.session import staged


def running_totals(rows: DataFrame, key: str, order: Sequence[str], weight: Column | None = None, upto: str = "_upto") -> DataFrame:
    """``rows`` plus ``upto``: the sum of ``weight`` (1 by default) over the key's rows up to and including each, in the given order.

    ``key`` is never null and weights are positive. Rows are sorted over the
    whole cluster by key and order, so a key of any size is spread over as many
    tasks as it needs. Only the key that a sorted partition begins with can have
    rows in earlier ones; that one sum per partition is broadcast. Pass a
    written table: sorting reads it twice.
    """
    weighted = rows.withColumn("_weight", (F.lit(1) if weight is None else weight).cast("long"))
    ordered = staged(weighted.orderBy(key, *order).withColumn("_at", F.monotonically_increasing_id()), "ordered")
    ordered = ordered.withColumn("_part", F.shiftright("_at", 33))
    sums = ordered.groupBy("_part", key).agg(F.sum("_weight").alias("_sum"))
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select("_part", key, F.sum("_sum").over(earlier).alias("_before")).where("_before > 0")
    here = Window.partitionBy("_part", key).orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ordered.withColumn("_here", F.sum("_weight").over(here))
    total = F.col("_here") + F.coalesce("_before", F.lit(0))
    return local.join(F.broadcast(before), ["_part", key], "left").select(*rows.columns, total.alias(upto))
