"""Global ranks, running sums and exact quantiles without a single-task window.

``ranked`` sorts with a range-partitioned ``orderBy`` (balanced by sampling
the full sort key), numbers rows inside each sorted partition, checkpoints
that once, and adds per-partition offsets from a table with one row per
partition. The only global window runs over that small table, never over the
data.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlab.session import checkpoint_root

_PART = "_rk_part"
_MID = "_rk_mid"
_LOW_BITS = (1 << 33) - 1


def ranked(
    df: DataFrame,
    order_by: Sequence[Column],
    running: Mapping[str, Column] | None = None,
    row_number: str = "row_number",
) -> DataFrame:
    """Add a 1-based global ``row_number`` in the order ``order_by`` and running sums.

    ``order_by`` should be a total order (end it with a unique key) so the
    numbering is reproducible. ``running`` maps an output name to a numeric
    column; the output holds its sum over all rows up to and including the
    row (a ROWS frame).
    """
    running = dict(running or {})
    spark = df.sparkSession
    checkpoint_root(spark)
    value_cols = {f"_rk_v{i}": c for i, c in enumerate(running.values())}
    base = df.select("*", *[c.alias(n) for n, c in value_cols.items()])
    ordered = base.orderBy(*order_by).withColumn(_MID, F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True)
    ordered = ordered.withColumn(_PART, F.shiftright(F.col(_MID), 33))

    within = Window.partitionBy(_PART).orderBy(F.col(_MID))
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ordered.select(
        "*",
        (F.col(_MID).bitwiseAND(F.lit(_LOW_BITS)) + 1).alias("_rk_local"),
        *[F.sum(F.col(n)).over(upto).alias(f"{n}_local") for n in value_cols],
    )

    parts = ordered.groupBy(_PART).agg(
        F.count(F.lit(1)).alias("_rk_n"),
        *[F.coalesce(F.sum(F.col(n)), F.lit(0)).alias(f"{n}_part") for n in value_cols],
    )
    # One row per sorted partition: a bounded table, so one task may scan it.
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        _PART,
        F.coalesce(F.sum("_rk_n").over(before), F.lit(0)).alias("_rk_off"),
        *[F.coalesce(F.sum(f"{n}_part").over(before), F.lit(0)).alias(f"{n}_off") for n in value_cols],
    )
    joined = local.join(F.broadcast(offsets), _PART)
    out_cols = [F.col(c) for c in df.columns]
    out_cols.append((F.col("_rk_off") + F.col("_rk_local")).alias(row_number))
    for (name, _), vn in zip(running.items(), value_cols):
        out_cols.append((F.col(f"{vn}_off") + F.col(f"{vn}_local")).alias(name))
    return joined.select(*out_cols)


def exact_quantiles(df: DataFrame, value: Column, quantiles: Mapping[str, float]) -> DataFrame:
    """One-row DataFrame of exact quantiles of ``value``, see :func:`exact_quantiles_of`."""
    return exact_quantiles_of(df, [(value, quantiles)])


#: Least accuracy of the sketch, and about how many values may lie in a bracket.
_ACCURACY, _INSIDE = 10_000, 20_000


def exact_quantiles_of(df: DataFrame, measures: Sequence[tuple[Column, Mapping[str, float]]]) -> DataFrame:
    """One-row DataFrame of exact quantiles of several measures (NULLs skipped), found without sorting the rows.

    Each quantile q is interpolated linearly at position q (n - 1) of the
    sorted values, as numpy, pandas and DuckDB's ``quantile_cont`` do. A sketch
    brackets each position. A second pass counts the rows below each bracket
    and every distinct value inside it, so a value held by a third of all rows
    costs one row. A bracket that missed its position is widened and tried
    again. The sketch gets finer with the number of rows, which bounds the
    values in a bracket. NULL for a measure without values.
    """
    values = [value.cast("double") for value, _ in measures]
    sizes = df.agg(*[F.count(v) for v in values]).first()
    accuracy = max(_ACCURACY, max(sizes) // _INSIDE)
    found: dict[str, float | None] = {name: None for _, quantiles in measures for name in quantiles}
    open_ = [(i, name, q) for i, (_, quantiles) in enumerate(measures) for name, q in quantiles.items() if sizes[i]]
    margin = 2.0
    while open_:
        edges = [_edges(q, sizes[i], margin / accuracy) for i, _, q in open_]
        sketch = df.agg(*[F.percentile_approx(values[i], list(e), accuracy) for (i, _, _), e in zip(open_, edges)]).first()
        brackets = [(None if low <= 0 else a, None if high >= 1 else b) for (low, high), (a, b) in zip(edges, sketch)]
        missed = []
        for (i, name, q), (below, inside) in zip(open_, _counted(df, [values[i] for i, _, _ in open_], brackets)):
            at = q * (sizes[i] - 1)
            low, high = (_value_at(inside, place - below) for place in (math.floor(at), min(math.floor(at) + 1, sizes[i] - 1)))
            if low is None or high is None:
                missed.append((i, name, q))
            else:
                found[name] = low + (high - low) * (at - math.floor(at)) if low != high else low
        open_, margin = missed, margin * 16
    return df.sparkSession.range(1).select(*[F.lit(v).cast("double").alias(name) for name, v in found.items()])


def _edges(q: float, n: int, margin: float) -> tuple[float, float]:
    """Shares of the values between which the position of ``q`` and its neighbour lie."""
    return max(q - margin - 2 / n, 0.0), min(q + margin + 2 / n, 1.0)


def _counted(df: DataFrame, values: Sequence[Column], brackets: Sequence[tuple]) -> list[tuple[int, list]]:
    """Per bracket the number of rows below it, and the distinct values inside it with their counts, ascending."""
    tagged = []
    for j, (v, (low, high)) in enumerate(zip(values, brackets)):
        under = F.lit(False) if low is None else v < F.lit(low)
        over = v.isNull() if high is None else v.isNull() | (v > F.lit(high))
        tagged.append(F.when(~over, F.struct(F.lit(j).alias("j"), F.when(~under, v).alias("v"))))
    counts = df.select(F.inline(F.array_compact(F.array(*tagged)))).groupBy("j", "v").agg(F.count(F.lit(1)).alias("n"))
    below, inside = [0] * len(brackets), [[] for _ in brackets]
    for j, v, n in counts.collect():  # bounded by the sketch's accuracy
        if v is None:
            below[j] = n
        else:
            inside[j].append((v, n))
    return [(b, sorted(i, key=lambda vn: (math.isnan(vn[0]), vn[0]))) for b, i in zip(below, inside)]


def _value_at(inside: Sequence[tuple[float, int]], place: int) -> float | None:
    """The value at a 0-based place among the values of a bracket, copies counted; None if it lies outside."""
    if place < 0:
        return None
    for v, n in inside:
        if place < n:
            return v
        place -= n
    return None


def exact_quantile_values(df: DataFrame, value: Column, quantiles: Mapping[str, float]) -> dict:
    """:func:`exact_quantiles` as a dict of Python numbers (None when there are no values)."""
    return exact_quantiles(df, value, quantiles).first().asDict()
