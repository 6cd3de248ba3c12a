"""Rows and groups: reading a batch row by row, and giving rows the result of a group that may hold a large share of them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A group with at least 1 in this many rows counts as large, so there are at most this many large groups.
LARGE_SHARE = 1000


def with_group(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Left-join ``rows`` to ``groups`` (unique, non-null ``key``; ``size`` rows each) without a hot task.

    Large groups, of which there are at most ``LARGE_SHARE``, are broadcast, so
    their rows stay where they are. Only rows of the other groups shuffle.
    Rows without a group get nulls.
    """
    large = F.col(size) * LARGE_SHARE >= total
    hot = F.broadcast(groups.where(large))
    at_hot = rows.join(hot, key)
    others = rows.join(hot.select(key), key, "left_anti")
    return at_hot.unionByName(others.join(groups.where(~large), key, "left"))


def values(column: pa.Array) -> Iterator:
    """The values of an Arrow column one at a time, so that a batch of texts is not held twice."""
    return (value.as_py() for value in column)


def as_row(*columns: str) -> Column:
    """The columns as one comparable value."""
    return F.struct(*[F.col(c) for c in columns])
