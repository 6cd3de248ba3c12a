"""Repairing event tables: customer ids written alike, double-posted rows dropped, rows without a customer set aside."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.functions.stats import distinct_rows, scalars
from churnlab.session import materialize

_OUTER_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def repaired_id(customer_id: Column) -> Column:
    """The id without white space around it and with a-z as A-Z; nothing else changes."""
    return F.translate(F.regexp_replace(customer_id, _OUTER_SPACE, ""), ascii_lowercase, ascii_uppercase)


def repair_table(table: DataFrame, name: str, folder: str) -> DataFrame:
    """Write the repaired ``table`` to ``folder/<name>`` and its rows without a customer to ``folder/quarantine/<name>``.

    Rows that are equal in every column after the repair are one posting. Equal
    means what it means for grouping: null equals null, NaN equals NaN and 0.0
    equals -0.0. Rows are dealt out by all their columns, so a customer with
    many rows is spread over all tasks. Returns one row of counts.
    """
    fixed = repaired_id(F.col("customer_id"))
    known = F.coalesce(fixed != "", F.lit(False))
    read = scalars(table, rows_read=F.count(F.lit(1)), ids_repaired=F.count_if(known & (fixed != F.col("customer_id"))))
    aside = materialize(table.where(~known), f"{folder}/quarantine/{name}").count()
    written = materialize(distinct_rows(table.where(known).withColumn("customer_id", fixed), read["rows_read"]), f"{folder}/{name}")
    counts = written.agg(F.count(F.lit(1)).alias("rows_written"), F.count_distinct("customer_id").alias("customers"))
    rows_read, quarantined, repaired = (F.lit(n).cast("long") for n in (read["rows_read"], aside, read["ids_repaired"]))
    repeats = rows_read - quarantined - F.col("rows_written")
    return counts.select(F.lit(name).alias("table"), rows_read.alias("rows_read"), quarantined.alias("rows_quarantined"),
                         repaired.alias("ids_repaired"), repeats.alias("repeats_removed"), "rows_written", "customers")
