"""The three event tables of the workload and how to load them.

purchases(customer_id, date, amount, product, purchase_freq_hint),
support_tickets(customer_id, date, text, channel, resolution_time_hours, author),
social_mentions(customer_id, date, platform, text). Ids are used exactly as
stored: no trimming or case folding, so dirty variants stay separate customers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

EVENT_TABLES = ("purchases", "support_tickets", "social_mentions")
TWEETS = "tweets"

# Columns each event table must carry.
REQUIRED_COLUMNS = {
    "purchases": ("customer_id", "date", "amount"),
    "support_tickets": ("customer_id", "date", "text"),
    "social_mentions": ("customer_id", "date", "text"),
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


@dataclass(frozen=True)
class EventTables:
    purchases: DataFrame
    support_tickets: DataFrame
    social_mentions: DataFrame


def load_event_tables(spark: SparkSession, source_dir: str) -> EventTables:
    return EventTables(*(read_table(spark, source_dir, name) for name in EVENT_TABLES))
