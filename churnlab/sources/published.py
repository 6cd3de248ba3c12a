"""Published tables: an address that always gives the latest complete version.

Every publishing run writes its tables to a new folder. Only when all are
there, one line is added to the address's log of versions, and from then on
readers get the new tables. A run that ends early adds no line, so it changes
nothing, and nobody's files are replaced while they are read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG = "number long, version string, published_at timestamp"


def versions(spark: SparkSession, address: str) -> DataFrame:
    """``number``, ``version`` and ``published_at`` of all complete versions; the highest number is the latest."""
    try:
        return spark.read.schema(_LOG).json(f"{address.rstrip('/')}/versions")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _LOG)


def _newest(spark: SparkSession, address: str):
    """The latest version's log line; of two runs that published at once, both read the same winner."""
    return versions(spark, address).agg(F.max(F.struct("number", "version")).alias("latest")).first()["latest"]


def publish(spark: SparkSession, address: str, write: Callable[[str], DataFrame]) -> DataFrame:
    """Call ``write`` with a new folder for the tables, then make it the latest version; returns what ``write`` returns.

    ``write`` has written all tables when it returns.
    """
    address = address.rstrip("/")
    version = f"version-{uuid.uuid4().hex}"
    report = write(f"{address}/{version}")
    before = _newest(spark, address)
    line = spark.range(1, numPartitions=1).select(
        F.lit((before["number"] if before else 0) + 1).alias("number"), F.lit(version).alias("version"), F.current_timestamp().alias("published_at"))
    line.write.mode("append").json(f"{address}/versions")
    return report


def latest(spark: SparkSession, address: str) -> str:
    """The folder of the latest complete version."""
    found = _newest(spark, address)
    if found is None:
        raise FileNotFoundError(f"nothing is published at {address}")
    return f"{address.rstrip('/')}/{found['version']}"


def read_published(spark: SparkSession, address: str, table: str) -> DataFrame:
    """A table of the latest version. It stays readable after a newer version is published."""
    return spark.read.parquet(f"{latest(spark, address)}/{table}")


def create_views(spark: SparkSession, address: str, tables: Iterable[str], database: str = "default") -> None:
    """Point catalog views named like the tables at the latest version, for tools that know tables by name."""
    folder = latest(spark, address)
    for table in tables:
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{table}` AS SELECT * FROM parquet.`{folder}/{table}`")
