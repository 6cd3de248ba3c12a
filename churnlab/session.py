"""Where a run's stage tables land and where lineage is cut.

Stage tables live under a *zone* root that driver and executors share: the
session setting ``spark.churnlab.zone``, else the folder the session names for
checkpoints (``spark.checkpoint.dir``). Only a single-machine session may fall
back to its warehouse directory. Every run writes to a new folder, so no run
overwrites files that another result still reads.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

ZONE_CONF = "spark.churnlab.zone"


def zone_root(spark: SparkSession) -> str:
    root = spark.conf.get(ZONE_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    root = root or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/") + "/churnlab"
    master = spark.sparkContext.master
    if master == "local" or master.startswith("local["):
        return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/churnlab"
    raise ValueError(f"set spark.checkpoint.dir or {ZONE_CONF} to a folder that all executors share")


def source_key(source: str) -> str:
    """Short stable key of an input location, so runs on different inputs never share tables."""
    return hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]


def zone_for(spark: SparkSession, source: str, variant: str) -> str:
    """A folder that later runs on the same input find again (model store, stream state)."""
    return f"{zone_root(spark)}/{source_key(source)}/{variant}"


def run_zone(spark: SparkSession, source: str, variant: str) -> str:
    """A new folder for one run's stage tables."""
    return f"{zone_for(spark, source, variant)}/run-{uuid.uuid4().hex}"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set from the session settings if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or zone_root(spark) + "/_checkpoints")
    return sc.getCheckpointDir().rstrip("/")


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    Reading back cuts the lineage, so later population statistics and
    recomputation after a lost executor start from the written table. ``path``
    belongs to the calling run (see :func:`run_zone`).
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def staged(df: DataFrame, name: str = "table") -> DataFrame:
    """:func:`materialize` into a new folder of its own."""
    return materialize(df, f"{zone_root(df.sparkSession)}/staged/{name}-{uuid.uuid4().hex}")
