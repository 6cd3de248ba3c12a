"""One job per operator: ``job(spark, source_dir)`` applies it to its whole table with production parameters.

``source_dir`` holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm import exact_dedup as exact
from churnlab.llm import fertility, html_text, mixing, piece_scan, simhash
from churnlab.llm import personal_data as personal
from churnlab.llm import site_quality as site
from churnlab.llm import token_counts as tokens
from churnlab.session import zone_root
from churnlab.sources.tables import read_table

#: Most tokens that fit a training context.
CONTEXT = 4096


def exact_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents are exact copies, white space aside, and which one of each group stays."""
    rows = exact.exact_copies(read_table(spark, source_dir, "documents"))
    return rows.select("doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", "kept", "text_sha256")


def simhash_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate components of all documents by SimHash."""
    rows = simhash.near_copies(read_table(spark, source_dir, "documents"))
    return rows.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component.doc_id").alias("component_id"))


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a training context. Counts are kept in the shared folder for later runs."""
    rows = tokens.token_counts(read_table(spark, source_dir, "documents"), cache=f"{zone_root(spark)}/token_counts")
    return rows.withColumn("over_limit", F.col("n_tokens") > CONTEXT)


def tokenizer_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality verdict of every document from word counts and tokenizer fertility."""
    return fertility.quality_verdicts(read_table(spark, source_dir, "documents"))


def mix_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents replicated and shuffled so that small sources weigh more."""
    return mixing.mixed(read_table(spark, source_dir, "documents"))


def encode_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The piece ids of every document, and whether decoding them restores its text."""
    rows = piece_scan.decoded(piece_scan.encoded(read_table(spark, source_dir, "documents").select("doc_id", "text")))
    restored = F.col("decoded") == F.coalesce("text", F.lit(""))
    return rows.select("doc_id", "piece_ids", F.size("piece_ids").cast("long").alias("n_pieces"), restored.alias("restored"))


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    return personal.personal_data(read_table(spark, source_dir, "documents"))


def site_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document from its own evidence and that of its source and language."""
    return site.site_quality(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.page_texts(read_table(spark, source_dir, "pages"))
