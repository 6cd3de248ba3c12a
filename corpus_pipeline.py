"""From raw documents to encoded training text: filter, deduplicate, mix, encode.

Each stage takes what the one before it kept and returns the columns of the
documents; the last adds the piece ids. Tables between stages are written, so a
lost executor or a restart costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.exact_dedup import exact_copies
from churnlab.llm.fertility import quality_verdicts
from churnlab.llm.groups import as_row
from churnlab.llm.mixing import mixed
from churnlab.llm.piece_scan import encoded
from churnlab.llm.rows import PLACE, placed, without
from churnlab.llm.simhash import near_copies
from churnlab.llm.token_counts import token_counts
from churnlab.session import staged, zone_root
from churnlab.sources.tables import read_table

IDS = ("doc_id", *PLACE)


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that fail the word-count rules or lie outside the tokenizer bands of their language."""
    rows = placed(docs)
    return without(rows, quality_verdicts(rows.select("doc.doc_id", "doc.text", "doc.lang", *PLACE), ids=IDS).where(~F.col("kept")))


def exact_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one of each group of texts that are equal but for white space."""
    rows = placed(docs)
    return without(rows, exact_copies(rows.select("doc.doc_id", "doc.text", "doc.lang", *PLACE), ids=IDS).where(~F.col("kept")))


def near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one of each group of documents linked by close SimHash fingerprints."""
    rows = placed(docs)
    return without(rows, near_copies(rows.select("doc.doc_id", "doc.text", "doc.lang", *PLACE), ids=IDS).where(~F.col("component").eqNullSafe(as_row(*IDS))))


def source_mixture(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replicate and shuffle the documents towards the target weights of their sources."""
    return mixed(docs, number=None)


def piece_ids(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Add the SentencePiece ids of every whole text."""
    return encoded(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("exact duplicates", exact_duplicates),
    ("near duplicates", near_duplicates),
    ("source mixture", source_mixture),
    ("piece ids", piece_ids),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir``."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, source_dir), name.replace(" ", "_"))
    return docs


def report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents, characters and tokens that each stage kept and dropped; a stage that repeats documents drops a negative number."""
    docs = read_table(spark, source_dir, "documents")
    sizes = [("documents", *_size(docs))]
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, source_dir), name.replace(" ", "_"))
        sizes.append((name, *_size(docs)))
    dropped = [tuple(a - b for a, b in zip(before[1:], now[1:])) for before, now in zip([sizes[0], *sizes], sizes)]
    rows = [(step, name, *kept, *gone) for step, ((name, *kept), gone) in enumerate(zip(sizes, dropped))]
    return spark.createDataFrame(rows, "step int, stage string, documents long, characters long, tokens long, "
                                       "documents_dropped long, characters_dropped long, tokens_dropped long")


def _size(docs: DataFrame) -> tuple[int, int, int]:
    """Documents, characters and tokens; tokens are counted once a text, however many stages keep it."""
    counted = token_counts(docs.select("doc_id", "text"), cache=f"{zone_root(docs.sparkSession)}/token_counts")
    documents, characters = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.char_length("text")), F.lit(0))).first()
    return documents, characters, counted.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
