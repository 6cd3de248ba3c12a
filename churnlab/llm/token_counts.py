"""Token counts, kept in a cache so that no text is encoded twice.

The cache is a table ``(tokenizer, digest, n_tokens)``: digests of the model
file and of the text as the tokenizer normalises it. Only digests are compared
with the cache and with each other. Of each text without a count, one row is
then picked out of the table and encoded where it lies, so no text is moved,
and with a full cache none is read a second time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.groups import as_row, values, with_group
from churnlab.llm.pieces import SPACE, Pieces, read_model
from churnlab.llm.rows import PLACE, at_places, placed, quoted
from churnlab.session import staged

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"


def read_cache(spark: SparkSession, path: str | None) -> DataFrame:
    """The cache table; empty if no run has written to ``path`` yet."""
    empty = spark.createDataFrame([], CACHE_SCHEMA)
    if path is None:
        return empty
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty


def text_digest(text: Column) -> Column:
    """SHA-256 of a text as the tokenizer normalises it; ``replace`` searches bytes, ``translate`` would look up every character."""
    return F.unhex(F.sha2(F.replace(text, F.lit(SPACE), F.lit(" ")).cast("binary"), 256))


def token_counts(docs: DataFrame, model: str | None = None, cache: str | None = None, ids: Sequence[str] = ("doc_id",),
                 text: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id columns, ``n_bytes`` (UTF-8) and ``n_tokens``, both long.

    Counts are those of the library for the whole text, without begin and end
    tokens. ``cache`` names a table in shared storage that later calls extend;
    without it only this call's own repeats are saved. Null counts as empty: no
    bytes, no tokens. An empty table gives an empty result. Equal counts that
    two runs append at once are harmless.
    """
    proto = read_model(model)
    tokenizer = hashlib.sha256(proto).hexdigest()

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        pieces = Pieces.load(proto)
        return pa.array([len(pieces.ids(t)) for t in values(texts)], pa.int64())

    docs = placed(docs)
    text = F.coalesce(F.col("doc")[text], F.lit(""))
    digest = text_digest(text)
    named = [F.col("doc")[c].alias(c) for c in ids]
    rows = staged(docs.select(*named, *PLACE, F.octet_length(text).cast("long").alias("n_bytes"), digest.alias("digest")), "digests")
    total = rows.count()
    known = read_cache(docs.sparkSession, cache).where(F.col("tokenizer") == tokenizer)
    known = known.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    sizes = staged(rows.groupBy("digest").agg(F.count(F.lit(1)).alias("_size"), F.min(as_row(*PLACE)).alias("_at")), "distinct_texts")

    missed = staged(sizes.join(known, "digest", "left_anti").select("digest", "_at.*"), "missed")
    new = at_places(docs, missed.select(*PLACE), inside=True).select(*PLACE, count(text).alias("n_tokens"))
    new = missed.join(new, list(PLACE)).select(F.lit(tokenizer).alias("tokenizer"), "digest", "n_tokens")
    new = staged(new, "token_counts")
    if cache is not None:
        new.write.mode("append").parquet(cache)

    counts = known.unionByName(new.drop("tokenizer")).join(sizes.select("digest", "_size"), "digest")
    return with_group(rows, staged(counts, "sizes"), "digest", "_size", total).select(*map(quoted, ids), "n_bytes", "n_tokens")
