"""Exact duplicates: texts that are equal once white space is deleted.

Only a digest of each text leaves the scan. A first pass over the digests'
hashes fills a Bloom filter with the slots hit more than once; a second pass
probes it. Rows it clears are unique and pass straight through, and only the
rest are grouped by digest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.llm.bloom import probe, repeated_hashes, slot_count
from churnlab.llm.groups import as_row, with_group
from churnlab.session import staged

#: Deleted before texts are compared.
WHITE_SPACE = "\x20\x09\x0a\x0b\x0c\x0d"


def exact_copies(docs: DataFrame, ids: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id columns, ``keep``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the one with the most code points stays, then the one with
    the smallest ids; ``keep`` is a struct of its ids. A null text counts as
    empty, and all empty texts are equal. The ids should name a row: rows that
    repeat both ids and text of the row that stays are all marked ``kept``.
    An empty table gives an empty result.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    digest = F.unhex(F.sha2(F.translate(whole, WHITE_SPACE, "").cast("binary"), 256))
    rows = staged(docs.select(*ids, F.char_length(whole).alias("_chars"), digest.alias("_digest")), "digests")
    total = rows.count()
    slots = slot_count(total)
    hashed = rows.withColumn("_hash", F.xxhash64("_digest"))
    marked = staged(probe(hashed, "_hash", repeated_hashes(hashed, "_hash", slots), slots, "_maybe").drop("_hash"), "probed")

    once = marked.where(~F.col("_maybe"))
    maybe = marked.where("_maybe")
    best = F.min(F.struct((-F.col("_chars")).alias("chars"), as_row(*ids).alias("ids")))
    groups = maybe.groupBy("_digest").agg(F.count(F.lit(1)).alias("_size"), best.alias("_best")).where("_size > 1")
    groups = staged(groups.select("_digest", "_size", F.col("_best.ids").alias("_keep")), "copies")
    found = with_group(maybe, groups, "_digest", "_size", total)
    every = found.unionByName(once, allowMissingColumns=True)

    keep = F.coalesce(F.col("_keep"), as_row(*ids))
    return every.select(
        *ids, keep.alias("keep"), F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(as_row(*ids)).alias("kept"), F.lower(F.hex("_digest")).alias("text_sha256"),
    )
