"""Taking single rows out of a table of large texts without writing or shuffling any text."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.session import staged

#: Where a row lies: a hash of its file's path, and its place in the file.
PLACE = ("_file", "_row")
#: Most rows of places that are broadcast at once; each stands for 64 neighbouring rows and takes 24 bytes.
BROADCAST_PLACES = 2_000_000


def quoted(column: str) -> str:
    """The name as column functions take it, whatever characters it holds."""
    return f"`{column.replace('`', '``')}`"


def placed(docs: DataFrame) -> DataFrame:
    """``doc``, a struct of all columns, and ``PLACE``, which names each row of a table as read from its files.

    What is not such a table (rows made in the session, a union) is written first.
    """
    try:
        file = docs.metadataColumn("_metadata")
    except AnalysisException:
        docs = staged(docs, "documents")
        file = docs.metadataColumn("_metadata")
    return docs.select(F.struct("*").alias("doc"), F.xxhash64(file["file_path"]).alias(PLACE[0]), file["row_index"].alias(PLACE[1]))


def at_places(rows: DataFrame, places: DataFrame, inside: bool) -> DataFrame:
    """The :func:`placed` rows that are (``inside``) or are not among ``places``, which holds their ``PLACE``.

    Places become one bit a row, in words of 64, and are broadcast, so the rows
    stay where they are. If they are too many to broadcast at once, the files
    are dealt into slices, and each slice is read with its own places only.
    """
    word, bit = F.shiftright("_row", 6), F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_row").bitwiseAND(F.lit(63)).cast("int"))
    marks = staged(places.groupBy("_file", word.alias("_word")).agg(F.bit_or(bit).alias("_bits")), "places")
    slices = 1 + 2 * marks.count() // BROADCAST_PLACES if marks.count() > BROADCAST_PLACES else 1
    found = None
    for k in range(slices):
        slice_of = F.pmod("_file", F.lit(slices)) == k if slices > 1 else F.lit(True)
        near = F.broadcast(marks.where(slice_of))
        joined = rows.where(slice_of).withColumn("_word", word).join(near, ["_file", "_word"], "left")
        marked = F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))
        part = joined.where(marked if inside else ~marked).select(*rows.columns)
        found = part if found is None else found.unionByName(part)
    return found


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of :func:`placed` rows that are not in ``dropped``, which holds their ``PLACE``."""
    return at_places(rows, dropped.select(*PLACE), inside=False).select("doc.*")
