"""Bloom filters held as tables of 64-bit words, built and probed with column functions.

A filter is a table ``(word, bits)``. Words without a set bit are left out, so
its row count is at most the number of keys put in. Probing joins on the word:
the filter is broadcast while it has at most ``BROADCAST_WORDS`` rows and is an
ordinary join side beyond that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.session import staged

#: 16 bytes each: 32 MB at most.
BROADCAST_WORDS = 2_000_000


def slot_count(keys: int) -> int:
    """Bits of a filter for ``keys`` keys: a power of two, 16 to 32 bits a key."""
    return 1 << max(10, (16 * max(keys, 1) - 1).bit_length())


def _bit(of: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), of.bitwiseAND(F.lit(63)).cast("int"))


def repeated_hashes(keys: DataFrame, key_hash: str, slots: int) -> DataFrame:
    """First pass: a filter of the slots that two or more rows of ``keys`` hit.

    Counts are summed per task before they shuffle, as pairs of numbers.
    """
    slot = F.col(key_hash).bitwiseAND(F.lit(slots - 1)).alias("slot")
    again = keys.select(slot).groupBy("slot").agg(F.count(F.lit(1)).alias("hits")).where("hits > 1")
    words = again.groupBy(F.shiftright("slot", 6).alias("word")).agg(F.bit_or(_bit(F.col("slot"))).alias("bits"))
    return staged(words, "repeated_hashes")


def probe(rows: DataFrame, key_hash: str, bloom: DataFrame, slots: int, flag: str) -> DataFrame:
    """Second pass: add boolean ``flag``, false only where the row's hash is surely not in the filter."""
    slot = F.col(key_hash).bitwiseAND(F.lit(slots - 1))
    side = bloom.select(F.col("word").alias("_word"), F.col("bits").alias("_bits"))
    if bloom.count() <= BROADCAST_WORDS:
        side = F.broadcast(side)
    hit = F.coalesce(F.col("_bits").bitwiseAND(_bit(slot)) != 0, F.lit(False))
    joined = rows.withColumn("_word", F.shiftright(slot, 6)).join(side, "_word", "left")
    return joined.withColumn(flag, hit).drop("_word", "_bits")


def blocked_filter(keys: DataFrame, key_hash: str, slots: int) -> DataFrame:
    """A blocked filter: each key sets three bits of one 64-bit word, so a probe reads one row."""
    at = F.shiftright(F.col(key_hash).bitwiseAND(F.lit(slots - 1)), 6)
    words = keys.groupBy(at.alias("word")).agg(F.bit_or(block_mask(F.col(key_hash))).alias("bits"))
    return staged(words, "blocked_filter")


def block_mask(of: Column) -> Column:
    """Three bits of a word, from the upper bits of the hash."""
    return _bit(F.shiftright(of, 46)).bitwiseOR(_bit(F.shiftright(of, 52))).bitwiseOR(_bit(F.shiftright(of, 58)))


def probe_blocks(rows: DataFrame, key_hash: str, bloom: DataFrame, slots: int, flag: str) -> DataFrame:
    """Add boolean ``flag``, false only where the key is surely not in a :func:`blocked_filter`."""
    side = bloom.select(F.col("word").alias("_word"), F.col("bits").alias("_bits"))
    if bloom.count() <= BROADCAST_WORDS:
        side = F.broadcast(side)
    mask = block_mask(F.col(key_hash))
    joined = rows.withColumn("_word", F.shiftright(F.col(key_hash).bitwiseAND(F.lit(slots - 1)), 6)).join(side, "_word", "left")
    return joined.withColumn(flag, F.coalesce(F.col("_bits").bitwiseAND(mask) == mask, F.lit(False))).drop("_word", "_bits")
