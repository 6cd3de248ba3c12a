"""Mixing sources to target weights by Poisson replication.

A source that should be seen r times as often as it occurs gives each of its
documents a Poisson number of copies with mean r. The number comes from
inverting the distribution at a hash of the document's id, so a retried task
draws the same copies and no counter is shared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.llm.groups import with_group
from churnlab.session import staged

#: Largest mean inverted at once. A larger one is the sum of several equal draws, as exp(-mean) would become zero.
MEAN_AT_ONCE = 64.0


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, flatten: float = 0.7, epochs: float = 1.0,
                     source: str = "source", text: str = "text") -> DataFrame:
    """Per source: ``_source``, its document count ``_size``, its target ``weight`` and the mean ``rate`` of copies.

    ``weights`` (``source``, ``weight``) gives the shares of characters wanted;
    sources it leaves out get none. Without it, each source's own share is
    raised to the power ``flatten``, which favours small sources. ``epochs`` is
    the size of the mixture in characters as a multiple of the input's. A null
    source is a source of its own.
    """
    size = F.greatest(F.char_length(F.coalesce(F.col(text), F.lit(""))), F.lit(1)).cast("double")
    found = docs.groupBy(source_key(source).alias("_source")).agg(F.count(F.lit(1)).alias("_size"), F.sum(size).alias("_chars"))
    found = staged(found, "source_sizes")
    if weights is None:
        wanted = found.withColumn("weight", F.pow("_chars", F.lit(flatten)))
    else:
        given = weights.groupBy(source_key("source").alias("_source")).agg(F.sum("weight").cast("double").alias("weight"))
        wanted = found.join(given, "_source", "left").fillna(0.0, ["weight"])
    wanted = staged(wanted, "source_weights")
    both = wanted.agg(F.sum("_chars"), F.sum("weight")).first()
    chars, total = both[0] or 0.0, both[1] or 0.0
    share = F.col("weight") / F.lit(total if total > 0 else 1.0)
    return wanted.select("_source", "_size", share.alias("weight"), (epochs * chars * share / F.col("_chars")).alias("rate"))


def source_key(source: str) -> Column:
    """The source as a key that is never null and tells null from every name."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def cumulative(rate: Column) -> Column:
    """What inverting a Poisson distribution needs: the number of ``draws`` and the probabilities ``upto`` each count."""
    draws = F.greatest(F.ceil(rate / MEAN_AT_ONCE), F.lit(1)).cast("int")
    mean = rate / draws
    last = F.ceil(mean + 12 * F.sqrt(mean) + 24).cast("int")  # beyond it the tail is below the steps of a double

    def step(acc: Column, k: Column) -> Column:
        p = acc["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(acc["upto"], F.array(F.element_at(acc["upto"], -1) + p)).alias("upto"))

    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("upto"))
    return F.struct(draws.alias("draws"), F.aggregate(F.sequence(F.lit(1), last), start, step, lambda acc: acc["upto"]).alias("upto"))


def copies(table: Column, seed: int, ids: Sequence[str]) -> Column:
    """The Poisson number at the hash of the ids, by the table of :func:`cumulative`."""

    def draw(i: Column) -> Column:
        u = F.call_function("shiftrightunsigned", F.xxhash64(F.lit(seed), i, *ids), F.lit(11)) * F.lit(2.0**-53)
        return F.size(F.filter(table["upto"], lambda p: p <= u))

    return F.aggregate(F.sequence(F.lit(1), table["draws"]), F.lit(0), lambda n, i: n + draw(i))


def mixed(docs: DataFrame, weights: DataFrame | None = None, flatten: float = 0.7, epochs: float = 1.0, seed: int = 42,
          ids: Sequence[str] = ("doc_id",), source: str = "source", text: str = "text", number: str | None = "copy_no") -> DataFrame:
    """The mixture: all columns of ``docs`` plus ``number``, the copy's (from 1; None leaves it out), in an order drawn anew over all rows.

    Arguments are those of :func:`repetition_rates`. Rows with equal ids get
    equal numbers of copies. Copies are dealt to partitions by a hash and
    sorted by it there, so the files read one after another are a shuffled
    corpus. An empty table gives an empty result.
    """
    rates = repetition_rates(docs, weights, flatten, epochs, source, text)
    tables = staged(rates.select("_source", "_size", cumulative(F.col("rate")).alias("_table")), "rates")
    keyed = docs.select(F.struct("*").alias("_doc"), *ids, source_key(source).alias("_source"))
    rows = with_group(keyed, tables, "_source", "_size", rates.agg(F.sum("_size")).first()[0] or 0)
    repeated = rows.withColumn("_copy", F.explode(F.when(copies(F.col("_table"), seed, ids) > 0,
                                                           F.sequence(F.lit(1), copies(F.col("_table"), seed, ids)))))
    order = F.xxhash64(F.lit(seed), F.lit("order"), *ids, "_copy")
    shuffled = repeated.withColumn("_order", order).repartition("_order").sortWithinPartitions("_order")
    kept = [F.col("_doc")[c].alias(c) for c in docs.columns if c != number]
    return shuffled.select(*kept, *([F.col("_copy").alias(number)] if number else []))
