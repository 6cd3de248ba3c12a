"""Quality rules from how a public vocabulary cuts a text.

Ordinary prose of a language gets a steady number of characters per token, few
tokens spelled out byte by byte, and a steady token entropy. Shouting, symbol
noise, word lists and loops do not. The bands come from all distinct texts of a
language, by quartiles, so neither junk that is not the rule nor a text with
many copies moves them.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlab.llm.groups import values, with_group
from churnlab.llm.pieces import Pieces, read_model
from churnlab.session import staged

MIN_WORDS = 10
#: Most words, in percent, that may lie in a repeated window of this many words.
REPEAT_PERCENT, WINDOW = 20, 5
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURES = ("chars_per_token", "byte_share", "entropy")
#: Interquartile ranges that a measure may lie below and above the quartiles of its peers, each with the least distance
#: allowed. Loops and lists show in a low entropy; a high one is mostly a rich vocabulary.
REACH = {
    "chars_per_token": ((6.0, 0.5), (6.0, 0.5)), "byte_share": ((6.0, 0.1), (6.0, 0.1)), "entropy": ((2.0, 0.3), (6.0, 1.0)),
}
#: Fewest distinct texts to take a band from; with fewer, texts of other lengths or languages are added.
LEAST_PEERS = 30
SCHEMA = ", ".join(["language string", "script string", "length long", *(f"{c} long" for c in COUNTS), *(f"{m} double" for m in MEASURES)])
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], np.uint64)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of ``WINDOW`` words found twice or more in the text, all its places included."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = sum(h[k : k + n] * _MIX[k] for k in range(WINDOW))
    order = np.sort(windows)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    found, inside = np.isin(windows, twice), np.zeros(len(words), bool)
    for k in range(WINDOW):
        inside[k : k + n] |= found
    return int(inside.sum())


def duplicate_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def measure(text: str | None, pieces: Pieces) -> tuple:
    """The values of ``COUNTS`` and ``MEASURES`` for one text; zeros without words."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    chars = len(text) - sum(map(text.count, WHITE_SPACE))
    counts = (len(words), chars, sum(map(text.count, SYMBOLS)), duplicate_lines(text), repeated_words(words))
    ids = pieces.ids(text)
    if not words:
        return *counts, 0.0, 0.0, 0.0
    times = np.bincount(ids)
    share = times[times > 0] / len(ids)
    spelled = pieces.is_byte[ids].sum() - text.count("\n")  # a line break has no piece of its own
    return *counts, len(text) / len(ids), max(0, spelled) / len(ids), float(-(share * np.log2(share)).sum())


@cache
def letter_script(code: int) -> str:
    """The first word of a letter's Unicode name; empty for other characters."""
    return unicodedata.name(chr(code), "").partition(" ")[0] if chr(code).isalpha() else ""


def script(text: str | None) -> str:
    """The script most letters of a text belong to, by their Unicode names; empty without letters."""
    found: Counter[str] = Counter()
    times = np.bincount(np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32))
    for code in np.flatnonzero(times).tolist():
        if name := letter_script(code):
            found[name] += int(times[code])
    return min(found, key=lambda s: (-found[s], s), default="")


def fertility(docs: DataFrame, ids: Sequence[str] = ("doc_id",), text: str = "text", lang: str = "lang", model: str | None = None) -> DataFrame:
    """The id columns, ``language``, ``script``, ``length``, the columns of ``COUNTS`` and ``MEASURES``, and ``text_hash`` for every row.

    ``language`` names the script where the language is null or blank.
    ``length`` is the number of binary digits of the word count. Texts that are
    equal but for white space have the same hash.
    """
    proto = read_model(model)

    @F.arrow_udf(SCHEMA)
    def measured(texts: pa.Array, langs: pa.Array) -> pa.Array:
        pieces, rows = Pieces.load(proto), []
        for t, tongue in zip(values(texts), values(langs)):
            found, letters = measure(t, pieces), script(t)
            language = tongue.strip() if isinstance(tongue, str) and tongue.strip() else f"script {letters}"
            rows.append((language, letters, found[0].bit_length(), *found))
        kinds = [pa.string(), pa.string(), pa.int64(), *[pa.int64()] * len(COUNTS), *[pa.float64()] * len(MEASURES)]
        columns = list(zip(*rows)) or [()] * len(kinds)
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["language", "script", "length", *COUNTS, *MEASURES])

    text_hash = F.xxhash64(F.translate(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, "")).alias("text_hash")
    return docs.select(*ids, text_hash, measured(F.col(text), F.col(lang)).alias("_m")).select(*ids, "_m.*", "text_hash")


def limits(texts: DataFrame, family: str) -> DataFrame:
    """Per ``family`` and ``length``, the lowest and highest value allowed for each measure, and from how many ``texts``.

    A length with fewer than ``LEAST_PEERS`` texts also takes in those of the
    nearest lengths, step by step, until there are enough. Their entropies are
    moved by what is typical between the lengths: the medians, each replaced by
    the middle one of itself and its neighbours, so that a few odd texts do not
    set what is typical. Quartiles come from a sketch of bounded size.
    """
    sizes = texts.groupBy(family, "length").agg(F.count(F.lit(1)).alias("_size"), F.percentile_approx("entropy", 0.5, 2000).alias("_median"))
    lengths = Window.partitionBy(family).orderBy("length")
    down, up = ([F.lag("_median", sign * k).over(lengths) for k in (1, 2)] for sign in (1, -1))
    below, above = F.coalesce(down[0], 3 * up[0] - 2 * up[1]), F.coalesce(up[0], 3 * down[0] - 2 * down[1])  # the ends go on as their neighbours do
    middle = F.when(below.isNotNull() & above.isNotNull(), F.sort_array(F.array(below, "_median", above))[1]).otherwise(F.col("_median"))
    sizes = staged(sizes.select(family, "length", "_size", middle.alias("_typical")), "lengths")

    pairs = sizes.join(sizes.select(family, F.col("length").alias("_judged"), F.col("_typical").alias("_wanted")), family)
    pairs = pairs.withColumn("_steps", F.abs(F.col("length") - F.col("_judged")))
    nearer = Window.partitionBy(family, "_judged").orderBy("_steps").rangeBetween(Window.unboundedPreceding, -1)
    pairs = pairs.withColumn("_nearer", F.coalesce(F.sum("_size").over(nearer), F.lit(0))).where(F.col("_nearer") < LEAST_PEERS)
    key = F.concat_ws("/", family, "length").alias("_key")
    judged = F.struct(F.col("_judged").alias("length"), (F.col("_wanted") - F.col("_typical")).alias("moved"))
    heard = staged(pairs.groupBy(key).agg(F.max("_size").alias("_size"), F.collect_list(judged).alias("_judged")), "judged")
    heard = with_group(texts.select(family, *MEASURES, key), heard, "_key", "_size", texts.count())
    heard = heard.select(family, *MEASURES, F.explode("_judged").alias("_judged")).withColumn("entropy", F.col("entropy") + F.col("_judged.moved"))

    found = []
    for name, reaches in REACH.items():
        q = F.percentile_approx(name, F.array(F.lit(0.25), F.lit(0.75)), 2000)
        below, above = (F.greatest(reach * (q[1] - q[0]), F.lit(least)) for reach, least in reaches)
        found += [(q[0] - below).alias(f"{name}_low"), (q[1] + above).alias(f"{name}_high")]
    return heard.groupBy(family, F.col("_judged.length").alias("length")).agg(F.count(F.lit(1)).alias("n_texts"), *found)


def bands(rows: DataFrame) -> DataFrame:
    """Per ``group``, how many rows there are and the lowest and highest value allowed for each measure.

    Each distinct text that passes the base rule counts once. A language with
    too few of them is judged by all texts of its script, except by characters
    per token, which differ between languages.
    """
    sound = rows.where(~base_failed())
    texts = sound.groupBy("language", "script", "length", "text_hash").agg(*[F.min(m).alias(m) for m in MEASURES])
    texts = staged(texts, "distinct_texts")
    own, wide = limits(texts, "language").alias("own"), limits(texts, "script").alias("wide")
    groups = sound.groupBy("group", "language", "script", "length").agg(F.count(F.lit(1)).alias("_size"))
    groups = groups.join(own, ["language", "length"]).join(wide, ["script", "length"])
    rare = (F.col("own.n_texts") < LEAST_PEERS) & (F.col("wide.n_texts") >= LEAST_PEERS)
    found = []
    for limit in (f"{m}_{end}" for m in MEASURES for end in ("low", "high")):
        of_script = F.lit(None) if limit.startswith("chars_per_token") else F.col(f"wide.{limit}")
        found.append(F.when(rare, of_script).otherwise(F.col(f"own.{limit}")).alias(limit))
    return groups.select("group", "_size", *found)


def base_failed() -> Column:
    """Too few words, or too many inside repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > REPEAT_PERCENT * F.col("n_words"))


def quality_verdicts(docs: DataFrame, ids: Sequence[str] = ("doc_id",), text: str = "text", lang: str = "lang", model: str | None = None) -> DataFrame:
    """One row per row of ``docs``: the id columns, ``COUNTS``, ``base_failed``, ``kept`` and ``MEASURES``.

    A row stays if it passes the base rule and all its measures lie in the bands
    of its ``peers``, the texts of its language of about its length. Null texts
    count as empty and fail. An empty table gives an empty result.
    """
    group = F.concat_ws("/", "language", "script", "length").alias("group")
    rows = staged(fertility(docs, ids, text, lang, model).select("*", group), "fertility")
    judged = with_group(rows, staged(bands(rows), "bands"), "group", "_size", rows.count())
    fits = F.lit(True)
    for name in MEASURES:
        fits &= F.coalesce(F.col(name).between(F.col(f"{name}_low"), F.col(f"{name}_high")), F.lit(True))
    peers = F.concat_ws("/", "language", "length").alias("peers")
    return judged.select(*ids, *COUNTS, base_failed().alias("base_failed"), (~base_failed() & fits).alias("kept"), *MEASURES, peers)
