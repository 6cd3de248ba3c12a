"""SentencePiece encoding and decoding of whole texts, giant ones by a parallel max-plus scan.

A giant text is cut into chunks that are encoded apart. What crosses a cut is a
boundary state: either no piece does, as before a word, or it is one of the few
pieces that hold the character before the cut. For each chunk, a matrix over
the states at its two cuts holds 0 where the chunk can be encoded between them
and minus infinity where it cannot. Max-plus products of the matrices are
associative, so they are combined in any grouping; the best path through the
products fixes the state at every cut, and then each chunk is encoded on its own.

Merge-based encodings have this property: a sequence of pieces is the encoding
of a text if and only if each two neighbours encode to themselves. Chunks share
the piece on their cut, so every two neighbours lie in one chunk, and the ids
are those that the library gives for the text in one go.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.llm.groups import values
from churnlab.llm.pieces import SPACE, Pieces, read_model
from churnlab.llm.rows import quoted
from churnlab.session import staged

#: Texts above this many characters are cut into chunks of about this size.
CHUNK = 1 << 15
#: How far behind its place a cut looks for the start of a word.
LOOK = 256
FREE = (0, 0)  # the state of a cut that no piece crosses


def cut(text: str, chunk: int, margin: int) -> Iterator[tuple[int, str, int, int]]:
    """``(number, part, before, after)`` for each chunk of an encoder's input.

    ``part`` has ``before`` characters of the chunk before it and ``after`` of
    the next one; both are 0 at a cut before a word, as nothing crosses it.
    """
    places, at = [(0, True)], chunk
    while at < len(text):
        word = next((p for p in range(at, min(at + LOOK, len(text))) if text[p] == " " != text[p - 1]), None)
        places.append((at if word is None else word, word is not None))
        at = places[-1][0] + chunk
    places.append((len(text), True))
    for k, ((a, free_a), (b, free_b)) in enumerate(zip(places, places[1:])):
        before, after = (0 if free_a else min(margin, a)), (0 if free_b else min(margin, len(text) - b))
        yield k, text[a - before : b + after], before, after


def states(text: str, place: int, pieces: Pieces) -> list[tuple[int, int]]:
    """``(back, on)``: pieces that hold the character before ``place`` and reach ``on`` characters behind it."""
    longest = pieces.longest
    found = ((back, on) for back in range(1, min(longest, place) + 1) for on in range(min(longest - back, len(text) - place) + 1))
    return [s for s in found if sum(s) == 1 or text[place - s[0] : place + s[1]].replace(" ", SPACE) in pieces.pieces]


def between(part: str, before: int, after: int, left: tuple[int, int], right: tuple[int, int]) -> str:
    """The text from the start of the piece on the left cut to the end of the piece on the right one."""
    return part[before - left[0] : len(part) - after + right[1]]


def transfers(part: str, before: int, after: int, pieces: Pieces) -> list[tuple[int, int, int, int]]:
    """The finite entries of a chunk's matrix, as left and right states."""
    end = len(part) - after
    lefts = states(part, before, pieces) if before else [FREE]
    rights = states(part, end, pieces) if after else [FREE]
    found = []
    for a in {s[0] for s in lefts}:
        for b in {s[1] for s in rights}:
            ids = pieces.part(between(part, before, after, (a, 0), (0, b))).tolist()
            for left in (s for s in lefts if s[0] == a):
                first = pieces.part(part[before - a : before + left[1]]).tolist()
                for right in (s for s in rights if s[1] == b):
                    last = pieces.part(part[end - right[0] : end + b]).tolist()
                    if ids[: len(first)] == first and ids[len(ids) - len(last) :] == last:
                        found.append((*left, *right))
    return found


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The max-plus product of two matrices."""
    return (a[:, :, None] + b[None, :, :]).max(axis=1)


def path(chunks: list[list[tuple[int, int, int, int]]]) -> list[tuple[int, int]]:
    """The state at each cut, ends included, on the best path through all chunks."""
    cuts = [sorted({t[:2] for t in chunks[0]})] + [sorted({t[2:] for t in c}) for c in chunks]
    totals = [np.zeros((1, len(cuts[0])))]
    matrices = []
    for left, right, entries in zip(cuts, cuts[1:], chunks):
        m = np.full((len(left), len(right)), -np.inf)
        for t in entries:
            if t[:2] in left:
                m[left.index(t[:2]), right.index(t[2:])] = 0
        matrices.append(m)
        totals.append(product(totals[-1], m))
    at = int(totals[-1][0].argmax())
    best = [cuts[-1][at]]
    for total, m, states_here in zip(totals[-2::-1], matrices[::-1], cuts[-2::-1]):
        at = int((total[0] + m[:, at]).argmax())
        best.append(states_here[at])
    return best[::-1]


def _cut_texts(batches: Iterator[pd.DataFrame], chunk: int, proto: bytes) -> Iterator[pd.DataFrame]:
    margin = Pieces.load(proto).longest
    for batch in batches:
        for row, text in zip(batch["_row"], batch["_whole"]):
            for k, part, before, after in cut(" " + text.replace(SPACE, " "), chunk, margin):
                yield pd.DataFrame([(row, k, part, before, after)], columns=["_row", "k", "part", "before", "after"])


def _fixed(of_text: pd.DataFrame) -> pd.DataFrame:
    """States at both cuts of every chunk of one text."""
    of_text = of_text.sort_values("k")
    best = path([[tuple(map(int, t)) for t in c] for c in of_text["entries"]])
    return pd.DataFrame({"_row": of_text["_row"], "k": of_text["k"], "states": [[*a, *b] for a, b in zip(best, best[1:])]})


def joined(parts: Iterable[bytes]) -> tuple[pa.Buffer, np.ndarray]:
    """All parts in one buffer, which is the only place that holds them, and where each one ends in it."""
    flat, ends = bytearray(), [0]
    for part in parts:
        flat += part
        ends.append(len(flat))
    return pa.py_buffer(flat), np.array(ends)


def id_lists(ids: Iterable[np.ndarray]) -> pa.Array:
    """The ids of several texts as one Arrow column."""
    flat, ends = joined(of_text.tobytes() for of_text in ids)
    ends = (ends // 4).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, flat]))


def strings(texts: Iterable[str]) -> pa.Array:
    """Several texts as one Arrow column."""
    flat, ends = joined(text.encode() for text in texts)
    return pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends.astype(np.int32)), flat)


def encode_giants(texts: DataFrame, proto: bytes, chunk: int = CHUNK) -> DataFrame:
    """``_row`` and ``ids`` for texts (``_row``, ``_whole``) that are cut into chunks."""

    @F.pandas_udf("array<array<int>>")
    def entries(parts: pd.Series, before: pd.Series, after: pd.Series) -> pd.Series:
        pieces = Pieces.load(proto)
        return pd.Series([transfers(*x, pieces) for x in zip(parts, before, after)])

    @F.arrow_udf("array<int>")
    def encoded(parts: pa.Array, before: pa.Array, after: pa.Array, at: pa.Array) -> pa.Array:
        pieces = Pieces.load(proto)

        def own(part, b, a, states):
            back, on, back_next, on_next = states
            ids = pieces.part(between(part, b, a, (back, on), (back_next, on_next)))
            shared = len(pieces.part(part[b - back : b + on])) if back else 0  # the chunk before has this piece
            return ids[shared:]

        return id_lists(map(own, *map(values, (parts, before, after, at))))

    chunks = texts.mapInPandas(partial(_cut_texts, chunk=chunk, proto=proto), "_row long, k int, part string, before int, after int")
    chunks = staged(chunks.repartition("_row", "k"), "chunks")
    matrices = chunks.select("_row", "k", entries("part", "before", "after").alias("entries"))
    fixed = matrices.groupBy("_row").applyInPandas(_fixed, "_row long, k int, states array<int>")
    done = chunks.join(fixed, ["_row", "k"]).select("_row", F.struct("k", encoded("part", "before", "after", "states").alias("ids")).alias("of"))
    return done.groupBy("_row").agg(F.flatten(F.transform(F.array_sort(F.collect_list("of")), lambda x: x["ids"])).alias("ids"))


def encoded(docs: DataFrame, model: str | None = None, text: str = "text", out: str = "piece_ids", chunk: int = CHUNK) -> DataFrame:
    """All rows and columns of ``docs`` plus ``out``, the ids of the whole text; none for a null or empty one.

    Rows need no unique id. An empty table gives an empty result. A text of over ``chunk`` characters is spread over several tasks.
    """
    proto = read_model(model)

    @F.arrow_udf("array<int>")
    def whole(texts: pa.Array) -> pa.Array:
        pieces = Pieces.load(proto)
        return id_lists(map(pieces.ids, values(texts)))

    giant = F.coalesce(F.char_length(text), F.lit(0)) > chunk
    short = docs.where(~giant).withColumn(out, whole(F.col(text)))
    long = staged(docs.where(giant).select(F.struct("*").alias("_doc"), F.monotonically_increasing_id().alias("_row"), F.col(text).alias("_whole")), "giants")
    ids = encode_giants(long.select("_row", "_whole"), proto, chunk)
    names = [c for c in docs.columns if c != out]
    return short.select(*map(quoted, names), out).unionByName(long.join(ids, "_row").select(*[F.col("_doc")[c].alias(c) for c in names], F.col("ids").alias(out)))


def decoded(rows: DataFrame, model: str | None = None, ids: str = "piece_ids", out: str = "decoded") -> DataFrame:
    """All columns of ``rows`` plus ``out``, the text that the ids stand for; empty for null."""
    proto = read_model(model)

    @F.arrow_udf("string")
    def text_of(lists: pa.Array) -> pa.Array:
        pieces = Pieces.load(proto)
        return strings(pieces.text(row.values.to_numpy().tolist()) for row in lists)

    # Decoding straight after encoding would put both in one call and encode every text twice.
    return rows.withColumn(out, text_of(F.coalesce(F.col(ids), F.array().cast("array<int>"))))
