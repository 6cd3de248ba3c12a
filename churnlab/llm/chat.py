"""Conversations as training text: windows of a token budget with a loss mask over the assistant's turns.

Prefix sums of the turns' tokens choose spans of whole turns that fit the
budget. Each window after a conversation's first begins with its system turn
and a limited number of earlier turns once more. What is repeated carries no
loss, so every assistant turn is a target exactly once.

A turn is written as ``<s>role``, a line break, its text and ``</s>``. Control
strings inside texts are broken up by an invisible character, which reading
takes out again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.llm.groups import values, with_group
from churnlab.llm.pieces import Pieces, read_model
from churnlab.llm.running import running_totals
from churnlab.session import staged

BEGIN, END = "<s>", "</s>"
#: Put into control strings after their first character; where it already stands there, once more.
BREAKER = "\u2060"
_REST = r"(/?s>|/?INST\]|<?/?SYS>>)"
_CONTROL = re.compile(rf"([<\[])({BREAKER}*){_REST}")
_BROKEN = re.compile(rf"([<\[]){BREAKER}({BREAKER}*){_REST}")
_TURN = re.compile(rf"{BEGIN}([^\n]*)\n(.*?){END}", re.DOTALL)

#: A longer conversation is dealt out in stretches of this many bytes, which are cut into windows side by side.
STRETCH = 1 << 20
#: How far before a stretch its first window may look back, in bytes a token.
BYTES_A_TOKEN = 8

WINDOW = """conv_id long, stretch long, number long, text string, n_repeated long, n_tokens long, loss array<struct<start: long, end: long>>"""


def escaped(text: str) -> str:
    """``text`` without control strings."""
    return _CONTROL.sub(rf"\1\2{BREAKER}\3", text)


def unescaped(text: str) -> str:
    """The text that :func:`escaped` was given."""
    return _BROKEN.sub(r"\1\2\3", text)


def written(role: str, text: str) -> tuple[str, int, int]:
    """A turn as it stands in a window, and where its text begins and ends there."""
    head = f"{BEGIN}{escaped(role).replace('%', '%25').replace(chr(10), '%0A')}\n"
    body = escaped(text)
    return head + body + END, len(head), len(head) + len(body)


def turns_of(window: str) -> list[tuple[str, str]]:
    """The roles and texts of a window."""
    return [(unescaped(role.replace("%0A", "\n").replace("%25", "%")), unescaped(text)) for role, text in _TURN.findall(window)]


def spans(costs: Sequence[int], again: int, system: bool, budget: int, history: int) -> Iterator[tuple[int, int, int]]:
    """Cut turns into windows: ``(first, start, end)``, where the turns from ``first`` to ``start`` are repeated ones.

    The first ``again`` turns were given before. A ``system`` turn, the very
    first, comes on top of each window that does not begin with it. Earlier
    turns make room for new ones. Only a turn that alone is over the budget,
    with the system turn, makes a window that exceeds it.
    """
    upto = np.concatenate([[0], np.cumsum(np.asarray(costs, np.int64))])
    start = again
    while start < len(costs):
        room = budget - (costs[0] if system and start else 0)
        oldest = max(upto[start] - history, upto[start + 1] - room)
        first = min(start, max(int(np.searchsorted(upto, oldest)), int(system and start > 0)))
        end = max(start + 1, int(np.searchsorted(upto, upto[first] + room, "right")) - 1)
        yield first, start, end
        start = end


def windows(turns: DataFrame, model: str | None = None, budget: int = 4096, history: int = 512) -> DataFrame:
    """The windows of all conversations.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; turns are
    ordered by ``turn``, nulls first, then by role and text. A null role or text
    is an empty one, and rows without an id form a conversation of their own.
    ``budget`` and ``history`` count tokens of the vocabulary file ``model``.

    One row per window: ``conv_id``; ``stretch`` and ``number``, which put the
    conversation's windows in order; ``text``; ``n_repeated``, how many turns at
    its beginning are repeated ones; ``n_tokens``; ``loss``, the places of the
    texts to learn, in code points. No turns, no windows.
    """
    text = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("_turn"), *text)
    size = F.octet_length("text") + F.octet_length("role") + 1
    sizes = rows.groupBy("conv_id").agg(F.sum(size).alias("_bytes"), F.count(F.lit(1)).alias("_size"))
    long = staged(sizes.where((F.col("_bytes") > STRETCH) & F.col("conv_id").isNotNull()), "long_conversations")
    columns = ["conv_id", "_stretch", "_again", "_turn", "role", "text"]
    whole = rows.withColumn("_stretch", F.lit(0).cast("long")).withColumn("_again", F.lit(False))
    if not long.isEmpty():
        whole = whole.join(long.select("conv_id"), "conv_id", "left_anti")
        whole = whole.select(columns).unionByName(_stretches(rows, long, size, history * BYTES_A_TOKEN).select(columns))
    order = ["conv_id", "_stretch", "_turn", "role", "text"]
    proto = read_model(model)
    ordered = whole.repartition("conv_id", "_stretch").sortWithinPartitions(*order)
    return ordered.mapInArrow(lambda batches: _windows(batches, proto, budget, history), WINDOW)


def _stretches(rows: DataFrame, long: DataFrame, size, context: int) -> DataFrame:
    """The turns of long conversations with their stretch, and once more where a later stretch repeats them."""
    total = long.agg(F.sum("_size")).first()[0]
    few = staged(with_group(rows, long, "conv_id", "_size", total).where("_size is not null"), "long_turns")
    few = running_totals(few, "conv_id", ["_turn", "role", "text"], size)
    begins = F.col("_upto") - size
    few = few.withColumn("_stretch", F.floor(begins / STRETCH)).withColumn("_again", F.lit(False))
    later = few.withColumn("_again", F.lit(True))
    near = later.where(F.floor((begins + context) / STRETCH) > F.col("_stretch")).withColumn("_stretch", F.col("_stretch") + 1)
    last = F.floor((F.col("_bytes") - 1) / STRETCH)
    first_near = F.when(F.floor((begins + context) / STRETCH) > 0, F.lit(2)).otherwise(F.lit(1)).cast("long")
    system = later.where((begins == 0) & (F.col("role") == "system") & (last >= first_near))
    system = system.withColumn("_stretch", F.explode(F.sequence(first_near, last)))
    return few.unionByName(near).unionByName(system)


def _rows(batches: Iterator[pa.RecordBatch], names: Sequence[str]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*(values(b.column(n)) for n in names)) for b in batches)


def _batches(rows: Iterator[tuple], schema: pa.Schema, chars: int = 1 << 22, text: int = 3) -> Iterator[pa.RecordBatch]:
    """Rows in batches of limited size; ``text`` is the place of the long column."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + len(row[text])
        if size > chars:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_WINDOW = pa.schema([("conv_id", pa.int64()), ("stretch", pa.int64()), ("number", pa.int64()), ("text", pa.string()), ("n_repeated", pa.int64()),
                     ("n_tokens", pa.int64()), ("loss", _SPANS)])


def _windows(batches: Iterator[pa.RecordBatch], proto: bytes, budget: int, history: int) -> Iterator[pa.RecordBatch]:
    pieces = Pieces.load(proto)

    def made() -> Iterator[tuple]:
        rows = _rows(batches, ["conv_id", "_stretch", "_again", "role", "text"])
        for (conv, stretch), group in groupby(rows, itemgetter(0, 1)):
            turns = [(again, role, *written(role, text)) for *_, again, role, text in group]
            costs = [len(pieces.ids(text)) for _, _, text, *_ in turns]
            system = turns[0][1] == "system"
            for number, (first, start, end) in enumerate(spans(costs, sum(t[0] for t in turns), system, budget, history)):
                chosen = [*([0] if system and start else []), *range(first, end)]
                loss, at = [], 0
                for i in chosen:
                    _, role, text, begin, stop = turns[i]
                    if i >= start and role == "assistant":
                        loss.append({"start": at + begin, "end": at + stop})
                    at += len(text)
                yield conv, stretch, number, "".join(turns[i][2] for i in chosen), len(chosen) - (end - start), sum(costs[i] for i in chosen), loss

    return _batches(made(), _WINDOW)


def read_back(formatted: DataFrame) -> DataFrame:
    """What the windows of each conversation say, to be held against the table they were made of.

    One row per conversation: ``conv_id``; ``n_turns``, each counted once;
    ``turns_sha256`` of role, line break, text, line break per turn;
    ``loss_chars`` and ``loss_sha256`` of all text to learn, as it was before
    formatting; ``formatted_chars`` of all windows. Windows are read one after
    another, as digests can't be put together from pieces.
    """
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "stretch", "number")
    return ordered.mapInArrow(_read_back, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fields = [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()),
              ("formatted_chars", pa.int64())]

    def made() -> Iterator[tuple]:
        for conv, group in groupby(_rows(batches, ["conv_id", "text", "n_repeated", "loss"]), itemgetter(0)):
            turns, learnt, n_turns, loss_chars, chars = sha256(), sha256(), 0, 0, 0
            for _, text, repeated, loss in group:
                fresh = turns_of(text)[repeated:]
                for role, said in fresh:
                    turns.update(f"{role}\n{said}\n".encode())
                for span in loss:
                    target = unescaped(text[span["start"] : span["end"]])
                    learnt.update(target.encode())
                    loss_chars += len(target)
                n_turns += len(fresh)
                chars += len(text)
            yield conv, n_turns, turns.hexdigest(), loss_chars, learnt.hexdigest(), chars

    return _batches(made(), pa.schema(fields), text=2)
