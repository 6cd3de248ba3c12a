"""Near duplicates by SimHash: documents whose 64-bit fingerprints differ in few bits, linked transitively.

Two fingerprints that differ in at most three bits agree in at least five of
their eight bytes. The inverted index lists fingerprints under four bytes at
fixed positions. Its fourteen position sets are the planes of a cube whose
corners are the byte positions: any three positions lie outside exactly one of
them, so every pair to be found meets in some list. In a list the shared
positional bytes of each pair are tallied, pairs below five are dropped, and
the rest are verified bit by bit. Lists hold distinct fingerprints, and a list
gives at most one link per member, never all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.functions.graph import components
from churnlab.llm.groups import as_row, values, with_group
from churnlab.session import staged

SHINGLE_WORDS = 3
MAX_BITS = 3
BYTES = 8
HASH_SEED = 42
#: Shingles hashed at a time, so that a very long text needs little memory beside itself.
HASHED_AT_ONCE = 1 << 16
#: Byte positions of the index lists.
PLANES = [p for p in combinations(range(BYTES), 4) if p[0] ^ p[1] ^ p[2] ^ p[3] == 0]
#: Members of a list that are compared as one square; longer lists are first dealt by a further byte.
SQUARE = 512


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of ``text`` as a signed 64-bit number; zero without words.

    A-Z are lower-cased and words end at ASCII white space. A bit is one if it
    is set in over half of the shingles' XXH64 hashes; repeats count.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words), initial=0))
    shingles = max(1, len(words) - width + 1)
    votes = np.zeros(64, np.int64)
    for at in range(0, shingles, HASHED_AT_ONCE):
        upto = min(shingles, at + HASHED_AT_ONCE)
        last = ends[min(at + width, len(words)) : upto + width]
        hashes = np.array([xxhash.xxh64_intdigest(line[a : b - 1], HASH_SEED) for a, b in zip(ends[at:upto], last)], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > shingles).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, ids: Sequence[str] = ("doc_id",), text: str = "text", width: int = SHINGLE_WORDS) -> DataFrame:
    """The id columns and ``fingerprint`` (long) of every row."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, width) for t in values(texts)], pa.int64())

    return docs.select(*ids, simhash(F.col(text)).alias("fingerprint"))


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of ``a`` and ``b``; ``root`` points every member to its set's least member."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if not (apart := low < high).any():
            return
        np.minimum.at(root, high[apart], low[apart])
        while (up := root[root] != root).any():
            root[up] = root[root[up]]


def _close(x: np.ndarray, y: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs that share enough positional bytes and then differ in at most ``max_bits`` bits."""
    apart = x[:, None] ^ y[None, :]
    shared = np.zeros(apart.shape, np.uint8)
    for k in range(BYTES):
        shared += (apart >> np.uint64(8 * k)) & np.uint64(255) == 0
    i, j = np.nonzero(shared >= BYTES - max_bits)
    near = np.bitwise_count(apart[i, j]) <= max_bits
    return i[near], j[near]


def _list_roots(members: np.ndarray, plane: int, max_bits: int) -> np.ndarray:
    """For each fingerprint of one index list, the position of the least one it is linked to inside the list."""
    root = np.arange(len(members))
    if len(members) <= SQUARE:
        _merge(root, *_close(members, members, max_bits))
        return root
    for k in set(range(BYTES)) - set(PLANES[plane]):  # every pair to be found shares a fifth byte, which is one of these
        byte = (members >> np.uint64(8 * k)) & np.uint64(255)
        order = np.argsort(byte, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(byte[order])) + 1):
            _deal(root, members, part, max_bits)
    return root


def _deal(root: np.ndarray, members: np.ndarray, part: np.ndarray, max_bits: int) -> None:
    """Link the close pairs among ``part`` of a list, square by square."""
    for r in range(0, len(part), SQUARE):
        for c in range(r, len(part), SQUARE):
            rows, cols = part[r : r + SQUARE], part[c : c + SQUARE]
            i, j = _close(members[rows], members[cols], max_bits)
            _merge(root, rows[i], cols[j])


def _links(batches: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Links of the lists in one sorted partition; a list may span batches."""

    def linked(plane, shared, member):
        new = np.flatnonzero((np.diff(shared) != 0) | (np.diff(plane) != 0)) + 1
        starts, ends = np.r_[0, new], np.r_[new, len(member)]
        a, b = [], []
        for s, e in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
            root = _list_roots(member[s:e].view(np.uint64), plane[s], max_bits)
            moved = np.flatnonzero(root != np.arange(e - s))
            a.append(member[s:e][moved])
            b.append(member[s:e][root[moved]])
        return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)} if a else {"a": [], "b": []}).astype("int64")

    held: list[tuple] = []
    for batch in batches:
        if not len(batch):
            continue
        now = tuple(batch[c].to_numpy() for c in ("plane", "shared", "member"))
        if held and (now[0][-1], now[1][-1]) == (held[0][0][-1], held[0][1][-1]):
            held.append(now)  # one list goes on through the whole batch
            continue
        rows = [np.concatenate(x) for x in zip(*held, now)]
        cut = np.flatnonzero((rows[1] != rows[1][-1]) | (rows[0] != rows[0][-1]))
        cut = cut[-1] + 1 if len(cut) else 0
        if cut:
            yield linked(*(x[:cut] for x in rows))
        held = [tuple(x[cut:] for x in rows)]
    if held:
        yield linked(*(np.concatenate(x) for x in zip(*held)))


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fingerprint`` values at most ``max_bits`` (up to 3) bits apart.

    Chains of links join what belongs together; not every close pair is listed.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the index finds pairs up to {MAX_BITS} bits apart, not {max_bits}")
    masks = [sum(255 << 8 * k for k in plane) for plane in PLANES]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    lists = F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("plane", "shared")
    index = distinct.select(lists, F.col("fingerprint").alias("member"))
    index = index.repartition("plane", "shared").sortWithinPartitions("plane", "shared", "member")
    return index.mapInPandas(lambda batches: _links(batches, max_bits), "a long, b long")


def near_copies(docs: DataFrame, ids: Sequence[str] = ("doc_id",), text: str = "text", width: int = SHINGLE_WORDS,
                max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs``: the id columns, ``fingerprint`` (long) and ``component``.

    ``component`` is a struct of the smallest ids reachable over links between
    fingerprints at most ``max_bits`` bits apart, the row's own included. Texts
    without words, nulls too, have fingerprint zero and link like any other.
    An empty table gives an empty result.
    """
    rows = staged(fingerprints(docs, ids, text, width), "fingerprints")
    distinct = staged(rows.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("_size"), F.min(as_row(*ids)).alias("_least")), "distinct")
    roots = components(fingerprint_links(distinct.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    linked = rooted.groupBy("root").agg(F.min("_least").alias("component"))
    groups = staged(rooted.join(linked, "root").select("fingerprint", "_size", "component"), "near_copies")
    return with_group(rows, groups, "fingerprint", "_size", rows.count()).select(*ids, "fingerprint", "component")
