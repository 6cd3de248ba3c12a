"""The trie of all conversations: which beginnings they share, and what sharing them would save.

A conversation becomes a path of turn digests. Paths are range-partitioned, so
the members of a node lie side by side and only nodes on the path where one
shard ends and the next begins are spread over several. Those nodes are the
skeleton. It is told from the first paths of the shards, kept as the depth that
each has in common with its neighbour, one small row a shard. Every shard
finishes its other nodes alone; of skeleton nodes it gives sums that only need
adding up. So a beginning that most conversations share costs one row a shard.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from churnlab.llm.groups import values, with_group
from churnlab.session import staged

#: Turns of a shard, on average.
SHARD_TURNS = 50_000
#: Bytes of a turn's digest.
DIGEST = 32

_FOUND = """_key binary, _parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long,
saved long, ends array<long>, _shard long"""


def turn_digest(role: Column, text: Column) -> Column:
    """SHA-256, in hex, of one turn."""
    return F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)


def paths(turns: DataFrame, conversations: DataFrame | None = None, cost: Column | None = None) -> DataFrame:
    """``(conv_id, _path, _costs)``: the digests of each conversation's turns in order, and what each turn costs."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    cost = (F.octet_length(text) if cost is None else cost).cast("long")
    turn = F.struct(F.col("turn").alias("at"), turn_digest(role, text).alias("digest"), cost.alias("cost"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("_turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    found = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("_turn")).alias("_turns"))
    return found.select("conv_id", F.unhex(F.array_join("_turns.digest", "")).alias("_path"), F.col("_turns.cost").alias("_costs"))


def common_turns(one: bytes, other: bytes) -> int:
    """How many turns two paths begin with together."""
    ends = range(DIGEST, min(len(one), len(other)) + 1, DIGEST)
    return next((at for at, end in enumerate(ends) if one[end - DIGEST : end] != other[end - DIGEST : end]), len(ends))


@F.arrow_udf(LongType())
def _shared(one: pa.Array, other: pa.Array) -> pa.Array:
    return pa.array([None if a is None else common_turns(a, b) for a, b in zip(values(one), values(other))], pa.int64())


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, cost: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the conversations that end at each.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; a null role or
    text is an empty one. Turns are ordered by ``turn``, nulls first, and by
    digest where that ties. ``conversations`` may name more ids (``conv_id``),
    also of conversations without turns. Turns without an id belong to no
    conversation and are left out. ``cost`` is what a turn costs, its UTF-8
    bytes by default.

    A node is a distinct beginning: its first ``depth`` turns; the root has
    none. Nodes: ``conv_id``, the smallest id of a conversation that begins so
    and, with ``depth``, the node's key; ``parent_conv_id`` (null for the root);
    ``n_convs``; ``n_children``; ``n_leaves``, the childless nodes of its
    subtree, itself included; ``saved``, what its subtree would save if every
    shared turn were paid once. Ends: ``conv_id`` and ``depth`` of the node,
    ``part`` and ``members``, ascending ids; a node has several parts, in order,
    only if its members lie in several shards. No conversations, no nodes.

    A conversation is one row of 40 bytes a turn.
    """
    rows = staged(paths(turns, conversations, cost), "paths")
    size = rows.agg(F.sum(F.size("_costs") + 1)).first()[0] or 0
    shards = 1 + size // SHARD_TURNS
    rows = staged(rows.repartitionByRange(shards, "_path", "conv_id").withColumn("_shard", F.spark_partition_id().cast("long")), "shards")

    one, whole = F.struct("_path", "conv_id"), Window.orderBy("_shard")  # one row a shard
    borders = rows.groupBy("_shard").agg(F.min(one)["_path"].alias("_first"), F.max(one)["_path"].alias("_last"))
    borders = staged(borders.select("_shard", "_first", F.lag("_last").over(whole).alias("_before")).select("_shard", _shared("_before", "_first").alias("_in")), "skeleton")
    skeleton = borders.select("_shard", F.coalesce("_in", F.lit(-1)).alias("_in"), F.coalesce(F.lead("_in").over(whole), F.lit(-1)).alias("_out"))
    found = rows.join(F.broadcast(skeleton), "_shard").groupBy("_shard").applyInArrow(_shard_nodes, _FOUND)
    found = staged(found, "nodes")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")]
    spread = found.where("_key is not null").groupBy("_key").agg(
        F.first("_parent").alias("_parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *sums)
    spread = staged(spread, "skeleton_nodes")
    own = [F.col(c) for c in ("depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved")]
    alone = found.where("_key is null")
    hanging = alone.where("_parent is not null").select("_parent", *own).unionByName(
        spread.where("_parent is not null").withColumn("parent_conv_id", F.lit(None).cast("long")).select("_parent", *own))
    parents = spread.where("n_children > 0").select(F.col("_key").alias("_parent"), F.col("conv_id").alias("_least"), F.col("n_children").alias("_size"))
    hung = with_group(hanging.drop("parent_conv_id"), parents, "_parent", "_size", hanging.count()).withColumnRenamed("_least", "parent_conv_id")
    roots = alone.where("_parent is null").select(*own).unionByName(
        spread.where("_parent is null").withColumn("parent_conv_id", F.lit(None).cast("long")).select(*own))
    nodes = roots.unionByName(hung.select(*own))

    ended = found.where(F.size("ends") > 0)
    ends = ended.where("_key is null").select("conv_id", "depth", F.col("_shard").alias("part"), F.col("ends").alias("members"))
    parts = ended.where("_key is not null").select("_key", F.col("_shard").alias("part"), F.col("ends").alias("members"))
    return nodes, ends.unionByName(parts.join(spread.select("_key", "conv_id", "depth"), "_key").select("conv_id", "depth", "part", "members"))


def _shard_nodes(rows: pa.Table) -> pa.Table:
    """The nodes on the paths of one shard; ``_key`` is set where other shards have members too, ``_parent`` where they have some of the parent."""
    rows = rows.sort_by([("_path", "ascending"), ("conv_id", "ascending")])
    shard, into, out = (rows[c][0].as_py() for c in ("_shard", "_in", "_out"))
    parent, depth, cost, ends = [-1], [0], [0], [[]]
    here, before, first = [0], b"", []  # the nodes on the current path and on the first one
    for conv, path, costs in zip(*(values(rows[c]) for c in ("conv_id", "_path", "_costs"))):
        del here[common_turns(before, path) + 1 :]
        for at in range(len(here), len(costs) + 1):
            here.append(len(parent))
            parent.append(here[-2])
            depth.append(at)
            cost.append(costs[at - 1])
            ends.append([])
        ends[here[-1]].append(conv)
        first, before = first or list(here), path

    began, over = set(first[: into + 1]), set(here[: out + 1])  # nodes with members in earlier and in later shards
    size = len(parent)
    convs, least = [len(e) for e in ends], [min(e, default=None) for e in ends]
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for i in reversed(range(size)):  # children come after their parents
        new = i not in began
        saved[i] += cost[i] * (convs[i] - new)
        if not leaves[i] and i not in over and not children[i]:
            leaves[i] = 1
        if i:
            up = parent[i]
            convs[up] += convs[i]
            children[up] += new
            leaves[up] += leaves[i]
            saved[up] += saved[i]
            least[up] = least[i] if least[up] is None else min(least[up], least[i])

    spread = began | over
    keys = dict(_keys(rows["_path"][0].as_py(), first[: into + 1])) | dict(_keys(before, here[: out + 1]))
    known = [None if i == 0 or p in spread else least[p] for i, p in enumerate(parent)]
    return pa.table([
        pa.array([keys.get(i) for i in range(size)], pa.binary()), pa.array([keys.get(p) for p in parent], pa.binary()),
        pa.array(depth, pa.int64()), pa.array(least, pa.int64()), pa.array(known, pa.int64()), pa.array(convs, pa.int64()),
        pa.array(children, pa.int64()), pa.array(leaves, pa.int64()), pa.array(saved, pa.int64()), pa.array(ends, pa.list_(pa.int64())),
        pa.array([shard] * size, pa.int64()),
    ], names=[c.split()[0] for c in _FOUND.replace("\n", " ").split(",")])


def _keys(path: bytes, nodes: Sequence[int]) -> Iterator[tuple[int, bytes]]:
    """A digest of the beginning that each of the nodes on ``path`` stands for."""
    so_far = sha256()
    for depth, node in enumerate(nodes):
        if depth:
            so_far.update(path[(depth - 1) * DIGEST : depth * DIGEST])
        yield node, so_far.digest()


def joined_digests(ends: DataFrame) -> DataFrame:
    """Per node of ``ends``: ``conv_id``, ``depth`` and ``ends_sha256``, the digest of its members' ids, joined by commas.

    The ids of a node are read in order, a part at a time, as a digest can't be put together from pieces.
    """
    ordered = ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "part")
    return ordered.mapInArrow(_digests, "conv_id long, depth long, ends_sha256 string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "depth", "ends_sha256"]
    node, state = None, None
    for batch in batches:
        done = []
        for conv, depth, members in zip(*(values(batch.column(c)) for c in ("conv_id", "depth", "members"))):
            text = ",".join(map(str, members)).encode()
            if (conv, depth) == node:
                state.update(b"," + text)
                continue
            if node:
                done.append((*node, state.hexdigest()))
            node, state = (conv, depth), sha256(text)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, state.hexdigest())], names)
