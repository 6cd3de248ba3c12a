"""A Merkle manifest of a dataset, with a membership proof for every row.

Rows are the leaves of one tree per group (a source, say), and the roots of the
groups are the leaves of one more tree. Every 16 neighbours are hashed into
their parent until one node is left. Whoever holds a row, its proof and the
root can tell whether the row is the one the manifest was made of.

Proofs are made for chunks of 4,096 leaves at once. What a chunk cannot derive
from its own leaves are the neighbours of its ancestors, and all its proofs
need the same ones. They are handed down the tree, each parent giving its
children its own missing nodes and their neighbours, and reach the chunk as one
row. The chunk derives the nodes inside it once and writes its proofs.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnlab.llm.groups import with_group
from churnlab.llm.mixing import source_key
from churnlab.llm.running import running_totals
from churnlab.session import staged

#: Nodes hashed into one parent, as a power of two, and the levels inside a chunk.
FAN_BITS, CHUNK_LEVELS = 4, 3
FAN = 1 << FAN_BITS
CHUNK_BITS = FAN_BITS * CHUNK_LEVELS
#: Hex digits of a digest.
DIGITS = 64

PROOF = "array<struct<left: string, right: string>>"


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of the values one after another: each as its UTF-8 length, a colon and its text; null as a dash."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf digest and a proof."""
    return F.aggregate(proof, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def proof_text(proof: Column) -> Column:
    """All digests of a proof in order, from the leaf's neighbours up."""
    return F.array_join(F.transform(proof, lambda beside: F.concat(beside["left"], beside["right"])), "")


def _parents(nodes: DataFrame) -> DataFrame:
    """The next level: ``_run`` holds the digests of a node's children one after another."""
    children = F.transform(F.sort_array(F.collect_list(F.struct("_place", "_digest"))), lambda n: n["_digest"])
    place, width = F.shiftright("_place", FAN_BITS), F.shiftright(F.col("_width") + (FAN - 1), FAN_BITS)
    runs = nodes.where("_width > 1").groupBy("_group", place.alias("_place"), width.alias("_width")).agg(F.array_join(children, "").alias("_run"))
    return staged(runs.withColumn("_digest", F.sha2("_run", 256)), "merkle_level")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The tables of nodes from the leaves up. A node that is alone on its level (``_width`` 1) is its group's root."""
    levels = [leaves]
    width = leaves.agg(F.max("_width")).first()[0] or 0
    while width > 1:
        levels.append(_parents(levels[-1]))
        width = (width + FAN - 1) >> FAN_BITS
    return levels


def _proofs(levels: list[DataFrame], lowest: int) -> DataFrame:
    """``(_group, _place, _proof)`` of every node of level ``lowest``, from the top down."""
    none = F.array().cast(PROOF)
    above = None
    for nodes in reversed(levels[lowest:]):
        run = F.col("_run") if "_run" in nodes.columns else F.lit(None).cast("string")
        nodes = nodes.withColumn("_run", run)
        found = nodes.where("_width = 1").select("_group", "_place", "_run", none.alias("_proof"))
        if above is not None:
            at = F.col("_place").bitwiseAND(F.lit(FAN - 1)).cast("int") * DIGITS
            left, right = F.substring("_above_run", F.lit(1), at), F.substring("_above_run", at + (DIGITS + 1), F.lit(FAN * DIGITS))
            proof = F.concat(F.array(F.struct(left.alias("left"), right.alias("right"))), "_above_proof")
            below = nodes.where("_width > 1").withColumn("_parent", F.shiftright("_place", FAN_BITS)).join(above, ["_group", "_parent"])
            found = found.unionByName(below.select("_group", "_place", "_run", proof.alias("_proof")))
        found = staged(found, "merkle_proofs")
        above = found.select("_group", F.col("_place").alias("_parent"), F.col("_run").alias("_above_run"), F.col("_proof").alias("_above_proof"))
    return found.drop("_run")


def _roots(levels: list[DataFrame]) -> DataFrame:
    """``(_group, _root)`` of every group."""
    roots = levels[0].where("_width = 1").select("_group", F.col("_digest").alias("_root"))
    for nodes in levels[1:]:
        roots = roots.unionByName(nodes.where("_width = 1").select("_group", F.col("_digest").alias("_root")))
    return staged(roots, "merkle_roots")


def _placed(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Leaves with their ``_place`` in the group, from 0."""
    return running_totals(leaves, "_group", order, upto="_place").withColumn("_place", F.col("_place") - 1)


def proofs(rows: DataFrame, leaf: Column, group: str = "source", order: Sequence[str] = ("doc_id",), keep: Sequence[str] = ()) -> DataFrame:
    """One row per row of ``rows``: the columns ``order`` and ``keep``, ``leaf``, ``subroot``, ``root`` and ``proof``.

    ``leaf`` is each row's digest, see :func:`leaf_digest`. Groups are ordered
    by name in UTF-8, null first; a null group is a group of its own. Rows of a
    group are ordered by ``order``, nulls first, and by digest where that ties,
    so rows that repeat get leaves side by side. ``proof`` holds, from the leaf
    up, the digests left and right of each node on the way to the root; a lone
    node has none. An empty table gives an empty result.
    """
    columns = list(dict.fromkeys([*order, *keep]))
    carried = F.struct(*[F.col(c) for c in columns]).alias("_kept")
    leaves = staged(rows.select(source_key(group).alias("_group"), *[F.col(c).alias(f"_by{i}") for i, c in enumerate(order)],
                                leaf.alias("_digest"), carried), "leaves")
    sizes = staged(leaves.groupBy("_group").agg(F.count(F.lit(1)).alias("_width")), "group_sizes")
    total = sizes.agg(F.sum("_width")).first()[0] or 0
    leaves = _placed(leaves, [*[f"_by{i}" for i in range(len(order))], "_digest"])
    leaves = staged(with_group(leaves, sizes, "_group", "_width", total).select("_group", "_place", "_width", "_digest", "_kept"), "placed_leaves")
    levels = _levels(leaves)

    groups = _roots(levels)
    tops = groups.select(F.lit("").alias("_group"), F.col("_group").alias("_name"), F.col("_root").alias("_digest"))
    tops = staged(_placed(tops, ["_name"]).withColumn("_width", F.lit(groups.count())), "placed_groups")
    top_levels = _levels(tops)
    root = _roots(top_levels).select("_root").first()
    names = tops.select(F.col("_name").alias("_group"), "_place", F.col("_digest").alias("_subroot"))
    top_proofs = _proofs(top_levels, 0).select("_place", F.col("_proof").alias("_top"))
    chunks_of = F.shiftright(F.col("_width") + ((1 << CHUNK_BITS) - 1), CHUNK_BITS)
    groups = names.join(top_proofs, "_place").drop("_place").join(sizes.select("_group", chunks_of.alias("_chunks")), "_group")
    groups = staged(groups, "group_proofs")

    whole = groups.where("_chunks = 1").select("_group", F.lit(0).cast("long").alias("_chunk"), F.array().cast(PROOF).alias("_proof"))
    if len(levels) > CHUNK_LEVELS + 1:
        parts = _proofs(levels, CHUNK_LEVELS).select("_group", F.col("_place").alias("_chunk"), "_proof")
        whole = whole.unionByName(parts.join(groups.where("_chunks > 1").select("_group"), "_group", "left_semi"))
    missing = with_group(whole, groups, "_group", "_chunks", groups.agg(F.sum("_chunks")).first()[0] or 0)
    missing = staged(missing.select("_group", "_chunk", "_subroot", F.when(F.col("_chunks") > 1, CHUNK_LEVELS).alias("_inside"), F.concat("_proof", "_top").alias("_above")), "missing_nodes")

    chunked = leaves.select("_group", F.shiftright("_place", CHUNK_BITS).alias("_chunk"), "_place", "_digest", "_kept")
    schema = StructType(chunked.select("_kept", F.col("_digest").alias("leaf"), F.lit("").alias("subroot"), F.lit(None).cast(PROOF).alias("proof")).schema.fields)
    made = chunked.groupBy("_group", "_chunk").cogroup(missing.groupBy("_group", "_chunk")).applyInArrow(_chunk_proofs, schema)
    return made.select("_kept.*", "leaf", "subroot", F.lit(root[0] if root else None).cast("string").alias("root"), "proof")


def _chunk_proofs(leaves: pa.Table, missing: pa.Table) -> pa.Table:
    """The proofs of one chunk's leaves, from its own nodes and the missing ones."""
    leaves = leaves.sort_by("_place")
    above = [(b["left"], b["right"]) for b in missing["_above"][0].as_py()]
    levels = missing["_inside"][0].as_py()  # null for a group that is one chunk: it ends at its root
    digests = leaves["_digest"].to_pylist()
    inside = []  # per level, the digests of each run of neighbours one after another
    nodes = digests
    while len(nodes) > 1 if levels is None else len(inside) < levels:
        runs = ["".join(nodes[i : i + FAN]) for i in range(0, len(nodes), FAN)]
        inside.append(runs)
        nodes = [sha256(run.encode()).hexdigest() for run in runs]
    lefts, rights = [], []
    for place in range(len(digests)):
        for runs in inside:
            place, at = place >> FAN_BITS, (place & (FAN - 1)) * DIGITS
            lefts.append(runs[place][:at])
            rights.append(runs[place][at + DIGITS :])
        for left, right in above:
            lefts.append(left)
            rights.append(right)
    depth = len(inside) + len(above)
    ends = pa.array(range(0, depth * len(digests) + 1, depth) if depth else [0] * (len(digests) + 1), pa.int32())
    proof = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(lefts, pa.string()), pa.array(rights, pa.string())], ["left", "right"]))
    subroot = pa.array([missing["_subroot"][0].as_py()] * len(digests), pa.string())
    return pa.table({"_kept": leaves["_kept"], "leaf": leaves["_digest"], "subroot": subroot, "proof": proof})
