"""Merkle manifests against a plain recursive version."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from churnlab.llm import merkle


def digest(text):
    return sha256(text.encode()).hexdigest()


def plain_leaf(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(leaves):
    """Root and, per leaf, the text of its proof."""
    proofs, at, nodes = [""] * len(leaves), list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            run = place // 16 * 16
            proofs[leaf] += "".join(n for i, n in enumerate(nodes[run : run + 16], run) if i != place)
            at[leaf] = place // 16
        nodes = [digest("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], proofs


def plain_manifest(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row["source"], []).append((row["doc_id"], plain_leaf(row["doc_id"], row["source"], row["text"])))
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = {n: plain_tree([leaf for _, leaf in sorted(groups[n])]) for n in names}
    root, tops = plain_tree([trees[n][0] for n in names])
    found = [(doc_id, leaf, trees[n][0], root, trees[n][1][i] + top) for n, top in zip(names, tops) for i, (doc_id, leaf) in enumerate(sorted(groups[n]))]
    return sorted(found)


def manifest(docs):
    leaf = merkle.leaf_digest(F.col("doc_id"), F.col("source"), F.col("text"))
    rows = merkle.proofs(docs, leaf)
    rows = rows.withColumn("folded", merkle.folded(F.col("leaf"), F.col("proof")))
    return [tuple(r) for r in rows.select("doc_id", "leaf", "subroot", "root", merkle.proof_text(F.col("proof")), "folded").collect()]


SCHEMA = "doc_id long, source string, text string, `a.b` int, _place int"


def table(spark, rows):
    return spark.createDataFrame([(*r, 1, 2) for r in rows], SCHEMA)


def test_proofs_equal_a_plain_tree(spark, monkeypatch):
    # Chunks of 16 leaves, so that the trees of this small table reach several levels beyond a chunk.
    monkeypatch.setattr(merkle, "CHUNK_LEVELS", 1)
    monkeypatch.setattr(merkle, "CHUNK_BITS", 4)
    sizes = {"hot": 700, "é": 17, "z": 16, None: 5, "one": 1, "": 2} | {f"s{i:02}": 1 for i in range(20)}
    names = [n for n, size in sizes.items() for _ in range(size)]
    rows = [((i * 7919) % 1009, n, None if i % 50 == 0 else f"Text {i} ñ") for i, n in enumerate(names)]
    expected = plain_manifest([dict(zip(("doc_id", "source", "text"), r)) for r in rows])
    found = sorted(manifest(table(spark, rows)))
    assert [r[:5] for r in found] == expected
    assert all(r[5] == r[3] for r in found)


def test_production_chunks_equal_a_plain_tree(spark):
    rows = [(i, "hot" if i < 5000 else "small", str(i)) for i in range(5300)]
    expected = plain_manifest([dict(zip(("doc_id", "source", "text"), r)) for r in rows])
    assert sorted(r[:5] for r in manifest(table(spark, rows))) == expected


def test_a_changed_row_leads_to_another_root(spark):
    docs = table(spark, [(i, "a", "Text") for i in range(40)])
    other = merkle.leaf_digest(F.col("doc_id"), F.col("source"), F.lower("text")).alias("other")
    rows = merkle.proofs(docs.withColumn("other", other), merkle.leaf_digest(F.col("doc_id"), F.col("source"), F.col("text")), keep=["other"])
    assert rows.where(merkle.folded(F.col("other"), F.col("proof")) == F.col("root")).count() == 0


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(1, "a", "x"), (1, "a", "x")], [(None, "a", "x"), (2, "a", "")]])
def test_small_and_odd_tables(spark, rows):
    found = manifest(table(spark, rows))
    assert len(found) == len(rows)
    assert all(r[5] == r[3] for r in found)
    if len(rows) == 1:
        assert found[0][1] == found[0][2] == found[0][3] and found[0][4] == ""
