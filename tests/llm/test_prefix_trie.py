"""The conversation trie against a plain one. All turns here are made up for the test."""

import random
from hashlib import sha256

import pytest

from churnlab.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, `a.b` int, _path int"


def plain_trie(convs):
    """Rows (conv_id, depth, parent, convs, children, leaves, saved, ends) of the trie of ``{id: [(role, text)]}``."""
    prefixes = {tuple(c[:d]) for c in convs.values() for d in range(len(c) + 1)}
    members = {p: [i for i, c in convs.items() if tuple(c[: len(p)]) == p] for p in prefixes}
    rows = []
    for p in prefixes:
        below = [q for q in prefixes if q[: len(p)] == p]
        leaves = [q for q in below if not any(len(r) == len(q) + 1 and r[: len(q)] == q for r in prefixes)]
        saved = sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in below if q)
        ends = ",".join(map(str, sorted(i for i in members[p] if len(convs[i]) == len(p))))
        rows.append((min(members[p]), len(p), min(members[p[:-1]]) if p else None, len(members[p]),
                     sum(len(q) == len(p) + 1 for q in below), len(leaves), saved, sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def found_trie(spark, convs, extra=()):
    turns = [(i, t, role, text, 1, 1) for i, c in convs.items() for t, (role, text) in enumerate(c)] + list(extra)
    random.Random(1).shuffle(turns)
    ids = spark.createDataFrame([(i,) for i in convs], "conv_id long")
    nodes, ends = trie.prefix_trie(spark.createDataFrame(turns, SCHEMA), ids)
    digests = {(r[0], r[1]): r[2] for r in trie.joined_digests(ends).collect()}
    names = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved")
    rows = [tuple(r) for r in nodes.select(*names).collect()]
    return sorted([(*r, digests.get(r[:2], sha256().hexdigest())) for r in rows], key=str)


@pytest.mark.parametrize("shard_turns", [3, 40, 50_000])
def test_equals_a_plain_trie(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(trie, "SHARD_TURNS", shard_turns)
    draw = random.Random(shard_turns)
    convs = {i: [(draw.choice(["user", "assistant"]), draw.choice(["a", "é", ""])) for _ in range(draw.choice([0, 1, 2, 3, 4, 9]))]
             for i in range(60)}
    convs |= {i: [("user", "same"), ("assistant", "reply")] for i in range(60, 110)}  # a large group of equal conversations
    assert found_trie(spark, convs) == plain_trie(convs)


def test_null_role_and_text_are_empty_and_turns_without_id_left_out(spark):
    convs = {4: [("", ""), ("user", "x")], 7: [("", "")]}
    rows = [(5, None, None, None, 1, 1), (5, 0, "user", "x", 1, 1), (None, 0, "user", "y", 1, 1)]
    assert found_trie(spark, {5: []} | convs, rows) == plain_trie(convs | {5: convs[4]})


def test_tables_without_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert trie.prefix_trie(none)[0].collect() == []
    nodes, ends = trie.prefix_trie(none, spark.createDataFrame([(3,), (2,)], "conv_id long"))
    assert [tuple(r) for r in nodes.collect()] == [(0, 2, None, 2, 0, 1, 0)]
    assert [tuple(r) for r in trie.joined_digests(ends).collect()] == [(2, 0, sha256(b"2,3").hexdigest())]
