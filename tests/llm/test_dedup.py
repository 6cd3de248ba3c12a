"""Exact and near duplicates against brute force. All texts are made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from churnlab.functions.graph import components
from churnlab.llm.exact_dedup import exact_copies
from churnlab.llm.simhash import PLANES, SQUARE, _list_roots, fingerprint, fingerprint_links, near_copies

ODD = [None, "", " \n", "a b", "ab", "a  b", "é x", "é x", "AB", "a\tb\x0b", "x" * 50_000, "x " * 50_000]


@pytest.fixture
def odd_docs(spark):
    rows = [(i, t, "kept") for i, t in enumerate(ODD * 3)] + [(100, "alone", None), (101, "Alone", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string")


def test_exact_copies_equal_brute_force(odd_docs):
    rows = [(r.doc_id, r.text or "") for r in odd_docs.collect()]
    plain = {i: re.sub(r"[\x20\x09-\x0D]", "", t) for i, t in rows}
    got = {r.doc_id: r for r in exact_copies(odd_docs).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        group = [(-len(t), j) for j, t in rows if plain[j] == plain[i]]
        assert (got[i].keep.doc_id, got[i].group_size, got[i].kept) == (min(group)[1], len(group), min(group)[1] == i)
        assert got[i].text_sha256 == hashlib.sha256(plain[i].encode()).hexdigest()


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert exact_copies(none).count() == near_copies(none).count() == 0


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_follows_its_definition():
    rng = random.Random(1)
    texts = [*ODD, "one", "One TWO", "É é É é", *(" ".join(rng.choices("ab cd É\x1cé f\x85g hij".split(" "), k=k)) for k in range(1, 40))]
    assert [fingerprint(t) % 2**64 for t in texts] == [slow_fingerprint(t) for t in texts]


def slow_roots(values):
    root = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if ((a ^ b) & (2**64 - 1)).bit_count() <= 3 and root[a] > root[b]:
                    root[a], changed = root[b], True
    return root


def near_values(rng, centres, each, flips):
    out = set()
    for _ in range(centres):
        value = rng.getrandbits(64)
        for _ in range(each):
            for _ in range(rng.randint(0, flips)):
                value ^= 1 << rng.randrange(64)
            out.add(value - (1 << 64) if value >> 63 else value)
    return sorted(out)


def test_links_find_every_component(spark):
    values = near_values(random.Random(2), 12, 12, 5)
    links = fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    found = {v: v for v in values} | {r.node: r.root for r in components(links).collect()}
    assert found == slow_roots(values)


def test_long_list_is_linked_like_a_short_one():
    """A list longer than one square takes the way over a further shared byte."""
    rng = np.random.default_rng(3)
    members = np.unique(rng.integers(0, 1 << 14, 3 * SQUARE).astype(np.uint64) * np.uint64(5))
    plane = next(i for i, p in enumerate(PLANES) if not {0, 1, 2} & set(p))
    root = _list_roots(members, plane, 3)
    close = np.bitwise_count(members[:, None] ^ members[None, :]) <= 3
    want = np.arange(len(members))
    while True:
        lower = np.where(close, want[None, :], len(members)).min(axis=1)
        if (lower == want).all():
            break
        want = lower
    assert (root == want).all()


def test_components_of_chains_and_hubs(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, k) for k in range(200, 260)] + [(7, 7)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 61)} | {k: 100 for k in range(200, 260)}


def test_near_copies_share_a_component(odd_docs):
    got = {r.doc_id: r.component.doc_id for r in near_copies(odd_docs).collect()}
    prints = {r.doc_id: slow_fingerprint(r.text) for r in odd_docs.collect()}
    signed = {i: p - (1 << 64) if p >> 63 else p for i, p in prints.items()}
    roots = slow_roots(sorted(set(signed.values())))
    for i in prints:
        assert got[i] == min(j for j in prints if roots[signed[j]] == roots[signed[i]])
