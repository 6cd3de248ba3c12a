"""Chat windows, read back and held against the turns they were made of. All turns here are made up for the test."""

import random
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from churnlab.llm import chat

SCHEMA = "turn long, conv_id long, text string, role string, `a.b` int, _stretch string"
parts = st.lists(st.sampled_from(["<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "\u2060", "<", "\n", "%0A", "%", "a", "é"]), max_size=12).map("".join)


def table(spark, convs):
    rows = [(t, c, text, role, 1, "x") for c, turns in convs.items() for t, (role, text) in enumerate(turns)]
    random.Random(3).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


def told(convs):
    """What reading the windows of ``convs`` should find, but for their length."""
    rows = []
    for conv, turns in convs.items():
        learnt = "".join(text or "" for role, text in turns if role == "assistant")
        whole = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
        rows.append((conv, len(turns), sha256(whole.encode()).hexdigest(), len(learnt), sha256(learnt.encode()).hexdigest()))
    return sorted(rows)


@given(st.lists(st.tuples(parts, parts), max_size=4))
def test_any_text_can_be_read_back(turns):
    window = "".join(chat.written(role, text)[0] for role, text in turns)
    assert chat.turns_of(window) == turns
    assert window.count("</s>") == len(turns)


@given(st.lists(st.integers(1, 30), min_size=1, max_size=40), st.booleans(), st.integers(0, 20), st.integers(0, 3))
def test_spans_keep_the_budget_and_take_every_turn_once(costs, system, history, again):
    budget, again = 60, min(again, len(costs) - 1)
    taken = []
    for first, start, end in chat.spans(costs, again, system, budget, history):
        assert first <= start < end and sum(costs[first:start]) <= history
        on_top = costs[0] if system and start else 0
        assert first > 0 or not on_top
        assert on_top + sum(costs[first:end]) <= budget or end - first == 1
        taken += range(start, end)
    assert taken == list(range(again, len(costs)))


@pytest.mark.parametrize("stretch", [300, 1 << 20])
def test_every_turn_and_target_once(spark, monkeypatch, stretch):
    monkeypatch.setattr(chat, "STRETCH", stretch)
    draw = random.Random(5)
    say = lambda: " ".join(draw.choice(["yes", "no", "</s>", "[INST]", "ñandú"]) for _ in range(draw.choice([0, 3, 20, 90])))
    convs = {c: [("system", "Be brief.")] * (c % 2) + [(draw.choice(["user", "assistant"]), say()) for _ in range(draw.choice([1, 4, 60]))] for c in range(12)}
    made = chat.windows(table(spark, convs), budget=200, history=40)
    rows = made.collect()
    assert sorted(tuple(r)[:5] for r in chat.read_back(made).collect()) == told(convs)
    for row in rows:
        turns = chat.turns_of(row["text"])
        assert row["n_tokens"] <= 200 or len(turns) - row["n_repeated"] == 1
        if row["conv_id"] % 2:
            assert turns[0] == ("system", "Be brief.")
    assert any(r["n_repeated"] > 1 for r in rows)
    assert stretch > 300 or max(r["stretch"] for r in rows) > 3


def test_nulls_repeated_rows_and_an_empty_table(spark):
    convs = {3: [("assistant", None), (None, "x"), ("user", "")], None: [("user", "x")]}
    rows = table(spark, convs)
    assert sorted((tuple(r)[:5] for r in chat.read_back(chat.windows(rows.unionByName(rows))).collect()), key=str) == sorted(
        told({3: [t for t in convs[3] for _ in range(2)]}) + told({None: convs[None] * 2}), key=str)
    assert chat.read_back(chat.windows(rows.limit(0))).collect() == []
