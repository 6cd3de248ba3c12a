"""Encoding, token counts and fertility against the tokenizer library. All texts are made up for the tests."""

import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from churnlab.llm import jobs
from churnlab.llm.fertility import quality_verdicts, script
from churnlab.llm.piece_scan import decoded, encoded
from churnlab.llm.pieces import SPACE, default_model
from churnlab.llm.token_counts import read_cache, text_digest, token_counts
from churnlab.session import zone_root
from churnlab.sources.tables import read_table

ODD = [None, "", " ", "  ", "a", " a  b ", "▁x▁▁y", "\n\n a\tb", "<s> hi </s>", "\U0001f600é中", "q" * 3000, "ab " * 3000, "a\x00b"]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=default_model())


def made_up(rng, letters, n):
    return "".join(rng.choices(letters, k=n))


def test_chunked_encoding_equals_the_library(spark, library):
    """Chunks far smaller than the texts, with and without spaces to cut at."""
    rng = random.Random(4)
    texts = [*ODD, *(made_up(rng, "etaoinshr中é", 900) for _ in range(4)), *(made_up(rng, "theing  \n", 900) for _ in range(4))]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] * 2, "doc_id long, text string, _row string")
    got = decoded(encoded(rows, chunk=100)).collect()
    assert len(got) == 2 * len(texts)
    for r in got:
        assert r.piece_ids == library.encode(texts[r.doc_id] or ""), r.doc_id
        assert r.decoded == (texts[r.doc_id] or "").replace("▁", " ") and r["_row"] == "x"


def test_counts_equal_the_library_and_are_cached(spark, library, tmp_path):
    cache = os.path.join(tmp_path, "cache")
    rows = spark.createDataFrame(list(enumerate(ODD * 2)), "doc_id long, text string")
    first = token_counts(rows, cache=cache).collect()
    stored = read_cache(spark, cache).count()
    assert {r.doc_id: (r.n_tokens, r.n_bytes) for r in first} == {
        i: (len(library.encode(t or "")), len((t or "").encode())) for i, t in enumerate(ODD * 2)}
    assert stored == len({t or "" for t in ODD})
    more = rows.union(spark.createDataFrame([(999, "new text")], rows.schema))
    again = {r.doc_id: r.n_tokens for r in token_counts(more, cache=cache).collect()}
    assert again == {r.doc_id: r.n_tokens for r in first} | {999: len(library.encode("new text"))}
    assert read_cache(spark, cache).count() == stored + 1


def test_digests_are_those_of_the_normalised_text_without_a_lookup_per_character(spark):
    texts = ["", "a b", f"a{SPACE}b", f"{SPACE}{SPACE} é😀{SPACE}"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", text_digest(F.col("text")).alias("digest"))
    assert {r.text: bytes(r.digest) for r in rows.collect()} == {t: hashlib.sha256(t.replace(SPACE, " ").encode()).digest() for t in texts}
    assert "translate(" not in rows._jdf.queryExecution().optimizedPlan().toString()


def test_the_job_keeps_its_counts(spark, sf001):
    first = sorted(jobs.token_counts(spark, sf001).collect())
    stored = read_cache(spark, f"{zone_root(spark)}/token_counts").count()
    assert stored > 0 and sorted(jobs.token_counts(spark, sf001).collect()) == first
    assert read_cache(spark, f"{zone_root(spark)}/token_counts").count() == stored


def slow_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    again = sum(x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(inside)


def test_quality_counts_and_verdicts(spark, sf001):
    rng = random.Random(5)
    texts = [*(t for t in ODD if t is None or len(t) < 100), *(made_up(rng, "ab \n#", 300) for _ in range(10)), "a b c d e f\n" * 3, "\x1c \x85 \xa0 x"]
    rows = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    for r in quality_verdicts(rows).collect():
        n = slow_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == n
        assert r.base_failed == (n[0] < 10 or 100 * n[4] > 20 * n[0]) and not (r.base_failed and r.kept)


def test_junk_goes_and_prose_stays(spark, sf01):
    docs, labels = read_table(spark, sf01, "documents"), read_table(spark, sf01, "labels")
    judged = quality_verdicts(docs).join(labels, "doc_id").collect()
    good, bad = [r.kept for r in judged if r.quality == 1], [r.kept for r in judged if r.quality == 0]
    assert sum(good) >= 0.95 * len(good) and sum(bad) <= 0.15 * len(bad)


def test_copies_of_one_text_do_not_narrow_the_bands(spark, sf01):
    docs = read_table(spark, sf01, "documents").select("doc_id", "text", "lang")
    one = docs.where("lang = 'en' and length(text) between 900 and 1100").orderBy("doc_id").limit(1)
    copies = one.crossJoin(spark.range(1000)).select(F.lit(-1).cast("long").alias("doc_id"), "text", "lang")
    alone, among = ({r.doc_id: r.kept for r in quality_verdicts(d).collect()} for d in (docs, docs.union(copies)))
    assert among.pop(-1) and among == alone


def test_a_text_alone_in_its_language_is_judged_by_others(spark, sf01):
    """One made-up text of two words only, and one of prose that is given a language of its own."""
    docs = read_table(spark, sf01, "documents").join(read_table(spark, sf01, "labels").where("quality = 1"), "doc_id").select("doc_id", "text", "lang")
    prose = docs.where("lang = 'en' and length(text) between 900 and 1100").orderBy("doc_id").limit(1).select(F.lit(-2).cast("long"), "text", F.lit("yy"))
    junk = spark.createDataFrame([(-1, "a a a b b a b b b a a b", "xx")], docs.schema)
    got = {r.doc_id: r for r in quality_verdicts(docs.union(prose).union(junk)).collect()}
    assert not got[-1].base_failed and not got[-1].kept and got[-2].kept


def test_script():
    assert [script(t) for t in (None, "12", "abc é", "привет a", "中文")] == ["", "", "LATIN", "CYRILLIC", "CJK"]
