"""URL filter and source mixture against plain versions. URLs and rows are made up for the tests."""

import math
import random

from pyspark.sql import functions as F

import corpus_pipeline
from churnlab.llm.mixing import copies, cumulative
from churnlab.llm.url_filter import url_verdicts

RULES = {("com", "/"): "allow", ("example.com", "/en/"): "block", ("www.example.com", "/en/"): "allow", ("net", "/es/"): "block", ("net", "/fr/"): "block"}


def plain_rule(url):
    """Host, path, and the longest rule that fits."""
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    end = min((i for i, ch in enumerate(rest) if ch in "/?#"), default=len(rest))
    host = "".join(ch.lower() if ch.isascii() else ch for ch in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [(h, p) for h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, max(fits, key=lambda r: len(r[0] + r[1]), default=None)


def test_url_rules_equal_a_plain_version(spark):
    draw = random.Random(9)
    parts = ["http", "://", "www.", "example", ".", "com", "net", "NET", "/", "en/", "es/", "fr/", "?", "#", "x", "É"]
    urls = ["".join(draw.choices(parts, k=draw.randrange(9))) for _ in range(1500)]
    urls += ["http://" + draw.choice(["", "www.", "a."]) + draw.choice(["example.com", "b.NET", "net", "com"]) + draw.choice(["", "/en/", "/es/x", "/fr/?q", "/fr"]) for _ in range(300)]
    rows = spark.createDataFrame([(i, u) for i, u in enumerate([None, *urls])], "page_id long, url string")
    found = {r.page_id: r for r in url_verdicts(rows, rows.limit(0).select("url")).collect()}
    for i, url in enumerate([None, *urls]):
        host, path, rule = plain_rule(url)
        assert (found[i].host, found[i].path) == (host, path), url
        assert found[i].rule == (rule and "".join(rule)) and found[i].verdict == (RULES[rule] if rule else "allow"), url


def test_copies_follow_a_poisson_distribution(spark):
    rows = spark.range(20_000).select("id", *[copies(cumulative(F.lit(m)), 3, ["id"]).alias(str(m).replace(".", "_")) for m in (0.3, 2.0, 150.0)]).toPandas()
    for mean in (0.3, 2.0, 150.0):
        found = rows[str(mean).replace(".", "_")]
        assert abs(found.mean() - mean) < 5 * math.sqrt(mean / len(found)) and abs(found.var() / mean - 1) < 0.06
        for k in range(4):
            expected = math.exp(-mean) * mean**k / math.factorial(k)
            assert abs((found == k).mean() - expected) < 5 * math.sqrt(expected / len(found)) + 1e-4


def test_report_adds_up(spark, sf001):
    rows = corpus_pipeline.report(spark, sf001).orderBy("step").collect()
    assert [r.stage for r in rows] == ["documents", *(name for name, _ in corpus_pipeline.STAGES)]
    for before, now in zip(rows, rows[1:]):
        for unit in ("documents", "characters", "tokens"):
            assert now[unit] == before[unit] - now[f"{unit}_dropped"] > 0
