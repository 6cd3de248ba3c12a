"""URL filter: host and path rules first, then a list of blocked URLs of any length.

Listed URLs and page URLs are compared in one canonical form. A blocked Bloom
filter of the list lets most pages pass at the cost of one lookup; possible
hits go on to an exact join that removes the false ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.llm.bloom import blocked_filter, probe_blocks, slot_count
from churnlab.llm.groups import with_group
from churnlab.session import staged

#: (host, path, verdict). A rule fits its host and all subdomains where the path starts with the rule's.
RULES = (
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"),
)
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
#: Query parameters that name a visit, not a page.
TRACKING = r"^(utm_[a-z]+|ref|fbclid|gclid)(=|$)"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end, in ASCII lower case."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 1), ascii_uppercase, ascii_lowercase)


def path(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 2)


def canonical(url: Column) -> Column:
    """One form for the addresses of a page: no scheme, ``www.``, fragment, closing slash or tracking parameter."""
    query = F.filter(F.split(F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 3), "&"), lambda p: (p != "") & ~p.rlike(TRACKING))
    return F.concat(F.regexp_replace(host(url), r"^www\.", ""), F.regexp_replace(path(url), "/+$", ""), F.lit("?"), F.array_join(F.array_sort(query), "&"))


def rule_of(hosts: Column, paths: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """The longest fitting rule as ``(rule, verdict)``; null if none fits. ``rules`` is a short policy, not a list of sites."""
    found = None
    for h, p, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1])):
        fits = ((hosts == h) | hosts.endswith("." + h)) & paths.startswith(p)
        value = F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, value) if found is None else found.when(fits, value)
    return found


def url_verdicts(pages: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, ids: Sequence[str] = ("page_id",),
                 url: str = "url") -> DataFrame:
    """One row per row of ``pages``: the id columns, ``host``, ``path``, ``rule``, ``verdict`` and ``listed``.

    The verdict is the longest fitting rule's, else ``block`` for a URL in
    ``listed`` (column ``url``) and ``allow`` for others. A null URL, or one
    without ``://``, has an empty host and path, fits no rule and is never listed.
    """
    whole = F.when(F.coalesce(F.col(url), F.lit("")).contains("://"), canonical(F.col(url)))
    rows = pages.select(*ids, host(F.col(url)).alias("host"), path(F.col(url)).alias("path"), F.coalesce(whole, F.lit("")).alias("_url"))
    rows = staged(rows.withColumn("_hash", F.xxhash64("_url")), "urls")
    names = listed.where(F.col("url").contains("://")).select(canonical(F.col("url")).alias("_url")).distinct()
    names = staged(names.withColumn("_hash", F.xxhash64("_url")), "listed_urls")
    slots = slot_count(names.count())
    marked = probe_blocks(rows, "_hash", blocked_filter(names, "_hash", slots), slots, "_maybe").drop("_hash")

    maybe = marked.where("_maybe")
    hits = maybe.groupBy("_url").agg(F.count(F.lit(1)).alias("_size")).join(names.select("_url", F.lit(True).alias("_listed")), "_url")
    judged = with_group(maybe, staged(hits, "hits"), "_url", "_size", rows.count()).unionByName(marked.where(~F.col("_maybe")), allowMissingColumns=True)
    is_listed = F.coalesce("_listed", F.lit(False))
    by_rule = rule_of(F.col("host"), F.col("path"), rules)
    return judged.select(*ids, "host", "path", by_rule["rule"].alias("rule"),
                         F.coalesce(by_rule["verdict"], F.when(is_listed, "block").otherwise("allow")).alias("verdict"), is_listed.alias("listed"))
