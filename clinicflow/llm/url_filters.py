"""Allow and block rules for URLs, carried along redirects and canonical links.

A rule names a host, with its subdomains, and the beginning of a path.  URLs that
lead to the same page (redirects, canonical links, refresh tags and the usual
spellings of an address) form a component.  A URL without a rule of its own is
blocked when its component holds a blocked URL and no explicitly allowed one.

All steps are Spark SQL functions and joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.components import connected_components
from clinicflow.llm.storage import stored
from clinicflow.llm.text_columns import let, lower_ascii

ALLOW, BLOCK = "allow", "block"

_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""
_BASE = r"""(?is)<base\b[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_ORIGIN = r"(?s)^(.*?://[^/?#]*)"


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def usual_spelling(url: Column) -> Column:
    """The address that sites usually redirect to: https, no ``www.`` or ``m.``, no fragment or last slash."""
    host = F.regexp_replace(url_host(url), r"^(www|m)\.", "")
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    return F.when(url.contains("://"), F.concat(F.lit("https://"), host, F.regexp_replace(url_path(url), "/+$", ""), query))


def resolve(target: Column, base: Column) -> Column:
    """``target`` as a full address, seen from the address ``base``; null where there is none.

    Other schemes (``mailto:``) and places in the same page (``#top``) are no addresses.
    """
    origin = F.regexp_extract(base, _ORIGIN, 1)
    own, rest = F.regexp_extract(target, r"(?s)^[^?#]*", 0), F.regexp_extract(target, r"(?s)^[^?#]*(.*)$", 1)
    folder = F.regexp_extract(url_path(base), r"(?s)^(.*/)", 1)
    path = F.when(own.startswith("/"), own).otherwise(F.concat(F.when(folder == "", "/").otherwise(folder), own))
    parts = F.split(F.regexp_replace(path, r"(^|/)(\.\.?)$", "$1$2/"), "/")

    def step(done: Column, part: Column) -> Column:
        up = F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1)))
        return F.when(part == "..", up).when(part == ".", done).otherwise(F.concat(done, F.array(part)))

    whole = F.array_join(F.aggregate(F.slice(parts, F.lit(2), F.size(parts)), F.array(F.lit("")), step), "/")
    return (
        F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), F.when(target.contains("://"), target))
        .when((target == "") | target.startswith("#") | (origin == ""), None)
        .when(target.startswith("//"), F.concat(F.regexp_extract(base, r"(?s)^(.*?:)//", 1), target))
        .when(target.startswith("?"), F.concat(origin, url_path(base), target))
        .otherwise(F.concat(origin, whole, rest))
    )


def page_links(pages: DataFrame) -> DataFrame:
    """Edges ``url`` - ``target`` to the addresses that pages name as their own."""
    named = F.array(*(F.regexp_extract("html", tag, 1) for tag in (_CANONICAL, _REFRESH)))
    base = F.coalesce(resolve(F.regexp_extract("html", _BASE, 1), F.col("url")), F.col("url"))
    full = let(base, lambda at: F.transform(F.filter(named, lambda target: target != ""), lambda target: resolve(target, at)))
    targets = F.concat(F.array(usual_spelling(F.col("url"))), F.coalesce(full, F.array().cast("array<string>")))
    links = pages.select("url", F.explode(targets).alias("target"))
    return links.where("url IS NOT NULL AND target IS NOT NULL AND target <> ''")


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``url``, ``rule`` and ``verdict`` of the longest rule that fits each distinct URL; others are left out."""
    labels = F.split("host", r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    hosts = urls.select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    hosts = hosts.select("url", "path", F.explode(ends).alias("rule_host"))
    known = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict"))
    fits = hosts.join(known, "rule_host").where(F.col("path").startswith(F.col("rule_path")))
    rule = F.concat("rule_host", "rule_path")
    return fits.groupBy("url").agg(F.max(F.struct(F.length(rule).alias("length"), rule.alias("rule"), "verdict")).alias("best")).select("url", "best.rule", "best.verdict")


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str, str]] | DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    ``rules`` are (verdict, host, path), as tuples or a table; ``redirects`` are
    more edges, ``url`` and ``target``.  A null URL, or one without ``://``, has
    no host and is allowed unless a link says otherwise.
    """
    if not isinstance(rules, DataFrame):
        rules = pages.sparkSession.createDataFrame(list(rules), "verdict string, host string, path string")
    links = page_links(pages)
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    links = stored(links.distinct(), "url-filters")
    urls = pages.select("url").union(links.select("target")).where("url IS NOT NULL").distinct()
    ruled = stored(match_rules(urls, rules), "url-filters")
    groups = connected_components(links, "url", "target")
    spread = groups.join(ruled, groups["node"] == ruled["url"]).groupBy("component").agg(F.min("verdict").alias("carried"))
    aliases = groups.join(stored(spread, "url-filters"), "component").select(F.col("node").alias("url"), "carried")
    decided = stored(aliases.join(ruled, "url", "full"), "url-filters")
    judged = pages.select("page_id", "url").join(decided, "url", "left")
    verdict = F.coalesce("verdict", "carried", F.lit(ALLOW)).alias("verdict")
    return judged.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "rule", verdict)
