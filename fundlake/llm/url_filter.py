"""URL block and allow rules that also hold for redirects and canonical links.

Rules name a host and the start of a path; the longest that fits a URL decides.
Pages without a rule of their own follow their aliases: pages joined by redirects
and canonical links form components, and a blocked member blocks the component
unless another member is explicitly allowed. All steps are built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.columns import whole_text
from fundlake.llm.components import connected_components
from fundlake.sources.storage import materialize

#: Host, start of the path, verdict.
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = "(?is)<link\\b[^>]*\\brel\\s*=\\s*[\"']?canonical\\b[^>]*>"
_REFRESH = "(?is)<meta\\b[^>]*\\bhttp-equiv\\s*=\\s*[\"']?refresh\\b[^>]*>"


def host_of(url: str | Column) -> Column:
    """The host after the first ``://``, A to Z in lower case; empty without ``://`` or for null."""
    return F.translate(F.regexp_extract(whole_text(url), "(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def path_of(url: str | Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://`` or for null."""
    return F.regexp_extract(whole_text(url), "(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules=RULES) -> Column:
    """Struct ``rule, verdict`` of the longest rule that fits; null when none does.

    A rule fits its host and all subdomains. Longer means more characters of
    host and path together.
    """
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, start, verdict in sorted(rules, key=lambda r: (len(r[0]) + len(r[1]), r)):
        on_host = (host == rule_host) | host.endswith("." + rule_host)
        named = F.struct(F.lit(rule_host + start).alias("rule"), F.lit(verdict).alias("verdict"))
        fits = F.when(on_host & path.startswith(start), named).otherwise(fits)
    return fits


def _without_dots(path: Column) -> Column:
    """A path with its ``.`` and ``..`` steps taken."""
    none = F.array().cast("array<string>")
    steps = F.aggregate(
        F.split(F.substring(path, F.lit(2), F.length(path)), "/"), none,
        lambda done, step: F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .when(step == ".", done).otherwise(F.concat(done, F.array(step))),
    )
    ends = F.when(path.rlike("/[.]{1,2}$"), "/").otherwise("")
    return F.regexp_replace(F.concat(F.lit("/"), F.array_join(steps, "/"), ends), "^//", "/")


def page_address(url: Column) -> Column:
    """The form that all ways to write a page's URL share.

    Without its fragment, with scheme and host in lower case, ``/`` for an empty path, and
    ``.`` and ``..`` steps taken. Text without ``://`` only loses its fragment.
    """
    site = F.translate(F.regexp_extract(url, "(?s)^(.*?://[^/?#]*)", 1), _UPPER, _LOWER)
    path = F.when(path_of(url) == "", "/").otherwise(path_of(url))
    query = F.regexp_extract(url, "(?s)^[^?#]*([?][^#]*)", 1)
    whole = F.concat(site, F.when(path.contains("/."), _without_dots(path)).otherwise(path), query)
    return F.when(site != "", whole).otherwise(F.regexp_replace(url, "(?s)#.*$", ""))


def _decoded(link: Column) -> Column:
    """A link as it stands in html, with its references to ``&`` resolved; URLs need no others."""
    return F.regexp_replace(link, "(?i)&(amp|#0*38|#x0*26);", "&")


def alias_links(pages: DataFrame) -> DataFrame:
    """Links ``a, b`` from page addresses to the addresses their html redirects to or names canonical.

    Targets can be absolute, start with ``//`` or ``/``, or be relative to the
    page's folder. Pages without url or html have no links.
    """
    href = F.regexp_extract(F.regexp_extract("html", _LINK, 0), "(?is)\\bhref\\s*=\\s*[\"']?([^\"'\\s>]+)", 1)
    refresh = F.regexp_extract(F.regexp_extract("html", _REFRESH, 0), "(?is)\\burl\\s*=\\s*[\"']?([^\"'\\s>]+)", 1)
    found = pages.filter("url is not null and html is not null").select(
        page_address(F.col("url")).alias("a"), F.explode(F.array(_decoded(href), _decoded(refresh))).alias("to")
    )
    site = F.regexp_extract("a", "(?s)^(.*?://[^/?#]*)", 1)
    to = (
        F.when(F.col("to").contains("://"), F.col("to"))
        .when(F.col("to").startswith("//"), F.concat(F.regexp_extract("a", "(?s)^(.*?:)//", 1), "to"))
        .when(F.col("to").startswith("?"), F.concat(F.regexp_extract("a", "(?s)^([^?]*)", 1), "to"))
        .when(F.col("to").startswith("/"), F.concat(site, "to"))
        .otherwise(F.concat(F.regexp_extract("a", "(?s)^([^?]*/)", 1), "to"))
    )
    return found.filter("to != ''").select("a", page_address(to).alias("b")).filter("a != b")


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """Per page ``page_id, host, path, rule, verdict``.

    ``rule`` is null for pages that no rule fits; their verdict is that of their
    aliases, and ``allow`` without any. Repeated pages each get their row.
    """
    host, path = host_of("url"), path_of("url")
    judged = pages.select(
        "page_id", page_address(F.col("url")).alias("address"), host.alias("host"), path.alias("path"),
        longest_rule(host, path, rules).alias("own"),
    )
    links = materialize(alias_links(pages).distinct(), "aliases")
    verdict = F.coalesce("own.verdict", F.lit("allow"))
    if not links.isEmpty():
        groups = connected_components(links)
        # Addresses that were never fetched have verdicts too.
        known = groups.withColumn("v", longest_rule(host_of("node"), path_of("node"), rules)["verdict"])
        decided = known.groupBy("component").agg(
            (F.coalesce(F.bool_or(F.col("v") == "block"), F.lit(False)) & ~F.coalesce(F.bool_or(F.col("v") == "allow"), F.lit(False))).alias("blocked")
        ).filter("blocked")
        blocked = groups.join(decided, "component").select(F.col("node").alias("address"), "blocked")
        judged = judged.join(blocked, "address", "left")
        verdict = F.coalesce("own.verdict", F.when(F.col("blocked"), "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", F.col("own.rule").alias("rule"), verdict.alias("verdict"))
