"""Allow and block web pages by host and path rules, and carry blocks over to aliases.

A page without a rule of its own takes the decision of the pages it is an alias
of: pages tied to it by redirects and canonical links, over any number of hops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregrid.llm.components import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CANONICAL = r"""(?i)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
REFRESH = r"""(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""
HREF = r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH_URL = r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)"""


def url_parts(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """Add host (ASCII letters lower-cased) and path (without query and fragment); both empty for null or no ``://``."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    return pages.withColumns({
        "host": F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER),
        "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1),
    })


def page_key(url: Column) -> Column:
    """One name for the spellings of a page: no scheme, ``www.``, fragment, ``utm_`` parameters or final slash."""
    plain = F.regexp_replace(url, r"#.*$|(?<=[?&])utm_[^&#]*(?:&|(?=#|$))", "")
    plain = F.regexp_replace(plain, r"^[^:/?#]+://(?:www\.)?|/?[?&]*$", "")
    host = F.regexp_extract(plain, r"^[^/?#]*", 0)
    return F.concat(F.translate(host, UPPER, LOWER), F.substr(plain, F.length(host) + 1))


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(source, target) URLs of the canonical links and immediate redirects that the pages declare.

    Targets may be absolute, start with ``//`` or start with ``/``; others are left out.
    """
    url, html = F.col(url_col), F.col(html_col)
    targets = F.array(
        F.regexp_extract(F.regexp_extract(html, CANONICAL, 0), HREF, 1),
        F.regexp_extract(F.regexp_extract(html, REFRESH, 0), REFRESH_URL, 1),
    )
    site = F.regexp_extract(url, r"^[^:/?#]+://[^/?#]*", 0)
    scheme = F.regexp_extract(url, r"^[^:/?#]+:", 0)
    return (
        pages.where(url.isNotNull() & html.rlike(r"(?i)canonical|http-equiv"))
        .select(url.alias("source"), site.alias("site"), scheme.alias("scheme"), F.explode(targets).alias("target"))
        .withColumn(
            "target",
            F.when(F.col("target").contains("://"), F.col("target"))
            .when(F.col("target").startswith("//"), F.concat("scheme", "target"))
            .when(F.col("target").startswith("/"), F.concat("site", "target")),
        )
        .where("target IS NOT NULL")
        .select("source", "target")
    )


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each (host, path), as (host, path, rule, action); pairs without one are left out.

    ``rules`` has host, path and action ('allow' or 'block'). A rule fits its host and all
    subdomains if the path starts with the rule's path; of equally long ones, allow wins.
    """
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    named = rules.select(
        F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "action", F.concat("host", "path").alias("rule")
    )
    best = F.max(F.struct(F.length("rule").alias("length"), (F.col("action") == "allow").alias("allowed"), "rule", "action"))
    return (
        urls.select("host", "path").distinct()
        .select("host", "path", F.explode(suffixes).alias("rule_host"))
        .join(named, "rule_host")
        .where(F.col("path").startswith(F.col("rule_path")))
        .groupBy("host", "path")
        .agg(best.alias("best"))
        .select("host", "path", "best.rule", "best.action")
    )


def judge_pages(pages: DataFrame, rules: DataFrame, links: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Allow or block every page.

    ``links`` holds (source, target) URLs of redirects and canonical links. A page that a rule
    fits gets the rule's action. Any other page is blocked if a page it is an alias of is
    blocked by a rule and none is expressly allowed; else it is allowed. Returns page_id, host,
    path, rule (null without one) and verdict. Null URLs have no aliases and are allowed unless
    a rule fits the empty host. Rows are judged one by one, so repeated rows give repeated results.
    """
    parsed = url_parts(pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url")))
    parsed = parsed.withColumn("key", page_key(F.col("url")))
    ruled = parsed.join(match_rules(parsed, rules), ["host", "path"], "left")

    edges = links.select(page_key(F.col("source")).alias("a"), page_key(F.col("target")).alias("b"))
    groups = connected_components(edges)
    # Spellings of one page share a key; keys tied by links share a component.
    member = ruled.where("action IS NOT NULL").select("key", "action").distinct().join(groups, F.col("key") == F.col("node"), "left")
    decided = (
        member.groupBy(F.coalesce("component", "key").alias("component"))
        .agg(F.max(F.col("action") == "allow").alias("any_allow"))
        .where("NOT any_allow")
        .select("component")
    )
    blocked = (
        groups.join(decided, "component").select(F.col("node").alias("key"))
        .unionByName(decided.select(F.col("component").alias("key")))
        .distinct()
        .withColumn("alias_blocked", F.lit(True))
    )
    return ruled.join(blocked, "key", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("action", F.when(F.col("alias_blocked"), "block"), F.lit("allow")).alias("verdict"),
    )
