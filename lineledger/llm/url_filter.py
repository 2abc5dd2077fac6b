"""URL rules that also reach a page's aliases.

Pages that redirect to each other, or name the same canonical address, are one page under several addresses.
Connected components over these links carry a block from one address to all its aliases, unless a rule
allows one of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineledger.llm.graph import connected_components
from lineledger.llm.tables import saved, sources

CANONICAL = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*?\bhref\s*=\s*[\"']?([^\"'\s>]+)"
REFRESH = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*?\burl\s*=\s*[\"']?([^\"'\s>]+)"
TRACKING = r"(?i)(?<=[?&])(utm_[a-z]+|gclid|fbclid|ref)=[^&]*(&|$)"


@dataclass(frozen=True)
class UrlRule:
    """``block`` or ``allow`` for a host with all its subdomains, below a path; written ``host/path``."""

    verdict: str
    address: str

    def fits(self) -> Column:
        host, _, path = self.address.partition("/")
        return ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(f"/{path}")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty without a host."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def address(url: Column) -> Column:
    """One form for addresses that differ in scheme, letter case of the host, fragment or tracking parameters only."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, TRACKING, ""), r"[?&]$", "")
    return F.when(host_of(url) != "", F.concat(host_of(url), F.regexp_replace(path_of(url), "^$", "/"), query))


def _target(url: Column, link: Column) -> Column:
    """An absolute form of a link found in the page at ``url``."""
    root = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    link = F.replace(link, F.lit("&amp;"), F.lit("&"))
    return (F.when(link == "", None).when(link.contains("://"), link).when(link.startswith("//"), F.concat(F.lit("http:"), link))
            .when(link.startswith("/"), F.concat(root, link))
            .otherwise(F.concat(root, F.regexp_replace(F.regexp_replace(path_of(url), r"[^/]*$", ""), "^$", "/"), link)))


def judged(pages: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every row of ``pages`` (page_id, url, html).

    The longest rule that fits an address decides. Without one, an address is blocked if a rule blocks one of
    its aliases and none allows one, and allowed otherwise. Null addresses and those without ``://`` have an empty
    host and path, fit no rule and are allowed. Repeated rows are judged alike; other columns are ignored.
    """
    ordered = sorted(rules, key=lambda r: -len(r.address))
    rows = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), address(F.col("url")).alias("address"),
                        address(_target(F.col("url"), F.regexp_extract("html", CANONICAL, 1))).alias("canonical"),
                        address(_target(F.col("url"), F.regexp_extract("html", REFRESH, 1))).alias("redirect"))
    rule = verdict = None
    for one in ordered:
        rule = F.when(one.fits(), one.address) if rule is None else rule.when(one.fits(), one.address)
        verdict = F.when(one.fits(), one.verdict) if verdict is None else verdict.when(one.fits(), one.verdict)
    rows = saved(rows.withColumns({"rule": F.lit(None).cast("string") if rule is None else rule,
                                   "own": F.lit(None).cast("string") if verdict is None else verdict}), "addresses")
    links = (rows.select("address", F.explode(F.array("canonical", "redirect")).alias("other")).where("address != other").distinct())
    groups = connected_components(links, "address", "other").withColumnRenamed("node", "address")
    decided = (rows.where("own is not null").join(groups, "address").groupBy("component")
               .agg(F.max(F.col("own") == "allow").alias("allowed"), F.max(F.col("own") == "block").alias("blocked")))
    blocked = groups.join(decided.where("blocked and not allowed"), "component", "left_semi").select("address", F.lit(True).alias("blocked"))
    return (rows.join(blocked, "address", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("own", F.when(F.col("blocked"), "block"), F.lit("allow")).alias("verdict")))


PAGE_RULES = [UrlRule("block", "net/"), UrlRule("allow", "example.net/en/"), UrlRule("block", "example.com/de/"), UrlRule("allow", "org/fr/")]


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which web pages the standing rules block or allow, aliases included."""
    return judged(spark.read.parquet(sources(sf_dir, "pages")), PAGE_RULES)
