"""URL filters: allow and block rules that reach every alias of a page.

A rule names a host and the start of a path; it fits the host and its subdomains,
and the longest rule that fits decides. A page can be served under many urls, of
which a rule names only one. Redirects and canonical links tell which urls are the
same page: they are the links of a graph, and its connected components are
groups of aliases. A block decision on one alias goes for all of them, except
for urls that a rule allows by name.

Only urls that a rule fits or that a link names take part in joins. Rules and links
may be as many as pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.components import connected_components
from marquee.sources.tables import keep

RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
ATTRIBUTE = r"""(?is)<%s\s[^>]*?%s\s*=\s*["']?%s["'\s][^>]*>"""


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, ``?`` or ``#``, A-Z in lower
    case; empty without ``://``."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), upper, lower)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Urls (``a``, ``b``) that a page says are the same: its own, and the target of
    its canonical link or of an immediate refresh. Relative targets are left
    out, for want of a base they can be trusted with."""
    canonical = F.regexp_extract(F.regexp_extract(html, ATTRIBUTE % ("link", "rel", "canonical"), 0), r"""(?i)href\s*=\s*["']?([^"'\s>]+)""", 1)
    refresh = F.regexp_extract(F.regexp_extract(html, ATTRIBUTE % ("meta", "http-equiv", "refresh"), 0), r"""(?i)content\s*=\s*["']?\s*0\s*;\s*url=([^"'\s>]+)""", 1)
    targets = pages.select(F.col(url).alias("a"), F.explode(F.array(canonical, refresh)).alias("b"))
    return targets.where(F.col("b").contains("://") & F.col("a").isNotNull())


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each distinct ``url``: columns ``url``, ``rule`` and
    ``verdict``. Of two equal rules that disagree, the one that allows wins."""
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    named = urls.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")).where("host != ''")
    spread = named.select("url", "path", F.explode(domains).alias("domain"))
    known = rules.select(F.col("host").alias("domain"), F.col("path").alias("start"), F.col("verdict"))
    rule = F.concat("domain", "start")
    best = F.struct(F.length(rule).alias("length"), (F.col("verdict") == "allow").alias("allowed"), rule.alias("rule"), "verdict")
    fits = spread.join(known, "domain").where(F.col("path").startswith(F.col("start")))
    return fits.groupBy("url").agg(F.max(best).alias("best")).select("url", "best.rule", "best.verdict")


def judge_pages(pages: DataFrame, rules: DataFrame, links: DataFrame | None = None, url: str = "url", html: str = "html") -> DataFrame:
    """Allow or block every page.

    ``rules`` has host, path and verdict; ``links`` may add redirects from a crawl log
    (urls ``a`` and ``b``) to those found in the pages. Columns: ``page`` (the whole
    input row), ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``. A page
    without a url, and one that neither a rule nor an alias speaks of, is allowed.
    """
    same = page_links(pages, url, html)
    same = keep(same if links is None else same.union(links.select("a", "b")), "page_links")
    urls = pages.select(F.col(url).alias("url")).union(same.select("a")).union(same.select("b"))
    ruled = keep(fitting_rules(urls.where("url IS NOT NULL").distinct(), rules), "fitting_rules")
    groups = keep(connected_components(same), "aliases")
    blocked = groups.join(ruled.where("verdict = 'block'"), F.col("node") == F.col("url"), "left_semi").select("component").distinct()
    aliases = keep(groups.join(keep(blocked, "blocked_groups"), "component").select(F.col("node").alias("alias")), "blocked_aliases")
    rows = pages.select(F.struct("*").alias("page"), F.col(url).alias("page_url"))
    found = rows.join(ruled, F.col("page_url") == F.col("url"), "left").join(aliases, F.col("page_url") == F.col("alias"), "left")
    otherwise = F.when(F.col("alias").isNotNull(), "block").otherwise("allow")
    return found.select(
        "page", host_of(F.col("page_url")).alias("host"), path_of(F.col("page_url")).alias("path"), "rule", F.coalesce("verdict", otherwise).alias("verdict")
    )


def page_verdicts(pages: DataFrame) -> DataFrame:
    """Verdict of every page by the standing rules."""
    rules = pages.sparkSession.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_pages(pages, rules).select("page.page_id", "host", "path", "rule", "verdict")
