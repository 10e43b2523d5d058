"""URL filter: host and path rules, then a list of URLs behind a blocked Bloom filter and an exact join."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.bloom import possible_hits
from riskframe.llm.columns import ascii_lower


@dataclass(frozen=True)
class UrlRule:
    """Fits a host and its subdomains if the path starts with ``path``; ``verdict`` is allow or block."""

    verdict: str
    host: str
    path: str


#: Example policy: two top-level domains with exceptions by section.
RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One spelling per page: no scheme, ``www.``, port, query, fragment or closing slash. Null without ``://``."""
    host = F.regexp_replace(url_host(url), r"^www\.|:\d*$", "")
    return F.when(F.instr(url, "://") > 0, F.concat(host, F.regexp_replace(url_path(url), r"/+$", "")))


def _fits(rule: UrlRule) -> Column:
    host = F.col("host")
    return ((host == rule.host) | host.endswith("." + rule.host)) & F.col("path").startswith(rule.path)


def listed_ids(pages: DataFrame, listed: DataFrame, page_id: str, url: str, listed_url: str) -> DataFrame:
    """Ids of the pages whose canonical URL is in the list; the filter only spares the others the exact join."""
    keys = listed.select(canonical(F.col(listed_url)).alias("__key")).where("__key is not null").distinct()
    seen = pages.select(F.col(page_id).alias("__page"), canonical(F.col(url)).alias("__url")).where("__url is not null")
    possible = possible_hits(seen, "__url", keys, "__key")
    return possible.join(keys, F.col("__url") == F.col("__key"), "left_semi").select("__page")


def judge(pages: DataFrame, listed: DataFrame, rules: tuple[UrlRule, ...] = RULES, page_id: str = "page_id",
          url: str = "url", listed_url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``listed`` and ``verdict`` to every page.

    The longest fitting rule decides; without one, a page is blocked if the list names its canonical URL and
    allowed otherwise. A null URL, or one without ``://``, has an empty host and path, fits no rule and is in
    no list. Repeated URLs are judged alike. An empty list blocks nothing.
    """
    split = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        rule = F.when(_fits(r), F.lit(r.host + r.path)).otherwise(rule)
        verdict = F.when(_fits(r), F.lit(r.verdict)).otherwise(verdict)
    ids = listed_ids(pages, listed, page_id, url, listed_url).distinct()
    return (
        split.withColumns({"rule": rule, "__verdict": verdict})
        .join(ids, F.col(page_id) == F.col("__page"), "left")
        .withColumn("listed", F.col("__page").isNotNull())
        .withColumn("verdict", F.coalesce("__verdict", F.when(F.col("listed"), "block").otherwise("allow")))
        .drop("__page", "__verdict")
    )
