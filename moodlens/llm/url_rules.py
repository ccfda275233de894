"""Block and allow web pages by rules on their URLs, and by the aliases of a page.

A page that redirects to another, or names another as its canonical address,
is the same page under another name. Connected components over these links
group the names; a page that no rule fits takes the decision of its group.
"""

from __future__ import annotations

import html as markup
import re
from collections.abc import Iterator, Sequence
from urllib.parse import urldefrag, urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlens.config import reliable_checkpoints
from moodlens.llm.components import connected_components

#: Verdict and rule: a host with its subdomains, and the start of the path.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

_TAG = re.compile(r"<(?:link|meta)\b[^>]*>", re.I)
_ATTRIBUTE = re.compile(r"""([a-z-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_REFRESH = re.compile(r"""^\s*[0-9.]+\s*[;,]\s*url\s*=\s*["']?([^"']+)""", re.I)


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to the path, query or fragment, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """A struct of ``rule`` and ``verdict``: the longest rule that fits, or nulls."""
    by_host: dict[str, list[tuple[str, str, str]]] = {}
    for verdict, rule in rules:
        name, slash, start = rule.partition("/")
        by_host.setdefault(name, []).append((slash + start, rule, verdict))

    @F.pandas_udf("rule string, verdict string")
    def find(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = []
        for name, place in zip(hosts, paths, strict=True):
            labels = name.split(".")
            fits = [(rule, verdict) for k in range(len(labels)) for start, rule, verdict in by_host.get(".".join(labels[k:]), ()) if place.startswith(start)]
            found.append(max(fits, key=lambda x: len(x[0]), default=(None, None)))
        return pd.DataFrame(found, columns=["rule", "verdict"])

    return find(host, path)


def other_names(url: str | None, page: str | None) -> list[str]:
    """Absolute addresses that a page redirects to by a refresh tag, or calls canonical."""
    found = []
    for tag in _TAG.findall(page or "") if url else []:
        fields = {m[1].lower(): markup.unescape(m[2] or m[3] or m[4] or "") for m in _ATTRIBUTE.finditer(tag)}
        refresh = _REFRESH.match(fields.get("content", "")) if fields.get("http-equiv", "").lower() == "refresh" else None
        target = refresh[1] if refresh else fields.get("href") if "canonical" in fields.get("rel", "").lower().split() else None
        if target:
            try:
                found.append(urldefrag(urljoin(url, target.strip())).url)
            except ValueError:  # not an address
                continue
    return found


def alias_links(pages: DataFrame) -> DataFrame:
    """``url, other`` for each redirect and canonical link in the html of ``pages``."""

    @F.pandas_udf("array<string>")
    def links(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for urls, texts in batches:
            yield pd.Series([other_names(u, x) for u, x in zip(urls, texts, strict=True)], dtype=object)

    return pages.select(F.substring_index("url", "#", 1).alias("url"), F.explode(links("url", "html")).alias("other"))


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, redirects: DataFrame | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each row of ``pages``.

    The longest rule that fits a page decides. Without one, the page is allowed
    if a rule allows any of its other names, else blocked if a rule blocks one,
    else allowed. ``redirects`` (``url, other``) adds links known from crawling.
    Pages without an address have empty parts, fit no rule and are allowed.
    """
    judged = (pages.select("page_id", F.xxhash64(F.substring_index("url", "#", 1)).alias("node"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
              .withColumn("own", rule_for(F.col("host"), F.col("path"), rules)))
    links = alias_links(pages)
    if redirects is not None:
        links = links.union(redirects.select(F.substring_index("url", "#", 1), F.substring_index("other", "#", 1)).dropna())
    reliable_checkpoints(pages.sparkSession)
    links = links.where("url != other").distinct().checkpoint()
    groups = connected_components(links.select(F.xxhash64("url").alias("a"), F.xxhash64("other").alias("b")))
    names = links.select(F.explode(F.array("url", "other")).alias("url")).distinct()
    ruled = (names.select(F.xxhash64("url").alias("node"), rule_for(host_of(F.col("url")), path_of(F.col("url")), rules).alias("r"))
             .where("r.verdict is not null").select("node", "r.verdict"))
    # 'allow' sorts before 'block', so the smallest verdict has precedence
    decided = groups.join(ruled, "node").groupBy("component").agg(F.min("verdict").alias("shared"))
    shared = groups.join(decided, "component").select("node", "shared")
    return (judged.join(shared, "node", "left")
            .select("page_id", "host", "path", F.col("own.rule").alias("rule"), F.coalesce("own.verdict", "shared", F.lit("allow")).alias("verdict")))
