"""Allow and block rules for pages, carried over redirects and canonical links.

A rule names a host and the start of a path.  It fits the host, its subdomains and every
path that starts so; the longest rule that fits decides.  Pages that no rule fits
take over the decision of their aliases: addresses joined by redirects or canonical
links, directly or over others.  Among aliases, an explicit allow beats a block.
Everything runs as DataFrame operations, without Python on the executors.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.components import connected_components
from logweave.llm.tables import keep


class Rule(NamedTuple):
    verdict: str  # "allow" or "block"
    host: str
    path: str  # starts with "/"


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)([^?#]*)(\\?[^#]*)?", group), F.lit(""))


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, A-Z lower-cased; empty without ``://``."""
    return F.translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """The path without query and fragment; empty for an address without ``://``."""
    return _part(url, 2)


def address_of(url: Column) -> Column:
    """Host, path and query: what an http and an https address of one page share."""
    return F.when(url.contains("://"), F.concat(host_of(url), path_of(url), _part(url, 3)))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest fitting rule as ``struct(rule, verdict)``, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


_ATTRIBUTE = "\\s*=\\s*[\"']?"
_CANONICAL = f"(?is)<link\\b(?=[^>]*\\brel{_ATTRIBUTE}canonical\\b)[^>]*\\bhref{_ATTRIBUTE}([^\"'\\s>]+)"
_REFRESH = f"(?is)<meta\\b(?=[^>]*\\bhttp-equiv{_ATTRIBUTE}refresh\\b)[^>]*\\bcontent{_ATTRIBUTE}[^\"'>]*?url=\\s*([^\"'\\s>]+)"


def _without_dots(path: Column) -> Column:
    """A path that starts with "/", its "." and ".." parts resolved."""
    parts = F.slice(F.split(path, "/"), 2, 1_000_000)
    step = lambda kept, part: F.when(part == "..", F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(0)))).when(part == ".", kept).otherwise(F.array_append(kept, part))
    kept = F.aggregate(parts, F.array().cast("array<string>"), step)
    return F.concat(F.lit("/"), F.array_join(kept, "/"), F.when(path.rlike("/\\.\\.?$") & (F.size(kept) > 0), "/").otherwise(""))


def resolve(url: Column, target: Column) -> Column:
    """The full address of a link's ``target`` on the page ``url``."""
    origin, path = F.regexp_extract(url, "(?s)^.*?://[^/?#]*", 0), path_of(url)
    own, rest = F.regexp_extract(target, "(?s)^[^?#]*", 0), F.regexp_extract(target, "(?s)^[^?#]*(.*)", 1)
    folder = F.when(path == "", "/").otherwise(F.regexp_extract(path, "(?s)^.*/", 0))
    return (
        F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(F.lit("https:"), target))
        .when(target.startswith("#"), url)
        .when(target.startswith("?"), F.concat(origin, path, target))
        .otherwise(F.concat(origin, _without_dots(F.when(own.startswith("/"), own).otherwise(F.concat(folder, own))), rest))
    )


def page_links(pages: DataFrame) -> DataFrame:
    """``url, target`` for each canonical link and redirect that a page's HTML declares."""
    targets = F.array(*[F.regexp_extract("html", pattern, 1) for pattern in (_CANONICAL, _REFRESH)])
    return pages.select("url", F.explode(targets).alias("target")).where("target != ''")


def _alias_verdicts(links: DataFrame, rules: list[Rule]) -> DataFrame:
    """``address, alias_verdict`` for each linked address that has an alias with a rule."""
    url = lambda name: F.xxhash64(address_of(F.col(name)))
    links = links.select("url", resolve(F.col("url"), F.col("target")).alias("target"))
    links = keep(links.where(F.col("url").contains("://") & F.col("target").contains("://")), "page_links")
    components = keep(connected_components(links.select(url("url").alias("a"), url("target").alias("b"))), "alias_groups")
    ends = links.select(F.explode(F.array("url", "target")).alias("url"))
    judged = ends.select(url("url").alias("node"), fitting_rule(host_of(F.col("url")), path_of(F.col("url")), rules)["verdict"].alias("verdict"))
    groups = judged.where("verdict is not null").join(components, "node").groupBy("component").agg(
        F.when(F.bool_or(F.col("verdict") == "allow"), "allow").otherwise("block").alias("alias_verdict")
    )
    return components.join(groups, "component").select(F.col("node").alias("address"), "alias_verdict")


def judge_pages(pages: DataFrame, rules: list[Rule], redirects: DataFrame | None = None, default: str = "allow") -> DataFrame:
    """The verdict on every page, from a rule, its aliases, or ``default``.

    ``redirects`` adds links (``url, target``) seen by a crawler to those that the pages
    declare.  A null address, or one without ``://``, fits no rule and has no alias.

    Returns ``page_id, host, path, rule, verdict``; ``rule`` is null where no rule fits.
    """
    links = page_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    url = F.col("url")
    found = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), F.xxhash64(address_of(url)).alias("address"))
    found = found.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    aliases = keep(_alias_verdicts(links, rules), "alias_verdicts")
    return found.join(aliases, "address", "left").select(
        "page_id", "host", "path", "found.rule", F.coalesce("found.verdict", "alias_verdict", F.lit(default)).alias("verdict")
    )
