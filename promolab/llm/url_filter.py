"""Allow or block web pages by address: by rule where one fits, else by the company a host keeps.

Good sites seldom link to bad ones, and whoever links to bad sites is suspect. Trust
starts at hosts with allowed pages and follows links; distrust starts at hosts with
blocked pages and goes back to those who link there. Both are personalised PageRanks
over the links between hosts, and a host is blocked when distrust prevails.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolab.llm.common import small, stored


@dataclass(frozen=True)
class Rule:
    """``verdict`` for paths that start with ``path`` on ``host`` and its subdomains."""
    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)

#: Share of trust and distrust that a host hands on.
DAMPING = 0.85
#: Propagation stops when at most this share is still on its way.
REMAINDER = 0.05
#: A host is blocked when distrust is more than this share of its trust and distrust, so twice the trust.
THRESHOLD = 2 / 3

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"(?i)<a\s(?:[^>]*?\s)?href\s*=\s*[\"']?((?:[a-z][a-z0-9+.-]*:)?//[^\"'\s>]+)"


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to the path, query or fragment; empty without one."""
    found = F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit(""))
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """``rule, verdict`` of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def page_links(pages: DataFrame) -> DataFrame:
    """``source, target`` addresses of links in ``html`` that name a host."""
    target = F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1)))
    links = pages.select(F.col("url").alias("source"), target.alias("target"))
    return links.withColumn("target", F.when(F.col("target").startswith("//"), F.concat(F.lit("http:"), "target"))
                            .otherwise(F.col("target")))


def host_edges(links: DataFrame) -> DataFrame:
    """``kind, source, target, share``: where each host's trust and distrust go.

    Trust follows links, distrust goes against them; both split by number of links.
    """
    linked = (links.select(url_host(F.col("source")).alias("source"), url_host(F.col("target")).alias("target"))
              .where("source <> target and source <> '' and target <> ''").groupBy("source", "target").agg(F.count("*").alias("n")))
    linked = stored(linked, "host-links")
    both = (linked.select(F.lit("trust").alias("kind"), "source", "target", "n")
            .union(linked.select(F.lit("distrust"), "target", "source", "n")))
    total = both.groupBy("kind", "source").agg(F.sum("n").alias("_total"))
    return both.join(total, ["kind", "source"]).select("kind", "source", "target", (F.col("n") / F.col("_total")).alias("share"))


def spread(seeds: DataFrame, edges: DataFrame, damping: float = DAMPING, remainder: float = REMAINDER) -> DataFrame:
    """``kind, host, score``: personalised PageRank of every host reached from the ``seeds``.

    ``seeds`` holds ``kind, host, score``. In every step hosts hand on what they just
    got; a score is the sum over all steps. Each step is written to the shared folder.
    A host without links keeps its share and hands nothing on.
    """
    edges = stored(edges, "host-edges")
    steps = [stored(seeds.select("kind", "host", (F.col("score") * (1 - damping)).alias("score")), "host-scores")]
    for _ in range(math.ceil(math.log(remainder) / math.log(damping))):
        moved = (edges.join(steps[-1].withColumnRenamed("host", "source"), ["kind", "source"])
                 .groupBy("kind", F.col("target").alias("host"))
                 .agg((F.sum(F.col("score") * F.col("share")) * damping).alias("score")))
        steps.append(stored(moved, "host-scores"))
    return reduce(DataFrame.union, steps).groupBy("kind", "host").agg(F.sum("score").alias("score"))


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = THRESHOLD) -> DataFrame:
    """``page_id, host, path, rule, verdict, distrust`` for every row of ``pages``.

    ``links`` holds ``source, target`` addresses, as from ``page_links``. ``verdict`` is
    that of the longest fitting rule, which ``rule`` names. Where none fits, the page's
    host is blocked if its ``distrust`` (0 to 1) is above ``threshold``. A host that
    neither trust nor distrust reaches, and a page without an address, is allowed;
    their ``distrust`` is null. Repeated rows stay.
    """
    url = F.col("url")
    found = (pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"))
             .withColumn("_found", fitting_rule(F.col("host"), F.col("path"), rules)))
    judged = (found.where("_found is not null").groupBy("host", F.col("_found.verdict").alias("verdict"))
              .agg(F.count("*").alias("n")))
    judged = stored(judged, "judged-hosts")
    total = judged.groupBy("verdict").agg(F.sum("n").alias("_total"))
    # One row per verdict.
    seeds = (judged.join(F.broadcast(total), "verdict")
             .select(F.when(F.col("verdict") == "allow", "trust").otherwise("distrust").alias("kind"), "host",
                     (F.col("n") / F.col("_total")).alias("score")))
    score = F.coalesce(F.sum(F.when(F.col("kind") == "distrust", F.col("score"))), F.lit(0.0)) / F.sum("score")
    hosts = stored(spread(seeds, host_edges(links)).groupBy("host").agg(F.round(score, 9).alias("distrust")), "hosts")
    return (found.join(small(hosts), "host", "left")
            .select("page_id", "host", "path", "_found.rule",
                    F.coalesce("_found.verdict", F.when(F.col("distrust") > threshold, "block").otherwise("allow")).alias("verdict"),
                    "distrust"))
