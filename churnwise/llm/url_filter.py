"""Verdicts on URLs by rules, and on the hosts that no rule covers by whom they link to.

Rules name a host with its subdomains and the start of a path. Where none fits, the verdict is
the host's: trust flows from hosts that the rules mostly allow along their links (personalised
PageRank), and distrust flows from hosts that they mostly block against the direction of links,
as linking to a bad host speaks against a site. A host with more distrust than trust is blocked.

Pages are reduced to hosts and weighted host edges before anything is repeated, with partial
sums in the tasks that read them; each round then joins two tables of hosts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.tables import materialised
from churnwise.sources.tables import read_table


@dataclass(frozen=True)
class UrlRule:
    """``rule`` is a host and the start of a path, like ``example.com/en/``."""

    rule: str
    verdict: str


#: The rules that hold unless others are given.
RULES = (
    UrlRule("com/", "allow"), UrlRule("example.com/en/", "block"), UrlRule("www.example.com/en/", "allow"),
    UrlRule("net/es/", "block"), UrlRule("net/fr/", "block"),
)


@dataclass(frozen=True)
class Propagation:
    """How far scores spread, and the distrust from which a host can be blocked at all."""

    rounds: int = 10
    damping: float = 0.85
    min_distrust: float = 1e-6


UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""(?i)\shref\s*=\s*["']?((?:https?:)?//[^"'\s>]+)"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://``: the host in lower case, and the path up to ? or #."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits, as (size, rule, verdict), or null."""
    if not rules:
        return F.lit(None).cast("struct<size:int,rule:string,verdict:string>")
    known = F.array(*(F.struct(
        F.lit(len(r.rule)).alias("size"), F.lit(r.rule).alias("rule"), F.lit(r.verdict).alias("verdict"),
        F.lit(r.rule.partition("/")[0]).alias("host"), F.lit("/" + r.rule.partition("/")[2]).alias("path")) for r in rules))
    fits = F.filter(known, lambda r: ((host == r["host"]) | host.endswith(F.concat(F.lit("."), r["host"]))) & path.startswith(r["path"]))
    return F.array_max(F.transform(fits, lambda r: F.struct(r["size"], r["rule"], r["verdict"])))


def host_edges(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(source, target, share): the part of a host's links to other hosts that goes to each."""
    source, _ = host_and_path(F.col(url))
    links = pages.select(source.alias("source"), F.explode(F.regexp_extract_all(html, F.lit(LINK), F.lit(1))).alias("link"))
    target, _ = host_and_path(F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link")).otherwise(F.col("link")))
    counts = links.select("source", target.alias("target")).where("source != target AND source != '' AND target != ''").groupBy(
        "source", "target").count()
    totals = counts.groupBy("source").agg(F.sum("count").alias("links"))
    return counts.join(totals, "source").select("source", "target", (F.col("count") / F.col("links")).alias("share"))


def _spread(seeds: DataFrame, edges: DataFrame, settings: Propagation) -> DataFrame:
    """Personalised PageRank of (host, score) seeds over (giver, taker, share) edges.

    Scores are not divided by the number of seeds, so that a limit means the same however many
    there are, and trust compares with distrust.
    """
    if seeds.isEmpty():
        return seeds
    start = seeds.select("host", (F.col("score") * (1 - settings.damping)).alias("score"))
    scores = seeds
    for _ in range(settings.rounds):
        passed = scores.join(edges, scores["host"] == edges["giver"]).select(
            F.col("taker").alias("host"), (F.col("score") * F.col("share") * settings.damping).alias("score"))
        scores = start.unionByName(passed).groupBy("host").agg(F.sum("score").alias("score")).checkpoint()
    return scores


def host_verdicts(judged: DataFrame, edges: DataFrame, settings: Propagation = Propagation()) -> DataFrame:
    """(host, trust, distrust, host_verdict) from pages' (host, verdict of a rule or null) and links.

    A host is a seed for the verdict that more than half of its pages have by rule.
    """
    hosts = judged.where("host != ''").groupBy("host").agg(
        F.count("*").alias("pages"), F.count_if(F.col("verdict") == "allow").alias("allowed"),
        F.count_if(F.col("verdict") == "block").alias("blocked"))
    hosts, edges = materialised(hosts, "hosts"), materialised(edges, "host-edges")
    seeds = lambda kind: hosts.where(2 * F.col(kind) > F.col("pages")).select("host", F.lit(1.0).alias("score"))
    trust, distrust = seeds("allowed"), seeds("blocked")
    if not edges.isEmpty():
        trust = _spread(trust, edges.toDF("giver", "taker", "share"), settings)
        back = edges.groupBy("target").agg(F.sum("share").alias("all"))
        reversed_edges = edges.join(back, "target").select(
            F.col("target").alias("giver"), F.col("source").alias("taker"), (F.col("share") / F.col("all")).alias("share"))
        distrust = _spread(distrust, reversed_edges, settings)
    scored = hosts.select("host").join(trust.withColumnRenamed("score", "trust"), "host", "left").join(
        distrust.withColumnRenamed("score", "distrust"), "host", "left").fillna(0.0, ["trust", "distrust"])
    bad = (F.col("distrust") >= settings.min_distrust) & (F.col("distrust") > F.col("trust"))
    return scored.withColumn("host_verdict", F.when(bad, "block").otherwise("allow"))


def judge_urls(
    pages: DataFrame, rules: Sequence[UrlRule] = RULES, settings: Propagation = Propagation(),
    id: str = "page_id", url: str = "url", html: str = "html",
) -> DataFrame:
    """(id, host, path, rule, verdict, trust, distrust) for every page.

    Null urls and those without ``://`` have an empty host and path, fit no rule and are
    allowed. Repeated rows are judged each for itself; an empty table gives an empty result.
    ``rules`` are tens of lines that policy sets, not a list that grows with the crawl.
    """
    host, path = host_and_path(F.col(url))
    rows = pages.select(F.col(id), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules)).select(
        id, "host", "path", F.col("fit.rule").alias("rule"), F.col("fit.verdict").alias("verdict"))
    hosts = host_verdicts(rows.select("host", "verdict"), host_edges(pages, url, html), settings)
    return rows.join(hosts, "host", "left").select(
        id, "host", "path", "rule", F.coalesce("verdict", "host_verdict", F.lit("allow")).alias("verdict"), "trust", "distrust")


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the url of every row of ``pages``."""
    return judge_urls(read_table(spark, tables_dir, "pages"))
