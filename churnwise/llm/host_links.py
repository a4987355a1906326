"""Trust and distrust of every host of a crawl, spread over links from hosts that were reviewed.

Trust flows along links: a host passes 0.85 of its own on, in equal parts to the hosts it links
to. Distrust flows against them, as linking to a bad host speaks against a site. Both solve one
set of linear equations, whose error shrinks by a known factor in each round. Every few rounds,
their scores are combined to the mixture that fits the equations best, which saves most rounds.
Links are reduced to distinct pairs of numbered hosts first, which stay in place; only scores move.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.tables import materialised
from churnwise.sources.tables import read_table

DAMPING = 0.85
TOLERANCE = 1e-10
_ROUNDS_TO_MIX = 8
_FLOWS_TOGETHER = 250_000


def web_host(url: Column) -> Column:
    """The host of an http or https address in lower case, without user or port; else empty."""
    place = F.regexp_extract(url, r"(?i)^https?://([^/?#]*)", 1)
    return F.lower(F.regexp_replace(F.regexp_replace(place, r"(?s)^.*@", ""), r"(?s):.*$", ""))


def _side_by_side(rounds: list[DataFrame]) -> DataFrame:
    """The scores of several rounds as columns ``x0``, ``x1`` and so on; 0 where a host has none yet."""
    rows = reduce(DataFrame.unionByName, [scores.withColumn("round", F.lit(k)) for k, scores in enumerate(rounds)])
    return rows.groupBy("kind", "id").agg(
        *(F.sum(F.when(F.col("round") == k, F.col("score")).otherwise(0.0)).alias(f"x{k}") for k in range(len(rounds))))


def _mixture(products: np.ndarray) -> np.ndarray:
    """Weights with sum 1 for which the weighted changes are smallest, given their inner products."""
    size = np.sqrt(np.diag(products))
    if not size.all():
        return np.eye(len(size))[-1]
    # The small term keeps mixtures without any change, which are the best ones, solvable.
    weights = np.linalg.solve(products / np.outer(size, size) + 1e-14 * np.eye(len(size)), 1 / size) / size
    return weights / weights.sum()


def score_hosts(
    pages: DataFrame, reviews: DataFrame, url: str = "url", links: str = "links",
    damping: float = DAMPING, tolerance: float = TOLERANCE,
) -> DataFrame:
    """(host, trust, distrust) for every host of a page or link.

    ``reviews`` are rows of (host, verdict), 'trusted' or 'blocked'; others don't count, and
    repeated ones count once. Links within a host, other addresses and nulls are ignored. All
    scores together are off by at most ``tolerance``. Empty tables give no hosts or zero scores.
    """
    source = web_host(F.col(url)).alias("source")
    found = pages.select(source, F.explode_outer(links).alias("link")).select("source", web_host(F.col("link")).alias("target"))
    pairs = materialised(found.fillna("").distinct(), "host-pairs")
    hosts = pairs.select(F.explode(F.array("source", "target")).alias("host")).where("host != ''").distinct()
    hosts = materialised(hosts.withColumn("id", F.monotonically_increasing_id()), "host-numbers")
    edges = pairs.where("source != target AND source != '' AND target != ''")
    for end in ("source", "target"):
        edges = edges.join(hosts.select(F.col("host").alias(end), F.col("id").alias(f"{end}_id")), end).drop(end)
    edges = materialised(edges, "host-edges")

    def flow(kind: str, giver: str, taker: str) -> DataFrame:
        takers = edges.groupBy(giver).agg((F.lit(damping) / F.count("*")).alias("share"))
        return edges.join(takers, giver).select(F.lit(kind).alias("kind"), F.col(giver).alias("giver"), F.col(taker).alias("taker"), "share")

    flows = flow("trusted", "source_id", "target_id").unionByName(flow("blocked", "target_id", "source_id"))
    flows = materialised(flows, "host-flows")
    flows = flows.repartition(flows.count() // _FLOWS_TOGETHER + 1, "kind", "giver").persist()
    start = reviews.where(F.col("verdict").isin("trusted", "blocked")).select(F.col("verdict").alias("kind"), F.lower("host").alias("host"))
    start = materialised(start.distinct().join(hosts, "host").select("kind", "id", F.lit(1 - damping).alias("score")), "host-seeds")

    def next_round(scores: DataFrame) -> DataFrame:
        passed = flows.join(scores.withColumnRenamed("id", "giver"), ["kind", "giver"]).select(
            "kind", F.col("taker").alias("id"), (F.col("score") * F.col("share")).alias("score"))
        return materialised(start.unionByName(passed).groupBy("kind", "id").agg(F.sum("score").alias("score")), "host-scores")

    rounds_to = lambda error: max(math.ceil(math.log(tolerance / error, damping)), 0) if error else 0
    scores, done, left = start, 0, rounds_to(start.count())
    most = left
    while left > _ROUNDS_TO_MIX and done < most:
        rounds = [scores]
        for _ in range(_ROUNDS_TO_MIX):
            rounds.append(next_round(rounds[-1]))
        done += _ROUNDS_TO_MIX
        change = [F.col(f"x{k + 1}") - F.col(f"x{k}") for k in range(_ROUNDS_TO_MIX)]
        beside = _side_by_side(rounds)
        found = beside.groupBy("kind").agg(
            F.sum(F.abs(change[-1])).alias("last"), F.array(*(F.sum(a * b) for a in change for b in change)).alias("products")).collect()
        scores = rounds[-1]
        # No score is further off than the last change, passed on forever.
        left = rounds_to(sum(r["last"] for r in found) * damping / (1 - damping))
        if left > _ROUNDS_TO_MIX and done < most:
            mixed = F.lit(None).cast("double")
            for r in found:
                weights = _mixture(np.reshape(r["products"], (_ROUNDS_TO_MIX, -1)))
                mixed = F.when(F.col("kind") == r["kind"], sum(F.col(f"x{k + 1}") * float(w) for k, w in enumerate(weights))).otherwise(mixed)
            scores = materialised(beside.select("kind", "id", mixed.alias("score")), "host-scores")
    for _ in range(left):
        scores = next_round(scores)
    flows.unpersist()
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.greatest("score", F.lit(0.0)))), F.lit(0.0))
    return hosts.join(scores, "id", "left").groupBy("host").agg(of("trusted").alias("trust"), of("blocked").alias("distrust"))


def host_link_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trust and distrust of all hosts in ``linked_pages``, from ``host_reviews``."""
    return score_hosts(read_table(spark, tables_dir, "linked_pages"), read_table(spark, tables_dir, "host_reviews"))
