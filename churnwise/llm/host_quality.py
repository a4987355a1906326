"""Quality rules for documents, and a verdict on the hosts that they come from.

Every document is measured by rules on its text, and goes if it fails any of them. The failures
are then summed by host, each host's failure rate is shrunk towards the rate of all hosts by a
beta prior fitted to the hosts themselves, and hosts whose shrunk rate stays high lose all
their documents. A host with few documents therefore needs much clearer evidence than a large
one.

Everything is a built-in expression on arrays within the row; only one narrow row per
document and then one row per host and task are shuffled, so a host with a third of all
documents is summed where its documents are read.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.tables import SPACES, materialised, packed_row, unpacked
from churnwise.sources.tables import read_table

#: Words in a window whose repetition within one text counts.
WINDOW = 5

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RESULTS = (*MEASURES, "base_failed", "failed_rules", "host_failure_rate", "kept")


@dataclass(frozen=True)
class QualityLimits:
    """Limits of the rules on documents, in percent where they are shares, and on hosts."""

    min_words: int = 10
    max_repeated_words_pct: int = 20
    max_symbols_pct: int = 10
    max_duplicate_lines: int = 30
    max_host_failure_rate: float = 0.5


def _with_measures(rows: DataFrame) -> DataFrame:
    """Add the measures of column ``text``; each step names what the next one uses twice."""
    size = lambda c: F.size(c).cast("long")
    at = lambda array, i: F.get(F.col(array), i)
    rows = rows.withColumn("text", F.coalesce("text", F.lit("")))
    rows = rows.withColumns({
        "words": F.array_remove(F.split("text", SPACES), ""),
        "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
    })
    rows = rows.withColumn("windows", F.when(
        F.size("words") >= WINDOW,
        F.transform(
            F.slice("words", 1, F.size("words") - (WINDOW - 1)),
            lambda word, i: F.xxhash64(word, *(at("words", i + k) for k in range(1, WINDOW))),
        ),
    ))
    rows = rows.withColumn("in_order", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))),
    ))
    rows = rows.withColumn("repeated", F.sort_array(F.transform(
        F.filter("in_order", lambda x, i: (x["hash"] == at("in_order", i - 1)["hash"])
                 | (x["hash"] == at("in_order", i + 1)["hash"])),
        lambda x: x["at"],
    )))
    covered = F.aggregate(
        F.transform("repeated", lambda p, i: F.least(F.lit(WINDOW), F.coalesce(at("repeated", i + 1) - p, F.lit(WINDOW)))),
        F.lit(0), lambda total, n: total + n,
    )
    return rows.withColumns({
        "n_words": size("words"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long"),
        "n_dup_lines": size("lines") - size(F.array_distinct("lines")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
        "n_lines": size("lines"),
    })


def _rules(limits: QualityLimits) -> dict[str, Column]:
    """Each rule's name and the condition under which a document fails it."""
    n_words = F.col("n_words")
    return {
        "few_words": n_words < limits.min_words,
        "repeated_words": 100 * F.col("n_repeat_words") > limits.max_repeated_words_pct * n_words,
        "symbols": 100 * F.col("n_symbols") > limits.max_symbols_pct * F.col("word_chars"),
        "duplicate_lines": 100 * F.col("n_dup_lines") > limits.max_duplicate_lines * F.col("n_lines"),
    }


def host_failure_rates(measured: DataFrame) -> DataFrame:
    """Shrunk failure rate per host, from rows of (host, failed); null hosts are left out.

    The prior is the beta distribution with the mean and variance that the hosts' own rates
    have beyond what chance gives at their sizes (method of moments). If hosts differ no
    more than by chance, the prior is as strong as all documents together, and every host
    gets the common rate.
    """
    hosts = measured.where("host IS NOT NULL").groupBy("host").agg(
        F.count("*").alias("documents"), F.sum(F.col("failed").cast("long")).alias("failures"))
    rate = F.col("failures") / F.col("documents")
    total = hosts.agg(
        F.sum("documents").alias("n"), F.sum("failures").alias("f"), F.count("*").alias("hosts"),
        F.sum(F.col("documents") * rate * rate).alias("squares"),
    ).first()
    n = float(total["n"] or 0)
    if not n:
        return hosts.select("host", F.lit(0.0).alias("host_failure_rate"))
    mean = total["f"] / n
    by_chance = mean * (1 - mean)
    spread = total["squares"] / n - mean * mean - by_chance * total["hosts"] / n
    strength = min(n, max(1.0, by_chance / spread - 1)) if spread > 0 else n
    return hosts.select(
        "host", ((F.col("failures") + mean * strength) / (F.col("documents") + strength)).alias("host_failure_rate"))


def _judged(docs: DataFrame, carry: Sequence[str], text: str, host: str, limits: QualityLimits) -> DataFrame:
    rows = docs.select(packed_row(docs, carry).alias("row"), F.col(text).alias("text"), F.col(host).alias("host"))
    rules = _rules(limits)
    measured = _with_measures(rows).select(
        "row", "host", *MEASURES,
        (rules["few_words"] | rules["repeated_words"]).alias("base_failed"),
        F.array_compact(F.array(*(F.when(fails, F.lit(name)) for name, fails in rules.items()))).alias("failed_rules"),
    )
    measured = materialised(measured, "quality-measures")
    rates = host_failure_rates(measured.select("host", (F.size("failed_rules") > 0).alias("failed")))
    return measured.join(rates, "host", "left").withColumn(
        "kept",
        (F.size("failed_rules") == 0) & (F.coalesce("host_failure_rate", F.lit(0.0)) <= limits.max_host_failure_rate),
    )


def judge_documents(
    docs: DataFrame, carry: Sequence[str] | None = None, text: str = "text", host: str = "source",
    limits: QualityLimits = QualityLimits(),
) -> DataFrame:
    """The ``carry`` columns (default: all) of every document with its measures and verdict.

    Null or empty texts have no words and fail. Documents without a host are judged by their
    own text alone. Repeated rows are judged each for itself; an empty table gives an empty
    result. A carried column named like one of the result's is replaced by the result's.
    """
    carry = list(carry or docs.columns)
    return _judged(docs, carry, text, host, limits).select(*unpacked("row", carry, RESULTS), *RESULTS)


def good_documents(
    docs: DataFrame, text: str = "text", host: str = "source", limits: QualityLimits = QualityLimits()
) -> DataFrame:
    """The documents that pass both their own rules and their host's verdict, columns unchanged."""
    return _judged(docs, docs.columns, text, host, limits).where("kept").select(*unpacked("row", docs.columns))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every row of ``documents``."""
    return judge_documents(read_table(spark, tables_dir, "documents"), carry=["doc_id"])
