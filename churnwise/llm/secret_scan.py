"""Secrets in texts: known forms by pattern, and unknown ones by how random they look.

Passwords in assignments, cloud access keys and long hexadecimal strings have patterns. Other
keys are only strings that look random, so every long run of key characters goes through a
battery of tests against the alphabet of its encoding: chi-squared for uniform use of the
alphabet, runs above and below its middle, and correlation of neighbours. The runs of all
documents are then judged together: within each length class the Benjamini-Hochberg procedure
dismisses those that are clearly not random, with a bounded share of random ones among the
dismissed; what it can't dismiss is reported. Short runs give the tests little to go by, which
is why lengths are kept apart.

All of it is built-in expressions on arrays within the row. The only shuffle is a histogram of
p-values with at most a few thousand rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.tables import let, materialised, packed_row, running, unpacked
from churnwise.sources.tables import read_table

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
#: An assigned value shorter than this is no secret.
MIN_ASSIGNED = 6
#: At least 20 and 24 characters in all; as runs are matched whole, shorter ones never match.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "random")

#: Runs of key characters, and those that the tests look at: letters with digits or in both
#: cases. Letters in one case alone are too often long words that the tests can't dismiss.
KEY_RUN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
MIXED = r"^(?=.*[A-Za-z])(?=.*[0-9]|.*[a-z].*[A-Z]|.*[A-Z].*[a-z])"
#: Encodings by the characters that they use, and the alphabet in order, narrowest first.
ENCODINGS = (
    (r"^[0-9a-fA-F]+$", "0123456789abcdef"),
    (r"^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    (r"^[a-z0-9]+$", "abcdefghijklmnopqrstuvwxyz0123456789"),
    (r"^[A-Za-z0-9]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"),
    (r".", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_"),
)
#: p-values are counted in bins of a tenth of a power of ten, down to 10 ** -30.
BINS_PER_POWER, LAST_BIN = 10, 300
MASK = "[SECRET]"
_SPANS_AT_ONCE = 64

RESULTS = ("n_assign", "n_access", "n_hex", "base_sha256", "spans")


@dataclass(frozen=True)
class _Pattern:
    kind: str
    regex: str


PATTERNS = (_Pattern("assign", ASSIGN), _Pattern("access", ACCESS), _Pattern("hex", HEX), _Pattern("random", KEY_RUN))


def _located(matches: str, gaps: str, order: int) -> Column:
    """Matches with their code point offsets, from the texts between them."""
    sizes = F.zip_with(matches, F.slice(gaps, F.lit(1), F.size(matches)), lambda match, gap: F.length(match) + F.length(gap))
    begins = F.zip_with(running(sizes, F.lit(0), lambda a, b: a + b), F.slice(gaps, F.lit(1), F.size(matches)), lambda n, gap: n + F.length(gap))
    return F.zip_with(matches, begins, lambda match, start: F.struct(
        start.alias("start"), F.lit(order).alias("kind"), (start + F.length(match)).alias("end"), match.alias("match")))


def _with_matches(rows: DataFrame) -> DataFrame:
    """Add an array of located matches per pattern; texts without a match are split by none."""
    found = {p.kind: F.regexp_extract_all("text", F.lit(p.regex), F.lit(0)) for p in PATTERNS}
    rows = rows.withColumns(found)
    rows = rows.withColumns({
        f"{p.kind}_gaps": F.when(F.size(p.kind) > 0, F.split("text", p.regex)) for p in PATTERNS})
    return rows.withColumns({
        f"{p.kind}_at": F.when(F.size(p.kind) > 0, _located(p.kind, f"{p.kind}_gaps", k)).otherwise(
            F.array().cast("array<struct<start:int,kind:int,end:int,match:string>>"))
        for k, p in enumerate(PATTERNS)})


def _upper_tail(z: Column) -> Column:
    """Probability that a standard normal value exceeds z, by the logistic approximation."""
    bounded = F.greatest(F.lit(-8.0), F.least(F.lit(8.0), z))
    return 1 / (1 + F.exp(1.5976 * bounded + 0.07056 * F.pow(bounded, 3)))


def randomness(token: Column) -> Column:
    """p-value of the hypothesis that the token's characters are drawn uniformly.

    The smallest of the three tests' p-values times three (Bonferroni). Tokens of one repeated
    character have no neighbour correlation and fail the other two tests.
    """
    alphabet = F.coalesce(*(F.when(token.rlike(regex), F.lit(chars)) for regex, chars in ENCODINGS))
    read = F.when(token.rlike(ENCODINGS[0][0]), F.lower(token)).otherwise(token)

    def tested(x: Column) -> Column:
        codes, size = x["codes"], x["size"].cast("double")
        n = F.size(codes).cast("double")
        total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
        squares = total(F.transform(
            F.array_distinct(codes), lambda c: F.pow(F.size(F.filter(codes, lambda d: d == c)).cast("double"), 2)))
        uniform = (squares * size / n - n - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)
        high = lambda i: F.get(codes, i) >= size / 2
        steps = F.sequence(F.lit(1), F.size(codes) - 1)
        changes = total(F.transform(steps, lambda i: F.when(high(i) != high(i - 1), 1.0).otherwise(0.0)))
        runs = F.abs(changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        centred = lambda i: F.get(codes, i) - (size - 1) / 2
        products = total(F.transform(steps, lambda i: centred(i) * centred(i - 1)))
        serial = F.abs(products) / (F.sqrt(n - 1) * (size * size - 1) / 12)
        return F.least(F.lit(1.0), 3 * F.least(_upper_tail(uniform), 2 * _upper_tail(runs), 2 * _upper_tail(serial)))

    codes = let(alphabet, lambda letters: F.struct(
        F.transform(F.array_remove(F.split(read, ""), ""), lambda c: F.instr(letters, c) - 1).alias("codes"),
        F.length(letters).alias("size")))
    return let(codes, tested)


def _length_class(span: Column) -> Column:
    return F.floor(F.log2((span["end"] - span["start"]).cast("double"))).cast("int")


def _bin(span: Column) -> Column:
    return F.least(F.lit(LAST_BIN), F.floor(-BINS_PER_POWER * F.log10(span["p"]))).cast("int")


def _dismissed_from(scanned: DataFrame, share: float) -> Column:
    """Map from length class to the first bin of p-values that are dismissed as not random.

    Benjamini-Hochberg over all runs of a length class, on binned p-values: a bin is dismissed
    if its upper bound is at most ``share`` times the part of the runs at or below it.
    """
    counts = (
        scanned.select(F.explode("runs").alias("run"))
        .groupBy(_length_class(F.col("run")).alias("length"), _bin(F.col("run")).alias("bin")).count().collect()
    )  # at most LAST_BIN + 1 rows for each power of two
    entries = []
    for length in sorted({row["length"] for row in counts}):
        bins = {row["bin"]: row["count"] for row in counts if row["length"] == length}
        total, below, first = sum(bins.values()), 0, LAST_BIN + 1
        for k in sorted(bins, reverse=True):
            below += bins[k]
            if 10 ** (-k / BINS_PER_POWER) <= share * below / total:
                first = k
        entries += [F.lit(length), F.lit(first)]
    return F.create_map(*entries) if entries else F.create_map(F.lit(0), F.lit(0))


def _scanned(docs: DataFrame, carry: Sequence[str], text: str, dismissed_share: float) -> DataFrame:
    """Rows of (row, text length unchanged) with sorted base spans and all spans."""
    rows = docs.select(packed_row(docs, carry).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    bare = lambda spans: F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"]))
    long_enough = F.filter("assign_at", lambda s: F.length(F.regexp_extract(s["match"], ASSIGN, 2)) >= MIN_ASSIGNED)
    tested = F.transform(
        F.filter("random_at", lambda s: s["match"].rlike(MIXED)),
        lambda s: F.struct(s["start"], s["kind"], s["end"], randomness(s["match"]).alias("p")))
    scanned = _with_matches(rows).select(
        "row", bare(long_enough).alias("assign"), bare(F.col("access_at")).alias("access"),
        bare(F.col("hex_at")).alias("hex"), tested.alias("runs"))
    scanned = materialised(scanned, "secret-candidates")
    first = _dismissed_from(scanned, dismissed_share)
    random = F.filter("runs", lambda s: _bin(s) < F.element_at(first, _length_class(s)))
    return scanned.withColumn("base", F.sort_array(F.concat("assign", "access", "hex"))).withColumn(
        "all", F.sort_array(F.concat("base", bare(random))))


def _written(spans: str) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_documents(
    docs: DataFrame, carry: Sequence[str] | None = None, text: str = "text", dismissed_share: float = 0.01
) -> DataFrame:
    """The ``carry`` columns (default: all) of every document with the secrets found in its text.

    ``spans`` lists kind:start:end in code points, end exclusive, by start; ``base_sha256`` is
    the digest of those found by pattern. Null and empty texts hold none. Repeated rows are
    scanned each for itself; an empty table gives an empty result. A carried column named like
    one of the result's is replaced by the result's.
    """
    carry = list(carry or docs.columns)
    count = lambda kind: F.size(kind).cast("long").alias(f"n_{kind}")
    return _scanned(docs, carry, text, dismissed_share).select(
        *unpacked("row", carry, RESULTS), count("assign"), count("access"), count("hex"),
        F.sha2(_written("base"), 256).alias("base_sha256"), _written("all").alias("spans"))


def redact_secrets(
    docs: DataFrame, text: str = "text", length: str | None = None, dismissed_share: float = 0.01, mask: str = MASK
) -> DataFrame:
    """The same documents and columns, each secret in the text replaced by ``mask``.

    Overlapping spans are replaced together by one mask. Null texts stay null, repeated rows all
    stay, and an empty table gives an empty result. ``length`` may
    name a column that holds the text's length in characters; it is brought up to date where
    the text changes.
    """
    names = docs.columns
    source = F.col("row").getField(text)
    cut = lambda whole, start, end: F.substring(whole, start + 1, end - start)
    # A span that starts within what earlier ones cover is part of their mask.
    covered = running(F.col("all.end"), F.lit(0), F.greatest)
    spans = F.zip_with("all", covered, lambda s, done: F.struct(s["start"].alias("start"), done.alias("done")))

    def masked(own: Column) -> Column:
        """The text up to the last of some neighbouring spans, which is looked up in the source once."""
        begin, end = F.get(own, F.lit(0))["done"], F.element_at(own, -1)["start"]
        return let(F.struct(begin.alias("begin"), cut(source, begin, F.greatest(begin, end)).alias("text")), lambda near: F.array_join(F.transform(
            own, lambda s: F.when(s["start"] >= s["done"], F.concat(
                cut(near["text"], s["done"] - near["begin"], s["start"] - near["begin"]), F.lit(mask))).otherwise("")), ""))

    blocks = lambda all: F.transform(
        F.sequence(F.lit(0), F.size(all) - 1, F.lit(_SPANS_AT_ONCE)), lambda k: let(F.slice(all, k + 1, F.lit(_SPANS_AT_ONCE)), masked))
    rest = cut(source, F.array_max("all.end"), F.length(source))
    redacted = F.when(F.size("all") > 0, F.concat(F.array_join(let(spans, blocks), ""), rest)).otherwise(source)
    rows = _scanned(docs, names, text, dismissed_share).withColumn("redacted", redacted)
    changed = {text: F.col("redacted")}
    if length:
        kind = docs.schema[length].dataType
        changed[length] = F.when(F.size("all") > 0, F.length("redacted").cast(kind)).otherwise(F.col("row").getField(length))
    return rows.select(*(changed.get(n, F.col("row").getField(n)).alias(n) for n in names))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every row of ``documents``."""
    return scan_documents(read_table(spark, tables_dir, "documents"), carry=["doc_id"])
