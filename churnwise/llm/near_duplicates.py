"""Near-duplicate documents by an inverted join on MinHash signatures.

A document is the set of its distinct five-word shingles. Its signature holds one minimum hash
per coordinate; two documents agree in each coordinate with a probability equal to the share of
shingles that they have in common. So every document is posted under its coordinate-value
pairs, and pairs of documents that meet often enough are candidates, which the full shingle
sets then confirm.

What keeps this linear on skewed data:

* Documents with equal sets are one class, joined before anything else.
* Values that only one class has, and classes with fewer shared values than the match
  threshold, drop out at once. Of ``s`` shared values a class is posted under its
  ``s - threshold + 1`` rarest only: two classes with enough matches always meet there, and
  values that a popular passage brings to many documents are mostly skipped.
* In each posting list, all members are first compared with one pivot, the member with the
  most company. Those that this leaves outside the pivot's component get a second try with a
  random member of that component in each of their lists.
* Lists that still hold several components are often those of a passage that many otherwise
  different documents quote. There, two documents are compared only if they share one of their
  rarest shingles, which similar ones must; pairs that are already connected are skipped, and
  so are those whose parity sketches already differ in more places than similar sets can.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.components import connected_components
from churnwise.llm.tables import exact_id, materialised, packed_row, unpacked
from churnwise.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_SIMILARITY_PCT = 75
#: At 75 % similarity 36 of 48 coordinates agree on average; fewer than 20 do in about one
#: pair of ten million.
COORDINATES = 48
MIN_MATCHES = 20

#: Bits of a parity sketch, which tell how many shingles are in one of two sets only.
PARITY_BITS = 1024

_MULTIPLIERS = np.random.default_rng(20240607).integers(1, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
#: Words whose hashes a task remembers, and shingles hashed at a time.
_KNOWN_WORDS = 1_000_000
_BLOCK = 1 << 17


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= _KNOWN_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_hashes(text: bytes | None, hashes: dict[bytes, int]) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles; a shorter text is one shingle."""
    words = (text or b"").lower().split()  # of bytes: A-Z and ASCII white space only
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    total = np.full(len(codes) - width + 1, width, np.uint64)
    for k in range(width):
        total = (total + codes[k : len(codes) - width + 1 + k]) * _STEP
        total ^= total >> np.uint64(29)
    total *= _MIX
    return np.unique(total ^ (total >> np.uint64(32)))


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Minimum of each coordinate's hash over each (non-empty) set."""
    out = np.empty((len(sets), COORDINATES), np.uint32)
    first = 0
    while first < len(sets):
        last, size = first + 1, len(sets[first])
        while last < len(sets) and size + len(sets[last]) <= _BLOCK:
            size += len(sets[last])
            last += 1
        block = np.concatenate(sets[first:last])
        starts = np.cumsum([0, *map(len, sets[first : last - 1])])
        for k, multiplier in enumerate(_MULTIPLIERS):
            out[first:last, k] = np.minimum.reduceat(((block * multiplier) >> np.uint64(32)).astype(np.uint32), starts)
        first = last
    return out


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes = _WordHashes()
    for batch in batches:
        sets = [shingle_hashes(text, hashes) for text in batch["text"]]
        filled = [i for i, s in enumerate(sets) if len(s)]
        signatures: list = [None] * len(sets)
        for i, row in zip(filled, _signatures([sets[i] for i in filled]).view(np.int32) if filled else []):
            signatures[i] = row
        yield pd.DataFrame({
            "id": batch["id"], "n_shingles": [len(s) for s in sets],
            "set_key": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
            "signature": signatures,
        })


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """One bit per bucket of hashes: whether it holds an odd number of the set's shingles.

    What two sets have in common cancels out, so their sketches differ in at most as many bits
    as there are shingles in one of the two only.
    """
    buckets = (shingles % np.uint64(PARITY_BITS)).astype(np.int64)
    return np.packbits(np.bincount(buckets, minlength=PARITY_BITS).astype(np.uint8) & 1).view(np.int64)


def _full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes = _WordHashes()
    for batch in batches:
        sets = [shingle_hashes(text, hashes) for text in batch["text"]]
        yield pd.DataFrame({
            "id": batch["id"], "shingles": [s.view(np.int64) for s in sets], "parity": [parity_sketch(s) for s in sets]})


def _similar(common: Column, n: Column, m: Column) -> Column:
    return 100 * common >= MIN_SIMILARITY_PCT * (n + m - common)


def _maybe_similar(parity_a: str, parity_b: str, n: Column, m: Column) -> Column:
    """False only for sets that differ in too many shingles to be similar."""
    differing = sum(F.bit_count(F.col(parity_a)[i].bitwiseXOR(F.col(parity_b)[i])) for i in range(PARITY_BITS // 64))
    return (100 + MIN_SIMILARITY_PCT) * differing <= (100 - MIN_SIMILARITY_PCT) * (n + m)


def _confirmed(pairs: DataFrame, classes: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of enough matching coordinates whose full sets are similar enough."""
    side = lambda frame, name, value: frame.select(F.col("id").alias(name), F.col(value).alias(f"{value}_{name}"))
    matches = F.aggregate(
        F.zip_with("signature_a", "signature_b", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    likely = (
        pairs.join(side(classes, "a", "signature"), "a").join(side(classes, "b", "signature"), "b")
        .where(matches >= MIN_MATCHES).select("a", "b"))
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return (
        likely.join(side(sets, "a", "shingles"), "a").join(side(sets, "b", "shingles"), "b")
        .where(_similar(common, F.size("shingles_a"), F.size("shingles_b"))).select("a", "b"))


def _postings(classes: DataFrame) -> DataFrame:
    """(key, id, n_shingles, company): classes under their rarest shared coordinate values."""
    posts = classes.select("id", "n_shingles", F.posexplode("signature").alias("coordinate", "value")).select(
        "id", "n_shingles", (F.col("coordinate").cast("long") * (1 << 32) + F.col("value")).alias("key"))
    shared = posts.groupBy("key").agg(F.count("*").alias("classes")).where("classes > 1")
    prefix = F.slice("values", F.lit(1), F.size("values") - (MIN_MATCHES - 1))
    return (
        posts.join(shared, "key").groupBy("id", "n_shingles")
        .agg(F.sort_array(F.collect_list(F.struct("classes", "key"))).alias("values"), F.sum("classes").alias("company"))
        .where(F.size("values") >= MIN_MATCHES)
        .select("id", "n_shingles", "company", F.explode(prefix).alias("value"))
        .select("value.key", "id", "n_shingles", "company"))


def _with_components(posts: DataFrame, components: DataFrame) -> DataFrame:
    """Add each posting's component (``own``) and that of its list's pivot (``main``)."""
    named = lambda node, name: components.select(F.col("node").alias(node), F.col("component").alias(name))
    return posts.join(named("id", "own"), "id", "left").join(named("pivot", "main"), "pivot", "left").withColumns(
        {"own": F.coalesce("own", "id"), "main": F.coalesce("main", "pivot")})


def _merged(posts: DataFrame, links: DataFrame, components: DataFrame) -> DataFrame:
    """``posts`` with components, those that ``links`` join under a common name where one step shows it.

    Components that stay apart by name may still belong together. That costs comparisons later
    on, but no link.
    """
    ends = _with_components(links.select(F.col("a").alias("id"), F.col("b").alias("pivot")), components)
    renamed = ends.where("own != main").groupBy(F.greatest("own", "main").alias("old")).agg(F.min(F.least("own", "main")).alias("new"))
    placed = _with_components(posts, components)
    for side in ("own", "main"):
        names = renamed.select(F.col("old").alias(side), F.col("new").alias(f"new_{side}"))
        placed = placed.join(names, side, "left").withColumn(side, F.coalesce(f"new_{side}", side)).drop(f"new_{side}")
    return placed


def _components(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """(node, component) of the classes that are similar to another one."""
    posts = materialised(_postings(classes), "shingle-postings")
    members = posts.select("id").distinct()
    texts = docs.join(members, "id", "left_semi").dropDuplicates(["id"])
    sets = materialised(texts.mapInPandas(_full_sets, "id long, shingles array<long>, parity array<long>"), "shingle-sets")
    signed = classes.join(members, "id", "left_semi").select("id", "signature")

    pivots = posts.groupBy("key").agg(F.max(F.struct("company", (-F.col("id")).alias("id"))).alias("best")).select(
        "key", (-F.col("best.id")).alias("pivot"))
    posts = materialised(posts.join(pivots, "key"), "shingle-pivots")
    to_pivot = posts.where("id != pivot").select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct()
    found = connected_components(_confirmed(to_pivot, signed, sets))

    edges = found.select(F.col("node").alias("a"), F.col("component").alias("b"))
    placed = _with_components(posts, found)
    helpers = placed.where("own = main").groupBy("key").agg(F.max_by("id", F.xxhash64("key", "id")).alias("b"))
    second = placed.where("own != main").select("key", F.col("id").alias("a")).join(helpers, "key").select("a", "b").distinct()
    links = materialised(_confirmed(second, signed, sets), "second-links")

    placed = materialised(_merged(posts, links, found), "placed-shingles")
    mixed = placed.where("own != main").select("key").distinct()
    unsettled = placed.join(mixed, "key", "left_semi").select("id", "own").distinct()
    rest = _pairs_across(
        _rarest_shingles(sets.join(unsettled, "id", "left_semi")), unsettled.join(sets.select("id", "parity"), "id"))
    return connected_components(edges.unionByName(links).unionByName(_confirmed(rest, signed, sets)))


def _rarest_shingles(sets: DataFrame) -> DataFrame:
    """(key, id, n, shared): shingles of which two similar sets always have one in common.

    Similar sets share at least 75 % of each one's shingles. If a set has no more than that in
    common with all others, it drops out; else the rest of its shared ones, rarest first, and
    one more are enough.
    """
    words = sets.select("id", F.size("shingles").alias("n"), F.explode("shingles").alias("key"))
    shared = words.groupBy("key").agg(F.count("*").alias("sets")).where("sets > 1")
    needed = F.ceil(F.col("n") * MIN_SIMILARITY_PCT / 100).cast("int")
    return (
        words.join(shared, "key").groupBy("id", "n").agg(F.sort_array(F.collect_list(F.struct("sets", "key"))).alias("values"))
        .where(F.size("values") >= needed)
        .select("id", "n", F.size("values").alias("shared"),
                F.explode(F.slice("values", F.lit(1), F.size("values") - needed + 1)).alias("value"))
        .select("value.key", "id", "n", "shared"))


def _pairs_across(lists: DataFrame, components: DataFrame) -> DataFrame:
    """Pairs (a, b) that meet in a list and belong to different components.

    Members of a list's largest component are not paired with each other. Nor are sets that
    would not be similar enough even if one held all that the other shares with anyone, nor
    sets whose parity sketches rule it out.
    """
    sizes = components.groupBy("own").agg(F.count("*").alias("size"))
    members = lists.join(components.join(sizes, "own"), "id")
    largest = members.groupBy("key").agg(F.max(F.struct("size", "own")).alias("top"), F.min("own").alias("low"), F.max("own").alias("high"))
    members = members.join(largest.where("low != high").select("key", F.col("top.own").alias("main")), "key")
    side = lambda name: members.select(
        "key", F.col("id").alias(name), F.col("parity").alias(f"parity_{name}"), F.col("n").alias(f"n_{name}"), F.col("shared").alias(f"shared_{name}"),
        F.col("own").alias(f"own_{name}"), (F.col("own") == F.col("main")).alias(f"main_{name}"))
    return (
        side("a").where("NOT main_a").join(side("b"), "key").where("own_a != own_b AND (a < b OR main_b)")
        .where(_similar(F.least("shared_a", "shared_b"), F.col("n_a"), F.col("n_b")))
        .where(_maybe_similar("parity_a", "parity_b", F.col("n_a"), F.col("n_b"))).select("a", "b").distinct())


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row of ``docs``.

    A component holds the documents reachable by links of at least 75 % similarity, and is
    named by its smallest id, the one that is kept. Null, empty and blank texts have no
    shingles and link with nothing. Rows that repeat an id are one document if their texts
    agree. Rows without an id are kept. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    signed = rows.withColumn("id", exact_id("id")).mapInPandas(_sign, "id string, n_shingles long, set_key binary, signature array<int>")
    signed = materialised(signed.withColumn("id", F.col("id").cast("long")), "shingle-signatures")
    classes = signed.where("id IS NOT NULL AND set_key IS NOT NULL").groupBy("set_key").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))
    classes = materialised(classes, "shingle-classes")
    components = _components(rows, classes).withColumnRenamed("node", "id")
    named = classes.join(components, "id", "left").select("set_key", F.coalesce("component", "id").alias("component_id"))
    component = F.coalesce("component_id", "id")
    return signed.join(named, "set_key", "left").select(
        F.col("id").alias(id), "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def first_of_each_group(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without those that nearly repeat one with a smaller id, columns unchanged.

    Of rows with the same id and text one stays; different texts under one id are documents of
    their own. Rows without an id are kept.
    """
    number = F.col(id).cast("long")
    if docs.where(number.isNotNull()).groupBy(number).count().where("count > 1").isEmpty():
        repeats = near_duplicates(docs, id, text).where("NOT kept").select(F.col(id).alias("repeated"))
        return docs.join(repeats, docs[id] == repeats["repeated"], "left_anti")
    # Numbers in the order of ids tell the texts of one id apart.
    single = docs.where(number.isNotNull()).dropDuplicates([id, text]).unionByName(docs.where(number.isNull()))
    rows = single.select(packed_row(docs).alias("row"), number.alias("id"), F.col(text).alias("text"))
    rows = rows.orderBy("id", F.xxhash64("text")).select(
        "row", "text", F.when(F.col("id").isNotNull(), F.monotonically_increasing_id()).alias("number"))
    rows = materialised(rows, "numbered-texts")
    repeats = near_duplicates(rows, "number", "text").where("NOT kept").select("number")
    return rows.join(repeats, "number", "left_anti").select(*unpacked("row", docs.columns))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
