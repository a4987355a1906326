"""Near-duplicate embeddings: spherical k-means cells and blocked cosine products within them.

Each vector belongs to the cell of its nearest centre and could link with members of every cell
whose border is no further away than a vector this similar can lie. That holds for both ends of
a link, so of two cells only one is visited from the other, and no link is missed or met twice.

Within a cell, members are compared with members and visitors in blocks of bounded size, and a
large cell is dealt to many tasks. Blocks return a count of links and a component per vector,
never pairs. Equal vectors are compared once, weighted by how many they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.components import connected_components
from churnwise.llm.tables import materialised
from churnwise.sources.tables import read_table

MIN_COSINE = 0.95
#: Vectors per cell on average, rows on each side of a block, and rows to fit centres on. A
#: vector is copied to every cell that it visits, and copies cost more than products.
CELL_ROWS, BLOCK_ROWS, FIT_ROWS = 4_000, 2_000, 20_000
#: Distances to centres that a task holds at a time.
_DISTANCES = 4_000_000
_ROUNDS = 10


def unit_rows(vectors, size: int) -> np.ndarray:
    """Vectors as rows of length one in double precision, short ones filled up with zeros."""
    rows = np.zeros((len(vectors), size))
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def spherical_centres(rows: np.ndarray, cells: int) -> np.ndarray:
    """Centres of unit length that maximise the cosine to their members, from a fixed start."""
    cells = min(cells, len(rows))
    centres = rows[np.random.default_rng(0).choice(len(rows), cells, replace=False)]
    for _ in range(_ROUNDS):
        nearest = (rows @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        lengths = np.sqrt((sums * sums).sum(axis=1, keepdims=True))
        centres = np.where(lengths > 0, sums / np.where(lengths > 0, lengths, 1), centres)
    return centres


def cells_of(rows: np.ndarray, centres: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Each row's own cell, and whether it goes to each cell as member or visitor.

    Two rows with at least the given cosine are at most ``reach`` apart, so neither lies further
    than that behind the border of the other's cell.
    """
    near = rows @ centres.T
    own = near.argmax(axis=1)
    used, place = np.unique(own, return_inverse=True)
    apart = np.sqrt(np.maximum(0, 2 - 2 * centres[used] @ centres.T))[place]
    reach = np.sqrt(2 - 2 * min_cosine)
    behind = near[np.arange(len(rows)), own][:, None] - near
    one, two = own[:, None], np.arange(len(centres))
    visited = (one == two) | ((one < two) == ((one + two) % 2 == 0))  # one of each two cells, evenly
    return own, visited & (behind <= reach * apart + 1e-9)


def block_links(
    left: np.ndarray, left_ids: np.ndarray, left_copies: np.ndarray,
    right: np.ndarray, right_ids: np.ndarray, right_copies: np.ndarray, min_cosine: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links of each left row to right rows and back, and a component label for each row of either side.

    The links back hold for visitors, which are on the right only.
    """
    linked = left @ right.T >= min_cosine
    linked |= left_ids[:, None] == right_ids
    links = linked @ right_copies - np.isin(left_ids, right_ids)  # a vector is no link of itself
    one, two = left_ids.copy(), right_ids.copy()
    rows = np.flatnonzero(links)
    back = left_copies[rows] @ linked[rows]
    columns = np.flatnonzero(linked[rows].any(axis=0))
    part = linked[np.ix_(rows, columns)]
    far = np.iinfo(np.int64).max
    while part.size:
        lowest = np.minimum(one[rows], np.where(part, two[columns], far).min(axis=1))
        reached = np.minimum(two[columns], np.where(part, lowest[:, None], far).min(axis=0))
        if (lowest == one[rows]).all() and (reached == two[columns]).all():
            break
        one[rows], two[columns] = lowest, reached
    return links, back, one, two


def _in_blocks(placed: DataFrame) -> DataFrame:
    """Deal each cell's rows to blocks of members (side ``left``) by all rows (side ``right``)."""
    counts = placed.groupBy("cell").agg(F.count_if("member").alias("members"), F.count("*").alias("all"))
    parts = counts.select(
        "cell", F.ceil(F.col("members") / BLOCK_ROWS).cast("int").alias("lefts"), F.ceil(F.col("all") / BLOCK_ROWS).cast("int").alias("rights"))
    rows = placed.join(parts.where("lefts > 0"), "cell")
    i, j = F.expr("pmod(xxhash64(id, 1), lefts)").cast("int"), F.expr("pmod(xxhash64(id, 2), rights)").cast("int")
    rows = rows.withColumns({"i": i, "j": j})
    numbers = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    block = lambda i, j: F.struct(i.alias("row"), j.alias("column"), (F.col("member") & (i == F.col("i"))).alias("left"), (j == F.col("j")).alias("right"))
    down = F.transform(numbers("lefts"), lambda k: block(k, F.col("j")))
    across = F.when(F.col("member"), F.transform(numbers("rights"), lambda k: block(F.col("i"), k)))
    places = F.array_distinct(F.concat(down, F.coalesce(across, F.array_except(down, down))))
    return rows.select("cell", "id", "copies", "embedding", "member", F.explode(places).alias("place")).select(
        "cell", "place.*", "id", "copies", "embedding", "member")


def near_vectors(
    vectors: DataFrame, id: str = "vec_id", embedding: str = "embedding", min_cosine: float = MIN_COSINE
) -> DataFrame:
    """(id, n_links, component_id, kept) for every row of ``vectors``.

    ``n_links`` counts the other vectors with at least the given cosine, ``component_id`` is the
    smallest id reachable by links, and that row is kept. Vectors that are null or zero, or hold
    null or non-finite numbers, link with nothing. Short vectors count as if zeros followed.
    Each of several rows with one id counts as a vector. An empty table gives an empty result.
    """
    rows = vectors.select(F.col(id).cast("long").alias("id"), F.col(embedding).alias("embedding"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("id").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)
    classes = rows.where(usable).groupBy("embedding").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    classes = materialised(classes, "distinct-vectors")
    size, total = classes.agg(F.max(F.size("embedding")), F.count("*")).first()
    if not total:
        return rows.select(F.col("id").alias(id), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    # Centres only steer which vectors meet; every vector is then placed by them.
    some = classes.where(F.pmod(F.xxhash64("id"), F.lit(max(1, total // (2 * FIT_ROWS)))) == 0)  # about twice as many as needed
    fit = some.orderBy(F.xxhash64("id")).limit(FIT_ROWS).select("embedding").toPandas()["embedding"]
    centres = spherical_centres(unit_rows(fit, size), -(-total // CELL_ROWS))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = max(1, _DISTANCES // len(centres))
        for batch in (whole.iloc[k : k + rows] for whole in batches for k in range(0, len(whole), rows)):
            own, goes = cells_of(unit_rows(batch["embedding"], size), centres, min_cosine)
            row, cell = np.nonzero(goes)
            yield batch.iloc[row].assign(cell=cell, member=own[row] == cell)

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        unit, ids = unit_rows(block["embedding"], size), block["id"].to_numpy()
        left, right = (np.flatnonzero(block[side]) for side in ("left", "right"))
        copies, member = block["copies"].to_numpy(), block["member"].to_numpy()
        links, back, one, two = block_links(
            unit[left], ids[left], copies[left], unit[right], ids[right], copies[right], min_cosine)
        return pd.DataFrame({
            "id": np.concatenate([ids[left], ids[right]]), "links": np.concatenate([links, np.where(member[right], 0, back)]),
            "component": np.concatenate([one, two])})

    kind = classes.schema["embedding"].dataType.simpleString()
    placed = materialised(classes.mapInPandas(
        place, f"embedding {kind}, id long, copies long, cell long, member boolean"), "vector-cells")
    blocks = _in_blocks(placed).groupBy("cell", "row", "column")
    found = materialised(blocks.applyInPandas(compare, "id long, links long, component long"), "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("component").alias("b")))
    named = classes.join(links, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left").select(
        "embedding", "n_links", F.coalesce("component", "id").alias("component_id"))
    component = F.when(usable, F.coalesce("component_id", "id")).otherwise(F.col("id"))
    return rows.join(named, "embedding", "left").select(
        F.col("id").alias(id), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``embeddings``, whatever their labels."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))
