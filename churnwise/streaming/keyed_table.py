"""A Parquet table updated by key from streaming micro-batches.

Structured Streaming's ``update`` output mode emits, per micro-batch, the new aggregate
rows of the keys that changed. This table stores them as an upsert log:

* every micro-batch writes only its changed rows, as a delta folder named by batch id;
* a small commit log records which batches (and compacted bases) are complete;
* readers take, per key, the row of the latest committed batch;
* every ``compact_every`` batches the current view is written once as a new base, so a
  read never has to merge more than that many deltas.

Writing a batch therefore costs in proportion to the keys it changed, not to the table.
Replaying a batch after a failure rewrites the same delta folder (and the same base) and
re-appends an identical commit row, so every row is counted once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"
BATCH = "_batch"
DEFAULT_COMPACT_EVERY = 20


def _delta_path(table_path: str, batch_id: int) -> str:
    return f"{table_path.rstrip('/')}/deltas/batch={batch_id:012d}"


def _base_path(table_path: str, batch_id: int) -> str:
    return f"{table_path.rstrip('/')}/bases/batch={batch_id:012d}"


def _commits(spark: SparkSession, table_path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{table_path.rstrip('/')}/{COMMITS}")
    except AnalysisException:
        return None


def _commit(spark: SparkSession, table_path: str, batch_id: int, kind: str) -> None:
    spark.createDataFrame([(int(batch_id), kind)], "batch_id bigint, kind string").write.mode("append").parquet(
        f"{table_path.rstrip('/')}/{COMMITS}"
    )


def _live_parts(spark: SparkSession, table_path: str, up_to: int | None = None):
    """(base batch id or None, delta batch ids after it), both committed."""
    commits = _commits(spark, table_path)
    if commits is None:
        return None, []
    if up_to is not None:
        commits = commits.where(F.col("batch_id") <= F.lit(int(up_to)))
    base = commits.where(F.col("kind") == "base").agg(F.max("batch_id")).first()[0]
    deltas = commits.where(F.col("kind") == "delta")
    if base is not None:
        deltas = deltas.where(F.col("batch_id") > F.lit(int(base)))
    # At most compact_every ids: bounded by construction.
    ids = sorted({r[0] for r in deltas.select("batch_id").distinct().collect()})
    return base, ids


def read_current(
    spark: SparkSession, table_path: str, keys: Sequence[str] | None = None, up_to: int | None = None
) -> DataFrame | None:
    """The table as of its latest committed batch (or ``up_to``), None before any commit.

    ``keys`` are the key columns; when omitted they are read from the table's key file.
    """
    base, deltas = _live_parts(spark, table_path, up_to)
    if base is None and not deltas:
        return None
    keys = list(keys) if keys is not None else _read_keys(spark, table_path)
    parts = []
    if base is not None:
        parts.append(spark.read.parquet(_base_path(table_path, base)).withColumn(BATCH, F.lit(int(base))))
    for d in deltas:
        parts.append(spark.read.parquet(_delta_path(table_path, d)).withColumn(BATCH, F.lit(int(d))))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    if len(parts) == 1:
        return union.drop(BATCH)
    values = [c for c in union.columns if c not in keys and c != BATCH]
    latest = union.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in values]), F.col(BATCH)).alias("_row")
    )
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values]).select(
        *[c for c in union.columns if c != BATCH]
    )


def _write_keys(spark: SparkSession, table_path: str, keys: Sequence[str]) -> None:
    spark.createDataFrame([(k,) for k in keys], "key string").coalesce(1).write.mode("overwrite").parquet(
        f"{table_path.rstrip('/')}/_keys"
    )


def _read_keys(spark: SparkSession, table_path: str) -> list[str]:
    rows = spark.read.parquet(f"{table_path.rstrip('/')}/_keys").collect()
    return [r["key"] for r in rows]


class KeyedTableWriter:
    """``foreachBatch`` function that upserts each micro-batch into a keyed table."""

    def __init__(self, table_path: str, keys: Sequence[str], compact_every: int = DEFAULT_COMPACT_EVERY):
        self.table_path = table_path.rstrip("/")
        self.keys = list(keys)
        self.compact_every = max(1, int(compact_every))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id == 0 or _commits(spark, self.table_path) is None:
            _write_keys(spark, self.table_path, self.keys)
        batch.write.mode("overwrite").parquet(_delta_path(self.table_path, batch_id))
        _commit(spark, self.table_path, batch_id, "delta")
        if (batch_id + 1) % self.compact_every == 0:
            current = read_current(spark, self.table_path, self.keys, up_to=batch_id)
            current.write.mode("overwrite").parquet(_base_path(self.table_path, batch_id))
            _commit(spark, self.table_path, batch_id, "base")
