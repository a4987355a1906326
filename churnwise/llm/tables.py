"""Helpers that the corpus operations share: reading, materialising and carrying rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.session import new_work_dir

#: Regular expressions of the white space between words, and of a word.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def materialised(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` to a new folder under the shared checkpoint folder and read it back.

    Work that several later steps need is done once, and a lost executor costs a reread of
    these files instead of a recomputation.
    """
    spark = frame.sparkSession
    path = new_work_dir(spark, purpose)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def packed_row(frame: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """The named columns (default: all) as one struct, out of reach of added columns' names."""
    return F.struct(*(F.col(f"`{name}`") for name in (columns or frame.columns)))


def unpacked(row: str, names: Sequence[str], without: Sequence[str] = ()) -> list[Column]:
    """The fields of a packed row as columns, without those whose names a result uses."""
    taken = {name.lower() for name in without}
    return [F.col(row).getField(n).alias(n) for n in names if n.lower() not in taken]


def exact_id(name: str) -> Column:
    """An id as text, since pandas would round large whole numbers next to a null."""
    return F.col(name).cast("long").cast("string")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, for use inside array functions."""
    return F.transform(F.array(value), body)[0]


def running(values: Column, start: Column, combine) -> Column:
    """For each element of an array, all elements before it combined, from ``start`` on.

    Elements are combined by blocks, then blocks, so a long array takes little more than linear
    time. ``combine`` must not mind the grouping, like a sum or a maximum.
    """
    block = 64
    fold = lambda part, begin: F.aggregate(part, begin, lambda a, b: combine(a, b))
    of = lambda i: F.floor(i / block).cast("int")

    def by_element(all: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), of(F.size(all))), lambda b: fold(F.slice(all, b * block + 1, F.lit(block)), start))
        before = lambda sums: F.transform(sums, lambda _, b: fold(F.slice(sums, F.lit(1), b), start))
        return let(let(blocks, before), lambda firsts: F.transform(
            all, lambda _, i: fold(F.slice(all, of(i) * block + 1, i % block), F.get(firsts, of(i)))))

    return let(values, by_element)
