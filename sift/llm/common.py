"""Helpers that several operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sift.session import work_dir

#: One word: anything between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    What follows starts from files that every executor can read, so a lost executor costs only its
    own tasks, and a result that is used several times is computed once.
    """
    path = f"{work_dir(df.sparkSession, name)}/data"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def count_words(text: Column) -> Column:
    """Number of words in a text, 0 for NULL."""
    for space in "\t\n\v\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    # Splitting at one plain character needs no regular expression.
    return F.coalesce(F.size(F.array_remove(F.split(text, " "), "")), F.lit(0)).cast("bigint")


def likely_among(df: DataFrame, column: str, wanted: DataFrame, bits: int = 26) -> DataFrame:
    """Rows of ``df`` whose ``column`` may occur in the column of that name in ``wanted``, before a join shuffles them.

    No wanted row is lost; some others pass, more of them the fuller the bitmap of ``bits`` address
    bits gets. It has at most 2**(bits - 6) rows whatever the input, so it can be broadcast.
    """
    slot = F.shiftrightunsigned(F.xxhash64(column), 64 - bits)
    part, bit = F.shiftright(slot, 6), F.call_function("shiftleft", F.lit(1).cast("bigint"), slot.bitwiseAND(63).cast("int"))
    bitmap = wanted.groupBy(part.alias("_part")).agg(F.bit_or(bit).alias("_bits"))
    found = df.join(F.broadcast(bitmap), part == F.col("_part")).where(F.col("_bits").bitwiseAND(bit) != 0)
    return found.drop("_part", "_bits")


def only(df: DataFrame, *names: str) -> DataFrame:
    """The named columns alone, so that other columns of the input cannot clash with new ones."""
    return df.select(*(F.col(f"`{n}`") for n in names))


def annotated(df: DataFrame, add: Callable[[pa.RecordBatch], list[pa.Array]], columns: str) -> DataFrame:
    """``df`` with more columns, which ``add`` derives from each Arrow batch.

    Columns of the input with the new names are replaced.
    """
    new = T.StructType.fromDDL(columns)
    df = df.drop(*new.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, *add(batch)], names=[*batch.schema.names, *new.names])

    return df.mapInArrow(run, T.StructType([*df.schema.fields, *new.fields]))


def numbered(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` with column ``row`` (from 0) in the given order, numbered by sorted partition, not in one task."""
    rows = stored(
        df.orderBy(*order).withColumns({"_part": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}), "numbered"
    )
    parts = rows.groupBy("_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    # One row per partition of the sort, so this stays small whatever the input.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        rows.join(F.broadcast(offsets), "_part")
        .withColumn("row", F.col("_offset") + F.col("_at") - F.col("_first"))
        .drop("_part", "_at", "_first", "_offset")
    )
