"""Flat-file exports of post batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sift.sources.tables import read_csv, write_csv

TAGGED_CSV_COLUMNS = ["id", "content", "created_at", "author", "tags"]


def tagged_csv_rows(batch: DataFrame) -> DataFrame:
    """Posts as CSV-ready strings: time as ``YYYY-MM-DD HH:MM:SS`` and tags as JSON text."""
    return batch.select(
        F.col("id").cast("string").alias("id"),
        F.col("content"),
        F.date_format("created_at", "yyyy-MM-dd HH:mm:ss").alias("created_at"),
        F.col("author"),
        F.to_json("tags").alias("tags"),
    )


def export_tagged_csv(batch: DataFrame, path: str) -> str:
    """Writes one headed CSV folder of the tagged batch."""
    return write_csv(tagged_csv_rows(batch), path)


def read_tagged_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads an exported batch back as strings; CSV has no NULL, so missing fields are ''."""
    schema = ", ".join(f"{c} string" for c in TAGGED_CSV_COLUMNS)
    df = read_csv(spark, path, schema=spark.createDataFrame([], schema).schema)
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in TAGGED_CSV_COLUMNS])
