"""Reading stored tables and describing their columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def register_tables(spark: SparkSession, tables_dir: str, names) -> None:
    """Registers each named table as a temporary view of the same name."""
    for name in names:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)


def read_query(spark: SparkSession, query: str, params: dict | list | None = None) -> DataFrame:
    """Runs SQL over registered tables and views with bound parameters: a dict binds ``:name``
    markers and a list binds ``?`` markers. Values are bound, never pasted into the text."""
    return spark.sql(query, args=params)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """A remote database table over JDBC. With a numeric ``partition_column`` and its bounds the
    read is split into ``partitions`` range queries that executors run in parallel."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties or {})
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=lower, upperBound=upper,
        numPartitions=partitions, properties=properties or {},
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, multi_line: bool = True) -> DataFrame:
    """A headed CSV file with inferred (or given) types; quoted fields may span lines.

    One task then reads each file. Where no field spans lines, ``multi_line=False`` lets Spark split large files.
    Quotes inside fields are doubled, as RFC 4180 writes them. Edge white space in fields is kept.
    """
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str) -> str:
    """Writes a headed CSV folder; the folder must not exist yet. Returns the path."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def column_listing(schema: T.StructType) -> list[tuple[int, str, str]]:
    """(position, name, Spark type name) per field, positions from 1."""
    return [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]


def table_columns(spark: SparkSession, table: str) -> DataFrame:
    """Columns of a catalog table or view in stored order; the name matches without regard to case.

    Raises when the table is unknown or has no columns.
    """
    match = None
    for t in spark.catalog.listTables():
        if t.name.lower() == table.lower():
            match = t.name
            break
    if match is None:
        raise ValueError(f"unknown table: {table}")
    schema = spark.table(match).schema
    if not schema.fields:
        raise ValueError(f"table has no columns: {table}")
    return spark.createDataFrame(
        column_listing(schema), "position int, column_name string, data_type string"
    )
