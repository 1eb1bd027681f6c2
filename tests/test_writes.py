import datetime as dt
import os

import pytest
from sift.operators.tables import write_table
from sift.sources.tables import table_columns

SCHEMA = "id long, content string, tags array<string>, loaded_at timestamp_ntz"
BATCH = SCHEMA + ", seq long"
T1, T2, T3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)


@pytest.fixture()
def target(spark):
    return spark.createDataFrame([(1, "a", ["x"], T1), (2, "b", ["y"], T1)], SCHEMA)


@pytest.fixture()
def batch(spark):
    rows = [
        (2, "b-new", ["z"], T2, 1),
        (2, "b-newer", None, T3, 2),   # last row of key 2: NULL tags
        (3, "c-first", ["p"], T2, 3),
        (3, "c-second", ["q"], T3, 4),
        (None, "no key", ["n"], T2, 5),
        (None, "no key", ["n"], T2, 6),
    ]
    return spark.createDataFrame(rows, BATCH)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_table_columns_case_insensitive(spark, target):
    target.createOrReplaceTempView("some_posts")
    got = [tuple(r) for r in table_columns(spark, "SOME_Posts").collect()]
    assert [g[1] for g in got] == ["id", "content", "tags", "loaded_at"]
    with pytest.raises(Exception):
        table_columns(spark, "no_such_table")


def test_read_query_binds_parameters(spark, target):
    from sift.sources.tables import read_query

    target.createOrReplaceTempView("bound_posts")
    named = read_query(spark, "SELECT id FROM bound_posts WHERE content = :c", {"c": "b"}).collect()
    positional = read_query(spark, "SELECT id FROM bound_posts WHERE id > ?", [1]).collect()
    # A made-up injection attempt: bound as a value, it matches no row.
    quoted = read_query(spark, "SELECT id FROM bound_posts WHERE content = :c", {"c": "a' OR '1'='1"}).collect()
    assert [r["id"] for r in named] == [2] and [r["id"] for r in positional] == [2] and quoted == []


def test_large_csv_files_can_be_split(spark, scratch):
    from sift.sources.tables import read_csv, write_csv

    path = write_csv(spark.range(20_000).selectExpr("id", "'say ""hi"", twice' note").coalesce(1), f"{scratch}/notes")
    whole, split = read_csv(spark, path), read_csv(spark, path, multi_line=False)
    assert rows(whole) == rows(split)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        assert read_csv(spark, path).rdd.getNumPartitions() == 1 < read_csv(spark, path, multi_line=False).rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
