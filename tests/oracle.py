"""Compares a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = [
    "posts", "model_replies", "post_updates", "tag_rules", "staff_survey", "survey_codes",
    "arm_poses", "pose_predictions", "light_readings", "switch_events", "gesture_samples",
]


def duck(tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v, digits=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(tuple(v), digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df):
    return sorted((_norm(tuple(r)) for r in df.collect()), key=repr)


def rows_of_duck(con, sql):
    return sorted((_norm(tuple(r)) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql):
    got, want = rows_of_spark(df), rows_of_duck(con, sql)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference: spark {g!r} vs sql {w!r}"
