"""Factors weighed together, exact quantiles and hourly rankings, on small made-up tables."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sift.operators import logistic, profile
from sift.operators import tagging as tg
from sift.plans import survey


def test_weights_solve_the_penalised_problem(spark):
    rng = np.random.default_rng(4)
    x = np.column_stack([rng.normal(size=400), rng.normal(size=400), np.zeros(400)])
    y = (rng.uniform(size=400) < 1 / (1 + np.exp(1 - 2 * x[:, 0]))).astype(int)
    rows = spark.createDataFrame([(int(a), [float(v) for v in b]) for a, b in zip(y, x)], "y int, x array<double>")
    w = logistic.logistic_weights(rows, 3, 0.005)
    p = 1 / (1 + np.exp(-(w[0] + x @ w[1:])))
    # At the minimum of a convex function its slope is 0.
    assert np.allclose(x.T @ (p - y) / 400 + 0.01 * w[1:], 0, atol=1e-9) and abs((p - y).mean()) < 1e-9
    assert w[1] > 1 and w[3] == 0
    assert logistic.logistic_weights(rows.where("y = 1"), 3, 0.005) is None


def test_attrition_factors_on_odd_answers(spark, odd_tables):
    rows = survey.survey(spark, odd_tables)
    codes = spark.read.parquet(f"{odd_tables}/survey_codes.parquet")
    got = {r["factor"]: r["odds_ratio"] for r in survey.attrition_factors(rows, codes).collect()}
    assert set(survey.MEASURES) | set(survey.ORDINALS) <= set(got) and all(v > 0 for v in got.values())
    # Copies of rows and the spelling of answers change nothing.
    again = survey.attrition_factors(rows.union(rows).withColumn("attrition", F.upper("attrition")), codes)
    assert {r["factor"]: r["odds_ratio"] for r in again.collect()} == pytest.approx(got, rel=1e-6)
    flat = {r["factor"]: r["odds_ratio"] for r in survey.attrition_factors(rows.withColumn("age", F.lit(40)), codes).collect()}
    assert flat["age"] == 1.0
    assert survey.attrition_factors(rows.where("attrition = 'Yes'"), codes).count() == 0


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_quantiles_equal_those_of_sorted_values(spark, partitions):
    rng = random.Random(6)
    groups = {"few": [3.0], "two": [1.0, 2.0], "hot": [5.0] * 400 + [1.0, 9.0], "many": [round(rng.gauss(0, 3), 2) for _ in range(500)]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("none", None), ("two", None)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = profile.order_statistics(spark.createDataFrame(rows, "g string, value double"), ["g"], [0, 0.1, 0.25, 0.5, 1]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert {r["g"]: r["n"] for r in got} == {g: len(v) for g, v in groups.items()}
    for r in got:
        assert r["q"] == pytest.approx(list(np.quantile(groups[r["g"]], [0, 0.1, 0.25, 0.5, 1])), abs=1e-9)


def test_every_anchor_of_the_series_equals_its_own_ranking(spark):
    rng, first = random.Random(7), dt.datetime(2024, 5, 2)
    tags = ["#a", "#b", "$c", "@d", "plain", "#e#"]
    times = [first + dt.timedelta(hours=rng.choice([-49, -48, -24, -1, 0, 1, 2, 3, 5]), seconds=rng.choice([0, 0, 1, 1800])) for _ in range(150)]
    rows = [(t, rng.choice(["u1", "u2", "u3", None]), rng.choices(tags, k=rng.randint(0, 3))) for t in times]
    posts = spark.createDataFrame([*rows, (first, "u1", None), (None, "u1", ["#a"]), (first, "u1", [None])], "created_at timestamp_ntz, author string, tags array<string>")
    series = tg.tag_trend_series(posts, first, anchors=5, hours=48, max_users=2, k=3).collect()
    assert len(series) == 5 * len({r["tag"] for r in series})
    for hour in range(5):
        anchor = first + dt.timedelta(hours=hour)
        want = [(r["pos"], r["tag"], pytest.approx(r["score"]), r["users"]) for r in tg.trending_tags(posts, anchor, 48, 2, 3).collect()]
        scores = {r["tag"]: r["score"] for r in tg.trending_tags(posts, anchor, 48, 99, 99).collect()}
        here = [r for r in series if r["anchor"] == anchor]
        assert sorted((r["pos"], r["tag"], r["score"], r["users"]) for r in here if r["pos"]) == want
        assert all(r["score"] == (pytest.approx(scores[r["tag"]]) if r["tag"] in scores else None) for r in here)
