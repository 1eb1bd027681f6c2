"""Nearest neighbours against all pairs, on made-up vectors with repeats, ties, clumps and few rows."""

import math

import numpy as np
import pytest
from sift.plans import poses


def table(spark, rows):
    return spark.createDataFrame(rows, "id long, arm string, v array<double>")


def nearest(rows, i, arm, v, k, skip_own=True):
    far = sorted((math.dist(v, w), j) for j, b, w in rows if b == arm and not (skip_own and j == i))
    return [(rank + 1, j, pytest.approx(d, abs=1e-9)) for rank, (d, j) in enumerate(far[:k])]


def made_up():
    rng = np.random.default_rng(5)
    rows = [(i, "a", [float(x) for x in rng.integers(0, 9, 3)]) for i in range(300)]  # many ties and repeats
    rows += [(300 + i, "a", [4.0, 4.0, 4.0]) for i in range(150)]  # one vector holds a third of the rows
    rows += [(500 + i, "b", [float(x) for x in rng.normal(0, 1, 5)]) for i in range(120)]
    return [*rows, (900, "b", [1e6] * 5), (901, "c", [0.0]), (902, "c", [1.0]), (903, "d", [0.0])]


def test_joints_for_targets(spark):
    recorded = spark.createDataFrame(
        [(1, "planar2", [1.0, 2.0], [0.0, 0.0, 0.0]), (2, "planar2", [3.0, 4.0], [1.0, 0.0, 0.0]), (3, "planar2", [5.0, 6.0], [1.0, 0.0, 0.0]),
         (4, "planar2", None, [0.4, 0.0, 0.0]), (5, "planar2", [1.0, 1.0], [0.4, None, 0.0]), (6, "chain7", [0.0] * 7, [9.0, 0.0, 0.0])],
        "pose_id long, arm string, joints array<double>, position array<double>",
    )
    targets = spark.createDataFrame(
        [(10, "planar2", [0.4, 0.0, 0.0]), (11, "planar2", [0.9, 0.0, 0.0]), (12, "planar2", [0.9, 0.0, 0.0]), (13, "planar2", [0.5, 0.0, 0.0]),
         (14, "planar2", [float("nan"), 0.0, 0.0]), (15, "planar2", None), (16, "chain7", [0.0, 0.0, 0.0]), (17, "gone", [0.0, 0.0, 0.0])],
        "pred_id long, arm string, target array<double>",
    )
    got = {r["pred_id"]: (r["found_pose_id"], r["joints"], round(r["distance"], 9)) for r in poses.joints_for_targets(targets, recorded).collect()}
    assert got == {10: (1, [1.0, 2.0], 0.4), 11: (2, [3.0, 4.0], 0.1), 12: (2, [3.0, 4.0], 0.1), 13: (1, [1.0, 2.0], 0.5), 16: (6, [0.0] * 7, 9.0)}
