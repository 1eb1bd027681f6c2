import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sift.operators import vectors as vx
from sift.plans import poses as ps


def _points(spark, rows):
    return spark.createDataFrame(rows, "id long, arm string, v array<double>")


def _brute_nearest(rows):
    best = {}
    for i, a, v in rows:
        cands = [(math.dist(v, w), j) for j, b, w in rows if b == a and j != i]
        if cands:
            best[i] = min(cands)
    return best


@pytest.fixture()
def clumpy(spark):
    rng = np.random.default_rng(3)
    rows = []
    pid = 0
    # Two arms; a dense clump, scattered points, exact repeats and a far outlier.
    for arm, d in (("planar2", 2), ("chain7", 7)):
        for _ in range(60):
            pid += 1
            rows.append((pid, arm, [float(x) for x in rng.normal(0, 0.3, d)]))
        for _ in range(40):
            pid += 1
            rows.append((pid, arm, [float(x) for x in rng.uniform(-150, 150, d)]))
        for _ in range(3):
            pid += 1
            rows.append((pid, arm, [5.0] * d))
        pid += 1
        rows.append((pid, arm, [1000.0] * d))
    return rows


def test_nearest_neighbors_match_brute_force(spark, clumpy):
    got = {r["id"]: (r["distance"], r["neighbor_id"]) for r in vx.nearest_neighbors(_points(spark, clumpy)).collect()}
    want = _brute_nearest(clumpy)
    assert set(got) == set(want)
    for i, (d, j) in want.items():
        assert got[i][0] == pytest.approx(d, abs=1e-9)
        assert got[i][1] == j


@pytest.mark.parametrize("name", ["tables", "odd_tables"])
def test_approximate_neighbors_are_mostly_the_nearest(spark, name, request):
    folder = request.getfixturevalue(name)
    near = {r["pose_id"]: r["distance"] for r in ps.nearest_pairs_job(spark, folder).filter("arm = 'chain7'").collect()}
    got = {r["pose_id"]: r["distance"] for r in ps.approx_nearest_pairs_job(spark, folder).collect()}
    assert set(got) == set(near) and all(got[i] >= near[i] - 1e-9 for i in near)
    assert sum(got[i] <= near[i] + 1e-9 for i in near) >= 0.9 * len(near)


def test_fewer_distinct_vectors_than_clusters(spark):
    rows = [(i, "planar2", [float(i % 5), 0.0]) for i in range(30)]
    poses = spark.createDataFrame(rows, "pose_id bigint, arm string, v array<double>")
    assert vx.kmeans(poses, k=12).select("pose_id").distinct().count() == 30


def test_a_centre_without_members_moves_to_the_farthest_pose(spark):
    rows = [(i, "planar2", [float(i), 0.0]) for i in range(8)] + [(9, "planar2", [50.0, 0.0])]
    poses = spark.createDataFrame(rows, "pose_id bigint, arm string, v array<double>")
    got = vx.settle_clusters(poses, [("planar2", [[3.0, 0.0], [900.0, 0.0], [901.0, 0.0]])]).collect()
    assert {r["cluster"] for r in got} == {0, 1, 2} and len({r["cluster"] for r in got if r["pose_id"] == 9}) == 1


def test_explained_variance_shares(spark):
    rows = [("planar2", v) for v in ([0.0, 0.0], [2.0, 0.0], [0.0, 1.0], [2.0, 1.0])] + [("chain7", [1.0] * 7)] * 2
    got = vx.explained_variance(spark.createDataFrame(rows, "arm string, v array<double>")).orderBy("arm", "component").collect()
    assert [(r["share"], r["variance"]) for r in got[:7]] == [(None, 0.0)] * 7
    assert [r["share"] for r in got[7:]] == pytest.approx([0.8, 0.2]) and got[8]["cumulative_share"] == pytest.approx(1.0)


def test_group_without_usable_rows_keeps_its_place(spark):
    rows = [("a", 1.0, 2.0), ("a", 3.0, 3.0), ("b", 1.0, None), ("b", 1.0, float("nan"))]
    got = {r["model"]: r for r in vx.regression_metrics(spark.createDataFrame(rows, "model string, y double, y_hat double"), "y", "y_hat", by=["model"]).collect()}
    assert (got["a"]["n"], got["a"]["mae"]) == (2, 0.5)
    assert got["b"]["n"] == 0 and all(got["b"][c] is None for c in ("mae", "mse", "rmse", "r2", "adj_r2", "error_std"))


def test_single_point_block_has_no_neighbour(spark):
    rows = [(1, "planar2", [0.0, 0.0]), (2, "chain7", [0.0] * 7)]
    assert vx.nearest_neighbors(_points(spark, rows)).count() == 0


def test_pairs_within_radius_match_brute_force(spark, clumpy):
    radius = 0.5
    got = {(r["pose_a"], r["pose_b"]) for r in vx.pairs_within(_points(spark, clumpy), radius).collect()}
    want = {
        (i, j) for i, a, v in clumpy for j, b, w in clumpy if a == b and i < j and math.dist(v, w) <= radius
    }
    assert got == want and want


def test_refined_pairs_are_disjoint_and_mutual(spark, clumpy):
    out = vx.refine_pairs(_points(spark, clumpy), radius=10.0, rounds=3).collect()
    ids = [r["pose_a"] for r in out] + [r["pose_b"] for r in out]
    assert len(ids) == len(set(ids)) and out
    first = [r for r in out if r["round"] == 1]
    nn = _brute_nearest(clumpy)
    for r in first:
        assert r["distance"] <= 10.0
        assert nn[r["pose_a"]][0] == pytest.approx(r["distance"]) and nn[r["pose_b"]][0] == pytest.approx(r["distance"])


def test_later_rounds_of_refinement_search_only_for_poses_that_lost_their_nearest(spark, clumpy, monkeypatch):
    asked, search = [], vx.nearest_neighbors
    monkeypatch.setattr(vx, "nearest_neighbors", lambda points, block, reach, some=None: asked.append((points if some is None else some).count()) or search(points, block, reach, some))
    got = {(r["pose_a"], r["pose_b"], r["round"]) for r in vx.refine_pairs(_points(spark, clumpy), radius=10.0, rounds=4).collect()}
    want, left, radius = set(), clumpy, {"planar2": 10.0, "chain7": 10.0}
    for rnd in range(1, 5):
        near = _brute_nearest(left)
        pairs = [(i, near[i][1], a, near[i][0]) for i, a, _ in left if a in radius and i in near and i < near[i][1] and near[near[i][1]][1] == i and near[i][0] <= radius[a]]
        want |= {(i, j, rnd) for i, j, _, _ in pairs}
        radius = {a: np.mean([d for _, _, b, d in pairs if b == a]) for a in {p[2] for p in pairs}}
        gone = {i for p in pairs for i in p[:2]}
        left = [r for r in left if r[0] not in gone]
    assert got == want and max(rnd for _, _, rnd in got) > 2
    assert asked[0] == len(clumpy) and max(asked[1:]) < len(clumpy) / 2


def test_kmeans_is_settled(spark, clumpy):
    poses = spark.createDataFrame([(i, a, v) for i, a, v in clumpy], "pose_id long, arm string, v array<double>")
    rows = vx.kmeans(poses, k=4, seed=1).collect()
    vec = {i: np.array(v) for i, _, v in clumpy}
    by_cluster = {}
    for r in rows:
        by_cluster.setdefault((r["arm"], r["cluster"]), []).append(r["pose_id"])
    centres = {(r["arm"], r["cluster"]): np.array(r["centre"]) for r in rows}
    for key, members in by_cluster.items():
        assert np.allclose(np.mean([vec[m] for m in members], axis=0), centres[key], atol=1e-6)
    for r in rows:
        mine = np.linalg.norm(vec[r["pose_id"]] - centres[(r["arm"], r["cluster"])])
        others = [np.linalg.norm(vec[r["pose_id"]] - c) for (a, _), c in centres.items() if a == r["arm"]]
        assert mine <= min(others) + 1e-6


def test_pca_matches_numpy(spark, clumpy):
    poses = spark.createDataFrame([(i, a, v) for i, a, v in clumpy], "pose_id long, arm string, v array<double>")
    got = {r["pose_id"]: r["pc"] for r in vx.pca(poses, 2).collect()}
    for arm in ("planar2", "chain7"):
        ids = [i for i, a, _ in clumpy if a == arm]
        x = np.array([v for _, a, v in clumpy if a == arm])
        xc = x - x.mean(axis=0)
        vals, vecs = np.linalg.eigh(np.cov(xc, rowvar=False))
        top = vecs[:, np.argsort(-vals)[:2]]
        proj = xc @ top
        mine = np.array([got[i] for i in ids])
        for k in range(2):
            assert np.allclose(np.abs(mine[:, k]), np.abs(proj[:, k]), atol=1e-6)
        assert np.allclose(np.var(mine, axis=0, ddof=1), np.sort(vals)[::-1][:2], rtol=1e-6)


def test_angle_encoding_round_trip(spark):
    rows = [(1, "planar2", [0.0, 180.0]), (2, "planar2", [-180.0, 540.0]), (3, "planar2", [-90.5, 359.0])]
    df = spark.createDataFrame(rows, "pose_id long, arm string, v array<double>")
    got = {r["pose_id"]: r["joints"] for r in vx.decode_angles(vx.encode_angles(df)).collect()}
    assert got == {1: [0.0, 180.0], 2: [180.0, 180.0], 3: [-90.5, -1.0]}


def test_rescale_and_standardize(spark):
    rows = [(1, "planar2", [0.0, 5.0]), (2, "planar2", [10.0, 5.0]), (3, "planar2", [5.0, 5.0])]
    df = spark.createDataFrame(rows, "pose_id long, arm string, v array<double>")
    assert {r["pose_id"]: r["scaled"] for r in vx.rescale(df).collect()} == {1: [0.0, 0.5], 2: [1.0, 0.5], 3: [0.5, 0.5]}
    z = {r["pose_id"]: r["z"] for r in vx.standardize(df).collect()}
    assert z[1] == pytest.approx([-1.0, 0.0]) and z[3] == pytest.approx([0.0, 0.0])


def test_generation_is_stable_and_bounded(spark):
    a = vx.generate_vectors(spark, 200, 7, 170.0, 0.5, seed=7)
    b = vx.generate_vectors(spark, 200, 7, 170.0, 0.5, seed=7).repartition(5)
    rows_a = {r["vec_id"]: r["vec"] for r in a.collect()}
    assert rows_a == {r["vec_id"]: r["vec"] for r in b.collect()}
    values = np.array(list(rows_a.values()))
    assert values.min() >= -170.0 and values.max() <= 170.0
    assert np.allclose(values * 2, np.round(values * 2))


def test_perturbed_copies_stay_close_and_in_bounds(spark):
    rows = [(1, "planar2", [149.0, 0.0]), (2, "chain7", [0.0] * 7)]
    df = spark.createDataFrame(rows, "pose_id long, arm string, v array<double>")
    out = vx.perturb(df, copies=4, radius=5.0, seed=1).collect()
    assert len(out) == 8
    for r in out:
        base = dict((i, v) for i, _, v in rows)[r["pose_id"]]
        assert all(abs(x - y) <= 5.0 + 1e-9 for x, y in zip(r["joints"], base))
        assert max(abs(x) for x in r["joints"]) <= (150.0 if len(base) == 2 else 170.0)


def test_regression_metrics_by_hand(spark):
    df = spark.createDataFrame([(1.0, 1.5), (2.0, 1.5), (3.0, 3.0), (None, 1.0), (4.0, float("nan"))], "y double, p double")
    r = vx.regression_metrics(df, "y", "p").first()
    y, p = np.array([1.0, 2.0, 3.0]), np.array([1.5, 1.5, 3.0])
    e = p - y
    sst = ((y - y.mean()) ** 2).sum()
    assert r["n"] == 3
    assert (r["mae"], r["mse"]) == (pytest.approx(np.abs(e).mean()), pytest.approx((e ** 2).mean()))
    assert r["r2"] == pytest.approx(1 - (e ** 2).sum() / sst)
    assert r["adj_r2"] == pytest.approx(1 - ((e ** 2).sum() / sst) * 2 / 1)


def test_pose_dataset_job_writes_every_part(spark, tables):
    out = ps.pose_dataset_job(spark, tables)
    assert out.count() > 0
    assert ps.export_encoded_poses_job(spark, tables).count() == ps.poses(spark, tables).count()
    stats = ps.pair_distance_stats_job(spark, tables).collect()
    assert {r["arm"] for r in stats} == {"planar2", "chain7"}
    assert all(r["min_distance"] <= r["mean_distance"] <= r["max_distance"] for r in stats)


def test_cluster_scoped_pairs_count_every_pose(spark, tables):
    rows = ps.cluster_scoped_pairs_job(spark, tables).collect()
    assert sum(r["poses"] for r in rows) == ps.poses(spark, tables).count()
    assert len({(r["arm"], r["cluster"]) for r in rows}) == len(rows)
    assert ps.approx_nearest_pairs_job(spark, tables).filter(F.col("distance") < 0).count() == 0
