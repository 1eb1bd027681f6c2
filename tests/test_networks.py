import math

import numpy as np

from sift.functions.vectors import ARM_BOUNDS, point_sql, valid_vector_sql
from sift.operators import kinematics, training
from sift.operators import networks as nets
from sift.plans import poses as ps

NETWORKS = "network_id bigint, name string, arm string, sizes array<int>, weights array<double>, biases array<double>"
POSES = "pose_id bigint, arm string, joints array<double>, position array<double>"


def test_predictions_by_hand(spark):
    # Hidden units: sine of the first angle, and its negative, which is cut to 0. Output: their sum, 1 and 0.
    weights = [float(w) for w in (1, 0, 0, 0, -1, 0, 0, 0, 1, 1, 0, 0, 0, 0)]
    biases = [0.0, 0.0, 0.0, 1.0, 0.0]
    rows = [
        (1, "sine", "planar2", [4, 2, 3], weights, biases),
        (2, "cut short", "planar2", [4, 2, 3], weights[:-1], biases),
        (3, "other arm", "chain7", [4, 2, 3], weights, biases),
        (4, "no weights", "planar2", [4, 2, 3], None, [0.0]),
    ]
    table = spark.createDataFrame(rows, NETWORKS)
    poses = spark.createDataFrame(
        [
            (1, "planar2", [90.0, 0.0], [1.0, 1.0, 2.0]),
            (2, "planar2", [-30.0, 10.0], [0.5, 1.0, 0.0]),
            (3, "planar2", [90.0, 0.0], [1.0, float("nan"), 0.0]),
            (4, "planar2", None, [1.0, 1.0, 0.0]),
            (5, "chain7", [0.0] * 7, [1.0, 1.0, 0.0]),
        ],
        POSES,
    )
    networks = nets.load_networks(table)
    scored = {r.pose_id: r.predicted for r in nets.score_poses(poses, networks).collect()}
    assert set(scored) == {1, 2, 3, 4, 5} and scored[4] is None and scored[5] is None
    assert all(math.isclose(a, b, abs_tol=1e-12) for a, b in zip(scored[1] + scored[2], [1, 1, 0, 0.5, 1, 0]))
    got = {r.network_id: tuple(r)[3:] for r in nets.compare_networks(table, nets.predict_positions(poses, networks)).collect()}
    assert got[1][0] == 2 and math.isclose(got[1][1], 1.0) and math.isclose(got[1][2], math.sqrt(2)) and math.isclose(got[1][3], 2.0)
    assert all(got[i] == (0, None, None, None) for i in (2, 3, 4))


def test_every_stored_pose_is_scored(spark, tables):
    scored = ps.score_with_model_job(spark, tables)
    poses = spark.read.parquet(f"{tables}/arm_poses.parquet")
    assert scored.count() == poses.count()
    assert scored.where("predicted is not null").count() == ps.poses(spark, tables).count()
    assert {r.arm for r in scored.where("predicted is not null").select("arm").distinct().collect()} == {"planar2", "chain7"}


def _linear_error(rows):
    """Mean test distance of the least-squares linear fit from encoded angles to positions."""
    angles = np.radians(np.stack([r.joints for r in rows]))
    x = np.hstack([np.sin(angles), np.cos(angles), np.ones((len(rows), 1))])
    y = np.stack([r.position for r in rows])
    test = np.array([r.pose_id % 5 == 0 for r in rows])
    fit = np.linalg.lstsq(x[~test], y[~test], rcond=None)[0]
    return np.linalg.norm(x[test] @ fit - y[test], axis=1).mean()


def test_trained_networks_beat_a_linear_fit(spark, tables):
    got = {r.arm: r for r in ps.train_position_network_job(spark, tables).collect()}
    usable = spark.read.parquet(f"{tables}/arm_poses.parquet").where(f"{valid_vector_sql()} AND {point_sql('position')}").collect()
    assert set(got) == {"planar2", "chain7"}
    for arm, r in got.items():
        rows = [p for p in usable if p.arm == arm]
        assert (r.train_poses, r.test_poses) == (sum(p.pose_id % 5 != 0 for p in rows), sum(p.pose_id % 5 == 0 for p in rows))
        assert r.test_error < 0.4 * _linear_error(rows)
        net = nets.layers(r.sizes, r.weights, r.biases, r.sizes[0])
        test = [p for p in rows if p.pose_id % 5 == 0]
        errors = [kinematics.distances(net, np.array([p.joints]), np.array(p.position))[0] for p in test]
        assert math.isclose(np.mean(errors), r.test_error, rel_tol=1e-9)


def test_training_on_few_and_unusable_poses(spark):
    rows = [
        (1, "planar2", [0.0, 0.0], [1.0, 0.0, 0.0]),
        (2, "planar2", [0.0, None], [9.0, 0.0, 0.0]),
        (3, "planar2", [9.0, 0.0], [float("inf"), 0.0, 0.0]),
        (5, "chain7", [0.0] * 7, [1.0, 0.0, 0.0]),  # held back, so there is nothing to learn from
    ]
    got = training.train_networks(spark.createDataFrame(rows, POSES), units=8).collect()
    assert [(r.arm, r.train_poses, r.test_poses, r.test_error) for r in got] == [("planar2", 1, 0, None)]
    assert training.train_networks(spark.createDataFrame([], POSES), units=8).count() == 0


def test_angles_are_brought_within_bounds():
    got = kinematics.within_bounds(np.array([[180.0, -180.0, 190.0, 370.0, -365.0, 160.0]]), 150.0)
    assert got.tolist() == [[150.0, 150.0, -150.0, 10.0, -5.0, 150.0]]


def test_refined_joints_are_settled(spark, tables):
    got = ps.refine_joints_job(spark, tables).collect()
    found = {r.pred_id: r for r in ps.joints_for_targets_job(spark, tables).collect()}
    targets = {r.pred_id: r.target for r in ps.path_targets(spark, tables).collect()}
    networks = nets.load_networks(spark.read.parquet(f"{tables}/saved_networks.parquet"))
    assert sorted(r.pred_id for r in got) == sorted(i for i, r in found.items() if r.arm in networks)
    for arm, bound in ARM_BOUNDS.items():
        rows = [r for r in got if r.arm == arm]
        net = networks[arm][rows[0].network_id]
        joints, goal = np.array([r.joints for r in rows]), np.array([targets[r.pred_id] for r in rows])
        distance = kinematics.distances(net, joints, goal)
        assert np.allclose(distance, [r.distance for r in rows], atol=1e-12) and (np.abs(joints) <= bound).all()
        start = kinematics.distances(net, kinematics.within_bounds(np.array([found[r.pred_id].joints for r in rows]), bound), goal)
        assert np.allclose(start, [r.start_distance for r in rows], atol=1e-12) and (distance <= start).all()
        assert distance.mean() < 0.5 * start.mean()
        for joint in range(joints.shape[1]):
            for move in (0.5, -0.5):
                tried = joints.copy()
                tried[:, joint] += move
                inside = np.abs(tried[:, joint]) <= bound
                assert (kinematics.distances(net, tried, goal)[inside] >= distance[inside] - 1.000001e-6).all()
