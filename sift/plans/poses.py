"""Arm-pose data set jobs over ``arm_poses`` and model evaluation over ``pose_predictions``.

Poses are joint-angle vectors of two arms (a planar two-joint arm and a seven-joint chain); the
jobs prepare training data (generate, perturb, scale, encode, reduce, cluster, pair) and score
predictions of reach and tool position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sift.functions.vectors import point_sql
from sift.operators import kinematics, neighbors, training
from sift.operators import networks as nets
from sift.operators import vectors as vx
from sift.session import checkpoint_root, work_dir
from sift.sources import snapshots
from sift.sources.tables import read_table

CHAIN = "chain7"
# Data-set parameters: synthetic generation, perturbation, pairing radii, clusters and rounds.
GENERATE_SEED, GENERATE_DIM, GENERATE_BOUND, GENERATE_STEP = 7, 7, 170.0, 0.5
PERTURB_COPIES, PERTURB_RADIUS, PERTURB_SEED = 3, 5.0, 11
PAIR_RADIUS = 5.0
NEIGHBORS = 5
REFINE_RADIUS, REFINE_ROUNDS = 10.0, 5
CLUSTERS, CLUSTER_SEED = 12, 1
PCA_COMPONENTS = 2
REACH_FEATURES = 1


def poses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vx.valid_poses(read_table(spark, tables_dir, "arm_poses"))


def _points(p: DataFrame) -> DataFrame:
    return p.select(F.col("pose_id").alias("id"), "arm", "v")


def nearest_pairs_job(spark, tables_dir):
    nn = vx.nearest_neighbors(_points(poses(spark, tables_dir)))
    return nn.select(F.col("id").alias("pose_id"), "arm", "neighbor_id", "distance")


def k_nearest_pairs_job(spark, tables_dir):
    """The five nearest other poses of every pose."""
    return neighbors.k_nearest(_points(poses(spark, tables_dir)), NEIGHBORS).select(F.col("id").alias("pose_id"), "arm", "rank", "neighbor_id", "distance")


def joints_for_targets(targets: DataFrame, recorded: DataFrame) -> DataFrame:
    """The recorded pose whose tool position comes nearest to each target, of the same arm.

    ``targets`` has pred_id, arm and target; ``recorded`` has pose_id, arm, joints and position. Only
    positions of three finite numbers count, and poses with a valid joint vector. Ties go to the smaller
    pose_id. Equal targets, and equal recorded positions, are searched once.
    """
    usable = recorded.where(f"{point_sql('position')} AND {vx.valid_vector_sql('joints')}")
    base = usable.groupBy("arm", F.col("position").alias("v")).agg(F.min("pose_id").alias("id"))
    wanted = targets.where(point_sql("target")).select("pred_id", "arm", F.col("target").alias("v"))
    checkpoint_root(targets.sparkSession)
    asked = wanted.select("arm", "v").distinct().withColumn("id", F.monotonically_increasing_id()).checkpoint()
    found = neighbors.nearest_join(asked, base).join(asked, "id").select("arm", "v", F.col("neighbor_id").alias("found_pose_id"), "distance")
    joints = usable.select(F.col("pose_id").alias("found_pose_id"), "joints")
    return wanted.join(found, ["arm", "v"]).join(joints, "found_pose_id").select("pred_id", "arm", "found_pose_id", "joints", "distance")


def path_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(pred_id, arm, target): every position that the test paths ask for."""
    arms = read_table(spark, tables_dir, "arm_poses").select("pose_id", "arm")
    return predictions(spark, tables_dir).join(arms, "pose_id").select("pred_id", "arm", F.col("expected").alias("target"))


def joints_for_targets_job(spark, tables_dir):
    """Joint angles for every target position on the test paths, looked up among the recorded poses."""
    return joints_for_targets(path_targets(spark, tables_dir), read_table(spark, tables_dir, "arm_poses"))


def refine_joints_job(spark, tables_dir):
    """The joint angles found for every target, improved under the most exact saved network of the arm."""
    networks = nets.load_networks(read_table(spark, tables_dir, "saved_networks"))
    errors = compare_saved_networks_job(spark, tables_dir).where("mean_error IS NOT NULL").orderBy("mean_error", "network_id").collect()
    best: dict = {}
    for r in errors:
        best.setdefault(r["arm"], (r["network_id"], networks[r["arm"]][r["network_id"]]))
    starts = joints_for_targets_job(spark, tables_dir).select("pred_id", "joints").join(path_targets(spark, tables_dir), "pred_id")
    return kinematics.refine_joints(starts, best)


def train_position_network_job(spark, tables_dir):
    """One new network per arm, stored in the form of ``saved_networks``, with its error on poses held back."""
    path = f"{work_dir(spark, 'trained_networks')}/saved_networks"
    training.train_networks(read_table(spark, tables_dir, "arm_poses")).write.parquet(path)
    return spark.read.parquet(path).drop("network_id", "name")


def nearest_pairs_radius_job(spark, tables_dir):
    chain = _points(poses(spark, tables_dir).filter(F.col("arm") == CHAIN))
    return vx.pairs_within(chain, PAIR_RADIUS).select("pose_a", "pose_b", "distance")


def approx_nearest_pairs_job(spark, tables_dir):
    chain = _points(poses(spark, tables_dir).filter(F.col("arm") == CHAIN))
    return neighbors.approximate_nearest(chain).select(F.col("id").alias("pose_id"), "neighbor_id", "distance")


def pair_distance_stats_job(spark, tables_dir):
    return vx.pair_distance_stats(vx.nearest_neighbors(_points(poses(spark, tables_dir))))


def refine_pairs_job(spark, tables_dir):
    out = vx.refine_pairs(_points(poses(spark, tables_dir)), REFINE_RADIUS, REFINE_ROUNDS)
    return out.select("arm", "pose_a", "pose_b", "distance", "round")


def kmeans_clusters_job(spark, tables_dir):
    return vx.kmeans(poses(spark, tables_dir), CLUSTERS, CLUSTER_SEED)


def cluster_scoped_pairs(p: DataFrame, k: int = CLUSTERS, seed: int = CLUSTER_SEED) -> DataFrame:
    """Nearest pairs searched inside each pose's k-means cluster; per cluster its size and the
    count, mean, minimum and maximum distance of its distinct pairs."""
    clusters = vx.kmeans(p, k, seed)
    pts = p.join(clusters.select("pose_id", "cluster"), "pose_id").select(
        F.col("pose_id").alias("id"), "arm", "cluster", "v"
    )
    nn = vx.nearest_neighbors(pts, block=("arm", "cluster"))
    stats = vx.pair_distance_stats(nn, by=("arm", "cluster"))
    sizes = clusters.groupBy("arm", "cluster").agg(F.count(F.lit(1)).alias("poses"))
    return sizes.join(stats, ["arm", "cluster"], "left").select(
        "arm", "cluster", "poses", F.coalesce("pairs", F.lit(0)).alias("pairs"),
        "mean_distance", "min_distance", "max_distance",
    )


def cluster_scoped_pairs_job(spark, tables_dir):
    return cluster_scoped_pairs(poses(spark, tables_dir))


def generate_poses_job(spark, tables_dir):
    n = read_table(spark, tables_dir, "arm_poses").filter(F.col("arm") == CHAIN).count()
    return vx.generate_vectors(spark, n, GENERATE_DIM, GENERATE_BOUND, GENERATE_STEP, GENERATE_SEED)


def perturb_poses_job(spark, tables_dir):
    return vx.perturb(poses(spark, tables_dir), PERTURB_COPIES, PERTURB_RADIUS, PERTURB_SEED)


def rescale_vectors_job(spark, tables_dir):
    return vx.rescale(poses(spark, tables_dir))


def standardize_vectors_job(spark, tables_dir):
    return vx.standardize(poses(spark, tables_dir))


def encode_angles_job(spark, tables_dir):
    return vx.encode_angles(poses(spark, tables_dir))


def pca_projection_job(spark, tables_dir):
    return vx.pca(poses(spark, tables_dir), PCA_COMPONENTS)


def write_encoded(encoded: DataFrame, root: str) -> DataFrame:
    """Saves encoded vectors as a new complete version of the folder and reads it back."""
    spark = encoded.sparkSession
    current = snapshots.latest_version(spark, root)
    snapshots.write_version(encoded, root, 0 if current is None else current + 1)
    return snapshots.read_latest(spark, root)


def export_encoded_poses_job(spark, tables_dir):
    return write_encoded(encode_angles_job(spark, tables_dir), f"{work_dir(spark, 'encoded_poses')}/encoded")


def pose_dataset(p: DataFrame, out_root: str) -> DataFrame:
    """The data set job: the valid poses plus perturbed copies, angle-encoded, clustered, each with
    its nearest neighbour inside its cluster; saved as a new version under ``out_root``."""
    copies = vx.perturb(p, PERTURB_COPIES, PERTURB_RADIUS, PERTURB_SEED)
    rows = p.select("pose_id", F.lit(0).alias("copy"), "arm", "v").unionByName(
        copies.join(p.select("pose_id", "arm"), "pose_id").select(
            "pose_id", "copy", "arm", F.col("joints").alias("v")
        )
    )
    # Numbered in sorted order, so that ids order like (pose, copy) and cannot overflow.
    checkpoint_root(p.sparkSession)
    rows = rows.orderBy("pose_id", "copy").withColumn("id", F.monotonically_increasing_id()).checkpoint()
    clusters = vx.kmeans(rows.select(F.col("id").alias("pose_id"), "arm", "v"), CLUSTERS, CLUSTER_SEED)
    pts = rows.join(clusters.select(F.col("pose_id").alias("id"), "cluster"), "id")
    nn = vx.nearest_neighbors(pts.select("id", "arm", "cluster", "v"), block=("arm", "cluster"))
    names = rows.select(F.col("id").alias("neighbor_id"), F.col("pose_id").alias("neighbor_pose_id"), F.col("copy").alias("neighbor_copy"))
    pairs = nn.select("id", "neighbor_id", "distance").join(names, "neighbor_id")
    data = pts.join(pairs, "id", "left").selectExpr(
        "pose_id", "copy", "arm", "cluster", f"{vx.encode_sql('v')} AS encoded", "neighbor_pose_id", "neighbor_copy", "distance"
    )
    return write_encoded(data, out_root)


def pose_dataset_job(spark, tables_dir):
    return pose_dataset(poses(spark, tables_dir), f"{work_dir(spark, 'pose_dataset')}/dataset")


def predictions(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "pose_predictions")


def explained_variance_job(spark, tables_dir):
    return vx.explained_variance(poses(spark, tables_dir))


def regression_metrics_job(spark, tables_dir):
    return vx.regression_metrics(predictions(spark, tables_dir), "y", "y_hat", REACH_FEATURES, by=["model"])


def regression_metrics_by_path_job(spark, tables_dir):
    return vx.regression_metrics(
        predictions(spark, tables_dir), "y", "y_hat", REACH_FEATURES, by=["model", "path_id"]
    )


def distance_error_job(spark, tables_dir):
    return vx.distance_error(predictions(spark, tables_dir), "expected", "predicted", by=["model"])


def score_with_model_job(spark, tables_dir):
    """Tool position of every stored pose, predicted by the first saved network that fits its arm."""
    networks = nets.load_networks(read_table(spark, tables_dir, "saved_networks"))
    return nets.score_poses(read_table(spark, tables_dir, "arm_poses"), networks)


def compare_saved_networks_job(spark, tables_dir):
    """Position errors of all saved networks; every single prediction is stored beside the run."""
    table = read_table(spark, tables_dir, "saved_networks")
    path = f"{work_dir(spark, 'network_predictions')}/predictions"
    nets.predict_positions(read_table(spark, tables_dir, "arm_poses"), nets.load_networks(table)).write.parquet(path)
    return nets.compare_networks(table, spark.read.parquet(path))


# Reference SQL (DuckDB) for the tests.
_METRICS = """
  count(e) AS n, avg(abs(e)) AS mae, avg(e ^ 2) AS mse, sqrt(avg(e ^ 2)) AS rmse,
  CASE WHEN var_pop(truth) * count(e) > 0 THEN 1 - sum(e ^ 2) / (var_pop(truth) * count(e)) END AS r2,
  CASE WHEN var_pop(truth) * count(e) > 0 AND count(e) > 2
       THEN 1 - (sum(e ^ 2) / (var_pop(truth) * count(e))) * (count(e) - 1) / (count(e) - 2) END AS adj_r2,
  stddev_samp(e) AS error_std
FROM (
  SELECT *, CASE WHEN ok THEN y END AS truth, CASE WHEN ok THEN y_hat - y END AS e
  FROM (SELECT *, y IS NOT NULL AND y_hat IS NOT NULL AND NOT isnan(y) AND NOT isnan(y_hat) AS ok FROM pose_predictions))
"""
REGRESSION_METRICS_SQL = "SELECT model," + _METRICS + "GROUP BY model"
REGRESSION_METRICS_BY_PATH_SQL = "SELECT model, path_id," + _METRICS + "GROUP BY model, path_id"

DISTANCE_ERROR_SQL = """
WITH e AS (
  SELECT model, CASE WHEN expected IS NOT NULL AND predicted IS NOT NULL AND len(expected) = len(predicted)
                      AND NOT list_bool_or(list_transform(expected, lambda x: x IS NULL OR isnan(x)))
                      AND NOT list_bool_or(list_transform(predicted, lambda x: x IS NULL OR isnan(x)))
                     THEN sqrt(list_sum(list_transform(list_zip(expected, predicted), lambda t: (t[1] - t[2]) ^ 2)))
                END AS err
  FROM pose_predictions)
SELECT model, count(err) AS n, avg(err) AS mean_error, max(err) AS max_error, sqrt(avg(err * err)) AS rmse_error
FROM e GROUP BY model
"""

_VALID = """
  joints IS NOT NULL AND len(joints) = CASE arm WHEN 'planar2' THEN 2 WHEN 'chain7' THEN 7 END
  AND NOT list_bool_or(list_transform(joints, lambda x: x IS NULL OR isnan(x)))
"""

NEAREST_PAIRS_SQL = f"""
WITH p AS (SELECT pose_id, arm, joints AS v FROM arm_poses WHERE {_VALID}),
d AS (
  SELECT a.pose_id, a.arm, b.pose_id AS neighbor_id,
         sqrt(list_sum(list_transform(list_zip(a.v, b.v), lambda t: (t[1] - t[2]) ^ 2))) AS distance
  FROM p a JOIN p b ON a.arm = b.arm AND a.pose_id <> b.pose_id)
SELECT pose_id, arm, arg_min(neighbor_id, (distance, neighbor_id)) AS neighbor_id, min(distance) AS distance
FROM d GROUP BY pose_id, arm
"""

NEAREST_PAIRS_RADIUS_SQL = f"""
WITH p AS (SELECT pose_id, arm, joints AS v FROM arm_poses WHERE {_VALID} AND arm = 'chain7'),
d AS (
  SELECT a.pose_id AS pose_a, b.pose_id AS pose_b,
         sqrt(list_sum(list_transform(list_zip(a.v, b.v), lambda t: (t[1] - t[2]) ^ 2))) AS distance
  FROM p a JOIN p b ON a.pose_id < b.pose_id)
SELECT * FROM d WHERE distance <= 5
"""

ENCODE_ANGLES_SQL = f"""
SELECT pose_id, arm, flatten(list_transform(joints, lambda x: [sin(radians(x)), cos(radians(x))])) AS encoded
FROM arm_poses WHERE {_VALID}
"""

RESCALE_VECTORS_SQL = f"""
WITH p AS (SELECT pose_id, arm, joints AS v FROM arm_poses WHERE {_VALID}),
e AS (SELECT arm, i, min(v[i]) AS lo, max(v[i]) AS hi
      FROM (SELECT arm, v, unnest(range(1, len(v) + 1)) AS i FROM p) GROUP BY arm, i)
SELECT pose_id, p.arm,
       list(CASE WHEN hi = lo THEN 0.5 ELSE (v[e.i] - lo) / (hi - lo) END ORDER BY e.i) AS scaled
FROM p JOIN e ON p.arm = e.arm GROUP BY pose_id, p.arm
"""
