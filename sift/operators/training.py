"""Networks that predict an arm's tool position, trained in one pass over the recorded poses.

The hidden layer is drawn at random and stays as it is; only the output layer is learned. It is then the
solution of a linear least-squares problem, for which sums of products over all poses are enough. Tasks form
these sums for their own poses, and their size depends on the number of hidden units alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sift.functions.vectors import ARM_DIMS, distance_sql, encode_sql, point_sql, valid_vector_sql
from sift.operators.networks import OUTPUTS, layers, predict_positions

HIDDEN = 1000
SEED = 3
#: Weight of squared output weights against the mean squared error; keeps them small where poses are few.
PENALTY = 1e-5
#: Every pose whose pose_id this divides is held back to test the network.
TEST_EVERY = 5
#: Poses multiplied at a time.
BLOCK = 4096


def hidden_layer(arm: str, units: int = HIDDEN) -> tuple[np.ndarray, np.ndarray]:
    """Random directions of length 1 over the encoded angles, and biases as wide as these encodings reach."""
    rng, dims = np.random.default_rng(SEED), ARM_DIMS[arm]
    weights = rng.normal(size=(units, 2 * dims))
    return weights / np.linalg.norm(weights, axis=1, keepdims=True), rng.uniform(-1, 1, units) * np.sqrt(dims)


def _products(units: int):
    """Sums of products of hidden outputs (and 1) with each other and with the position, one row per unit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            arms = np.array(batch.column("arm").to_pylist())
            for arm in set(arms.tolist()):
                rows = batch.filter(pa.array(arms == arm))
                x = np.asarray(rows.column("encoded").flatten()).reshape(len(rows), -1)
                y = np.asarray(rows.column("position").flatten()).reshape(len(rows), -1)
                weights, biases = hidden_layer(arm, units)
                total = sums.setdefault(arm, np.zeros((units + 1, units + 1 + OUTPUTS)))
                for i in range(0, len(x), BLOCK):
                    h = np.maximum(x[i : i + BLOCK] @ weights.T + biases, 0)
                    h = np.hstack([h, np.ones((len(h), 1))])
                    total += h.T @ np.hstack([h, y[i : i + BLOCK]])
        for arm, total in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([arm] * len(total)), pa.array(range(len(total)), pa.int32()), pa.array([r.tobytes() for r in total])], names=["arm", "unit", "sums"]
            )

    return run


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of all rows of one unit; rows of a partition are sorted by arm and unit."""
    key, total = None, None
    for batch in batches:
        done = []
        for arm, unit, sums in zip(*(batch.column(c).to_pylist() for c in ("arm", "unit", "sums"))):
            if key != (arm, unit):
                done += [(*key, total.tobytes())] if key else []
                key, total = (arm, unit), 0
            total = total + np.frombuffer(sums)
        yield _as_batch(done)
    yield _as_batch([(*key, total.tobytes())] if key else [])


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    schema = pa.schema([("arm", pa.string()), ("unit", pa.int32()), ("sums", pa.binary())])
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)


def train_networks(poses: DataFrame, units: int = HIDDEN) -> DataFrame:
    """One row per arm: network_id, name, arm, sizes, weights, biases, train_poses, test_poses, test_error.

    ``poses`` has pose_id, arm, joints and position. Poses without a valid joint vector or a position of three
    finite numbers take no part. ``test_error`` is the mean distance between output and position over the poses
    held back, NULL without any. Arms without a pose to learn from give no row.
    """
    spark = poses.sparkSession
    usable = poses.where(f"{valid_vector_sql('joints')} AND {point_sql('position')}").select("pose_id", "arm", "joints", "position")
    encoded = usable.select("arm", "position", (F.col("pose_id") % TEST_EVERY == 0).alias("held"), F.expr(encode_sql("joints")).alias("encoded"))
    schema = "arm string, unit int, sums binary"
    parts = encoded.where("NOT held").select("arm", "encoded", "position").mapInArrow(_products(units), schema)
    sums = parts.repartition("arm", "unit").sortWithinPartitions("arm", "unit").mapInArrow(_add_up, schema)
    by_arm: dict[str, list[np.ndarray]] = {}
    for r in sums.orderBy("arm", "unit").collect():  # as many rows as arms have units
        by_arm.setdefault(r["arm"], []).append(np.frombuffer(r["sums"]))

    rows, networks = [], {}
    for network_id, (arm, total) in enumerate(by_arm.items(), start=1):
        total = np.stack(total) / total[-1][units]  # the last unit is always 1, so its square counts the poses
        out = np.linalg.solve(total[:, : units + 1] + PENALTY * np.eye(units + 1), total[:, units + 1 :])
        first, biases = hidden_layer(arm, units)
        sizes = [2 * ARM_DIMS[arm], units, OUTPUTS]
        weights = [*first.ravel().tolist(), *out[:-1].T.ravel().tolist()]
        biases = [*biases.tolist(), *out[-1].tolist()]
        rows.append((network_id, f"{arm} position", arm, sizes, weights, biases))
        networks[arm] = {network_id: layers(sizes, weights, biases, sizes[0])}
    table = spark.createDataFrame(rows, "network_id bigint, name string, arm string, sizes array<int>, weights array<double>, biases array<double>")
    counts = encoded.groupBy("arm").agg(F.count_if(~F.col("held")).alias("train_poses"), F.count_if("held").alias("test_poses"))
    tested = predict_positions(usable.where(F.col("pose_id") % TEST_EVERY == 0), networks)
    errors = tested.groupBy("arm").agg(F.avg(F.expr(distance_sql("predicted", "position"))).alias("test_error"))
    return table.join(counts, "arm").join(errors, "arm", "left").select(*table.columns, "train_poses", "test_poses", "test_error")
