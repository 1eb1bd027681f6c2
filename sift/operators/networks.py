"""Tool positions predicted by trained dense networks that are stored as rows of a table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sift.functions.vectors import ARM_DIMS, distance_sql, encode_sql, point_sql, valid_vector_sql

OUTPUTS = 3  # x, y, z


def layers(sizes, weights, biases, inputs: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Weight matrix (unit x previous unit) and biases per layer, or None if the parts do not fit together."""
    if sizes is None or weights is None or biases is None or len(sizes) < 2 or None in [*sizes, *weights, *biases]:
        return None
    needed = sum(a * b for a, b in zip(sizes, sizes[1:]))
    if min(sizes) < 1 or (sizes[0], sizes[-1]) != (inputs, OUTPUTS) or (len(weights), len(biases)) != (needed, sum(sizes[1:])):
        return None
    out, w, b = [], 0, 0
    for before, units in zip(sizes, sizes[1:]):
        out.append((np.reshape(weights[w : w + units * before], (units, before)), np.array(biases[b : b + units])))
        w, b = w + units * before, b + units
    return out


def outputs(net: list[tuple[np.ndarray, np.ndarray]], x: np.ndarray) -> np.ndarray:
    """What a network gives for each row of encoded angles. Units cut negative sums to 0, except in the last layer."""
    for i, (weights, biases) in enumerate(net):
        x = x @ weights.T + biases
        if i < len(net) - 1:
            x = np.maximum(x, 0)
    return x


def load_networks(table: DataFrame) -> dict[str, dict[int, list]]:
    """Usable networks by arm and network_id.

    The table has one row per trained network, however many poses there are; its rows go to every task.
    """
    found: dict[str, dict[int, list]] = {}
    for r in table.orderBy("network_id").collect():
        if r["arm"] in ARM_DIMS and (net := layers(r["sizes"], r["weights"], r["biases"], 2 * ARM_DIMS[r["arm"]])):
            found.setdefault(r["arm"], {})[r["network_id"]] = net
    return found


def predict_positions(poses: DataFrame, networks: dict[str, dict[int, list]]) -> DataFrame:
    """(network_id, pose_id, arm, predicted, position) for each network and each valid pose of its arm."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for arm, rows in batch.groupby("arm"):
                encoded = np.stack(rows["encoded"])
                for network_id, net in networks.get(arm, {}).items():
                    yield rows[["pose_id", "arm", "position"]].assign(network_id=network_id, predicted=list(outputs(net, encoded)))

    valid = poses.where(valid_vector_sql("joints")).selectExpr("pose_id", "arm", "position", f"{encode_sql('joints')} AS encoded")
    return valid.mapInPandas(run, "network_id bigint, pose_id bigint, arm string, predicted array<double>, position array<double>")


def score_poses(poses: DataFrame, networks: dict[str, dict[int, list]]) -> DataFrame:
    """Every pose with the position that its arm's first network predicts; NULL without a valid vector or a network."""
    first = {arm: dict([next(iter(nets.items()))]) for arm, nets in networks.items()}
    usable = F.coalesce(F.expr(valid_vector_sql("joints")), F.lit(False)) & F.col("arm").isin(*first)
    rest = poses.where(~usable).selectExpr("pose_id", "arm", "CAST(NULL AS BIGINT) AS network_id", "CAST(NULL AS ARRAY<DOUBLE>) AS predicted")
    return predict_positions(poses, first).select("pose_id", "arm", "network_id", "predicted").union(rest)


def compare_networks(table: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per network of ``table``: poses scored, and mean, deviation and maximum of the distance to the true position.

    Poses without a position of three finite numbers do not count. A network without predictions has 0 poses.
    """
    errors = predictions.where(point_sql("position")).select("network_id", F.expr(distance_sql("predicted", "position")).alias("error"))
    stats = errors.groupBy("network_id").agg(
        F.count("*").alias("poses"), F.avg("error").alias("mean_error"), F.stddev_samp("error").alias("error_std"), F.max("error").alias("max_error")
    )
    return table.select("network_id", "name", "arm").join(stats, "network_id", "left").fillna(0, ["poses"])
