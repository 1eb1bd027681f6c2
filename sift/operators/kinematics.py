"""Joint angles improved step by step until a network sees the tool at its target."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from sift.functions.vectors import ARM_BOUNDS
from sift.operators.networks import outputs

#: Degrees that one joint moves at a time: from coarse to fine.
STEPS = (8.0, 4.0, 2.0, 1.0, 0.5)
#: A move counts if it brings the tool nearer by more than this, in metres.
GAIN = 1e-6
#: Targets improved together; bounds the memory of a task.
BLOCK = 500


def within_bounds(joints: np.ndarray, bound: float) -> np.ndarray:
    """Angles in (-180, 180] by whole turns, then moved to the nearest value within the bounds."""
    return np.clip(joints - 360 * np.ceil((joints - 180) / 360), -bound, bound)


def distances(net, joints: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Distance between each target and where the network sees the tool; joints may have more leading axes."""
    angles = np.radians(joints)
    encoded = np.stack([np.sin(angles), np.cos(angles)], axis=-1).reshape(*joints.shape[:-1], -1)
    return np.linalg.norm(outputs(net, encoded) - targets, axis=-1)


def settle(net, joints: np.ndarray, targets: np.ndarray, bound: float) -> tuple[np.ndarray, np.ndarray]:
    """Moves one joint of each row at a time, always the best move, until no single move of any step helps.

    Every move gains more than ``GAIN``, so the search ends.
    """
    joints, best = joints.copy(), distances(net, joints, targets)
    size = joints.shape[1]
    for step in STEPS:
        moves = step * np.vstack([np.eye(size), -np.eye(size)])
        open_rows = np.arange(len(joints))
        while len(open_rows):
            tried = joints[open_rows, None] + moves
            found = distances(net, tried, targets[open_rows, None])
            found[(np.abs(tried) > bound).any(axis=2)] = np.inf
            pick = found.argmin(axis=1)
            nearest = found[np.arange(len(pick)), pick]
            better = nearest < best[open_rows] - GAIN
            open_rows, pick = open_rows[better], pick[better]
            joints[open_rows] += moves[pick]
            best[open_rows] = nearest[better]
    return joints, best


def refine_joints(starts: DataFrame, networks: dict[str, tuple[int, list]]) -> DataFrame:
    """(pred_id, arm, network_id, joints, start_distance, distance) for each row of ``starts``.

    ``starts`` has pred_id, arm, target and the joints to begin with; ``networks`` has the network_id and the
    layers of one network per arm. Arms without a network give no rows. No joint of a result can be moved by
    the finest step, within the arm's bounds, to bring the tool nearer by more than ``GAIN``.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for arm, of_arm in batch.groupby("arm"):
                network_id, net = networks[arm]
                for i in range(0, len(of_arm), BLOCK):
                    rows = of_arm.iloc[i : i + BLOCK]
                    targets, bound = np.stack(rows["target"]), ARM_BOUNDS[arm]
                    first = within_bounds(np.stack(rows["joints"]), bound)
                    joints, distance = settle(net, first, targets, bound)
                    yield rows[["pred_id", "arm"]].assign(
                        network_id=network_id, joints=list(joints), start_distance=distances(net, first, targets), distance=distance
                    )

    known = starts.where(starts["arm"].isin(*networks)).select("pred_id", "arm", "target", "joints")
    return known.mapInPandas(run, "pred_id bigint, arm string, network_id bigint, joints array<double>, start_distance double, distance double")
