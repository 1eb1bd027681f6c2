"""Penalised logistic regression by Newton steps whose sums are formed on the cluster."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sift.operators.profile import q
from sift.session import checkpoint_root

#: Steps end when no weight moves by more than this.
SETTLED = 1e-10
MAX_STEPS = 50


def factors(df: DataFrame, numbers: list[str], categories: list[str], known: DataFrame | None = None) -> tuple[DataFrame, list[str]]:
    """(df with column x, names): every factor scaled to mean 0 and sample deviation 1, in the order of the names.

    A missing number (NULL or NaN) becomes the mean of the others. Each non-NULL value of a category is a
    0/1 factor 'column=value'. Constant and wholly missing factors are 0 throughout. The number of
    factors is that of the categories' values, which must be few. Values, means and deviations are those of
    ``known`` (by default ``df`` itself), so that rows to be judged later do not shape the factors.
    """
    known = df if known is None else known
    levels = known.select(F.explode(F.array(*(F.struct(F.lit(c).alias("c"), F.col(q(c)).cast("string").alias("value")) for c in categories))).alias("f"))
    levels = sorted(tuple(r) for r in levels.select("f.*").where("value is not null").distinct().collect())
    names = [*numbers, *(f"{c}={value}" for c, value in levels)]
    plain = [F.when(~F.isnan(F.col(q(c)).cast("double")), F.col(q(c)).cast("double")) for c in numbers]
    plain += [F.col(q(c)).eqNullSafe(F.lit(value)).cast("double") for c, value in levels]
    means = known.agg(*(F.avg(x).alias(f"m{i}") for i, x in enumerate(plain))).first()
    filled = [F.coalesce(x, F.lit(m if m is not None else 0.0)) for x, m in zip(plain, means)]
    spread = known.agg(*(F.when(F.min(x) < F.max(x), F.stddev_samp(x)).alias(f"s{i}") for i, x in enumerate(filled))).first()
    scaled = [(x - m) / s if s else F.lit(0.0) for x, m, s in zip(filled, means, spread)]
    return df.withColumn("x", F.array(*scaled)), names


def _sums(weights: np.ndarray):
    """Loss, gradient and curvature of the log loss at the given weights, summed over one batch of rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y = batch.column("y").to_numpy()
            x = np.hstack([np.ones((len(y), 1)), np.asarray(batch.column("x").flatten(), float).reshape(len(y), -1)])
            z = x @ weights
            p = 1 / (1 + np.exp(-z))
            loss = np.logaddexp(0, z).sum() - y @ z
            sums = np.concatenate([[len(y), loss], x.T @ (p - y), ((x.T * (p * (1 - p))) @ x).ravel()])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], names=["at", "value"])

    return run


def logistic_weights(rows: DataFrame, size: int, penalty: float) -> np.ndarray | None:
    """Intercept and weights that minimise mean log loss + ``penalty`` * the sum of squared weights.

    ``rows`` has y (0 or 1) and x (``size`` numbers). Only sums, as many as there are pairs of factors,
    reach the driver. None if y does not hold both classes.
    """
    checkpoint_root(rows.sparkSession)
    rows = rows.select(F.col("y").cast("double").alias("y"), "x").checkpoint()
    if rows.select("y").distinct().count() < 2:
        return None
    ridge = 2 * penalty * np.diag([0.0, *[1.0] * size])

    def at(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        parts = rows.mapInArrow(_sums(weights), "at bigint, value double").groupBy("at").agg(F.sum("value").alias("value"))
        total = np.array([r["value"] for r in parts.orderBy("at").collect()])
        n, loss, rest = total[0], total[1], total[2:] / total[0]
        return loss / n + weights @ ridge @ weights / 2, rest[: size + 1] + ridge @ weights, rest[size + 1 :].reshape(size + 1, -1) + ridge

    weights = np.zeros(size + 1)
    loss, slope, curve = at(weights)
    for _ in range(MAX_STEPS):
        step = np.linalg.solve(curve, slope)
        after = at(weights - step)
        while after[0] > loss + 1e-12:  # too far: the loss is convex, so a shorter step lowers it
            step = step / 2
            after = at(weights - step)
        weights, (loss, slope, curve) = weights - step, after
        if np.abs(step).max() < SETTLED:
            return weights
    raise RuntimeError("the weights did not settle")


def probability(weights: np.ndarray, x: str = "x") -> Column:
    """The chance of a 1 that intercept and weights give to each row of factors."""
    terms = F.zip_with(x, F.array(*(F.lit(float(w)) for w in weights[1:])), lambda a, w: a * w)
    return 1 / (1 + F.exp(-F.aggregate(terms, F.lit(float(weights[0])), lambda total, term: total + term)))
