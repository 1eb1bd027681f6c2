"""Joint-angle vector preparation and evaluation: validity, generation, perturbation, scaling,
angle encoding, PCA, k-means, exact and approximate neighbour search, pairing and metrics.

Vectors are ``array<double>`` columns; per-arm statistics are computed by ``groupBy`` with
partial aggregation and joined back as a broadcast of one row per arm (bounded by the number of
arms). Pairs within a radius are searched in grid cells over a few coordinates, of which only
adjacent ones are compared; nearest neighbours are found as ``sift.operators.neighbors`` describes.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sift.functions.vectors import (
    ARM_BOUNDS,
    ARM_DIMS,
    decode_sql,
    dims_case,
    distance_sql,
    encode_sql,
    uniform_sql,
    valid_vector_sql,
)
from sift.operators.neighbors import distances, k_nearest, matrix

MAX_DIMS = max(ARM_DIMS.values())


def valid_poses(poses: DataFrame, vec: str = "joints", dims: dict | None = None) -> DataFrame:
    """Rows whose vector is non-NULL, of its arm's length and free of NaN, as (pose_id, arm, v)."""
    return poses.filter(F.expr(valid_vector_sql(vec, "arm", dims))).select(
        "pose_id", "arm", F.col(vec).alias("v")
    )


def generate_vectors(
    spark: SparkSession, n: int, dim: int, bound: float, step: float, seed: int
) -> DataFrame:
    """``n`` vectors uniform over the grid of multiples of ``step`` in [-bound, bound].

    Each value is drawn from a hash of (seed, vec_id, position), so rows do not depend on
    partitioning or on the run.
    """
    levels = int(round(2 * bound / step)) + 1
    draw = f"pmod(xxhash64({int(seed)}L, id, p), {levels}L)"
    return spark.range(1, n + 1).selectExpr(
        "id AS vec_id",
        f"transform(sequence(0, {dim - 1}), p -> CAST({-bound}D + {step}D * {draw} AS DOUBLE)) AS vec",
    )


def perturb(
    poses: DataFrame, copies: int, radius: float, seed: int, bounds: dict | None = None
) -> DataFrame:
    """``copies`` random nearby copies per pose: offsets uniform in [-radius, radius], clamped."""
    bounds = bounds or ARM_BOUNDS
    bound = "(CASE " + " ".join(f"WHEN arm = '{a}' THEN {b}D" for a, b in bounds.items()) + " END)"
    u = uniform_sql(f"{int(seed)}L", "pose_id", "copy", "i")
    moved = f"v[i] + (2D * {u} - 1D) * {float(radius)}D"
    return poses.selectExpr("pose_id", "arm", "v", f"explode(sequence(1, {copies})) AS copy").selectExpr(
        "pose_id",
        "copy",
        f"transform(sequence(0, size(v) - 1), i -> least({bound}, greatest(-{bound}, {moved}))) AS joints",
    )


def _per_arm_positions(poses: DataFrame, aggs: dict) -> DataFrame:
    """Per arm, arrays of per-position aggregates: name -> SQL aggregate of ``x`` (one element)."""
    exprs = []
    for name, agg in aggs.items():
        items = ", ".join(agg.format(x=f"try_element_at(v, {i + 1})") for i in range(MAX_DIMS))
        exprs.append(f"array({items}) AS {name}")
    stats = poses.groupBy("arm").agg(*[F.expr(e) for e in exprs])
    dims = dims_case("arm")
    return stats.selectExpr("arm", *[f"slice({name}, 1, {dims}) AS {name}" for name in aggs])


def rescale(poses: DataFrame) -> DataFrame:
    """Each position scaled to [0, 1] by the arm's min and max (0.5 when they are equal)."""
    stats = _per_arm_positions(poses, {"lo": "min({x})", "hi": "max({x})"})
    return poses.join(F.broadcast(stats), "arm").selectExpr(
        "pose_id",
        "arm",
        "transform(v, (x, i) -> CASE WHEN hi[i] = lo[i] THEN 0.5D ELSE (x - lo[i]) / (hi[i] - lo[i]) END) AS scaled",
    )


def standardize(poses: DataFrame) -> DataFrame:
    """Each position centred on the arm's mean and divided by its sample deviation (0 if none)."""
    stats = _per_arm_positions(poses, {"mu": "avg({x})", "sd": "stddev_samp({x})"})
    return poses.join(F.broadcast(stats), "arm").selectExpr(
        "pose_id",
        "arm",
        "transform(v, (x, i) -> CASE WHEN sd[i] IS NULL OR sd[i] = 0 THEN 0D ELSE (x - mu[i]) / sd[i] END) AS z",
    )


def encode_angles(poses: DataFrame) -> DataFrame:
    """Degrees as sine and cosine pairs, so angles 360 apart encode the same."""
    return poses.selectExpr("pose_id", "arm", f"{encode_sql('v')} AS encoded")


def decode_angles(encoded: DataFrame) -> DataFrame:
    """Sine and cosine pairs back to degrees in (-180, 180]."""
    return encoded.selectExpr("pose_id", f"{decode_sql('encoded')} AS joints")


def _covariances(poses: DataFrame) -> list[tuple[str, int, list[float], np.ndarray]]:
    """(arm, poses, mean, sample covariance) per arm, aggregated on the cluster; dims x dims values each."""
    pairs = [(i, j) for i in range(MAX_DIMS) for j in range(i, MAX_DIMS)]
    aggs = [f"avg(try_element_at(v, {i + 1})) AS m{i}" for i in range(MAX_DIMS)]
    aggs += [
        f"covar_samp(try_element_at(v, {i + 1}), try_element_at(v, {j + 1})) AS c{i}_{j}" for i, j in pairs
    ]
    out = []
    for r in poses.groupBy("arm").agg(F.count(F.lit(1)).alias("n"), *[F.expr(a) for a in aggs]).collect():
        d = ARM_DIMS[r["arm"]]
        cov = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                cov[i, j] = cov[j, i] = r[f"c{i}_{j}"] or 0.0
        out.append((r["arm"], r["n"], [float(r[f"m{i}"]) for i in range(d)], cov))
    return out


def explained_variance(poses: DataFrame) -> DataFrame:
    """Variance along each principal component of an arm, largest first, with its share and the running share.

    Arms with fewer than two poses are left out. A variance below 1e-9 of the total is rounding and
    given as 0; without any variance the shares are NULL.
    """
    out = []
    for arm, n, _, cov in _covariances(poses):
        if n < 2:
            continue
        values = np.sort(np.linalg.eigvalsh(cov))[::-1]
        values = np.where(values < 1e-9 * values.sum(), 0.0, values)
        total, so_far = float(values.sum()), 0.0
        for i, value in enumerate(map(float, values)):
            so_far += value
            out.append((arm, i + 1, value, value / total if total > 0 else None, so_far / total if total > 0 else None))
    return poses.sparkSession.createDataFrame(out, "arm string, component int, variance double, share double, cumulative_share double")


def principal_components(poses: DataFrame, k: int = 2) -> DataFrame:
    """Per arm: the mean vector and the top-``k`` unit eigenvectors of the sample covariance.

    Only the small covariance matrices are decomposed on the driver. Each component is signed so its
    largest-magnitude entry is positive.
    """
    out = []
    for arm, _, mean, cov in _covariances(poses):
        d = len(mean)
        vals, vecs = np.linalg.eigh(cov)
        order = np.argsort(-vals, kind="stable")[:k]
        comps = []
        for idx in order:
            c = vecs[:, idx]
            lead = int(np.argmax(np.abs(c) - 1e-12 * np.arange(d)))
            comps.append([float(x) for x in (c if c[lead] > 0 else -c)])
        out.append((arm, mean, comps))
    schema = "arm string, mean array<double>, components array<array<double>>"
    return poses.sparkSession.createDataFrame(out, schema)


def pca(poses: DataFrame, k: int = 2) -> DataFrame:
    """Each pose's centred vector projected on its arm's first ``k`` principal components."""
    comps = principal_components(poses, k)
    return poses.join(F.broadcast(comps), "arm").selectExpr(
        "pose_id",
        "arm",
        "transform(components, c -> aggregate(zip_with(v, zip_with(c, mean, (a, b) -> struct(a AS w, b AS m)),"
        " (x, t) -> (x - t.m) * t.w), 0D, (s, y) -> s + y)) AS pc",
    )


#: Poses that each task holds while centres settle, about.
OPEN_ROWS = 50_000
#: Poses are summed up while their centre stays nearest even if centres move so many times as far as in the last step.
STEPS_AHEAD = 16


def _by_arm(batch: pa.RecordBatch, centres: dict[str, np.ndarray]) -> Iterator[tuple]:
    """Per arm: row numbers, vectors, nearest centre (ties to the first), its distance, and how much farther the next one is."""
    arms = batch.column("arm")
    for arm, places in centres.items():
        rows = np.flatnonzero(pc.equal(arms, arm).to_numpy(zero_copy_only=False))
        if len(rows):
            v = matrix(batch.column("v").take(pa.array(rows)), len(rows))
            d = distances(v, places)
            near = d.argmin(axis=1)
            away = d[np.arange(len(d)), near]
            d[np.arange(len(d)), near] = np.inf
            yield arm, rows, v, near, away, d.min(axis=1) - away


def _assigned(poses: DataFrame, centres: dict[str, np.ndarray]) -> DataFrame:
    """``poses`` with ``cluster``, the number of the nearest centre, and ``away``, the distance to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, rows, _, near, away, _ in _by_arm(batch, centres):
                kept = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(near, pa.int32()), pa.array(away)], names=[*kept.schema.names, "cluster", "away"])

    return poses.mapInArrow(run, T.StructType([*poses.schema.fields, T.StructField("cluster", T.IntegerType()), T.StructField("away", T.DoubleType())]))


def _summed(poses: DataFrame, centres: dict[str, np.ndarray], slack: dict[str, float] | None = None) -> DataFrame:
    """Sums of poses by nearest centre: (arm, cluster, n, v), one row for each batch and cluster.

    With ``slack``, poses whose next centre is not farther by more than that stay single rows, without
    a cluster. All others keep their cluster until two centres together have moved by the slack.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for arm, _, v, near, _, spare in _by_arm(batch, centres):
                sure = spare > slack[arm] if slack else np.ones(len(v), bool)
                n = np.bincount(near[sure], minlength=len(centres[arm]))
                sums = np.stack([np.bincount(near[sure], x, len(n)) for x in v[sure].T], axis=1)
                used, single = np.flatnonzero(n), v[~sure]
                cluster = pa.array(np.append(used, np.zeros(len(single))), pa.int32(), mask=np.arange(len(used) + len(single)) >= len(used))
                rows = np.concatenate([sums[used], single])
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * v.shape[1], pa.int32()), pa.array(rows.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([arm] * len(rows), pa.string()), cluster, pa.array(np.append(n[used], np.ones(len(single))), pa.int64()), lists], names=["arm", "cluster", "n", "v"]
                )

    return poses.select("arm", "v").mapInArrow(run, "arm string, cluster int, n bigint, v array<double>")


def _totals(sums: DataFrame) -> dict[tuple[str, int], np.ndarray]:
    """Sum vector of each (arm, cluster), with the number of poses at its end; one row each reaches the driver."""
    totals = [F.sum(F.try_element_at("v", F.lit(i + 1))).alias(f"s{i}") for i in range(MAX_DIMS)]
    rows = sums.groupBy("arm", "cluster").agg(F.sum("n").alias("n"), F.max(F.size("v")).alias("size"), *totals).collect()
    return {(r["arm"], r["cluster"]): np.array([r[f"s{i}"] for i in range(r["size"])] + [r["n"]], float) for r in rows}


def kmeans(poses: DataFrame, k: int = 12, seed: int = 1) -> DataFrame:
    """Per arm k-means (MLlib, k-means|| start) followed by Lloyd steps until assignments settle.

    The result is a settled clustering: each centre is the mean of its members and each pose's
    centre is its nearest (ties to the lower cluster). A centre that loses all its members moves to the
    pose farthest from its own centre, so no cluster is empty while there are enough different poses. Centres (k x dims per arm) are the only
    data gathered to the driver between steps.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    poses = _checkpoint(poses)
    centres = []
    for arm in [r["arm"] for r in poses.select("arm").distinct().collect()]:
        data = poses.filter(F.col("arm") == arm).select(array_to_vector("v").alias("features"))
        model = KMeans(k=k, seed=seed, maxIter=40, tol=1e-6).fit(data)
        centres.append((arm, [[float(x) for x in c] for c in model.clusterCenters()]))
    return settle_clusters(poses, centres)


def settle_clusters(poses: DataFrame, centres: list[tuple[str, list[list[float]]]]) -> DataFrame:
    """Moves each arm's centres to the mean of their members until nothing changes: (pose_id, arm, cluster, centre).

    Most poses lie far from any border between clusters. They are summed up once and stay so until
    centres have moved far enough to matter; the steps between pass over the other poses only.
    """
    spark = poses.sparkSession
    now = {arm: np.array(cs, float) for arm, cs in centres}
    fixed, single, rows = {}, None, 0
    fitted, slack = now, {arm: -1.0 for arm in now}
    moved: dict[str, float] = {}
    while True:
        wanted = {arm: max(2 * STEPS_AHEAD * d, 1e-6) for arm, d in moved.items()}
        # Steps become shorter, so that a slack set early keeps more single poses than are needed.
        if any(2 * _farthest_move(fitted[arm], now[arm]) > slack[arm] or rows > OPEN_ROWS and slack[arm] > 10 * wanted[arm] for arm in wanted):
            fitted, slack = now, wanted
            parts = _checkpoint(_summed(poses, now, slack))
            fixed = _totals(parts.where("cluster IS NOT NULL"))
            single = parts.where("cluster IS NULL")
            rows = single.count()
            single = single.coalesce(1 + rows // OPEN_ROWS)
        totals = _totals(_summed(poses if single is None else single, now))
        means = {key: (total := totals.get(key, 0.0) + fixed.get(key, 0.0))[:-1] / total[-1] for key in totals | fixed}
        lost = [arm for arm, cs in now.items() if any((arm, i) not in means for i in range(len(cs)))]
        farthest = {}
        if lost:  # a centre that jumps is far beyond the slack, so that all poses are looked at again
            away = _assigned(poses.where(F.col("arm").isin(lost)), now).groupBy("arm").agg(F.max(F.struct("away", "v")).alias("p"))
            farthest = {r["arm"]: r["p"]["v"] for r in away.collect() if r["p"]["away"] > 0}
        before, now = now, {}
        for arm, cs in before.items():
            for i in range(len(cs)):
                if (arm, i) not in means and arm in farthest:
                    means[arm, i] = farthest.pop(arm)
            now[arm] = np.array([means.get((arm, i), c) for i, c in enumerate(cs)], float)
        moved = {arm: _farthest_move(before[arm], now[arm]) for arm in now}
        if all((np.abs(now[arm] - cs) <= 1e-9 * np.maximum(1.0, np.abs(cs))).all() for arm, cs in before.items()):
            break
    table = spark.createDataFrame([(arm, cs.tolist()) for arm, cs in now.items()], "arm string, centres array<array<double>>")
    return _assigned(poses, now).join(F.broadcast(table), "arm").selectExpr("pose_id", "arm", "cluster", "centres[cluster] AS centre")


def _farthest_move(before: np.ndarray, after: np.ndarray) -> float:
    return float(np.sqrt(((after - before) ** 2).sum(axis=1)).max())


# Neighbour search -------------------------------------------------------------------------

PROJECTED_DIMS = 3


def _offsets(dims: int) -> str:
    return "array(" + ", ".join(
        "array(" + ", ".join(str(x) for x in o) + ")" for o in itertools.product((-1, 0, 1), repeat=dims)
    ) + ")"


def _cells(df: DataFrame, size: float) -> DataFrame:
    """Grid cell of each point over its first coordinates along the block's main axes (``w``)."""
    p = f"least(size(w), {PROJECTED_DIMS})"
    return df.withColumn("cell", F.expr(f"transform(slice(w, 1, {p}), x -> CAST(floor(x / {size}D) AS BIGINT))"))


def _probe_cells(df: DataFrame) -> DataFrame:
    """One row per adjacent cell (the cell itself included) of each point."""
    return df.withColumn(
        "cell",
        F.explode(F.expr(
            f"array_distinct(transform({_offsets(PROJECTED_DIMS)}, "
            f"o -> slice(zip_with(cell, o, (c, d) -> c + d), 1, size(cell))))"
        )),
    )


def candidate_pairs(queries: DataFrame, base: DataFrame, size: float, block) -> DataFrame:
    """Pairs (query, base point) lying in adjacent grid cells of ``size`` over the first few
    coordinates, within the same block. Any two points closer than ``size`` are among them."""
    q = _probe_cells(_cells(queries, size)).select(*block, "cell", F.col("id").alias("qid"), F.col("v").alias("qv"))
    b = _cells(base, size).select(*block, "cell", F.col("id").alias("bid"), F.col("v").alias("bv"))
    return q.join(b, [*block, "cell"]).filter(F.col("qid") != F.col("bid")).withColumn(
        "distance", F.expr(distance_sql("qv", "bv", MAX_DIMS))
    )


def _checkpoint(df: DataFrame) -> DataFrame:
    from sift.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def rotate_to_axes(points: DataFrame, block) -> DataFrame:
    """Adds ``w``: each vector centred and expressed along its block's principal axes (largest
    variance first). The rotation keeps distances, so a grid over the first few coordinates of
    ``w`` separates points better than one over the raw first coordinates. Only the per-block
    covariance (dims x dims) is gathered to the driver."""
    block = list(block)
    pairs = [(i, j) for i in range(MAX_DIMS) for j in range(i, MAX_DIMS)]
    aggs = [f"avg(try_element_at(v, {i + 1})) AS m{i}" for i in range(MAX_DIMS)]
    aggs += [f"covar_pop(try_element_at(v, {i + 1}), try_element_at(v, {j + 1})) AS c{i}_{j}" for i, j in pairs]
    aggs.append("max(size(v)) AS d")
    rows = points.groupBy(*block).agg(*[F.expr(a) for a in aggs]).collect()
    out = []
    for r in rows:
        d = int(r["d"])
        cov = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                cov[i, j] = cov[j, i] = r[f"c{i}_{j}"] or 0.0
        vals, vecs = np.linalg.eigh(cov)
        order = np.argsort(-vals, kind="stable")
        axes = [[float(x) for x in vecs[:, k]] for k in order]
        out.append(tuple(r[b] for b in block) + ([float(r[f"m{i}"] or 0.0) for i in range(d)], axes))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in points.select(*block).schema.fields)
    table = points.sparkSession.createDataFrame(out, f"{fields}, _mean array<double>, _axes array<array<double>>")
    return points.join(F.broadcast(table), block).withColumn(
        "w",
        F.expr(
            "transform(_axes, a -> aggregate(zip_with(zip_with(v, _mean, (x, m) -> x - m), a, (x, c) -> x * c), "
            "0D, (s, t) -> s + t))"
        ),
    ).drop("_mean", "_axes")


def nearest_neighbors(points: DataFrame, block=("arm",), reach: float = float("inf"), asked: DataFrame | None = None) -> DataFrame:
    """For each point ``(id, *block, v)``, its nearest other point of the same block; ties go to the smaller id.

    Points without another one within ``reach`` are left out, as are all but the ``asked`` ones, if given.
    """
    return k_nearest(points, 1, block, reach, asked).drop("rank")


def pairs_within(points: DataFrame, radius: float, block=("arm",)) -> DataFrame:
    """Every unordered pair of distinct points of a block within ``radius`` (a < b)."""
    block = list(block)
    rotated = _checkpoint(rotate_to_axes(points, block))
    # Cells a hair wider than the radius, so rounding in the rotation cannot split a pair.
    cell = radius * (1 + 1e-9) + 1e-9
    pairs = candidate_pairs(rotated, rotated, cell, block).filter(
        (F.col("qid") < F.col("bid")) & (F.col("distance") <= radius)
    )
    return pairs.select(*block, F.col("qid").alias("pose_a"), F.col("bid").alias("pose_b"), "distance")


def pair_distance_stats(pairs: DataFrame, by=("arm",)) -> DataFrame:
    """Count, mean, min and max distance over distinct unordered neighbour pairs."""
    by = list(by)
    unordered = pairs.select(
        *by, F.least("id", "neighbor_id").alias("a"), F.greatest("id", "neighbor_id").alias("b"), "distance"
    ).dropDuplicates([*by, "a", "b"])
    return unordered.groupBy(*by).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg("distance").alias("mean_distance"),
        F.min("distance").alias("min_distance"),
        F.max("distance").alias("max_distance"),
    )


def refine_pairs(points: DataFrame, radius: float = 10.0, rounds: int = 5, block=("arm",)) -> DataFrame:
    """Accepts mutual nearest pairs within a per-block radius, removes them and repeats.

    After each round the block's radius becomes the mean distance of the pairs it accepted; a
    block that accepts nothing stops. Nothing is searched beyond the radius. A point whose nearest one is
    left keeps it, so later rounds search only for those that lost theirs.
    """
    block = list(block)
    spark = points.sparkSession
    remaining = _checkpoint(points.select(*block, "id", "v"))
    radii = spark.createDataFrame(
        [tuple(r) + (float(radius),) for r in remaining.select(*block).distinct().collect()],
        ", ".join(f"{b} string" for b in block) + ", radius double",
    )
    # A hair wider than the radius, as a mean of equal distances may be rounded up.
    hair = 1 + 1e-9
    nearest = _checkpoint(nearest_neighbors(remaining, block, radius * hair))
    accepted = []
    for rnd in range(1, rounds + 1):
        back = nearest.select(*block, F.col("id").alias("neighbor_id"), F.col("neighbor_id").alias("id"))
        mutual = nearest.join(back, [*block, "id", "neighbor_id"]).filter(F.col("id") < F.col("neighbor_id"))
        ok = _checkpoint(
            mutual.join(F.broadcast(radii), block)
            .filter(F.col("distance") <= F.col("radius"))
            .select(*block, F.col("id").alias("pose_a"), F.col("neighbor_id").alias("pose_b"), "distance",
                    F.lit(rnd).alias("round"))
        )
        if ok.isEmpty():
            break
        accepted.append(ok)
        if rnd == rounds:
            break
        radii = _checkpoint(ok.groupBy(*block).agg(F.avg("distance").alias("radius")))
        gone = ok.select(*block, F.explode(F.array("pose_a", "pose_b")).alias("id"))
        remaining = _checkpoint(remaining.join(gone, [*block, "id"], "left_anti").join(F.broadcast(radii.select(*block)), block, "left_semi"))
        lost = gone.select(*block, F.col("id").alias("neighbor_id"), F.lit(True).alias("lost"))
        left = _checkpoint(
            nearest.join(gone, [*block, "id"], "left_anti").join(F.broadcast(radii), block).where(F.col("distance") <= F.col("radius") * hair)
            .drop("radius").join(lost, [*block, "neighbor_id"], "left")
        )
        asked = remaining.join(left.where("lost").select(*block, "id"), [*block, "id"], "left_semi")
        found = nearest_neighbors(remaining, block, radius * hair, asked)
        nearest = _checkpoint(left.where("lost IS NULL").drop("lost").unionByName(found))
    if not accepted:
        return spark.createDataFrame([], ", ".join(f"{b} string" for b in block) + ", pose_a bigint, pose_b bigint, distance double, round int")
    out = accepted[0]
    for a in accepted[1:]:
        out = out.unionByName(a)
    return out.withColumn("round", F.col("round").cast("int"))


# Model evaluation -------------------------------------------------------------------------


def regression_metrics(df: DataFrame, y: str, y_hat: str, n_features: int = 1, by=()) -> DataFrame:
    """MAE, MSE, RMSE, R², adjusted R² and error deviation over rows with both values present.

    A group without such a row is kept, with n = 0 and NULL metrics.
    """
    by = list(by)
    ok = f"{y} IS NOT NULL AND {y_hat} IS NOT NULL AND NOT isnan({y}) AND NOT isnan({y_hat})"
    rows = df.select(*by, F.expr(f"CASE WHEN {ok} THEN {y} END AS truth"), F.expr(f"CASE WHEN {ok} THEN {y_hat} - {y} END AS e"))
    stats = rows.groupBy(*by).agg(
        F.expr("count(e)").alias("n"),
        F.expr("avg(abs(e))").alias("mae"),
        F.expr("avg(e * e)").alias("mse"),
        F.expr("sum(e * e)").alias("sse"),
        F.expr("var_pop(truth) * count(e)").alias("sst"),
        F.expr("stddev_samp(e)").alias("error_std"),
    )
    p = int(n_features)
    return stats.selectExpr(
        *by,
        "n",
        "mae",
        "mse",
        "sqrt(mse) AS rmse",
        "CASE WHEN sst > 0 THEN 1D - sse / sst END AS r2",
        f"CASE WHEN sst > 0 AND n > {p + 1} THEN 1D - (sse / sst) * (n - 1) / (n - {p} - 1) END AS adj_r2",
        "error_std",
    )


def distance_error(df: DataFrame, expected: str, predicted: str, by=()) -> DataFrame:
    """Euclidean error between position arrays per group; rows with NULL, NaN or unequal
    lengths do not count (groups without counted rows get NULL statistics)."""
    by = list(by)
    ok = (
        f"({expected} IS NOT NULL AND {predicted} IS NOT NULL AND size({expected}) = size({predicted}) "
        f"AND NOT exists({expected}, x -> x IS NULL OR isnan(x)) AND NOT exists({predicted}, x -> x IS NULL OR isnan(x)))"
    )
    err = f"CASE WHEN {ok} THEN {distance_sql(expected, predicted)} END"
    return (
        df.select(*by, F.expr(err).alias("err"))
        .groupBy(*by)
        .agg(
            F.count("err").alias("n"),
            F.avg("err").alias("mean_error"),
            F.max("err").alias("max_error"),
            F.sqrt(F.avg(F.col("err") * F.col("err"))).alias("rmse_error"),
        )
    )
