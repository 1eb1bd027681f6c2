"""Near-equal embeddings: int8 tile products with error bounds, and full precision where the bound leaves it open."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sift.llm.common import only, stored
from sift.llm.components import connected_components, roots

#: Vectors of one tile at most, on average; two tiles are one unit of work.
TILE_ROWS = 1024
#: Reference vectors whose distances tell which tiles can hold near pairs at all.
PIVOTS = 16
#: Pairs recomputed in full precision at a time.
EXACT_PAIRS = 1 << 16


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 codes of unit vectors, their step widths, and the length of what rounding took away."""
    step = np.abs(unit).max(axis=1, keepdims=True) / 127
    codes = np.rint(unit / step).astype(np.int8)
    return codes, step[:, 0], np.linalg.norm(unit - codes * step, axis=1)


def near_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``a`` and ``b`` (unit vectors) with a cosine of at least ``threshold``, in double precision.

    For unit x and y with rounding errors e and f, the product of the codes is off by at most
    |e| + |f| + |e||f|. Only pairs that may reach the threshold within that bound are recomputed.
    """
    (p, s, e), (q, t, f) = quantised(a), quantised(b)
    # Products of codes are whole numbers below 2**24 for up to 1,040 dimensions, so single precision adds them exactly.
    kind = np.float32 if a.shape[1] <= 1040 else np.float64
    dots = (p.astype(kind) @ q.astype(kind).T).astype(np.float64) * s[:, None] * t
    x, y = np.nonzero(dots + e[:, None] + f + e[:, None] * f >= threshold - 1e-9)
    for at in range(0, len(x), EXACT_PAIRS):
        i, j = x[at : at + EXACT_PAIRS], y[at : at + EXACT_PAIRS]
        near = np.einsum("ij,ij->i", a[i], b[j]) >= threshold
        yield i[near], j[near]


def _matrix(blob: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(blob, np.float64).reshape(rows, -1)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scale each vector to length 1 and store it as bytes of doubles."""
    for batch in batches:
        units = []
        for vector in batch.column("embedding"):
            values = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
            values = values / np.abs(values).max()  # so that squares neither vanish nor overflow
            units.append((values / np.linalg.norm(values)).tobytes())
        columns = [c for c in batch.schema.names if c != "embedding"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(units, pa.binary())], names=[*columns, "unit"])


def _distances(pivots: dict[int, np.ndarray]):
    """Distance of each unit vector to each pivot of its own number of dimensions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = []
            for unit in batch.column("unit"):
                vector = np.frombuffer(unit.as_py(), np.float64)
                far.append(np.linalg.norm(pivots[len(vector)] - vector, axis=1))
            nearest = pa.array([int(d.argmin()) for d in far], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, nearest, pa.array(far, pa.list_(pa.float64()))], names=[*batch.schema.names, "nearest", "distances"])

    return run


def _compare(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, copies = [np.array(row[f"ids_{s}"]) for s in "ab"], [np.array(row[f"copies_{s}"]) for s in "ab"]
                a, b = (_matrix(row[f"unit_{s}"], len(i)) for s, i in zip("ab", ids))
                same = row["tile_a"] == row["tile_b"]
                links = [np.zeros(len(i), np.int64) for i in ids]
                top: dict[int, int] = {}
                for x, y in near_pairs(a, b, threshold):
                    if same:
                        x, y = x[x < y], y[x < y]
                    np.add.at(links[0], x, copies[1][y])
                    np.add.at(links[1], y, copies[0][x])
                    # A spanning star per component replaces the pairs, of which a dense group has very many.
                    found = roots(np.append(ids[0][x], list(top)).tolist(), np.append(ids[1][y], list(top.values())).tolist())
                    top.update(found)
                node = np.concatenate(ids)
                count = np.concatenate(links)
                node, count = node[count > 0], count[count > 0]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node, pa.int64()), pa.array(count, pa.int64()), pa.array([top[int(i)] for i in node], pa.int64())],
                    names=["vec_id", "n_links", "root"],
                )

    return run


def near_embeddings(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Group vectors of equal label whose cosine is at least ``threshold``.

    ``vectors`` has vec_id, embedding (array of numbers) and label; other columns are ignored.
    Returns per vector: vec_id, n_links (other vectors linked directly), component_id (smallest vec_id
    that links lead to) and kept (true for that vector). Vectors that are NULL, empty, zero or hold a
    NULL or non-finite component, and those without label or vec_id, link with nothing. Vectors of
    different length never link. Rows that repeat a vec_id count as vectors of their own in n_links.

    Equal vectors are one row before anything is compared. The others are dealt out to tiles by label
    and nearest of a few pivots. By the triangle inequality two tiles can only hold a near pair if
    their distances to every pivot come close enough, so other pairs of tiles are never formed. A pair
    of tiles returns counts and one link per vector, never its pairs.
    """
    vectors = only(vectors, "vec_id", "embedding", "label").withColumn("embedding", F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    usable = F.coalesce(usable, F.lit(False))
    distinct = vectors.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    units = stored(
        distinct.withColumn("size", F.size("embedding")).select("label", "size", "vec_id", "copies", "embedding")
        .mapInArrow(_packed, f"label {distinct.schema['label'].dataType.simpleString()}, size int, vec_id bigint, copies bigint, unit binary"),
        "unit-vectors",
    )
    pivots: dict[int, np.ndarray] = {}
    for (size,) in units.select("size").distinct().collect():
        rows = units.where(F.col("size") == size).orderBy(F.xxhash64("unit")).limit(PIVOTS).select("unit").collect()
        pivots[size] = np.stack([np.frombuffer(r[0], np.float64) for r in rows])
    placed = stored(units.mapInArrow(_distances(pivots), f"{_ddl(units)}, nearest int, distances array<double>"), "placed-vectors")
    cell = ["label", "size", "nearest"]
    parts = placed.groupBy(*cell).agg(F.ceil(F.count("*") / TILE_ROWS).alias("parts"))
    part = F.pmod(F.xxhash64("vec_id"), F.col("parts"))
    tiles = (
        placed.join(parts, cell).groupBy(*cell, part.alias("part"))
        .agg(
            F.collect_list(F.struct("vec_id", "copies", "unit")).alias("rows"),
            *(F.min(F.get("distances", F.lit(i))).alias(f"low{i}") for i in range(PIVOTS)),
            *(F.max(F.get("distances", F.lit(i))).alias(f"high{i}") for i in range(PIVOTS)),
        )
        .select(
            "label", "size", F.xxhash64("nearest", "part", F.lit(1)).alias("tile"), F.col("rows.vec_id").alias("ids"), F.col("rows.copies").alias("copies"),
            F.expr("aggregate(rows.unit, cast('' as binary), (x, y) -> concat(x, y))").alias("unit"),
            *(f"{side}{i}" for side in ("low", "high") for i in range(PIVOTS)),
        )
    )
    tiles = stored(tiles, "tiles")
    ranges = tiles.drop("ids", "copies", "unit")
    a, b = (ranges.select(*(F.col(c).alias(f"{c}_{s}") for c in ranges.columns)) for s in "ab")
    reach = float(np.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-9)
    close = (F.col("label_a") == F.col("label_b")) & (F.col("size_a") == F.col("size_b")) & (F.col("tile_a") <= F.col("tile_b"))
    for i in range(PIVOTS):
        apart = F.greatest(F.col(f"low{i}_a") - F.col(f"high{i}_b"), F.col(f"low{i}_b") - F.col(f"high{i}_a"))
        close = close & F.coalesce(apart <= reach, F.lit(True))
    work = a.join(b, close).select("label_a", "size_a", "tile_a", "tile_b")
    for s in "ab":
        side = tiles.select(F.col("label").alias("label_a"), F.col("size").alias("size_a"), F.col("tile").alias(f"tile_{s}"), *(F.col(c).alias(f"{c}_{s}") for c in ("ids", "copies", "unit")))
        work = work.join(side, ["label_a", "size_a", f"tile_{s}"])
    found = stored(work.mapInArrow(_compare(threshold), "vec_id bigint, n_links bigint, root bigint"), "embedding-links")
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("links"))
    heads = (
        units.select("vec_id", "copies").join(counts, "vec_id", "left").join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(F.col("vec_id").alias("head"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    )
    named = vectors.where(usable).join(distinct.select("label", "embedding", F.col("vec_id").alias("head")), ["label", "embedding"]).select("vec_id", "head")
    linked = named.join(heads, "head").select("vec_id", "n_links", "component_id")
    alone = vectors.where(~usable).select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
