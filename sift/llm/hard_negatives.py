"""Hard negatives for contrastive training: differently labelled vectors that score just below an anchor's positives."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sift.llm.common import stored

#: Anchors and vectors that one comparison task holds, about.
TASK_ANCHORS, TASK_VECTORS = 8192, 32768
#: Scores computed at once within a task.
SCORES = 1 << 22


def _scores(anchors: np.ndarray, vectors: np.ndarray) -> Iterator[np.ndarray]:
    """Exact inner products of each anchor with all vectors."""
    largest = [float(np.abs(x).max(initial=0)) for x in (anchors, vectors)]
    # Doubles add whole numbers exactly below 2**53, and multiply matrices much faster than integers do.
    kind = np.float64 if largest[0] * largest[1] * anchors.shape[1] < 2**53 else np.int64
    vectors = vectors.astype(kind).T
    rows = max(1, SCORES // max(1, vectors.shape[1]))
    for at in range(0, len(anchors), rows):
        yield from (anchors[at : at + rows].astype(kind) @ vectors).astype(np.int64)


def _top(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, ties by smaller id."""
    if len(scores) > k:
        high = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        scores, ids = scores[high], ids[high]
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def _best_by_slot(k: int, same_label: bool):
    """Per anchor and slot of scores, the ``k`` best vectors of the anchor's label, or of all others, in one task.

    An anchor's limits, descending, divide scores into slots: each slot reaches from its limit down to
    the next one. Scores above the first limit are in none.
    """

    def run(task: pa.Table) -> pa.Table:
        ids, label, asks = (task.column(c).to_numpy() for c in ("vec_id", "label", "asks"))
        codes = task.column("codes").combine_chunks()
        codes = np.asarray(codes.flatten(), np.int64).reshape(len(ids), -1)
        x, y = np.flatnonzero(asks), np.flatnonzero(~asks)
        limits = task.column("limits").take(pa.array(x)).to_pylist()
        ids_y, label_y = ids[y], label[y]
        out = []
        for i, limit, row in zip(x, limits, _scores(codes[x], codes[y])):
            wanted = (label_y == label[i]) & (ids_y != ids[i]) if same_label else label_y != label[i]
            row, others = row[wanted], ids_y[wanted]
            for slot, (upper, lower) in enumerate(zip(limit, [*limit[1:], None])):
                inside = row <= upper if lower is None else (row <= upper) & (row > lower)
                score, found = _top(row[inside], others[inside], k)
                out.append((np.full(len(found), ids[i]), np.full(len(found), slot), score, found))
        columns = [np.concatenate([o[j] for o in out]) if out else np.zeros(0, np.int64) for j in range(4)]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "slot", "score", "vec_id"])

    return run


def _best(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """(anchor_id, slot, score, vec_id) of the ``k`` best vectors in each slot of every anchor.

    Anchors and vectors are dealt out to blocks, and every block of anchors meets every block of
    vectors in a task of bounded size. A task returns its own ``k`` best per slot alone.
    """
    a = -(-anchors.count() // TASK_ANCHORS) or 1
    v = -(-rows.count() // TASK_VECTORS) or 1

    def to_all(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def own(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    columns = "vec_id", "label", "codes"
    asking = anchors.select(*columns, "limits", F.lit(True).alias("asks"), own(a).alias("a"), to_all(v).alias("v"))
    others = rows.select(*columns, F.lit(None).cast("array<bigint>").alias("limits"), F.lit(False).alias("asks"), to_all(a).alias("a"), own(v).alias("v"))
    found = asking.union(others).groupBy(F.size("codes"), "a", "v").applyInArrow(
        _best_by_slot(k, same_label), "anchor_id bigint, slot bigint, score bigint, vec_id bigint"
    )
    best_first = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("at", F.row_number().over(best_first)).where(F.col("at") <= k).drop("at")


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256
) -> DataFrame:
    """For each anchor and each of its positives, the best vectors of other labels that score well below that positive.

    ``vectors`` has vec_id, embedding (array of numbers) and label; other columns are ignored.
    ``is_anchor`` says which rows are anchors. A component x counts as the whole number floor(``scale`` * x),
    so that scores, the inner products with the anchor, are exact; they must fit into a bigint. An
    anchor's positives are its best ``positives`` other vectors of the same label. A positive's negatives
    are the best ``negatives`` vectors of other labels that score from ``low`` % to ``high`` % of it.
    Higher scores come first, ties by smaller vec_id; fewer are returned where there are no more.

    Rows without vec_id or label, and vectors that are NULL or hold a NULL or non-finite component, take
    no part. Vectors of different length are not compared. Of rows that repeat a vec_id the one with the
    smallest (label, embedding) counts.

    The positives' upper limits divide an anchor's scores into disjoint slots. Only the best ``negatives``
    of each slot are kept, within a task and then over all tasks. In descending order a positive's
    candidates are the slots from its own limit on, so one list of at most ``positives`` * ``negatives``
    candidates answers all of an anchor's overlapping windows.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("x"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    finite = F.forall("x", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    codes = F.transform("first.x", lambda x: F.floor(x * scale))
    rows = stored(
        rows.groupBy("vec_id").agg(F.min(F.struct("label", "x", "anchor")).alias("first"))
        .select("vec_id", F.xxhash64("first.label").alias("label"), codes.alias("codes"), "first.anchor"),
        "vector-codes",
    )
    anchors = rows.where("anchor")
    everything = F.array(F.lit(2**63 - 1))
    best = _best(anchors.withColumn("limits", everything), rows, positives, same_label=True)
    best = stored(best.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    limit = F.expr(f"({high} * positive_score - pmod({high} * positive_score, 100L)) div 100")
    limits = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_set(limit), asc=False).alias("limits"))
    found = _best(anchors.join(limits, "vec_id"), rows, negatives, same_label=False)
    listed = found.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id"))).alias("found"))
    below = F.slice(F.filter("found", lambda c: -100 * c["minus"] <= high * F.col("positive_score")), 1, negatives)
    chosen = F.filter(below, lambda c: -100 * c["minus"] >= low * F.col("positive_score"))
    return (
        best.join(listed, "anchor_id")
        .select("anchor_id", "positive_id", "positive_score", F.posexplode(chosen).alias("at", "negative"))
        .select(
            "anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("negative.vec_id").alias("negative_id"),
            "positive_score", (-F.col("negative.minus")).alias("negative_score"),
        )
    )
