"""Near-copies of documents: MinHash signatures joined by a multi-index Hamming join, confirmed on full shingle sets."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sift.llm.common import likely_among, only, stored
from sift.llm.components import connected_components, roots
from sift.llm.hashing import mix, signed, word_blocks

SHINGLE_WORDS = 5
#: Positions of a signature. Each holds 16 bits of the smallest of all shingle hashes under its own hash function.
POSITIONS = 64
#: Standard deviations that a signature distance may lie above its expected value before a pair is passed over.
MARGIN = 4.0
#: Documents and shingles that one side of a comparison task holds, about; a longer document is a task of its own.
TASK_DOCUMENTS, TASK_SHINGLES = 500, 200_000
#: Different shingles that are compared at once within a task.
COLUMNS = 4096

_factors = np.random.default_rng(11).integers(1, 2**63, POSITIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(row, number of distinct shingles, their hashes) in blocks: rows' first index, offsets and sorted hashes.

    A text of fewer words than a shingle has one shingle, the whole text.
    """
    for block in word_blocks(texts, fold_case=True):
        counts, text = block.counts, block.text_of_word()
        full = block.starts(words)
        short = np.flatnonzero((counts > 0) & (counts < words))
        values = np.concatenate([block.runs(full, words), block.runs(block.first[short], counts[short])])
        owner = np.concatenate([text[full], short])
        order = np.lexsort((values, owner))
        values, owner = values[order], owner[order]
        fresh = np.ones(len(values), bool)
        fresh[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
        values, owner = values[fresh], owner[fresh]
        yield block.rows[0], np.searchsorted(owner, np.arange(len(counts) + 1)), values


def allowed_distance(similarity: float) -> int:
    """Positions in which the signatures of two texts of this similarity may differ."""
    p = 1 - similarity
    return math.ceil(POSITIONS * p + MARGIN * math.sqrt(POSITIONS * p * (1 - p)))


def index_keys(signatures: np.ndarray, distance: int) -> np.ndarray:
    """Keys of which two signatures share at least one if they differ in at most ``distance`` positions.

    The positions are split into so many chunks that one chunk differs in one position at most
    (pigeonhole). Each chunk gives a key for every position that may differ, made of all others.
    """
    chunks = np.array_split(np.arange(POSITIONS), min(distance // 2 + 1, POSITIONS // 2))
    keys = []
    for i, chunk in enumerate(chunks):
        for j, kept in enumerate(combinations(chunk, len(chunk) - 1)):
            key = np.full(len(signatures), i * POSITIONS + j + 1, np.uint64)
            for position in kept:
                key = mix(key * np.uint64(0x9E3779B97F4A7C15) + signatures[:, position])
            # 48 bits tell keys apart well enough, and take less room in every shuffle.
            keys.append(key >> np.uint64(16))
    return np.stack(keys, axis=1) if keys else np.zeros((len(signatures), 0), np.uint64)


def _signed_sets(distance: int):
    """Per document: size and hash of its shingle set, and its index keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, first, values in shingles(batch.column("text"), SHINGLE_WORDS):
                size = np.diff(first)
                some = np.flatnonzero(size)
                at = first[:-1][some]
                set_hash = np.zeros(len(size), np.uint64)
                signatures = np.zeros((len(some), POSITIONS), np.uint64)
                if len(some):
                    set_hash[some] = np.add.reduceat(mix(values), at)
                    for i, factor in enumerate(_factors):
                        least = np.minimum.reduceat((values * factor) ^ (values >> np.uint64(32)), at)
                        signatures[:, i] = mix(least) & np.uint64(0xFFFF)
                keys = index_keys(signatures, distance)
                offsets = np.zeros(len(size) + 1, np.int32)
                np.cumsum(np.where(size > 0, keys.shape[1], 0), out=offsets[1:])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(row, len(size)),
                        pa.array(size.astype(np.int64)),
                        pa.array(signed(set_hash)),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(signed(keys.ravel()))),
                    ],
                    names=["doc_id", "n_shingles", "set_hash", "keys"],
                )

    return run


def _similar(percent: int):
    """Links (a, b) between the asking and the other documents of one task, by their full shingle sets."""

    def run(task: pa.Table) -> pa.Table:
        owner, values = [], []
        for row, first, found in shingles(task.column("text").combine_chunks(), SHINGLE_WORDS):
            owner.append(np.repeat(np.arange(row, row + len(first) - 1), np.diff(first)))
            values.append(found)
        owner, values = np.concatenate(owner), np.concatenate(values)
        order = np.argsort(values, kind="stable")
        owner, values = owner[order], values[order]
        column = np.cumsum(np.diff(values, prepend=values[:1]) != 0)
        size = np.bincount(owner, minlength=len(task))
        asks = task.column("asks").to_numpy()
        x, y = np.flatnonzero(asks), np.flatnonzero(~asks)
        common = np.zeros((len(x), len(y)), np.int64)
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
            low, high = np.searchsorted(column, [start, start + COLUMNS])
            held = np.zeros((len(task), COLUMNS), np.float32)
            held[owner[low:high], column[low:high] - start] = 1
            common += (held[x] @ held[y].T).astype(np.int64)
        i, j = np.nonzero(100 * common >= percent * (size[x][:, None] + size[y][None, :] - common))
        ids = task.column("doc_id").to_numpy()
        # A tree over each linked group says as much as all its links.
        top = roots(ids[x[i]].tolist(), ids[y[j]].tolist())
        links = [(a, b) for a, b in top.items() if a != b]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return run


def _links(members: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between documents that ask and all others of the same group.

    ``members`` has head (the group), doc_id, n (shingles) and asks. Each group is dealt over tasks of
    bounded size, one for each block of asking documents and block of members.
    """

    def blocks(n, one):
        return F.ceil(F.greatest(F.sum(n) / TASK_SHINGLES, F.sum(one) / TASK_DOCUMENTS)).cast("int")

    asking = F.when(F.col("asks"), F.col("n")).otherwise(0), F.when(F.col("asks"), 1).otherwise(0)
    sizes = members.groupBy("head").agg(blocks(*asking).alias("rows"), blocks(F.col("n"), F.lit(1)).alias("columns"))
    dealt = stored(members.join(sizes.where("rows > 0"), "head").withColumn("at", F.xxhash64("doc_id")), "near-copy-tasks")
    questions = dealt.where("asks").select(
        "head", "doc_id", "asks", F.pmod("at", "rows").cast("int").alias("row"), F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("column")
    )
    answers = dealt.select(
        "head", "doc_id", F.lit(False).alias("asks"), F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("row"), F.pmod("at", "columns").cast("int").alias("column")
    )
    # Most documents are in no group; their texts stay out of the shuffle.
    tasks = likely_among(docs, "doc_id", dealt).join(questions.union(answers), "doc_id").groupBy("head", "row", "column")
    return tasks.applyInArrow(_similar(percent), "a bigint, b bigint")


def near_copies(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Groups of documents linked by near-equal texts.

    ``docs`` has doc_id and text; other columns are ignored. A document's set holds its distinct
    5-word shingles, A-Z as a-z; a shorter text is one shingle. Two documents are linked if their
    sets' intersection is at least ``percent`` % of the union.

    Returns one row per document: doc_id, n_shingles, component_id (smallest doc_id that links
    lead to) and kept (true for that document). NULL, empty and blank texts have no shingles and
    link with nothing. A row without doc_id is returned with itself NULL as component and kept.
    Rows that repeat a doc_id are one document each for the sizes, and share their component.

    Equal sets are one class before anything is joined, so thousands of exact copies cost as much
    as one. Candidates share an index key of their signatures, and each key belongs to the group of
    the most central document that has it. First every document is compared with the heads of its
    groups alone. Then only those not yet linked to a head are compared with the rest of its group,
    block by block on full sets, so candidate pairs are never rows of a join.
    """
    docs = only(docs, "doc_id", "text")
    keys = _signed_sets(allowed_distance(percent / 100))
    signed_sets = stored(docs.mapInArrow(keys, "doc_id bigint, n_shingles bigint, set_hash bigint, keys array<bigint>"), "near-copy-signatures")
    same = ["n_shingles", "set_hash"]
    classes = signed_sets.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("doc_id"))
    classes = stored(classes, "near-copy-classes")
    # Two different sets of fewer shingles cannot be similar enough, whatever they share.
    firsts = classes.where(F.col("n_shingles") * (100 - percent) >= percent).groupBy("doc_id").agg(F.max("n_shingles").alias("n"))
    entries = signed_sets.join(firsts, "doc_id", "left_semi").select("doc_id", F.explode("keys").alias("key"))
    shared = entries.groupBy("key").agg(F.count("*").alias("documents")).where("documents > 1")
    entries = stored(entries.join(shared, "key"), "near-copy-entries")
    # The text that others were changed from shares the most keys, and most links lead to it.
    weights = entries.groupBy("doc_id").agg(F.sum("documents").alias("weight"))
    central = F.max(F.struct("weight", (-F.col("doc_id")).alias("minus")))
    heads = entries.select("key", "doc_id").join(weights, "doc_id").groupBy("key").agg((-central["minus"]).alias("head"))
    members = entries.select("key", "doc_id").join(heads, "key").select("head", "doc_id").distinct().join(firsts, "doc_id")
    members = stored(members, "near-copy-groups")

    links = stored(_links(members.withColumn("asks", F.col("doc_id") == F.col("head")), docs, percent), "near-copy-links")
    joined = connected_components(links)
    of_head = joined.select(F.col("node").alias("head"), F.col("component_id").alias("head_component"))
    members = members.join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left").join(of_head, "head", "left")
    apart = F.coalesce("component_id", "doc_id") != F.coalesce("head_component", "head")
    # Stored first, so that no task needs a second Python worker for the components.
    more = stored(_links(members.select("head", "doc_id", "n", apart.alias("asks")), docs, percent), "near-copy-links")
    components = connected_components(links.union(more)).withColumnRenamed("node", "class_id")

    found = (
        classes.withColumnRenamed("doc_id", "class_id").join(components, "class_id", "left")
        .select(*same, F.coalesce("component_id", "class_id").alias("component_id"))
    )
    component = F.when(F.col("n_shingles") > 0, F.col("component_id"))
    return (
        signed_sets.select("doc_id", *same).join(found, same, "left")
        .select("doc_id", "n_shingles", F.coalesce(component, "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
