"""Removing word sequences that occur more than once: seeds on winnowed anchors, extended to whole windows."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sift.llm.common import only, stored
from sift.llm.hashing import Words, signed, word_blocks

#: Words of an anchor. Any repeat of a full window holds one, chosen by its words alone.
ANCHOR_WORDS = 8
#: Bits of the sketch of repeated anchors. It has a fixed size, so it can be broadcast over any input.
SKETCH_BITS = 26


def anchored(block: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of one block, each window's anchor (leftmost smallest hash of its anchors) and that hash."""
    anchor_words = min(ANCHOR_WORDS, window)
    at = block.starts(window)
    if not len(at):
        return at, at, np.zeros(0, np.uint64)
    hashes = block.runs(np.arange(len(block.hashes) - anchor_words + 1), anchor_words)
    # Smallest hash among 2, 4, 8, ... neighbours, then among all anchors of a window from two overlapping spans.
    best, span, wanted = np.arange(len(hashes)), 1, window - anchor_words + 1
    while span * 2 <= wanted:
        left, right = best[:-span], best[span:]
        best, span = np.where(hashes[right] < hashes[left], right, left), span * 2
    left, right = best[at], best[at + wanted - span]
    best = np.where(hashes[right] < hashes[left], right, left)
    return at, best, hashes[best]


@dataclass
class Seeds:
    """Runs of neighbouring windows that share an anchor."""

    text: np.ndarray  # place of the text in its block
    begin: np.ndarray  # first word of the first window
    size: np.ndarray  # number of windows
    anchor: np.ndarray
    context: np.ndarray  # hash of all words of the run and of where the anchor stands in it

    @classmethod
    def of(cls, block: Words, window: int) -> Seeds:
        at, place, hashes = anchored(block, window)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        begin, size = at[first], np.diff(np.append(first, len(at)))
        context = block.runs(begin, size + window - 1) + (place[first] - begin).astype(np.uint64) if len(first) else hashes[first]
        return cls(block.text_of_word()[begin], begin, size, hashes[first], context)


def _anchors(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column("text")):
                seeds = Seeds.of(block, window)
                yield pa.RecordBatch.from_arrays([pa.array(signed(seeds.anchor)), pa.array(signed(seeds.context))], names=["anchor", "context"])

    return run


def _seeds(window: int):
    """One row per run of windows with the same anchor, with the hash of each window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column("text")):
                seeds = Seeds.of(block, window)
                rows = pa.array(seeds.text + block.rows[0])
                offsets = pa.array(np.append(0, np.cumsum(seeds.size)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(rows),
                        batch.column("text_hash").take(rows),
                        pa.array((seeds.begin - block.first[seeds.text]).astype(np.int32)),
                        pa.array(seeds.size.astype(np.int32)),
                        pa.array(signed(seeds.anchor)),
                        pa.array(signed(seeds.context)),
                        pa.ListArray.from_arrays(offsets, pa.array(signed(block.runs(block.starts(window), window)))),
                    ],
                    names=["doc_id", "text_hash", "begin", "size", "anchor", "context", "windows"],
                )

    return run


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, runs = batch.column("text"), batch.column("runs")
            total, removed, kept = [], [], []
            for i in range(len(texts)):
                words = (texts[i].as_py() or "").encode().split()
                total.append(len(words))
                if runs[i].is_valid:
                    steps = np.zeros(len(words) + 1, np.int64)
                    for found in runs[i]:
                        places = found["places"]
                        places = places.values.to_numpy(zero_copy_only=False) if places.is_valid else np.arange(found["size"].as_py())
                        at = found["begin"].as_py() + places
                        np.add.at(steps, at, 1)
                        np.add.at(steps, at + window, -1)
                    words = [words[j] for j in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_text"],
            )

    return run


def remove_repeated_windows(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word that lies in ``window`` consecutive words which also start anywhere else.

    ``docs`` has doc_id and text; other columns are ignored. All occurrences go, the first included,
    and windows are judged on the input. Returns doc_id, n_words, n_removed and kept_text (kept words
    joined by single spaces), one row per input row. NULL and short texts lose nothing. Rows that
    repeat both doc_id and text count as different places.

    Seed: each window has an anchor, the smallest hash of its 8-word runs, so equal windows have
    equal anchors, and neighbouring windows with one anchor form a run. Only anchors that occur
    twice go on. Extend: a run whose whole context occurs again is repeated as it stands. Where an
    anchor has several contexts, repeats begin or end there, and its windows are compared one by
    one, once per different context. So a passage with thousands of copies costs as much as one with
    two, and no pairs of places are formed; overlapping windows make up the maximal repeats.
    """
    docs = only(docs, "doc_id", "text")
    keyed = docs.withColumn("text_hash", F.xxhash64("text"))
    anchors = docs.select("text").mapInArrow(_anchors(window), "anchor bigint, context bigint").groupBy("anchor")
    repeated = anchors.agg(F.count("*").alias("n"), F.min("context").alias("low"), F.max("context").alias("high")).where("n > 1")

    slot = F.shiftrightunsigned("anchor", 64 - SKETCH_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(anchor, {64 - SKETCH_BITS}) & 63 as int))")
    sketch = repeated.groupBy(F.shiftright(slot, 6).alias("part")).agg(
        F.bit_or(bit).alias("twice"), F.bit_or(F.when(F.col("low") < F.col("high"), bit).otherwise(0)).alias("varied")
    )
    # The sketch has at most 2**20 rows whatever the input. It may let single anchors pass, never drops a repeated one.
    seeds = (
        keyed.mapInArrow(_seeds(window), "doc_id bigint, text_hash bigint, begin int, size int, anchor bigint, context bigint, windows array<bigint>")
        .join(F.broadcast(stored(sketch, "anchor-sketch")), F.shiftright(slot, 6) == F.col("part"))
        .where(F.col("twice").bitwiseAND(bit) != 0)
        .withColumn("windows", F.when(F.col("varied").bitwiseAND(bit) != 0, F.col("windows")))
        .drop("part", "twice", "varied")
    )
    seeds = stored(seeds, "seeds")

    whole = seeds.groupBy("anchor", "context").agg(F.count("*").alias("n")).where("n > 1")
    varied = seeds.where("windows is not null").groupBy("anchor", "context").agg(F.count("*").alias("n"), F.first("windows").alias("windows"))
    places = stored(varied.select("anchor", "context", "n", F.posexplode("windows").alias("place", "words")), "seed-windows")
    twice = places.groupBy("anchor", "words").agg(F.sum("n").alias("n")).where("n > 1").select("anchor", "words")
    partly = places.where("n = 1").join(twice, ["anchor", "words"]).groupBy("anchor", "context").agg(F.collect_list("place").alias("places"))
    hits = whole.select("anchor", "context", F.lit(None).cast("array<int>").alias("places")).union(partly)
    runs = (
        seeds.drop("windows").join(hits, ["anchor", "context"])
        .groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("begin", "size", "places")).alias("runs"))
    )
    runs = runs.select(F.col("doc_id").alias("run_doc"), F.col("text_hash").alias("run_hash"), "runs")
    return (
        keyed.join(runs, F.col("doc_id").eqNullSafe(F.col("run_doc")) & (F.col("text_hash") == F.col("run_hash")), "left")
        .select("doc_id", "text", "runs")
        .mapInArrow(_cut(window), "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")
    )
