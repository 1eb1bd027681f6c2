"""Language identification with one bit-sliced Bloom filter that holds the n-grams of all languages."""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sift.llm.common import annotated, only, stored
from sift.llm.hashing import mix, signed

GRAM = 4
#: Labelled texts per language that the filter is fitted on, at most.
TEXTS_PER_LANGUAGE = 2_000
#: Slots of the filter, as a power of two, and slots that each n-gram sets.
SLOT_BITS, HASHES = 20, 2
#: An n-gram belongs to a language if it occurs so often there, and at least so often relative to where it is commonest.
LEAST_COUNT, LEAST_SHARE = 3, 0.2
UNKNOWN = "und"
#: Characters handled at a time, so that a very long text needs no more memory.
PIECE = 1 << 20


@cache
def _letters() -> np.ndarray:
    """Lower-case code point of every letter, 0 for all other characters."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for c in range(0x32400):  # no letters are assigned beyond
        char = chr(c)
        if char.isalpha():
            table[c] = ord(char.lower()[0])
    return table


def grams(text: str) -> tuple[np.ndarray, bool]:
    """Hashes of all runs of 4 characters whose inner ones are letters, and whether the text has a letter."""
    found, letter = [], False
    for at in range(0, max(len(text), 1), PIECE):
        piece = text[at : at + PIECE + GRAM - 1].encode("utf-32-le", "surrogatepass")
        codes = np.concatenate([[0], _letters()[np.frombuffer(piece, np.uint32)], [0]]).astype(np.uint64)
        letter = letter or bool(codes.any())
        if len(codes) >= GRAM:
            n = len(codes) - GRAM + 1
            inner = np.flatnonzero((codes[1 : n + 1] > 0) & (codes[2 : n + 2] > 0))
            packed = np.zeros(len(inner), np.uint64)
            for i in range(GRAM):
                packed = packed * np.uint64(0x100000001B3) + codes[inner + i]
            found.append(mix(packed))
    return (np.concatenate(found) if found else np.zeros(0, np.uint64)), letter


def _slots(hashes: np.ndarray):
    for i in range(HASHES):
        yield (hashes >> np.uint64(i * SLOT_BITS)) & np.uint64((1 << SLOT_BITS) - 1)


@dataclass
class LanguageFilter:
    """Per slot a mask with one bit for each language; an n-gram's languages are the bits that all its slots share."""

    languages: list[str]
    masks: np.ndarray  # slots x bytes of 8 languages
    false_rate: np.ndarray

    @classmethod
    def build(cls, members: dict[str, np.ndarray]) -> LanguageFilter:
        languages = sorted(members)
        masks = np.zeros((1 << SLOT_BITS, (len(languages) + 7) // 8), np.uint8)
        filled = np.zeros(len(languages))
        for i, language in enumerate(languages):
            for slot in _slots(members[language]):
                masks[slot, i // 8] |= np.uint8(1 << i % 8)
            filled[i] = np.mean(masks[:, i // 8] >> np.uint8(i % 8) & 1)
        return cls(languages, masks, filled**HASHES)

    def shares(self, hashes: np.ndarray) -> np.ndarray:
        """Share of the n-grams that each language holds, less what false positives would add."""
        slots = list(_slots(hashes))
        counts = []
        for part in range(self.masks.shape[1]):
            column = self.masks[:, part]
            bits = column[slots[0]]
            for slot in slots[1:]:
                bits = bits & column[slot]
            seen = np.bincount(bits, minlength=256)
            counts += [seen[np.arange(256) >> i & 1 == 1].sum() for i in range(8)]
        share = np.array(counts[: len(self.languages)]) / max(len(hashes), 1)
        return np.clip((share - self.false_rate) / (1 - self.false_rate), 0, 1)


def _count_grams(batches):
    for batch in batches:
        languages = batch.column("lang").to_pylist()
        for language in sorted(set(languages)):
            texts = [t.as_py() for t, x in zip(batch.column("text"), languages) if x == language]
            gram, n = np.unique(np.concatenate([grams(t)[0] for t in texts]), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(gram), pa.string()), pa.array(signed(gram)), pa.array(n.astype(np.int64))], names=["lang", "gram", "n"]
            )


def fit(docs: DataFrame, texts: int = TEXTS_PER_LANGUAGE) -> LanguageFilter:
    """Learn the n-grams of every language from labelled ``docs`` (doc_id, text, lang).

    At most ``texts`` documents per language are used, drawn by hash. Rows without text or lang are passed over.
    """
    labelled = only(docs, "doc_id", "text", "lang").where("text is not null and lang is not null")
    # A hash range per language, wide enough for the wanted number of texts, is read instead of ranking all of them.
    order = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("of"))
    # One row for each language, so texts are drawn before anything is shuffled.
    drawn = labelled.join(F.broadcast(sizes), "lang").where(order < F.ceil(F.lit(1 << 20) * F.lit(texts) / F.col("of")))
    counts = stored(drawn.select("lang", "text").mapInArrow(_count_grams, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n")), "grams")
    share = F.col("n") / F.sum("n").over(Window.partitionBy("lang"))
    counts = counts.withColumn("share", share).withColumn("most", F.max("share").over(Window.partitionBy("gram")))
    members = counts.where((F.col("n") >= LEAST_COUNT) & (F.col("share") >= LEAST_SHARE * F.col("most"))).select("lang", "gram").toPandas()
    held = {k: v.to_numpy(np.int64).view(np.uint64) for k, v in members.groupby("lang")["gram"]}
    # A language too rare for n-grams of its own can still be the answer.
    return LanguageFilter.build({r["lang"]: held.get(r["lang"], np.zeros(0, np.uint64)) for r in sizes.select("lang").collect()})


def identify_language(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Add lang_pred and score (0 to 1) to ``docs`` from column text alone; columns with these names are replaced.

    The language that holds most of a text's n-grams wins, the first in order on a tie; score is that
    share. A text that is NULL or has no letter is ``und`` with score 0, as is every text for a model
    without languages. A text too short for an n-gram gets the first language with score 0.
    """

    def add(batch: pa.RecordBatch) -> list[pa.Array]:
        names, scores = [], []
        for text in batch.column("text"):
            found, letter = grams(text.as_py() or "")
            if not letter or not model.languages:
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            shares = model.shares(found)
            names.append(model.languages[int(np.argmax(shares))])
            scores.append(float(shares.max()))
        return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]

    return annotated(docs, add, "lang_pred string, score double")
