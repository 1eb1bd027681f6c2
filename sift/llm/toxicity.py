"""Toxic passages: maximum-scoring segments over token log-odds, calibrated by extreme-value statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sift.llm.common import annotated, only, stored
from sift.llm.hashing import Words, signed, word_blocks

#: Labelled documents that a model is fitted on, at most; the rest add nothing to so small a model.
TRAINING_DOCUMENTS = 20_000
#: Bytes of a word's beginning that stand for the word where it is rare, so that inflected forms share evidence.
STEM_BYTES = 4
#: Pseudo-counts of the Dirichlet priors: of a stem towards the overall rate, of a word towards its stem's rate.
STEM_PRIOR, WORD_PRIOR = 6.0, 12.0
#: Taken off every token's log-odds, so that ordinary text scores below zero and only dense evidence adds up.
DRIFT = 1.0
#: A passage counts if chance gives fewer than so many as good in a text of that length.
CHANCE = 0.05

COLUMNS = "score double, predicted int, passages array<struct<first_word:bigint,n_words:bigint,score:double>>"


@dataclass
class ToxicityModel:
    """Token scores by hash, extreme-value parameters and the evidence that divides toxic from clean."""

    words: np.ndarray
    word_scores: np.ndarray
    stems: np.ndarray
    stem_scores: np.ndarray
    decay: float = 1.0
    scale: float = 0.1
    middle: float = 0.0  # evidence at which toxic and clean are equally likely

    def token_scores(self, block: Words) -> np.ndarray:
        scores = _lookup(self.stems, self.stem_scores, block.prefixes, np.full(len(block.hashes), -DRIFT))
        return _lookup(self.words, self.word_scores, block.hashes, scores)

    def evidence(self, scores: np.ndarray, n_words: int) -> np.ndarray:
        """Minus the logarithm of how many segments this good chance would give in a text of that length."""
        return self.decay * np.asarray(scores, float) - np.log(max(self.scale * n_words, 1.0))

    def total(self, scores: np.ndarray, n_words: int) -> float:
        """Evidence of a whole text: that of its significant segments together, or else of its best one."""
        each = self.evidence(scores if len(scores) else [0.0], n_words)
        return float(max(each.max(), each[each > -np.log(CHANCE)].sum()))

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(evidence - self.middle, -30, 30)))


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: np.ndarray) -> np.ndarray:
    if not len(keys):
        return default
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], default)


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score) in linear time.

    A segment is maximal if no part or extension of it scores more. Only tokens above zero open or
    extend one, so the scan visits those alone and takes the rest from prefix sums. Each segment keeps
    the last one before it with a smaller sum, so that no later search passes the same segments again.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum after, last with a smaller sum before
    for i in np.flatnonzero(scores > 0):
        start, end, before, after = int(i), int(i) + 1, sums[i], sums[i + 1]
        k = len(found) - 1
        while k >= 0 and found[k][2] >= before:
            k = found[k][4]
        while k >= 0 and found[k][3] < after:
            start, _, before, _, smaller = found[k]
            del found[k:]
            k = smaller
        found.append((start, end, before, after, k))
    return [(start, end, float(after - before)) for start, end, before, after, _ in found]


def _blocks(texts: pa.Array):
    return word_blocks(texts, fold_case=True, alphanumeric=True, prefix=STEM_BYTES)


def _token_counts(batches):
    """In how many toxic and other documents of a batch each word and stem occurs."""
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        for block in _blocks(batch.column("text")):
            text = block.text_of_word()
            pairs = np.unique(np.stack([block.hashes, block.prefixes, text.astype(np.uint64)]), axis=1)
            label = toxic[block.rows[0] + pairs[2].astype(np.int64)].astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(pairs[0].copy())), pa.array(signed(pairs[1].copy())), pa.array(label), pa.array(1 - label)],
                names=["word", "stem", "toxic", "clean"],
            )


def _segment_scores(model: ToxicityModel):
    def add(batch: pa.RecordBatch) -> list[pa.Array]:
        found, size = [], []
        for block in _blocks(batch.column("text")):
            scores = model.token_scores(block)
            for a, b in zip(block.first[:-1], block.first[1:]):
                found.append([x[2] for x in segments(scores[a:b])])
                size.append(int(b - a))
        return [pa.array(found, pa.list_(pa.float64())), pa.array(size, pa.int64())]

    return add


def fit(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn a model from labels (doc_id, toxic 0 or 1) of ``docs`` (doc_id, text).

    At most ``documents`` labelled documents are used, drawn by hash. Copies count once. Two thirds
    give the token counts; the others, unseen by them, set the calibration. Rows without doc_id,
    text or label are passed over; without any toxic or clean document every score is the
    observed rate.
    """
    chosen = only(labels, "doc_id", "toxic").where("doc_id is not null and toxic in (0, 1)").dropDuplicates(["doc_id"])
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    sample = only(docs, "doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null")
    sample = stored(sample.withColumn("hash", F.xxhash64("text")).dropDuplicates(["hash"]), "labelled-texts")
    learned = sample.where("pmod(hash, 3) <> 0")
    n_toxic, n = learned.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    none = np.zeros(0)
    rate = (n_toxic + 0.5) / (n + 1)
    if n_toxic in (0, n):
        return ToxicityModel(none.astype(np.uint64), none, none.astype(np.uint64), none, 0.0, 0.0, float(np.log((1 - rate) / rate)))

    counts = learned.select("text", "toxic").mapInArrow(_token_counts, "word bigint, stem bigint, toxic bigint, clean bigint")
    counts = stored(counts.groupBy("word", "stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "token-counts")

    def share(toxic: str, clean: str, prior: Column, weight: float) -> Column:
        return (F.col(toxic) + weight * prior) / (F.col(toxic) + F.col(clean) + weight)

    def log_odds(p: Column) -> Column:
        return F.log(p / (1 - p)) - float(np.log(rate / (1 - rate))) - DRIFT

    stems = counts.groupBy("stem").agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c"))
    stems = stems.withColumn("rate", share("t", "c", F.lit(rate), STEM_PRIOR)).withColumn("stem_score", log_odds(F.col("rate")))
    words = counts.join(stems, "stem").withColumn("score", log_odds(share("toxic", "clean", F.col("rate"), WORD_PRIOR)))
    # Bounded by the words of the training documents; only those that differ from ordinary text are kept.
    words = words.where("score > 0 or stem_score > 0").select("word", "score").toPandas().sort_values("word")
    stems = stems.where("stem_score > 0").select("stem", "stem_score").toPandas().sort_values("stem")

    def table(frame):
        keys = frame.iloc[:, 0].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(keys)
        return keys[order], frame.iloc[:, 1].to_numpy(float)[order]

    model = ToxicityModel(*table(words), *table(stems))
    scored = annotated(sample.where("pmod(hash, 3) = 0").select("text", "toxic"), _segment_scores(model), "found array<double>, n_words bigint")
    scored = scored.drop("text").toPandas()
    return _calibrated(model, list(scored["found"]), scored["n_words"].to_numpy(float), scored["toxic"].to_numpy(float))


def _calibrated(model: ToxicityModel, found: list[np.ndarray], n_words: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """Fit the extreme-value distribution to clean documents' best segments, then divide toxic from clean."""
    best = np.array([max(x, default=0.0) for x in found])
    chance = best[(toxic == 0) & (n_words > 0)]
    if len(chance) > 1 and chance.std() > 0:
        # Method of moments: standard deviation pi / (decay * sqrt 6), mean (log(scale * words) + Euler's constant) / decay.
        model.decay = float(np.clip(np.pi / (chance.std() * np.sqrt(6)), 0.2, 2.0))
        length = np.log(n_words[(toxic == 0) & (n_words > 0)]).mean()
        model.scale = float(np.clip(np.exp(model.decay * chance.mean() - np.euler_gamma - length), 1e-6, 1.0))
    evidence = np.array([model.total(x, n) for x, n in zip(found, n_words)])
    model.middle = _best_cut(evidence, toxic) if 0 < toxic.sum() < len(toxic) else -np.log(CHANCE)
    return model


def _best_cut(evidence: np.ndarray, toxic: np.ndarray) -> float:
    """The value that divides clean from toxic with the fewest errors, in the middle of the widest such gap."""
    order = np.argsort(evidence)
    value, label = evidence[order], toxic[order]
    errors = 1.0 * np.cumsum(label) + (1 - label).sum() - np.cumsum(1 - label)  # for a cut after each document
    gap = np.append(np.diff(value), 0.0)
    errors[gap <= 0] = np.inf
    if np.isinf(errors).all():
        return -np.log(CHANCE)
    best = np.flatnonzero(errors == errors.min())
    at = best[np.argmax(gap[best])]
    return float((value[at] + value[at + 1]) / 2)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add score (0 to 1), predicted (1 from a score of 0.5) and the significant toxic passages to ``docs``.

    Only column text is read; columns with the new names are replaced. A passage is a maximal
    segment that chance would hardly give (``CHANCE``) in a text of that length. NULL and empty texts
    have no passage and get the low score of a text without evidence.
    """

    def add(batch: pa.RecordBatch) -> list[pa.Array]:
        probability, passages = [], []
        for block in _blocks(batch.column("text")):
            scores = model.token_scores(block)
            total = np.zeros(len(block.first) - 1)
            for i, (a, b) in enumerate(zip(block.first[:-1], block.first[1:])):
                found = segments(scores[a:b])
                total[i] = model.total([x[2] for x in found], b - a)
                passages.append([
                    {"first_word": x, "n_words": y - x, "score": s} for x, y, s in found if model.evidence(s, b - a) > -np.log(CHANCE)
                ])
            probability.append(model.probability(total))
        score = np.concatenate(probability) if probability else np.zeros(0)
        kind = pa.list_(pa.struct([("first_word", pa.int64()), ("n_words", pa.int64()), ("score", pa.float64())]))
        return [pa.array(score), pa.array((score >= 0.5).astype(np.int32)), pa.array(passages, kind)]

    return annotated(docs, add, COLUMNS)
