"""Finding benchmark items in training documents: BM25 over an inverted index with block-max WAND, then word overlap."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sift.llm.common import annotated, only
from sift.llm.hashing import Words, word_blocks

#: Words of a passage, which is one query; the next starts half a passage later.
PASSAGE_WORDS = 64
#: Share of an item's own BM25 score that a passage must reach, and share of question and answer it must then repeat.
THRESHOLD, OVERLAP = 0.7, 0.7
#: Items of one index and their words. More are searched in several rounds, so that the broadcast index stays
#: small: its largest table has a row per word and a column per block of pieces, 45 MB at these limits.
INDEX_ITEMS, INDEX_WORDS = 2_000, 30_000
#: Neighbouring items that share one upper bound per term.
BLOCK_ITEMS = 8
K1, B = 1.2, 0.75
GRAM_WORDS = 3
COLUMNS = "matches array<struct<item_id:bigint,score:double,question:double,answer:double>>"


def _words(texts: list[str]) -> list[np.ndarray]:
    found: list[np.ndarray] = []
    for block in word_blocks(pa.array(texts, pa.string()), fold_case=True, alphanumeric=True):
        found += np.split(block.hashes, block.first[1:-1])
    return found


def _grams(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every ``n`` words in a row; none for a shorter text."""
    if not 0 < n <= len(words):
        return words[:0]
    block = Words((0, 1), np.array([0, len(words)]), words)
    return np.unique(block.runs(np.arange(len(words) - n + 1), n))


def question_and_answer(text: str) -> tuple[str, str]:
    """Split an item before its last sentence; an item of one sentence before its last third of words."""
    ends = [m.end() for m in re.finditer(r"[.?!:]\s+|\n", text) if len(text[m.end() :].split()) >= GRAM_WORDS]
    if ends and len(text[: ends[-1]].split()) >= GRAM_WORDS:
        return text[: ends[-1]], text[ends[-1] :]
    words = text.split()
    cut = len(words) - len(words) // 3
    return " ".join(words[:cut]), " ".join(words[cut:])


class BenchmarkIndex:
    """Inverted index of benchmark items with the best score of every block of items per term.

    Scores are shares of what an item scores against itself. Items longer than half a passage are
    indexed in pieces of that length, since no passage could hold them whole.
    """

    def __init__(self, items: list[tuple[int, str]]):
        self.item_ids = [i for i, _ in items]
        #: Per item, for question and answer: words of a run and the runs' hashes. A part shorter than a run is one run.
        self.parts = [
            [(n, _grams(words, n)) for words in _words(list(question_and_answer(text))) for n in [min(GRAM_WORDS, len(words))]] for _, text in items
        ]
        pieces, self.owner = [], []
        for i, words in enumerate(_words([text for _, text in items])):
            for at in range(0, len(words), PASSAGE_WORDS // 2):
                if at == 0 or len(words) - at >= PASSAGE_WORDS // 4:
                    pieces.append(words[at : at + PASSAGE_WORDS // 2])
                    self.owner.append(i)
        n = len(pieces)
        self.terms = np.unique(np.concatenate(pieces)) if n else np.zeros(0, np.uint64)
        postings: list[list[tuple[int, float]]] = [[] for _ in self.terms]
        counted = [np.unique(np.searchsorted(self.terms, words), return_counts=True) for words in pieces]
        in_pieces = np.bincount(np.concatenate([t for t, _ in counted]), minlength=len(self.terms)) if n else np.zeros(0)
        idf = np.log(1 + (n - in_pieces + 0.5) / (in_pieces + 0.5))
        average = np.mean([len(p) for p in pieces]) if n else 1.0
        for piece, (terms, times) in enumerate(counted):
            score = idf[terms] * times * (K1 + 1) / (times + K1 * (1 - B + B * len(pieces[piece]) / average))
            for term, share in zip(terms, score / score.sum()):
                postings[term].append((piece, float(share)))
        self.postings = [(np.array([p for p, _ in row]), np.array([s for _, s in row])) for row in postings]
        self.best = np.array([s.max() for _, s in self.postings])
        #: Best score of every term (row) in every block of neighbouring pieces (column).
        self.bounds = np.zeros((len(self.terms), n // BLOCK_ITEMS + 1), np.float32)
        for term, (pieces_of, scores) in enumerate(self.postings):
            np.maximum.at(self.bounds[term], pieces_of // BLOCK_ITEMS, scores)

    def open_passages(self, half: np.ndarray, terms: np.ndarray, n: int) -> np.ndarray:
        """Passages for which the bounds of some block add up to the threshold.

        Passage p is made of the halves p and p + 1; ``half`` (ascending) tells where each term
        stands. Repeated terms count each time here, which can only let more passages through.
        """
        sums = np.zeros((n + 1, self.bounds.shape[1]), np.float32)
        step = max(1, (1 << 22) // self.bounds.shape[1])
        for at in range(0, len(terms), step):
            part = half[at : at + step]
            first = np.flatnonzero(np.diff(part, prepend=-1))
            sums[part[first]] += np.add.reduceat(self.bounds[terms[at : at + step]], first)
        return np.flatnonzero((sums[:-1] + sums[1:]).max(axis=1) >= THRESHOLD - 1e-4)

    def search(self, terms: np.ndarray) -> Iterator[tuple[int, float]]:
        """Every piece whose score reaches the threshold for a passage of these distinct terms (block-max WAND)."""
        end = len(self.owner)
        cursors = [[int(self.postings[t][0][0]), 0, int(t)] for t in terms]  # piece, place in the postings, term

        def skip(cursor: list[int], piece: int) -> None:
            pieces = self.postings[cursor[2]][0]
            cursor[1] = int(np.searchsorted(pieces, piece))
            cursor[0] = int(pieces[cursor[1]]) if cursor[1] < len(pieces) else end

        while True:
            cursors = sorted(c for c in cursors if c[0] < end)
            bounds = np.cumsum([self.best[c[2]] for c in cursors])
            at = int(np.searchsorted(bounds, THRESHOLD - 1e-9))
            if at >= len(cursors):
                return
            pivot = cursors[at][0]
            ahead = [c for c in cursors if c[0] <= pivot]
            block = pivot // BLOCK_ITEMS
            if self.bounds[[c[2] for c in ahead], block].sum() < THRESHOLD - 1e-4:
                # Nothing in this block can reach it with these terms: go on where the block ends or a new term joins.
                onward = min([(block + 1) * BLOCK_ITEMS, *(c[0] for c in cursors if c[0] > pivot)])
                for c in ahead:
                    skip(c, onward)
            elif cursors[0][0] == pivot:
                score = sum(float(self.postings[c[2]][1][c[1]]) for c in ahead)
                if score >= THRESHOLD - 1e-9:
                    yield pivot, score
                for c in ahead:
                    skip(c, pivot + 1)
            else:
                for c in ahead:
                    skip(c, pivot)

    def matches(self, block: Words) -> list[list[dict]]:
        """For each text the items that a passage retrieves and whose question and answer it repeats."""
        found: list[list[dict]] = [[] for _ in block.counts]
        if not len(self.terms) or not len(block.hashes):
            return found
        at = np.minimum(np.searchsorted(self.terms, block.hashes), len(self.terms) - 1)
        known = np.flatnonzero(self.terms[at] == block.hashes)
        text = block.text_of_word()[known]
        half = PASSAGE_WORDS // 2
        halves = (block.counts + half - 1) // half + 1  # one more, so that passages of different texts do not meet
        first = np.concatenate([[0], np.cumsum(halves)])
        place = first[text] + (known - block.first[text]) // half
        best: dict[tuple[int, int], float] = {}
        for p in self.open_passages(place, at[known], int(first[-1])):
            a, b = np.searchsorted(place, [p, p + 2])
            terms = np.unique(at[known[a:b]])
            if self.bounds[terms].sum(axis=0).max() < THRESHOLD - 1e-4:
                continue
            owner = int(np.searchsorted(first, p, "right")) - 1
            for piece, score in self.search(terms):
                key = owner, self.owner[piece]
                best[key] = max(score, best.get(key, 0.0))
        grams: dict[tuple[int, int], np.ndarray] = {}
        for (owner, item), score in sorted(best.items()):
            for n, _ in self.parts[item]:
                if (owner, n) not in grams:
                    grams[owner, n] = _grams(block.hashes[block.first[owner] : block.first[owner + 1]], n)
            question, answer = (float(np.isin(part, grams[owner, n]).mean()) if n else 1.0 for n, part in self.parts[item])
            if min(question, answer) >= OVERLAP:
                found[owner].append({"item_id": self.item_ids[item], "score": score, "question": question, "answer": answer})
        return found


def _rounds(items: DataFrame, most_items: int, most_words: int) -> Iterator[list[tuple[int, str]]]:
    """The items in order, in lists within both limits; an item of more words is a list of its own."""
    held, words = [], 0
    for item_id, text in items.orderBy("item_id", "text").toLocalIterator():
        size = len(_words([text])[0])
        if held and (len(held) == most_items or words + size > most_words):
            yield held
            held, words = [], 0
        held.append((item_id, text))
        words += size
    if held:
        yield held


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, index_items: int = INDEX_ITEMS, index_words: int = INDEX_WORDS) -> DataFrame:
    """Add column matches to ``docs``: the benchmark items that its text repeats, with score and overlaps.

    ``benchmark`` has item_id and text; of ``docs`` only text is read, and all columns stay. Letters
    and digits count, A-Z as a-z. Every passage of every document is a query. Items without id or
    words are passed over; NULL and empty texts have no match. An index takes up to ``index_items`` items
    of ``index_words`` words in all, and each index is one pass over the documents, so any benchmark fits.
    """
    items = only(benchmark, "item_id", "text").where("item_id is not null and text is not null").distinct()
    # The caller's columns travel as one, so that no name of theirs meets one used here.
    out = docs.drop("matches").select(F.struct("*").alias("document"), "text", F.array().cast(COLUMNS.removeprefix("matches ")).alias("matches"))
    for indexed in _rounds(items, index_items, index_words):
        index = BenchmarkIndex(indexed)
        out = annotated(out.withColumnRenamed("matches", "_before"), _finder(index), COLUMNS)
        out = out.withColumn("matches", F.concat("_before", "matches")).drop("_before")
    return out.select("document.*", "matches")


def _finder(index: BenchmarkIndex) -> Callable[[pa.RecordBatch], list[pa.Array]]:
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("question", pa.float64()), ("answer", pa.float64())]))

    def add(batch: pa.RecordBatch) -> list[pa.Array]:
        found: list[list[dict]] = []
        for block in word_blocks(batch.column("text"), fold_case=True, alphanumeric=True):
            found += index.matches(block)
        return [pa.array(found, kind)]

    return add
