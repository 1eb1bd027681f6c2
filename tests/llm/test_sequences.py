"""Periodic runs, hard negatives and byte pairs against direct computations on small made-up rows, odd ones included."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sift.llm import bpe
from sift.llm.hard_negatives import mine_hard_negatives
from sift.llm.periodic import SquareCatcher, collapse_runs


def all_runs(words, least):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - at >= period and end - at + period >= least:
                found.setdefault((at, end + period), period)
            at = end + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def test_runs_equal_a_search_over_all_periods_however_words_arrive():
    rng = random.Random(1)
    for _ in range(600):
        words = [rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randint(0, 60))]
        if rng.random() < 0.5 and len(words) > 10:
            at, period = rng.randrange(len(words)), rng.randint(1, 9)
            words = [w if i < at else words[at + (i - at) % min(period, len(words) - at)] for i, w in enumerate(words)]
        catcher, least = SquareCatcher(len(words), len(words), 5), 5
        step = rng.choice([1, 4, 100])
        for i in range(0, len(words), step):
            catcher.append(np.array(words[i : i + step], np.uint64))
            assert [tuple(r) for r in catcher.runs().T] == all_runs(words[: i + step], least)


def test_sequences_without_cubes_get_exact_runs():
    # Sums of powers cannot tell the halves of this sequence apart; names of halves can.
    words = [bin(i).count("1") % 2 for i in range(4096)]
    catcher = SquareCatcher(4096, 4096, 2)
    catcher.append(np.array(words, np.uint64))
    assert (catcher.runs()[1] < 3 * catcher.runs()[2]).all() and catcher.runs()[1].max() <= 2 * 3 * 1024


def test_collapsed_texts(spark):
    chorus = " ".join(["la le lu"] * 6)
    long = "w " * 200_000 + "end"
    rows = [(1, f"one {chorus}\nla x"), (2, None), (3, ""), (4, " \t"), (5, "a b " * 5 + "a b"), (5, "a b " * 5 + "a b"), (6, long), (7, "a b a b a")]
    docs = spark.createDataFrame(rows, "doc_id int, text string").withColumns({"runs": F.lit(3), "_at": F.lit("clash")})
    got = collapse_runs(docs).collect()
    found = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed_text) for r in got}
    assert len(got) == len(rows) and got[0]._at == "clash"
    assert found[1] == ([(1, 19, 3)], "one la le lu x")
    assert found[2] == found[3] == found[4] == ([], "")
    assert found[5] == ([(0, 12, 2)], "a b")
    assert found[6] == ([(0, 200_000, 1)], "w end")
    assert found[7] == ([], "a b a b a")
    assert collapse_runs(docs.limit(0)).count() == 0


def brute_negatives(rows, positives, negatives):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    codes = np.stack([np.floor(256 * np.array(r[2])).astype(np.int64) for r in rows])
    out = set()
    for i in np.flatnonzero(ids % 5 == 0):
        score = codes @ codes[i]
        best = np.lexsort((ids, -score))
        for p in [j for j in best if labels[j] == labels[i] and j != i][:positives]:
            below = [j for j in best if labels[j] != labels[i] and 30 * score[p] <= 100 * score[j] <= 90 * score[p]]
            out |= {(ids[i], ids[p], k + 1, ids[j], score[p], score[j]) for k, j in enumerate(below[:negatives])}
    return out


def test_hard_negatives_equal_a_full_search(spark, monkeypatch):
    rng = np.random.default_rng(3)
    rows = [(i, int(rng.integers(4)), [float(x) for x in np.round(rng.normal(0.3, 0.4, 6), 1)]) for i in range(300)]
    rows += [(300 + i, rows[i][1], rows[i][2]) for i in range(40)]  # equal vectors tie
    odd = [(900, None, [1.0] * 6), (901, 1, None), (902, 1, [float("nan")] * 6), (903, 1, [None] * 6), (None, 1, [1.0] * 6), (905, 1, [1.0]), (906, 1, [])]
    schema = "vec_id bigint, label int, embedding array<double>"
    vectors = spark.createDataFrame([*rows, rows[0], *odd], schema).withColumns({"a": F.lit(1), "score": F.lit(2), "asks": F.lit(3)})
    want = brute_negatives(rows, 3, 4)
    assert want
    for anchors, others in ((8192, 32768), (16, 50)):
        monkeypatch.setattr("sift.llm.hard_negatives.TASK_ANCHORS", anchors)
        monkeypatch.setattr("sift.llm.hard_negatives.TASK_VECTORS", others)
        got = mine_hard_negatives(vectors, F.col("vec_id") % 5 == 0, positives=3, negatives=4).collect()
        assert set(map(tuple, got)) == want and len(got) == len(want)
    assert mine_hard_negatives(vectors.limit(0), F.col("vec_id") % 5 == 0).count() == 0


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_encoding_equals_the_tokenizer_and_decodes_back(spark, tokenizer, scratch, monkeypatch):
    monkeypatch.setattr("sift.llm.bpe.CHUNK_WORDS", 20)
    texts = [
        None, "", " ", "  \n", "don't  stop\n\n\tnow  ", "a  <|endoftext|>", "b \n <|endoftext|> x<|endoftext|><|endoftext|>", "<|endoftext|",
        "é" * 10 + "\U0001f600 \U00010570\U00010571 12ab", "x  　y ", "same words, same words", "same words, same words", "x" * 300_000, "lo ng " * 50_000,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumns({"words": F.lit(1), "at": F.lit(2), "ids": F.lit(3)})
    docs.write.parquet(f"{scratch}/docs")
    encoded = bpe.encode(spark.read.parquet(f"{scratch}/docs"), tokenizer)
    got = {r.doc_id: r for r in bpe.decode(encoded, tokenizer).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert got[i].ids == tokenizer.encode(text or "", add_special_tokens=False).ids
        assert got[i].text == (text or "")
    assert bpe.encode(docs.limit(0), tokenizer).count() == 0


def test_decoding_ids_that_no_text_gives(spark, tokenizer):
    ids = [[447], [50256, -1, 99999], None, [], [447, 247, 447]]
    got = bpe.decode(spark.createDataFrame([(i,) for i in ids], "ids array<int>"), tokenizer).collect()
    assert [r.text for r in got] == [tokenizer.decode([447]), "<|endoftext|>", "", "", tokenizer.decode([447, 247, 447])]
