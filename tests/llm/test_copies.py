"""Copy detection against brute force on small made-up texts, odd rows included."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sift.llm.components import connected_components
from sift.llm.embedding_copies import near_embeddings, near_pairs
from sift.llm.lines import remove_repeated_lines
from sift.llm.near_copies import near_copies
from sift.llm.substrings import remove_repeated_windows

SCHEMA = "doc_id bigint, text string, n_words string, windows int"  # the last two clash with the operators' own names


def made_up_docs():
    """Random texts with copies, edits, shared passages, repeats within a text, NULL, blank and short rows."""
    rng = random.Random(3)
    words = [a + b for a in "bcdfg" for b in ("a", "e", "é", "ou", "I")]
    base = [" ".join(rng.choices(words, k=rng.randint(1, 160))) for _ in range(25)]
    passage = " ".join(rng.choices(words, k=40))
    texts = [*base, *base[:5], None, None, "", " \t\n", "one two", "ONE two", "x " * 200, passage, passage + " tail"]
    for text in base:
        edited = text.split()
        edited[rng.randrange(len(edited))] = "edit"
        texts.append("\n".join([" ".join(edited), passage]) if rng.random() < 0.3 else " ".join(edited))
    return [(i, t, "x", 1) for i, t in enumerate(texts)]


def components(nodes, linked):
    top = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(top[a], top[b])
            if (top[a], top[b]) != (low, low):
                top[a] = top[b] = low
                changed = True
    return top


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 150)]
    got = {r.node: r.component_id for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    want = components({x for p in links for x in p} - {None}, links)
    assert got == want


@pytest.mark.parametrize("percent", [80, 85])
def test_near_copies_match_all_pairs(spark, percent):
    rows = made_up_docs()
    fold = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = {}
    for i, text, *_ in rows:
        w = (text or "").translate(fold).encode().split()
        sets[i] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = components(sets, linked)
    got = {r.doc_id: r for r in near_copies(spark.createDataFrame(rows, SCHEMA), percent).collect()}
    assert len(linked) >= 20
    assert {i: (len(s), want[i], want[i] == i) for i, s in sets.items()} == {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()}


@pytest.mark.parametrize("window", [3, 12, 35])
def test_repeated_windows_match_counting(spark, window):
    rows = made_up_docs()
    texts = {i: (t or "").split() for i, t, *_ in rows}
    seen = {}
    for w in texts.values():
        for j in range(len(w) - window + 1):
            seen[tuple(w[j : j + window])] = seen.get(tuple(w[j : j + window]), 0) + 1
    for r in remove_repeated_windows(spark.createDataFrame(rows, SCHEMA), window).collect():
        w = texts[r.doc_id]
        cut = {j + k for j in range(len(w) - window + 1) if seen[tuple(w[j : j + window])] > 1 for k in range(window)}
        assert (r.n_words, r.n_removed) == (len(w), len(cut))
        assert r.kept_text == " ".join(x for j, x in enumerate(w) if j not in cut)


def test_later_runs_of_lines_go(spark):
    a, b, c = ("first line has five words", "second line has five words", "third line has five words")
    rows = [(1, f"{a}\n{b}\n{c}"), (2, f"own text\n{a}\n\n{b}\nend"), (3, a), (4, None), (5, ""), (6, f"{c}\n{c}\n{c}"), (None, f"{a}\n{b}"), (None, f"{a}\n{b}")]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("n_lines", F.lit("x"))).collect()
    texts = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in got}
    assert len(got) == len(rows)
    assert texts[1] == (f"{a}\n{b}\n{c}", 3, 0)
    assert texts[2] == ("own text\nend", 5, 3)  # a blank line inside a run goes with it
    assert texts[3] == (a, 1, 0)  # too short for a run
    assert texts[4] == (None, 0, 0) and texts[5] == ("", 1, 0)
    assert texts[6] == (c, 3, 2)  # a text repeats itself
    assert texts[None][0] == ""


def test_repeated_runs_go_to_their_last_line(spark):
    long, short = "a line that alone has the ten words of a run", "short end"
    rng = random.Random(12)
    some = [" ".join(f"w{i}" for _ in range(n)) for i, n in enumerate([1, 2, 3, 4, 6, 9, 10, 14])] + [""]
    rows = [(1, f"{long}\n{short}"), (2, f"{long}\nother end"), (3, f"{long}\n\n{short}\nown"), (4, f"{long}\nother end"), (5, short)]
    rows += [(i, "\n".join(rng.choices(some, k=rng.randint(1, 14)))) for i in range(10, 60)]
    seen, want = set(), {}
    for i, text in rows:
        lines = text.split("\n")
        full = [j for j, line in enumerate(lines) if line]
        cut = set()
        for a in range(len(full)):
            for b in range(a, len(full)):
                run = tuple(lines[j] for j in full[a : b + 1])
                if len(" ".join(run).split()) >= 10:
                    if run in seen:
                        cut |= set(range(full[a], full[b] + 1))
                    seen.add(run)
        want[i] = "\n".join(line for j, line in enumerate(lines) if j not in cut)
    assert (want[3], want[4], want[5]) == ("own", "", short)
    got = {r.doc_id: r.text for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == want


def test_near_pairs_are_exact_at_the_threshold():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(20, 48))
    x = np.repeat(centres, 8, axis=0) + 0.14 * rng.normal(size=(160, 48))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    found = {(int(i), int(j)) for a, b in near_pairs(x, x, 0.98) for i, j in zip(a, b)}
    want = {(int(i), int(j)) for i, j in zip(*np.nonzero(x @ x.T >= 0.98))}
    assert found == want and len(want) > 200


def test_embedding_groups_match_all_pairs(spark):
    rng = np.random.default_rng(6)
    rows = []
    for i in range(120):
        v = np.eye(16)[i % 6] + 0.03 * rng.normal(size=16)
        rows.append((i, [float(x) for x in v], i % 2))
    rows += [(200, rows[0][1], 0), (201, rows[0][1], 1), (202, None, 0), (203, [], 0), (204, [0.0] * 16, 0), (205, [float("nan")] * 16, 0), (206, [None, 1.0], 0), (207, rows[0][1], None), (208, [1.0, 0.0], 0)]
    usable = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in rows if i <= 201 or i == 208}
    linked = [(a, b) for a, (x, k) in usable.items() for b, (y, m) in usable.items() if a < b and k == m and len(x) == len(y) and x @ y >= 0.98]
    want = components([r[0] for r in rows], linked)
    got = {r.vec_id: r for r in near_embeddings(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()}
    assert {i: r.component_id for i, r in got.items()} == want
    assert all(r.n_links == sum(i in p for p in linked) for i, r in got.items())


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert near_copies(docs).count() == remove_repeated_windows(docs).count() == remove_repeated_lines(docs).count() == 0
    assert near_embeddings(spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")).count() == 0
