"""Scoring, extraction, decontamination and mixing on small made-up texts, odd rows included."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sift.llm import language, toxicity
from sift.llm.decontaminate import PASSAGE_WORDS, find_benchmark_items
from sift.llm.labelled_pages import MARK, labelled_pages
from sift.llm.licenses import scan_licenses
from sift.llm.main_text import blocks, default_model, extract_main_text
from sift.llm.mixing import mix_sources, repeated


def sentence(rng, words, n):
    return " ".join(rng.choices(words, k=n))


def test_segments_are_the_maximal_ones():
    rng = np.random.default_rng(1)
    for _ in range(200):
        s = np.round(rng.normal(-0.3, 1, rng.integers(0, 14)), 2)
        found = toxicity.segments(s)
        assert sum(b - a for a, b, _ in found) <= len(s)
        best = max((s[a:b].sum() for a in range(len(s)) for b in range(a + 1, len(s) + 1)), default=0)
        assert max((x for *_, x in found), default=0) == pytest.approx(max(best, 0), abs=1e-9)
        for a, b, total in found:  # no beginning or end of a maximal segment is worth leaving out
            assert all(s[a:k].sum() > 0 and s[k:b].sum() > -1e-9 for k in range(a + 1, b)) and total > 0


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(2)
    plain = [a + b + c for a in "bdfgk" for b in "aeiou" for c in ("n", "r", "st")]
    rude = ["zorgling", "zorgface", "vexhole"]  # made up for the test
    rows = []
    for i in range(400):
        words = rng.choices(plain, k=rng.randint(20, 200))
        for _ in range(3 * (i % 4 == 0)):
            words.insert(rng.randrange(len(words)), rng.choice(rude))
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame([*rows, (900, None), (901, ""), (902, "x")], "doc_id bigint, text string").withColumn("score", F.lit("clash"))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5000, 1), (3, None)], "doc_id bigint, toxic int")
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, toxicity.fit(docs, labels)).collect()}
    assert sum(got[i].predicted == int(i % 4 == 0) for i in range(300, 400)) >= 97
    assert all(got[i].predicted == 0 and 0 <= got[i].score < 0.5 for i in (900, 901, 902))
    none = toxicity.fit(docs, labels.limit(0))
    assert toxicity.score_toxicity(docs, none).count() == len(got)


def test_language_of_held_out_texts(spark):
    rng = random.Random(4)
    tongues = {"aa": ["kala", "mina", "talo"], "bb": ["štrk", "vlčí", "prst"], "cc": ["ngona", "mbele", "kala"]}
    rows = [(i, sentence(rng, tongues[k], 12), k) for i in range(60) for k in [list(tongues)[i % 3]]]
    model = language.fit(spark.createDataFrame([*rows, (99, None, "aa"), (98, "x", None)], "doc_id bigint, text string, lang string"))
    fresh = [(i, sentence(rng, tongues[k], 5), k) for i in range(30) for k in [list(tongues)[i % 3]]]
    odd = [(100, None, "und"), (101, "", "und"), (102, "12 !? ☃", "und")]
    got = language.identify_language(spark.createDataFrame(fresh + odd, "doc_id bigint, text string, want string"), model).collect()
    assert all(r.lang_pred == r.want and 0 <= r.score <= 1 for r in got)
    wide = language.LanguageFilter.build({f"l{i:02}": np.arange(i * 50, i * 50 + 50, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) for i in range(20)})
    assert int(wide.shares(np.arange(850, 900, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).argmax()) == 17


def test_main_text_of_held_out_layouts():
    right = total = 0
    for page in labelled_pages(60, seed=77):
        found = blocks(page)
        want = [MARK in b.text for b in found]
        for b in found:
            b.text = b.text.replace(MARK, "") or "."
        right += sum(a == b for a, b in zip(want, default_model().decode(found)))
        total += len(found)
    assert right / total > 0.98


def test_main_text_of_odd_pages(spark):
    page = '<nav><a href="/">Menu</a></nav><article><h1>Title &amp; more</h1><p>One\n two<br>three<p>Next <b>bold</b></article><script>if (a<b) "</p>"</script><footer>&copy; x</footer>'
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p"), (5, "u", "<article><p>cut off <b")]
    got = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    text = "Title & more\n\nOne two three\n\nNext bold"
    assert got[1] == (text, len(text)) and got[2] == got[3] == got[4] == ("", 0) and got[5][0] == "cut off"


def test_text_before_an_unfinished_tag_stays_whole():
    assert [b.text for b in blocks("<p>if x < 5 then stop <b")] == ["if x < 5 then stop"]


def test_licences(spark):
    rows = [
        (1, "Licensed under the Apache License, Version 2.0."), (2, "CC-BY text. All rights  reserved; cc by"), (3, "GNU General Public License v3"),
        (4, None), (5, ""), (6, "accc by generally public"), (8, "Expat license, " + "x " * 9 + "MIT License"), (7, "Creative Commons Attribution-ShareAlike 4.0 International"),
    ]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got[1].labels == "apache-2.0" and got[1].n_base == 0 and got[1].first_word is None
    assert (got[2].n_words, got[2].n_base, got[2].first_word, got[2].last_word, got[2].base_labels) == (8, 3, 0, 6, "cc-by,reserved")
    assert got[3].base_labels == "gpl" and "gpl-3" in got[3].labels
    assert got[7].labels == "cc-by-sa-4.0"  # the shorter licence name inside it is overruled
    assert [(d.label, d.first_word, d.n_words) for d in got[8].detections] == [("mit", 0, 2), ("mit", 11, 2)]
    assert all(got[i].labels == "" and got[i].score == 0 for i in (4, 5, 6))


def test_licence_wordings(spark):
    want = {
        "GPLv3": "gpl-3", "GNU GPLv2 or later": "gpl-2", "under LGPLv2.1": "lgpl-2.1", "LGPLv3+": "lgpl-3", "AGPLv3": "agpl-3", "released under the GPL3 license": "gpl-3",
        "Apache2 license": "apache-2", "ApacheV2": "apache-2", "restart apache2, or Apache 2.4": "", "MPLv2.0": "mpl-2.0", "MPL 2.0": "mpl-2.0", "EPL-2.0": "epl-2.0", "EUPLv1.2": "eupl-1.2", "GFDL 1.3": "gfdl-1.3",
        "CC BY-NC-SA 4.0": "cc-by,cc-by-nc-sa-4.0", "licensed under CC BY-NC-ND 3.0": "cc-by,cc-by-nc-nd-3.0", "CC BY-NC-SA": "cc-by,cc-by-nc-sa",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International": "cc-by-nc-sa-4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International": "cc-by-nc-nd-4.0",
        "Creative Commons BY-NC-SA 3.0": "cc-by-nc-sa-3.0", "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike license": "cc-by-nc-sa",
        "gplv31 and agplv": "",
    }
    docs = spark.createDataFrame([(text,) for text in want], "text string")
    assert {r.text: r.labels for r in scan_licenses(docs).collect()} == want


def test_licence_notices(spark):
    want = {
        "Python Software Foundation License Version 2": "psf-2", "Elastic License 2.0": "elastic-2.0", "the Elastic License": "elastic",
        "Server Side Public License, version 1": "sspl-1.0", "Business Source License 1.1": "busl-1.1", "Microsoft Public License (Ms-PL)": "ms-pl", "Ms-PL": "ms-pl",
        "PostgreSQL License": "postgresql", "distributed under the same terms as Ruby": "ruby", "University of Illinois/NCSA Open Source License": "ncsa",
        "Common Public License Version 1.0": "cpl-1.0", "SPDX: BSL-1.0": "boost-1.0", "MIT licensed": "mit", "Copyright \u00a9 2019 A. Person": "copyright",
        "GNU Library General Public License version 2": "gpl,lgpl-2", "GNU Lesser General Public License version 3": "gpl,lgpl-3", "GNU Affero General Public License": "agpl,gpl",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.": "gpl,gpl-3",
        "http://www.apache.org/licenses/LICENSE-2.0": "apache-2.0", "https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa", "free software in Python, made for elastic cloth": "",
    }
    docs = spark.createDataFrame([(text,) for text in want], "text string")
    assert {r.text: r.labels for r in scan_licenses(docs).collect()} == want


def test_short_benchmark_items(spark):
    items = [(1, "Who wrote Hamlet? William Shakespeare"), (2, "Is the sea water salty in winter? Yes"), (3, "zugzwang"), (4, "quokka habitat")]
    docs = [(i, f"some words before {text.lower()} and after") for i, text in items]
    docs += [(10, "who wrote hamlet william did"), (11, "shakespeare"), (12, "habitat of the quokka"), (13, "yes")]
    found = find_benchmark_items(spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string"))
    assert {(r.doc_id, r.m.item_id) for r in found.select("doc_id", F.explode("matches").alias("m")).collect()} == {(i, i) for i, _ in items}


def test_benchmark_items_are_found_anywhere(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghijk", k=4)) for _ in range(400)]
    items = [(i, f"{sentence(rng, words, n)}. {sentence(rng, words, 5)}") for i, n in enumerate([6, 12, 30, PASSAGE_WORDS * 2])] + [(None, "a b c"), (9, None), (10, "?")]
    docs, want = [(90, None), (91, ""), (92, items[0][1][:12])], set()
    for i in range(60):
        text = sentence(rng, words, rng.randint(0, 150))
        if i % 3 == 0:
            item = i % 4
            text = f"{text} {items[item][1].upper()} {sentence(rng, words, 40)}"
            want.add((i, item))
        docs.append((i, text))
    docs = spark.createDataFrame(docs, "doc_id bigint, text string").withColumn("matches", F.lit("clash"))
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    for limits in ((2_000, 30_000), (2, 30_000), (2_000, 40)):  # one index, or several in turn
        found = find_benchmark_items(docs, benchmark, *limits).select("doc_id", F.explode("matches").alias("m"))
        assert {(r.doc_id, r.m.item_id) for r in found.collect()} == want


def test_mix_meets_its_targets(spark):
    rng = random.Random(9)
    rows = [(i, "w " * rng.randint(0, 30), rng.choice(["a", "b", "b", "b", "c", None])) for i in range(300)] + [(None, None, "d"), (7, "w w", "a"), (7, "w w", "a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").withColumn("target", F.lit("clash"))
    mixed = mix_sources(docs)
    got = mixed.collect()
    assert len(got) == len(rows) and all(0 <= r.taken <= 2 * r["size"] for r in got)
    total = sum(r["size"] for r in got)
    by = {r.source: r for r in got}
    assert sum(r.target for r in by.values()) == pytest.approx(1.5 * total)
    for source, r in by.items():
        assert r.target <= 2 * r.source_size + 1e-6
        assert abs(sum(x.taken for x in got if x.source == source) - r.target) <= 2
    free = [r.target / w for r, w in ((by["a"], 5), (by["b"], 2), (by["c"], 1), (by[None], 2)) if r.target < 2 * r.source_size - 1e-6]
    assert free and max(free) == pytest.approx(min(free))
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs.repartition(3)).collect()))
    words = repeated(mixed).select(F.size(F.split(F.trim("text"), " ")).alias("n")).agg(F.sum("n")).first()[0]
    assert words == sum(r.taken for r in got)
    assert mix_sources(docs.limit(0)).count() == 0
