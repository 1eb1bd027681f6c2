"""All operators on empty tables, very long texts and columns with clashing names, and what broken markup and rare languages give."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from sift.llm import language, toxicity
from sift.llm.decontaminate import find_benchmark_items
from sift.llm.embedding_copies import near_embeddings
from sift.llm.licenses import scan_licenses
from sift.llm.lines import remove_repeated_lines
from sift.llm.main_text import blocks, extract_main_text
from sift.llm.mixing import mix_sources
from sift.llm.near_copies import near_copies
from sift.llm.substrings import remove_repeated_windows

CLASHING = ["of", "cut", "part", "whole", "row", "rows", "_order", "_before", "matches", "hash", "n", "key", "head", "document", "range", "taken", "at"]
TEXTS = ["a short text of words", "the same line of ten words stands here twice for this test\n" * 2, "long words " * 300_000, "x" * 2_000_000, "", None, "\n \n"]


def documents(spark):
    rows = [(i, text, "en" if i % 2 else None, "web") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").withColumns({c: F.lit(c) for c in CLASHING})


def scored(docs):
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    return toxicity.score_toxicity(docs, toxicity.fit(docs, labels))


def compared(docs):
    items = docs.where("text is not null").select(F.col("doc_id").alias("item_id"), F.substring("text", 1, 60).alias("text"))
    return find_benchmark_items(docs, items)


OPERATORS = {
    "mixing": mix_sources, "toxicity": scored, "substrings": remove_repeated_windows, "benchmark": compared, "near copies": near_copies,
    "lines": remove_repeated_lines, "licences": scan_licenses, "main text": lambda docs: extract_main_text(docs.withColumn("html", F.col("text"))),
    "language": lambda docs: language.identify_language(docs, language.fit(docs)),
    "embeddings": lambda docs: near_embeddings(docs.select("*", F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0), F.col("doc_id").cast("double")).alias("embedding"), F.lit(1).alias("label"))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_tables_give_one_row_for_each_document(spark, name):
    docs = documents(spark)
    assert OPERATORS[name](docs).count() == len(TEXTS)
    assert OPERATORS[name](docs.limit(0)).count() == 0


def test_columns_of_the_caller_stay(spark):
    docs = documents(spark).where("doc_id < 2")
    for found, added in ((mix_sources(docs), {"taken"}), (compared(docs), {"matches"}), (remove_repeated_lines(docs), set())):
        for row in found.collect():
            assert all(row[c] == c for c in CLASHING if c not in added)


def test_isolated_toxic_words_take_linear_time():
    scores = np.tile([1.0, -2.0], 100_000)
    began = time.time()
    assert len(toxicity.segments(scores)) == 100_000
    assert time.time() - began < 5


def test_quotes_and_unclosed_tags():
    def text(page):
        return [b.text for b in blocks(page)]

    assert text("<p title='don't'>Hello world, it's a text.</p>") == ["Hello world, it's a text."]
    assert text('<p data-x="5" tall">one</p><p title="a > b">two</p>') == ["one", "two"]
    assert text("<p>if x < 5 then</p><p>more <b") == ["if x < 5 then", "more"]
    began = time.time()
    assert text("<p>first</p>" + "<a " * 100_000) == ["first"]
    assert time.time() - began < 1


def test_a_language_of_few_texts_stays_possible(spark):
    docs = spark.createDataFrame([(1, "ein kurzer satz", "de"), (2, "une phrase", "fr")], "doc_id bigint, text string, lang string")
    got = language.identify_language(docs, language.fit(docs)).collect()
    assert {r["lang_pred"] for r in got} <= {"de", "fr"}
