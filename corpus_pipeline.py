"""From raw documents to a training mix: filter, de-duplicate, decontaminate and mix.

Every stage is a function of (spark, docs, tables_dir) and returns documents; ``run`` writes each
result to the shared checkpoint folder and hands the stored rows to the next stage, so a lost
executor never sends the work back beyond one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sift.llm import toxicity
from sift.llm.common import likely_among, stored
from sift.llm.decontaminate import find_benchmark_items
from sift.llm.lines import remove_repeated_lines
from sift.llm.mixing import mix_sources, repeated
from sift.llm.near_copies import near_copies
from sift.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that a model learned from the labelled ones calls toxic."""
    model = toxicity.fit(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.score_toxicity(docs, model).where("predicted = 0").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Delete runs of lines that occurred before; every document stays, with its length brought up to date."""
    kept = remove_repeated_lines(docs).select(*docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else kept


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies; documents without words are in no group and stay.

    Rows that repeat both doc_id and text, as when a batch was loaded twice, are one document and leave one row.
    """
    found = near_copies(docs).groupBy("doc_id").agg(F.bool_and("kept").alias("kept"), F.count("*").alias("rows"))
    found = stored(found.where("not kept or rows > 1").select(F.col("doc_id").alias("found_id"), "kept"), "copies")
    same = F.col("doc_id").eqNullSafe(F.col("found_id"))
    repeated = found.where("kept")
    # Few documents are repeated; the texts of all others stay out of this shuffle.
    again = likely_among(docs, "doc_id", repeated.select(F.col("found_id").alias("doc_id"))).join(repeated, same, "left_semi")
    return docs.join(found, same, "left_anti").union(again.dropDuplicates(["doc_id", "text"])).select(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that repeat a benchmark item."""
    return find_benchmark_items(docs, read_table(spark, tables_dir, "benchmark")).where(F.size("matches") == 0).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix: each document as often as its source's target asks for."""
    return repeated(mix_sources(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_repeated_lines),
    ("near-copies", drop_near_copies),
    ("benchmark copies", drop_benchmark_copies),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to table documents."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
