"""Jobs over the stored tables: each reads its tables whole, applies one operator and returns the result."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sift.llm import bpe, language, toxicity
from sift.llm.decontaminate import find_benchmark_items
from sift.llm.embedding_copies import near_embeddings
from sift.llm.licenses import scan_licenses
from sift.llm.lines import remove_repeated_lines
from sift.llm.main_text import extract_main_text
from sift.llm.mixing import mix_sources
from sift.llm.near_copies import near_copies
from sift.llm.periodic import collapse_runs
from sift.llm.substrings import remove_repeated_windows
from sift.sources.tables import read_table


def _fold(parts: int):
    """Remainder that divides documents into those to learn from and those held out."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def mix_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a training mix takes from each document, with its source's size and target."""
    return mix_sources(read_table(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; every fifth is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text").withColumn("held_out", _fold(5) == 0)
    labels = read_table(spark, tables_dir, "labels").where(_fold(5) != 0)
    scored = toxicity.score_toxicity(docs, toxicity.fit(docs, labels))
    return scored.select("doc_id", "held_out", "score", "predicted", "passages")


def near_embeddings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-equal embeddings within each label."""
    return near_embeddings(read_table(spark, tables_dir, "embeddings"))


def repeated_windows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of each document before and after removing repeated word sequences, with a digest of what is kept."""
    kept = remove_repeated_windows(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document repeats, one row per document and item."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_benchmark_items(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.explode("matches").alias("match")).select("doc_id", "match.*")


def near_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that are equal to 85 % or more; one of each group is kept."""
    return near_copies(read_table(spark, tables_dir, "documents"), percent=85)


def repeated_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without runs of lines that occurred before."""
    return remove_repeated_lines(read_table(spark, tables_dir, "documents")).select("doc_id", "text", "n_lines", "n_removed")


def licenses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence statements of every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")


def main_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html")).drop("html")


def language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a third is held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.fit(docs.where(_fold(3) != 1))
    return language.identify_language(docs.select("doc_id", "text", (_fold(3) == 1).alias("held_out")), model).drop("text")


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Per document: number of periodic runs, the longest one, and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("minus_start"), (-r["period"]).alias("minus_period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.withColumn("longest", longest)
    start, length, period = -F.col("longest.minus_start"), F.col("longest.length"), -F.col("longest.minus_period")
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.expr("1000 * longest.length div -longest.minus_period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )


def _ids_digest(batch: pa.RecordBatch) -> list[pa.Array]:
    """SHA-256 of each list of ids, written as little-endian unsigned 32-bit numbers."""
    ids = batch.column("ids")
    data = ids.flatten().to_numpy(zero_copy_only=False).astype("<u4").tobytes()
    ends = (ids.offsets.to_numpy() - ids.offsets[0].as_py()) * 4
    return [pa.array([hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.string())]


def byte_pairs_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-pair tokens of every document, and the text that they decode to, as counts and digests."""
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = bpe.texts_of(tokenizer)
    decoded = bpe.encode(
        read_table(spark, tables_dir, "documents"), tokenizer, lambda batch: [*texts(batch), *_ids_digest(batch)], "text string, ids_sha256 string"
    )
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
