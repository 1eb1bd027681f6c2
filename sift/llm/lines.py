"""Line de-duplication: repeated runs of lines are found by winnowing and later copies deleted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sift.llm.common import count_words, only, stored

#: Words that a repeated run must have at least. Shorter ones, such as a lone bracket or heading, are normal text.
RUN_WORDS = 10


def remove_repeated_lines(docs: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """Delete runs of lines that occurred before, in an earlier document or higher up in the same one.

    ``docs`` has doc_id and text and keeps all its columns; text loses the deleted lines, and n_lines
    and n_removed are added (columns of these names in the input are replaced). Documents are ordered
    by doc_id, NULL last. A run is one or more consecutive lines, blank lines not counted, with at
    least ``run_words`` words together. NULL stays NULL, with no lines. Rows that repeat both
    doc_id and text are one document: both keep the same lines.

    Winnowing: at each line a window opens that is just long enough to count as a run, and its
    smallest line hash is its fingerprint. Equal runs have equal fingerprints, so only windows whose
    fingerprint occurs again are compared in full. Overlapping repeated windows extend each other
    to the whole run. Closing lines too short for a window of their own are reached by longer
    windows from the last line that opens one. Each occurrence is compared with the first one only,
    never all with all.
    """
    names = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    docs = only(docs, *names)
    key = ["_doc", "_text"]
    # The caller's columns travel as one, so that no name of theirs meets one used here.
    keyed = docs.select(F.struct("*").alias("document"), F.col("doc_id").alias("_doc"), F.xxhash64("text").alias("_text"))
    lines = keyed.select(*key, F.posexplode(F.split("document.text", "\n")).alias("line", "words"))
    lines = lines.select(*key, "line", F.xxhash64("words").alias("hash"), count_words(F.col("words")).alias("n")).where("n > 0")
    order = Window.partitionBy(*key).orderBy("line")
    lines = lines.dropDuplicates([*key, "line"]).withColumn("until", F.sum("n").over(order))
    lines = lines.withColumn("since", F.col("until") - F.col("n"))
    run = Window.partitionBy(*key).orderBy("since").rangeBetween(0, run_words - 1)
    # The lines after the first that have fewer words together than a run.
    closing = Window.partitionBy(*key).orderBy("until").rangeBetween(0, run_words - 1)
    windows = lines.select(
        *key, "line", F.min("hash").over(run).alias("fingerprint"), F.collect_list("hash").over(run).alias("hashes"),
        F.max("line").over(run).alias("last"), (F.max("until").over(run) - F.col("since")).alias("n"),
        F.collect_list(F.struct("line", "hash")).over(closing).alias("closing"),
    )
    windows = windows.where(F.col("n") >= run_words).withColumn("closing", F.filter("closing", lambda x: x["line"] > F.col("last")))
    shortest = F.struct(F.xxhash64("hashes").alias("hashes"), "last")
    longer = F.transform(
        "closing", lambda x, i: F.struct(F.xxhash64("hashes", F.slice("closing.hash", F.lit(1), i + 1)).alias("hashes"), x["line"].alias("last"))
    )
    windows = windows.select(*key, "line", "fingerprint", F.inline(F.concat(F.array(shortest), longer)))
    windows = stored(windows, "line-windows")
    shared = windows.groupBy("fingerprint").agg(F.count("*").alias("n")).where("n > 1").select("fingerprint")
    place = F.struct(F.col("_doc").isNull().alias("last"), "_doc", "_text", "line")
    first = (
        windows.join(shared, "fingerprint", "left_semi").groupBy("fingerprint", "hashes")
        .agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    later = windows.join(first, ["fingerprint", "hashes"]).where(place > F.col("first"))
    cut = later.groupBy(*key).agg(F.array_distinct(F.flatten(F.collect_list(F.sequence("line", "last")))).alias("cut"))
    cut = cut.select(F.col("_doc").alias("cut_doc"), F.col("_text").alias("cut_text"), "cut")
    joined = keyed.join(cut, F.col("_doc").eqNullSafe(F.col("cut_doc")) & (F.col("_text") == F.col("cut_text")), "left")
    split = joined.withColumn("text", F.col("document.text")).withColumn("_lines", F.split("text", "\n"))
    size = F.when(F.col("text").isNull(), 0).otherwise(F.size("_lines"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "cut")
    text = F.when(F.col("cut").isNull(), F.col("text")).otherwise(F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n"))
    removed = F.coalesce(F.size("_lines") - F.size(kept), F.lit(0))
    return split.select(*(text.alias("text") if c == "text" else F.col(f"document.`{c}`") for c in names), size.alias("n_lines"), F.when(F.col("cut").isNull(), 0).otherwise(removed).alias("n_removed"))
