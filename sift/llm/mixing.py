"""Mixing sources to target weights by capped water-filling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sift.llm.common import WORD, count_words, numbered, stored

#: Sources in code-point order weigh so much, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: Words of the mix as a share of all words, and the most often that a source may be repeated.
SHARE, EPOCHS = 1.5, 2.0
#: Targets of up to so many sources are sent to every task, so that no task reads a whole source.
BROADCAST_SOURCES = 100_000
ADDED = ("size", "source_size", "target", "taken")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, epochs: float = EPOCHS) -> DataFrame:
    """Words to take from each source: (source, source_size, target) from (source, source_size).

    Each source gets its weight times one common level, but at most ``epochs`` times its own size.
    What a full source leaves over raises the level for the others until none is above its limit.
    Only that level passes through the driver.
    """
    weight = F.get(F.array(*map(F.lit, weights)), (F.col("row") % len(weights)).cast("int"))
    rows = numbered(sizes, F.col("source").asc_nulls_last()).withColumns({"weight": weight, "most": F.col("source_size") * epochs})
    total = share * (rows.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:
        full = F.col("weight") * level >= F.col("most")
        free, used = rows.agg(F.sum(F.when(full, 0.0).otherwise(F.col("weight"))), F.sum(F.when(full, F.col("most")).otherwise(0.0))).first()
        raised = (total - used) / free if free else level
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return rows.select("source", "source_size", F.least(F.col("weight") * level, "most").alias("target"))


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, epochs: float = EPOCHS, seed: int = 0
) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` has doc_id, text and source and keeps its columns; added are size (words of the text),
    source_size, target (words to take from its source) and taken (words taken, repeats counted).
    Columns of these names in the input are replaced. NULL as source is a source of its own, last in
    order. A NULL or empty text has size 0.

    Every document is taken as often as the target holds its whole source. The rest is a further,
    fractional repetition: documents in an order drawn from ``seed`` until the target is reached, the
    last one in part, so a source's taken words equal its target up to rounding. Reruns agree.

    That order is a hash, so the last document of the rest is found from sums over 4,096 hash
    ranges per source and then within one range: no task orders a whole source.
    """
    # The caller's columns travel as one, so that no name of theirs meets one used here.
    docs = docs.drop(*ADDED).select(
        F.struct("*").alias("document"), "source", count_words(F.col("text")).alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1).alias("_order"),
    )
    sized = stored(docs.select("source", "size", "_order"), "sizes").withColumn("range", F.shiftright("_order", 51))
    ranges = stored(sized.groupBy("source", "range").agg(F.sum("size").alias("size")), "size-ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("whole", whole).withColumn("rest", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("bigint"))
    targets = stored(targets, "source-targets")

    def same(other: str):
        return F.col("source").eqNullSafe(F.col(other))

    wanted = targets.where("rest > 0").select(F.col("source").alias("of"), "rest")
    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("range"))
    last_range = (
        ranges.withColumn("upto", so_far).join(wanted, same("of"))
        .where((F.col("upto") >= F.col("rest")) & (F.col("upto") - F.col("size") < F.col("rest")))
        .select("of", F.col("range").alias("last"), (F.col("rest") - F.col("upto") + F.col("size")).alias("rest"))
    )
    inside = sized.join(last_range, same("of") & (F.col("range") == F.col("last"))).groupBy("of", "rest", "_order")
    inside = inside.agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    inside = inside.withColumn("upto", F.sum("size").over(Window.partitionBy("of").orderBy("_order")))
    cut = inside.where((F.col("upto") >= F.col("rest")) & (F.col("upto") - F.col("size") < F.col("rest"))).select(
        "of", F.col("_order").alias("cut"), F.floor((F.col("rest") - F.col("upto") + F.col("size")) / F.col("n")).alias("part")
    )
    few = targets.count() <= BROADCAST_SOURCES
    targets = targets.join(cut, same("of"), "left").select(F.col("source").alias("of"), "source_size", "target", "whole", "cut", "part")
    more = F.when(F.col("_order") < F.col("cut"), F.col("size")).when(F.col("_order") == F.col("cut"), F.col("part")).otherwise(0)
    return (
        docs.join(F.broadcast(targets) if few else targets, same("of"))
        .select("document.*", "size", "source_size", "target", (F.col("whole") * F.col("size") + more).cast("bigint").alias("taken"))
    )


def repeated(mixed: DataFrame) -> DataFrame:
    """The mix itself: one row per repetition of each taken document, with column ``repetition`` (from 1).

    ``mixed`` comes from ``mix_sources``. Where the last repetition is fractional, its text ends
    after the words taken. Documents of which nothing is taken are left out.
    """
    copies = F.ceil(F.col("taken") / F.col("size")).cast("int")
    rows = mixed.where("taken > 0").withColumn("repetition", F.explode(F.sequence(F.lit(1), copies)))
    left = F.col("taken") - (F.col("repetition") - 1) * F.col("size")
    space = WORD.replace("^", "").rstrip("+")
    pieces = F.split("text", f"(?<={WORD.rstrip('+')})(?={space})")
    text = F.when(left >= F.col("size"), F.col("text")).otherwise(F.array_join(F.slice(pieces, 1, left.cast("int")), ""))
    return rows.withColumn("text", text)
