"""Table profiling and statistics: summaries, missing values, frequencies, correlation,
histograms, density curves, contingency tables, chi-square tests and box plots.

Each statistic handles all requested columns in one plan: wide tables are unpivoted to a long
``(column_name, value)`` form and aggregated by column with partial (map-side) aggregation, so
only small per-column results move across the network. Small per-column parameters (bin edges,
fences, density grids) are joined back with a broadcast whose size is bounded by the number of
columns and parameters, never by the data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sift.session import checkpoint_root

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
QUARTILES = [0.25, 0.5, 0.75]


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def string_columns(df: DataFrame, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def select_kind(df: DataFrame, kind: str, exclude=()) -> DataFrame:
    """Keeps numeric or string columns; excluded names that do not exist are ignored."""
    cols = numeric_columns(df, exclude) if kind == "numeric" else string_columns(df, exclude)
    return df.select(*cols)


def q(name: str) -> str:
    """A column name quoted for SQL expression text."""
    return "`" + name.replace("`", "``") + "`"


def nan_to_null(df: DataFrame) -> DataFrame:
    """NaN in float and double columns becomes NULL; other columns are untouched."""
    exprs = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            exprs.append(f"CASE WHEN isnan({q(f.name)}) THEN NULL ELSE {q(f.name)} END AS {q(f.name)}")
        else:
            exprs.append(q(f.name))
    return df.selectExpr(*exprs)


def long_values(df: DataFrame, cols, ids=(), cast: str = "double") -> DataFrame:
    """Unpivots ``cols`` to ``(*ids, column_name, value)`` with values cast to one type."""
    cols = list(cols)
    typed = df.selectExpr(*[q(i) for i in ids], *[f"CAST({q(c)} AS {cast}) AS {q(c)}" for c in cols])
    return typed.unpivot(list(ids), cols, "column_name", "value")


def order_statistics(long: DataFrame, by, fractions) -> DataFrame:
    """(*by, n, q): number of non-NULL values of each group, and their interpolated quantiles in q.

    Values are counted, and the counts sorted by range over many partitions. The partitions' totals, a
    few numbers for each, say which of them hold the wanted ranks; only those are numbered through. So
    no task ever sees all values of a group.
    """
    by = list(by)
    checkpoint_root(long.sparkSession)
    counted = long.where("value IS NOT NULL").groupBy(*by, "value").agg(F.count(F.lit(1)).alias("c"))
    # Both the totals and the ranks need the same partitions, so the sorted counts are written once.
    ordered = counted.orderBy(*by, "value").withColumn("part", F.spark_partition_id()).checkpoint()
    so_far = F.sum("held").over(Window.partitionBy(*by).orderBy("part"))
    parts = ordered.groupBy(*by, "part").agg(F.sum("c").alias("held")).withColumns(
        {"before": so_far - F.col("held"), "n": F.sum("held").over(Window.partitionBy(*by))}
    )
    places = [(F.col("n") - 1) * F.lit(float(f)) for f in fractions]
    ranks = F.array_distinct(F.array(*(edge(p) for p in places for edge in (F.floor, F.ceil))))
    here = F.filter(ranks, lambda r: (r >= F.col("before")) & (r < F.col("before") + F.col("held")))
    wanted = parts.withColumn("ranks", here).where(F.size("ranks") > 0).drop("held")
    end = F.col("before") + F.sum("c").over(Window.partitionBy(*by, "part").orderBy("value"))
    # At most one row for each wanted rank, so this side is small whatever the table.
    numbered = ordered.join(F.broadcast(wanted), [*by, "part"]).withColumn("end", end)
    own = F.filter("ranks", lambda r: (r >= F.col("end") - F.col("c")) & (r < F.col("end")))
    found = numbered.select(*by, "n", "value", F.explode(own).alias("rank")).groupBy(*by, "n").agg(
        F.map_from_entries(F.collect_list(F.struct("rank", "value"))).alias("at")
    )

    def between(place: Column) -> Column:
        low, high = F.col("at")[F.floor(place)], F.col("at")[F.ceil(place)]
        return F.when(F.floor(place) == F.ceil(place), low).otherwise((F.ceil(place) - place) * low + (place - F.floor(place)) * high)

    return found.select(*by, "n", F.array(*map(between, places)).alias("q"))


def describe_numeric(df: DataFrame, cols=None) -> DataFrame:
    """n, mean, sample deviation, min, interpolated quartiles and max per numeric column."""
    cols = cols or numeric_columns(df)
    long = long_values(nan_to_null(df), cols)
    stats = long.groupBy("column_name").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quartiles = order_statistics(long, ["column_name"], QUARTILES).select("column_name", "q")
    return stats.join(F.broadcast(quartiles), "column_name", "left").select(
        "column_name", "n", "mean", "std", "min",
        F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"), "max",
    )


def approx_quartiles(df: DataFrame, cols=None, accuracy: int = 10000) -> DataFrame:
    """Quartiles from a mergeable sketch (rank error about 1/accuracy), for tables of any size."""
    cols = cols or numeric_columns(df)
    long = long_values(nan_to_null(df), cols)
    stats = long.groupBy("column_name").agg(
        F.count("value").alias("n"),
        F.percentile_approx("value", QUARTILES, accuracy).alias("q"),
    )
    return stats.select(
        "column_name", "n",
        F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"),
    )


def missing_counts(df: DataFrame) -> DataFrame:
    """Missing values per column (NULL, or NaN in float columns), in one pass."""
    aggs = []
    for f in df.schema.fields:
        miss = f"{q(f.name)} IS NULL"
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            miss += f" OR isnan({q(f.name)})"
        aggs.append(f"CAST(count_if({miss}) AS BIGINT) AS {q(f.name)}")
    wide = df.selectExpr(*aggs)
    return wide.unpivot([], df.columns, "column_name", "missing")


def column_types(df: DataFrame) -> DataFrame:
    """Position, name, Spark type name and kind (numeric or text) of each column."""
    rows = []
    for i, f in enumerate(df.schema.fields):
        kind = "numeric" if isinstance(f.dataType, NUMERIC_TYPES) else "text" if isinstance(f.dataType, T.StringType) else "other"
        rows.append((i + 1, f.name, f.dataType.simpleString(), kind))
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, data_type string, kind string")


def value_counts(df: DataFrame, cols=None) -> DataFrame:
    """Frequency of every value (NULL included) of each text column, ranked within the column.

    The rank is computed without putting a column's values in one task: the counts are sorted
    globally (range partitioned), each sorted partition numbers its rows, and a partition's rows
    are shifted by the rows of the same column in earlier partitions. That offset table has one
    row per partition and column, so it is small whatever the number of distinct values.
    """
    cols = cols or string_columns(df)
    long = long_values(df, cols, cast="string")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    ordered = counts.orderBy("column_name", F.col("n").desc(), F.col("value").asc_nulls_last())
    numbered = ordered.select(
        "column_name", "value", "n",
        F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row"),
    )
    # Numbering must be read twice from one fixed result, so it is written once.
    checkpoint_root(df.sparkSession)
    numbered = numbered.checkpoint(eager=True)
    parts = numbered.groupBy("_part", "column_name").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_cnt")
    )
    before = Window.partitionBy("column_name").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.withColumn("_off", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    return numbered.join(F.broadcast(offsets.select("_part", "column_name", "_first", "_off")), ["_part", "column_name"]).select(
        "column_name", "value", "n", (F.col("_off") + F.col("_row") - F.col("_first") + 1).cast("bigint").alias("rank")
    )


def class_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per non-NULL class."""
    return df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))


#: Parts of each class that are counted on their own when a random share of it is picked.
SHARE_BUCKETS = 4096


def split_by_class(df: DataFrame, key: str, target: str, share: float, seed: int) -> DataFrame:
    """(key, target, part): a random ``share`` of every class is 'test', to the nearest whole number; the rest is 'train'.

    Rows with equal keys are copies and count once; NULL is a class. The order of a class is that of seeded hashes
    of the keys, so the same seed gives the same split however the rows lie. Places in this order come from
    counts per bucket of hashes, so that a class of any size is spread over many tasks.
    """
    people = df.select(key, target).dropDuplicates([key]).withColumn("_draw", F.xxhash64(F.lit(seed), F.col(key).cast("string")))
    people = people.withColumn("_bucket", F.shiftright("_draw", 64 - SHARE_BUCKETS.bit_length() + 1))
    sizes = people.groupBy(F.col(target).alias("_class"), F.col("_bucket").alias("_at")).agg(F.count("*").alias("_n"))
    of_class = Window.partitionBy("_class")
    before = F.sum("_n").over(of_class.orderBy("_at").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select("_class", "_at", F.coalesce(before, F.lit(0)).alias("_before"), F.round(F.sum("_n").over(of_class) * share).alias("_wanted"))
    placed = people.withColumn("_place", F.row_number().over(Window.partitionBy(target, "_bucket").orderBy("_draw", key)))
    joined = placed.join(sizes, F.col(target).eqNullSafe(F.col("_class")) & (F.col("_bucket") == F.col("_at")))
    return joined.select(key, target, F.when(F.col("_before") + F.col("_place") <= F.col("_wanted"), "test").otherwise("train").alias("part"))


def decode_ordinals(df: DataFrame, codebook: DataFrame, cols, keep=()) -> DataFrame:
    """Replaces ordinal codes by codebook labels in ``<col>_label`` columns (NULL when unknown).

    The codebook ``(column_name, code, label)`` is deduplicated and joined once per column; Spark
    broadcasts it when its measured size allows.
    """
    book = codebook.dropDuplicates(["column_name", "code"])
    out = df.select(*keep, *cols)
    for c in cols:
        labels = book.filter(F.col("column_name") == c).select(
            F.col("code").alias(f"_code_{c}"), F.col("label").alias(f"{c}_label")
        )
        out = out.join(labels, F.col(c) == F.col(f"_code_{c}"), "left").drop(f"_code_{c}")
    return out.select(*keep, *[f"{c}_label" for c in cols])


def preview(df: DataFrame, order_by, n: int = 5) -> DataFrame:
    """The first ``n`` rows in the given order (a top-k, no full sort)."""
    return df.orderBy(*order_by).limit(n)


def _pair_sums(middle: list[float]):
    """Sums over the rows that are complete for each pair of columns, one set for all rows of a task.

    With missing values as 0 and a mask of the present ones, each kind of sum is one matrix product.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((6, len(middle), len(middle)))
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]).astype(float) - middle
            there = np.isfinite(x).astype(float)
            x = np.where(there > 0, x, 0.0)
            n, a, aa = there.T @ there, x.T @ there, (x * x).T @ there
            total += np.stack([n, a, a.T, aa, aa.T, x.T @ x])
        i, j = np.triu_indices(len(middle))
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), *(pa.array(t[i, j]) for t in total)], names=["i", "j", "c", "a", "b", "aa", "bb", "ab"])

    return run


def correlation_matrix(df: DataFrame, cols) -> DataFrame:
    """Pearson r for every ordered pair over the rows complete for that pair.

    Every task returns a few sums for each pair of columns, whatever its number of rows. Values are
    taken relative to their column's mean, which keeps the sums small and exact. NULL when fewer than
    two complete rows exist or either column is constant on them.
    """
    cols = list(cols)
    clean = nan_to_null(df.selectExpr(*[f"CAST({q(c)} AS DOUBLE) AS {q(c)}" for c in cols]))
    middle = [m or 0.0 for m in clean.agg(*(F.avg(q(c)) for c in cols)).first()]
    sums = clean.mapInArrow(_pair_sums(middle), "i int, j int, c double, a double, b double, aa double, bb double, ab double")
    m = sums.groupBy("i", "j").agg(*(F.sum(x).alias(x) for x in ("c", "a", "b", "aa", "bb", "ab")))
    m = m.select("i", "j", "c", "aa", "bb", *((F.col(p) - F.try_divide(F.col(x) * F.col(y), F.col("c"))).alias(n) for n, p, x, y in (("xx", "aa", "a", "a"), ("yy", "bb", "b", "b"), ("xy", "ab", "a", "b"))))
    # What rounding leaves of a constant column is no variance.
    ok = (F.col("c") >= 2) & (F.col("xx") > 1e-12 * F.col("aa")) & (F.col("yy") > 1e-12 * F.col("bb"))
    r = F.when(ok & (F.col("i") == F.col("j")), F.lit(1.0)).when(
        ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("xy") / F.sqrt(F.col("xx") * F.col("yy"))))
    )
    names = F.expr("array(" + ", ".join("'" + c.replace("'", "\\'") + "'" for c in cols) + ")")
    cells = m.select("i", "j", r.alias("r"))
    cell, mirrored = F.struct("i", "j", "r"), F.struct(F.col("j").alias("i"), F.col("i").alias("j"), "r")
    both = cells.select(F.inline(F.when(F.col("i") == F.col("j"), F.array(cell)).otherwise(F.array(cell, mirrored))))
    return both.select(
        F.element_at(names, F.col("i") + 1).alias("col_a"),
        F.element_at(names, F.col("j") + 1).alias("col_b"),
        "r",
    )


def strong_correlations(corr: DataFrame, threshold: float = 0.3, tolerance: float = 1e-12) -> DataFrame:
    """Cells with |r| >= threshold, excluding +1 (within tolerance); two-decimal labels (half even)."""
    keep = (F.abs("r") >= threshold) & (F.abs(F.col("r") - 1.0) > tolerance)
    return corr.filter(keep).withColumn("label", F.bround("r", 2))


def _clean_long(df: DataFrame, cols, ids=()) -> DataFrame:
    long = long_values(nan_to_null(df.select(*ids, *cols)), cols, ids=ids)
    return long.filter(F.col("value").isNotNull() & ~F.isnan("value"))


def bin_parameters(df: DataFrame, cols) -> DataFrame:
    """Per column: n, min, max and the automatic equal-width bin count and width.

    Width is the smaller of Sturges' rule and the Freedman-Diaconis rule, the latter raised to at
    least range / (2 sqrt n); a constant column gets one bin of width 1 around its value.
    """
    long = _clean_long(df, cols)
    s = long.groupBy("column_name").agg(F.min("value").alias("min"), F.max("value").alias("max"))
    s = s.join(F.broadcast(order_statistics(long, ["column_name"], [0.25, 0.75])), "column_name")
    rng = F.col("max") - F.col("min")
    n = F.col("n").cast("double")
    sturges = rng / (F.log2(n) + 1.0)
    fd = F.greatest(2.0 * (F.col("q")[1] - F.col("q")[0]) / F.pow(n, 1.0 / 3.0), rng / (2.0 * F.sqrt(n)))
    width = F.least(fd, sturges)
    bins = F.when(rng == 0, F.lit(1)).otherwise(F.ceil(rng / width).cast("int"))
    lo = F.when(rng == 0, F.col("min") - 0.5).otherwise(F.col("min"))
    hi = F.when(rng == 0, F.col("max") + 0.5).otherwise(F.col("max"))
    return s.select("column_name", "n", lo.alias("lo"), hi.alias("hi"), bins.alias("bins")).withColumn(
        "step", (F.col("hi") - F.col("lo")) / F.col("bins")
    )


def _edge(i: Column) -> Column:
    return F.when(i >= F.col("bins"), F.col("hi")).otherwise(F.col("lo") + i * F.col("step"))


def histogram(df: DataFrame, cols) -> DataFrame:
    """Equal-width bin counts per column, empty bins included; bins are [lo, hi), the last closed."""
    params = bin_parameters(df, cols)
    long = _clean_long(df, cols)
    guess = F.least(F.floor((F.col("value") - F.col("lo")) / F.col("step")).cast("int"), F.col("bins") - 1)
    placed = long.join(F.broadcast(params), "column_name").withColumn("b", guess)
    placed = placed.withColumn("b", F.when(F.col("value") < _edge(F.col("b")), F.col("b") - 1).otherwise(F.col("b")))
    placed = placed.withColumn(
        "b",
        F.when((F.col("value") >= _edge(F.col("b") + 1)) & (F.col("b") < F.col("bins") - 1), F.col("b") + 1).otherwise(F.col("b")),
    )
    counts = placed.groupBy("column_name", F.col("b").alias("bin")).agg(F.count(F.lit(1)).alias("cnt"))
    grid = params.select("column_name", "lo", "hi", "bins", "step", F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("bin"))
    grid = grid.select(
        "column_name", F.col("bin").cast("int").alias("bin"),
        _edge(F.col("bin")).alias("lo_e"), _edge(F.col("bin") + 1).alias("hi_e"),
    )
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name", "bin", F.col("lo_e").alias("lo"), F.col("hi_e").alias("hi"),
        F.coalesce(F.col("cnt"), F.lit(0)).cast("bigint").alias("n"),
    )


def kde_curve(df: DataFrame, cols, points: int = 200) -> DataFrame:
    """Gaussian density on an even grid from min to max, scaled to the histogram's bar heights.

    Bandwidth is the sample deviation times n^(-1/5). Values are first counted per distinct value,
    then joined to the broadcast grid (columns x points rows), and summed per grid point.
    """
    long = _clean_long(df, cols)
    stats = long.groupBy("column_name").agg(
        F.count("value").alias("n"), F.stddev_samp("value").alias("sd"),
        F.min("value").alias("vmin"), F.max("value").alias("vmax"),
    ).withColumn("h", F.col("sd") * F.pow(F.col("n").cast("double"), -0.2))
    params = bin_parameters(df, cols).select("column_name", "step")
    grid = (
        stats.filter((F.col("n") >= 2) & (F.col("h") > 0))
        .join(params, "column_name")
        .select("column_name", "n", "h", "step", "vmin", "vmax",
                F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
        .withColumn(
            "x",
            F.when(F.col("point") == points - 1, F.col("vmax")).otherwise(
                F.col("vmin") + F.col("point") * ((F.col("vmax") - F.col("vmin")) / (points - 1))
            ),
        )
    )
    counted = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c"))
    z = (F.col("x") - F.col("value")) / F.col("h")
    dens = (
        counted.join(F.broadcast(grid), "column_name")
        .groupBy("column_name", "point", "x", "n", "h", "step")
        .agg(F.sum(F.col("c") * F.exp(-0.5 * z * z)).alias("k"))
        .withColumn("density", F.col("k") / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi)))
    )
    return dens.select(
        "column_name", F.col("point").cast("int").alias("point"), "x", "density",
        (F.col("density") * F.col("n") * F.col("step")).alias("curve"),
    )


def contingency(df: DataFrame, cols, target: str) -> DataFrame:
    """Observed and expected counts of each column against ``target``, zero cells included.

    The output has levels x classes rows per column, so its size is set by the categories.
    """
    long = long_values(df.select(target, *cols), cols, ids=[target], cast="string").filter(
        F.col("value").isNotNull() & F.col(target).isNotNull()
    )
    observed = long.groupBy("column_name", "value", target).agg(F.count(F.lit(1)).alias("observed"))
    rows = observed.groupBy("column_name", "value").agg(F.sum("observed").alias("row_total"))
    classes = observed.groupBy("column_name", target).agg(F.sum("observed").alias("col_total"))
    totals = observed.groupBy("column_name").agg(F.sum("observed").alias("total"))
    cells = rows.join(classes, "column_name").join(totals, "column_name")
    return cells.join(observed, ["column_name", "value", target], "left").select(
        "column_name", "value", target,
        F.coalesce(F.col("observed"), F.lit(0)).cast("bigint").alias("observed"),
        (F.col("row_total") * F.col("col_total") / F.col("total")).cast("double").alias("expected"),
    )


def chi_square(table: DataFrame, target: str) -> DataFrame:
    """Chi-square independence test per column from a contingency table, with Yates' correction
    at one degree of freedom; the p-value is the regularised upper incomplete gamma function."""
    shape = table.groupBy("column_name").agg(
        ((F.count_distinct("value") - 1) * (F.count_distinct(target) - 1)).cast("bigint").alias("dof")
    )
    diff = F.abs(F.col("observed") - F.col("expected"))
    corr = F.when(F.col("dof") == 1, F.least(F.lit(0.5), diff)).otherwise(F.lit(0.0))
    terms = table.join(shape, "column_name").withColumn("term", F.pow(diff - corr, 2) / F.col("expected"))
    stats = terms.groupBy("column_name", "dof").agg(F.sum("term").alias("chi2"))
    stats = stats.withColumn("chi2", F.when(F.col("dof") == 0, F.lit(0.0)).otherwise(F.col("chi2")))
    q = F.expr(
        "java_method('org.apache.commons.math3.special.Gamma', 'regularizedGammaQ', "
        "CAST(dof AS DOUBLE) / 2.0D, CAST(chi2 AS DOUBLE) / 2.0D)"
    ).cast("double")
    p = F.when(F.col("dof") > 0, q).otherwise(F.lit(1.0))
    return stats.select("column_name", "chi2", "dof", p.alias("p_value"))


def _box_fences(df: DataFrame, cols, group: str) -> tuple[DataFrame, DataFrame]:
    long = _clean_long(df.filter(F.col(group).isNotNull()), cols, ids=[group])
    stats = order_statistics(long, [group, "column_name"], QUARTILES).select(
        group, "column_name", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")
    )
    iqr = F.col("q3") - F.col("q1")
    stats = stats.withColumn("fence_lo", F.col("q1") - 1.5 * iqr).withColumn("fence_hi", F.col("q3") + 1.5 * iqr)
    return long, stats


def box_stats(df: DataFrame, cols, group: str) -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR) and outlier counts per class and column."""
    long, stats = _box_fences(df, cols, group)
    v = F.col("value")
    tails = long.join(F.broadcast(stats.select(group, "column_name", "fence_lo", "fence_hi")), [group, "column_name"]).groupBy(
        group, "column_name"
    ).agg(
        F.min(F.when(v >= F.col("fence_lo"), v)).alias("whisker_lo"),
        F.max(F.when(v <= F.col("fence_hi"), v)).alias("whisker_hi"),
        F.count_if((v < F.col("fence_lo")) | (v > F.col("fence_hi"))).cast("bigint").alias("outliers"),
    )
    return stats.join(tails, [group, "column_name"]).select(
        group, "column_name", "n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "outliers"
    )


def box_outliers(df: DataFrame, cols, group: str) -> DataFrame:
    """Each distinct value outside the whiskers, with how many rows hold it, per class and column."""
    long, stats = _box_fences(df, cols, group)
    v = F.col("value")
    out = long.join(F.broadcast(stats.select(group, "column_name", "fence_lo", "fence_hi")), [group, "column_name"]).filter(
        (v < F.col("fence_lo")) | (v > F.col("fence_hi"))
    )
    return out.groupBy(group, "column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def grouped_counts(df: DataFrame, cols, target: str) -> DataFrame:
    """Rows per (column, value as text, class); NULL values or classes are left out."""
    long = long_values(df.select(target, *cols), cols, ids=[target], cast="string")
    return (
        long.filter(F.col("value").isNotNull() & F.col(target).isNotNull())
        .groupBy("column_name", "value", target)
        .agg(F.count(F.lit(1)).alias("n"))
    )
