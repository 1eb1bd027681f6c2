import math

import numpy as np
import pandas as pd
import pytest

from sift.operators import profile as pf
from sift.plans import survey as sv


@pytest.fixture()
def small(spark):
    rows = [
        (1, 1.0, 10.0, "a", "Yes"),
        (2, 2.0, None, "b", "No"),
        (3, float("nan"), 30.0, "a", "No"),
        (4, 4.0, 35.0, None, "No"),
        (5, 5.0, 52.0, "b", None),
        (6, 6.0, 61.0, "a", "Yes"),
        (7, 7.0, 70.0, "a", "No"),
        (8, 100.0, 80.0, "b", "No"),
    ]
    return spark.createDataFrame(rows, "id long, x double, y double, cat string, attrition string")


def test_nan_becomes_null(small):
    got = {r["id"]: r["x"] for r in pf.nan_to_null(small).collect()}
    assert got[3] is None and got[1] == 1.0
    assert {r["column_name"]: r["missing"] for r in pf.missing_counts(small).collect()} == {
        "id": 0, "x": 1, "y": 1, "cat": 1, "attrition": 1,
    }


def test_describe_matches_pandas(small):
    pdf = small.toPandas()
    got = {r["column_name"]: r for r in pf.describe_numeric(small, ["x", "y"]).collect()}
    for c in ["x", "y"]:
        s = pdf[c].dropna()
        r = got[c]
        assert r["n"] == len(s)
        assert r["mean"] == pytest.approx(s.mean())
        assert r["std"] == pytest.approx(s.std(ddof=1))
        assert [r["q25"], r["q50"], r["q75"]] == pytest.approx(list(s.quantile([0.25, 0.5, 0.75])))
        assert (r["min"], r["max"]) == (s.min(), s.max())


def test_correlation_uses_pairwise_complete_rows(small):
    pdf = small.toPandas()[["x", "y", "id"]]
    want = pdf.corr(method="pearson", min_periods=2)
    got = {(r["col_a"], r["col_b"]): r["r"] for r in pf.correlation_matrix(small, ["x", "y", "id"]).collect()}
    assert len(got) == 9
    for (a, b), r in got.items():
        assert r == pytest.approx(want.loc[a, b])


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, None)], "a double, b double")
    got = {(r["col_a"], r["col_b"]): r["r"] for r in pf.correlation_matrix(df, ["a", "b"]).collect()}
    assert got[("a", "b")] is None and got[("a", "a")] is None and got[("b", "b")] == 1.0


def test_strong_correlations_drop_perfect_positive(spark):
    corr = spark.createDataFrame(
        [("a", "a", 1.0), ("a", "b", -0.305), ("a", "c", 0.29), ("b", "c", 0.995)], "col_a string, col_b string, r double"
    )
    got = sorted((r["col_a"], r["col_b"], r["label"]) for r in pf.strong_correlations(corr).collect())
    assert got == [("a", "b", -0.3), ("b", "c", 1.0)]


def test_histogram_counts_every_value_once(small):
    pdf = small.toPandas()
    rows = pf.histogram(small, ["x", "y"]).collect()
    for c in ["x", "y"]:
        bins = sorted((r["bin"], r["lo"], r["hi"], r["n"]) for r in rows if r["column_name"] == c)
        values = pdf[c].dropna().to_numpy()
        edges = [b[1] for b in bins] + [bins[-1][2]]
        counts, _ = np.histogram(values, bins=edges)
        assert [b[3] for b in bins] == list(counts)
        assert sum(b[3] for b in bins) == len(values)
        assert edges[0] == values.min() and edges[-1] == values.max()


def test_histogram_of_constant_column_has_one_bin(spark):
    df = spark.createDataFrame([(3.0,), (3.0,), (None,)], "v double")
    assert [(r["lo"], r["hi"], r["n"]) for r in pf.histogram(df, ["v"]).collect()] == [(2.5, 3.5, 2)]


def test_kde_integrates_to_about_one(spark):
    rng = np.random.default_rng(7)
    df = spark.createDataFrame([(float(v),) for v in rng.normal(50, 10, 400)], "v double")
    rows = sorted((r["x"], r["density"]) for r in pf.kde_curve(df, ["v"], points=400).collect())
    xs, ys = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    area = float(np.sum((ys[1:] + ys[:-1]) / 2 * np.diff(xs)))
    assert 0.85 < area <= 1.0
    values = np.array([r["v"] for r in df.collect()])
    h = values.std(ddof=1) * len(values) ** -0.2
    mid = xs[200]
    want = np.exp(-0.5 * ((mid - values) / h) ** 2).sum() / (len(values) * h * math.sqrt(2 * math.pi))
    assert ys[200] == pytest.approx(want)


def test_contingency_and_chi_square_by_hand(spark):
    # 2 x 2 table [[10, 20], [30, 40]]: Yates-corrected statistic and its closed-form p-value.
    rows = [("m", "Yes")] * 10 + [("m", "No")] * 20 + [("f", "Yes")] * 30 + [("f", "No")] * 40
    df = spark.createDataFrame(rows, "g string, attrition string")
    table = pf.contingency(df, ["g"], "attrition")
    obs = np.array([[10, 20], [30, 40]], dtype=float)
    exp = obs.sum(1, keepdims=True) * obs.sum(0, keepdims=True) / obs.sum()
    got = {(r["value"], r["attrition"]): (r["observed"], r["expected"]) for r in table.collect()}
    assert got[("m", "Yes")] == (10, pytest.approx(exp[0, 0]))
    chi2 = (((np.abs(obs - exp) - 0.5) ** 2) / exp).sum()
    r = pf.chi_square(table, "attrition").first()
    assert r["dof"] == 1 and r["chi2"] == pytest.approx(chi2)
    assert r["p_value"] == pytest.approx(math.erfc(math.sqrt(chi2 / 2)))


def test_chi_square_keeps_zero_cells(spark):
    rows = [("a", "Yes")] * 5 + [("b", "No")] * 5 + [("c", "No")] * 4 + [("c", "Yes")]
    df = spark.createDataFrame(rows, "g string, attrition string")
    table = pf.contingency(df, ["g"], "attrition")
    assert table.count() == 6 and table.filter("observed = 0").count() == 2
    obs = np.array([[5, 0], [0, 5], [1, 4]], dtype=float)
    exp = obs.sum(1, keepdims=True) * obs.sum(0, keepdims=True) / obs.sum()
    chi2 = (((obs - exp) ** 2) / exp).sum()
    r = pf.chi_square(table, "attrition").first()
    assert r["dof"] == 2 and r["chi2"] == pytest.approx(chi2)
    assert r["p_value"] == pytest.approx(math.exp(-chi2 / 2))


def test_box_stats_and_outliers(spark):
    values = [1, 2, 3, 4, 5, 6, 7, 8, 9, 40, -30]
    df = spark.createDataFrame([("No", float(v)) for v in values] + [("No", None), (None, 99.0)], "attrition string, v double")
    s = pf.box_stats(df, ["v"], "attrition").first()
    q1, med, q3 = np.percentile(values, [25, 50, 75])
    assert (s["q1"], s["median"], s["q3"]) == (q1, med, q3)
    assert (s["whisker_lo"], s["whisker_hi"], s["outliers"], s["n"]) == (1.0, 9.0, 2, 11)
    assert sorted(r["value"] for r in pf.box_outliers(df, ["v"], "attrition").collect()) == [-30.0, 40.0]


def test_decode_ordinals_leaves_unknown_codes_null(spark):
    df = spark.createDataFrame([(1, 1), (2, 9), (3, None)], "id long, education int")
    book = spark.createDataFrame(
        [("education", 1, "Below College"), ("education", 1, "Below College"), ("education", 2, "College")],
        "column_name string, code int, label string",
    )
    got = {r["id"]: r["education_label"] for r in pf.decode_ordinals(df, book, ["education"], keep=["id"]).collect()}
    assert got == {1: "Below College", 2: None, 3: None}


def test_value_counts_include_missing(small):
    got = {(r["column_name"], r["value"]): r["n"] for r in pf.value_counts(small, ["cat"]).collect()}
    assert got == {("cat", "a"): 4, ("cat", "b"): 3, ("cat", None): 1}


def test_report_sections_cover_the_survey(spark, tables):
    df = sv.survey(spark, tables)
    n = df.count()
    hist = sv.histogram_job(spark, tables).groupBy("column_name").sum("n").collect()
    nonnull = {c: df.filter(f"{c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))").count() for c in sv.MEASURES}
    assert {r[0]: r[1] for r in hist} == nonnull
    chi = {r["column_name"]: r for r in sv.chi_square_job(spark, tables).collect()}
    assert set(chi) == set(sv.CATEGORIES)
    assert all(0.0 <= r["p_value"] <= 1.0 for r in chi.values())
    assert sv.approx_quartiles_job(spark, tables).count() == sv.describe_numeric_job(spark, tables).count()
    assert n > 0


def test_approx_quartiles_close_to_exact(spark, tables):
    exact = {r["column_name"]: r for r in sv.describe_numeric_job(spark, tables).collect()}
    df = sv.survey(spark, tables).toPandas()
    for r in sv.approx_quartiles_job(spark, tables).collect():
        s = pd.to_numeric(df[r["column_name"]], errors="coerce").dropna().sort_values().to_numpy()
        for k, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            below = np.searchsorted(s, r[k], side="left") / len(s)
            upto = np.searchsorted(s, r[k], side="right") / len(s)
            assert below - 0.01 <= p <= upto + 0.01
        assert r["n"] == exact[r["column_name"]]["n"]


def test_correlation_small_example(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, None), (3.0, 5.0), (None, 9.0), (7.0, 6.0)], "a double, b double")
    got = {(r["col_a"], r["col_b"]): r["r"] for r in pf.correlation_matrix(df, ["a", "b"]).collect()}
    assert round(got[("a", "b")], 6) == 0.891042 and got[("b", "a")] == got[("a", "b")]


def test_value_count_ranks_span_partitions(spark):
    rng = np.random.default_rng(5)
    words = [f"w{int(x)}" for x in rng.integers(0, 3000, 20000)]
    rows = [(w, w[:2] if i % 3 else None) for i, w in enumerate(words)]
    df = spark.createDataFrame(rows, "a string, b string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {(r["column_name"], r["value"]): (r["n"], r["rank"]) for r in pf.value_counts(df).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    pdf = pd.DataFrame(rows, columns=["a", "b"])
    for c in ["a", "b"]:
        counts = pdf[c].value_counts(dropna=False)
        order = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))
        for rank, (value, n) in enumerate(order, start=1):
            value = None if (value is None or (isinstance(value, float) and math.isnan(value))) else value
            assert got[(c, value)] == (n, rank)
