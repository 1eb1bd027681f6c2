"""Splitting employees by class, and the risk of leaving learned from one part."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sift.operators import profile
from sift.plans import survey


def test_each_class_is_split_exactly(spark):
    sizes = {"Yes": 10, "yes": 3, None: 2, "No": 4001, "": 13}
    rows = [(f"{c}{i}", c) for c, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "who string, class string")
    split = profile.split_by_class(df, "who", "class", 0.2, 42)
    got = {(r["class"], r["part"]): r["count"] for r in split.groupBy("class", "part").count().collect()}
    assert {c: got.get((c, "test"), 0) for c in sizes} == {"Yes": 2, "yes": 1, None: 0, "No": 800, "": 3}
    assert sum(got.values()) == len(rows)

    def tested(frame, seed):
        return {r["who"] for r in profile.split_by_class(frame, "who", "class", 0.2, seed).where("part = 'test'").collect()}

    first = tested(df, 42)
    assert tested(df.union(df).repartition(7), 42) == first and tested(df, 43) != first


def area(risk, left):
    """The chance that a leaver's risk is above a stayer's; ties count half."""
    difference = np.subtract.outer(risk[left == 1], risk[left == 0])
    return ((difference > 0) + (difference == 0) / 2).mean()


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_risk_ranks_unseen_leavers_first(spark, request, folder):
    folder = request.getfixturevalue(folder)
    people = spark.read.parquet(f"{folder}/staff_survey.parquet").select("employee_number").distinct().count()
    got = survey.attrition_risk_job(spark, folder).toPandas()
    assert len(got) == people == got["employee_number"].nunique() and got["risk"].between(0, 1).all()
    learned = got[(got["part"] == "train") & got["has_left"].notna()]
    assert abs(learned["risk"].mean() - learned["has_left"].mean()) < 1e-6
    unseen = got[(got["part"] == "test") & got["has_left"].notna()]
    assert area(unseen["risk"].to_numpy(), unseen["has_left"].to_numpy()) > 0.6


def test_answers_of_the_test_part_change_no_risk(spark, tables):
    rows, codes = survey.survey(spark, tables), spark.read.parquet(f"{tables}/survey_codes.parquet")
    before = survey.attrition_risk(rows, codes).toPandas().set_index("employee_number").sort_index()
    # A stayer of the test part earns an absurd income: only that risk may change.
    one = int(before[before["part"] == "test"].index[0])
    changed = rows.withColumn("monthly_income", F.when(F.col("employee_number") == one, 10**8).otherwise(F.col("monthly_income")).cast(rows.schema["monthly_income"].dataType))
    after = survey.attrition_risk(changed, codes).toPandas().set_index("employee_number").sort_index()
    same = before.index != one
    assert np.allclose(before["risk"][same], after["risk"][same], atol=1e-9) and before["risk"][one] != after["risk"][one]


def test_no_risk_without_both_answers(spark, tables):
    rows = survey.survey(spark, tables).where("attrition = 'No'")
    assert survey.attrition_risk(rows, spark.read.parquet(f"{tables}/survey_codes.parquet")).count() == 0
