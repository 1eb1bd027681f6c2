"""The staff-survey report: profile the table, correlate measures, draw distributions, test
categories for independence from attrition and compare classes.

Every section is a DataFrame over ``staff_survey`` (and the ``survey_codes`` codebook).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sift.operators import logistic
from sift.operators import profile as pf
from sift.session import checkpoint_root, work_dir
from sift.sources.tables import read_table

TARGET = "attrition"
KEY = "employee_number"
# Survey columns used by the report sections.
CONSTANT_COLUMNS = ["employee_count", "employee_number", "standard_hours"]
MEASURES = ["age", "distance_from_home", "monthly_income", "years_at_company", "total_working_years"]
CATEGORIES = [
    "business_travel", "department", "education_field", "gender",
    "job_role", "marital_status", "over18", "over_time",
]
BOX_COLUMNS = ["age", "monthly_income", "distance_from_home"]
GROUPED_COLUMNS = ["over_time", "work_life_balance", "job_satisfaction", "gender", "relationship_satisfaction"]
ORDINALS = [
    "education", "environment_satisfaction", "job_involvement", "job_satisfaction",
    "performance_rating", "relationship_satisfaction", "work_life_balance",
]
CORRELATION_THRESHOLD = 0.3
PREVIEW_ROWS = 5
FACTOR_CATEGORIES = [c for c in CATEGORIES if c != "over18"]
TEST_SHARE, SPLIT_SEED = 0.2, 42
#: Weight of squared factor weights against the mean log loss.
FACTOR_PENALTY = 0.005


def survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staff_survey")


def nan_to_null_job(spark, tables_dir):
    return pf.nan_to_null(survey(spark, tables_dir))


def describe_numeric_job(spark, tables_dir):
    return pf.describe_numeric(survey(spark, tables_dir))


def approx_quartiles_job(spark, tables_dir):
    return pf.approx_quartiles(survey(spark, tables_dir))


def missing_counts_job(spark, tables_dir):
    return pf.missing_counts(survey(spark, tables_dir))


def column_types_job(spark, tables_dir):
    return pf.column_types(survey(spark, tables_dir))


def value_counts_job(spark, tables_dir):
    return pf.value_counts(survey(spark, tables_dir))


def class_counts_job(spark, tables_dir):
    return pf.class_counts(survey(spark, tables_dir), TARGET)


def decode_ordinals_job(spark, tables_dir):
    codes = read_table(spark, tables_dir, "survey_codes")
    return pf.decode_ordinals(survey(spark, tables_dir), codes, ORDINALS, keep=[KEY])


def _people(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """Every employee once, with y = 1 or 0 where the answer to attrition is yes or no whatever its case and
    edge spaces, else NULL. Ordinal codes that the codebook lacks become missing."""
    answer = F.lower(F.trim(TARGET))
    people = rows.dropDuplicates([KEY]).withColumn("y", F.when(answer.isin("yes", "no"), (answer == "yes").cast("int")))
    known = {c: [r["code"] for r in group] for c, group in _by_column(codes.where(F.col("column_name").isin(ORDINALS)).collect()).items()}
    return people.withColumns({c: F.when(F.col(c).isin(known.get(c, [])), F.col(c)) for c in ORDINALS})


def attrition_factors(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """(factor, odds_ratio): change in the odds of leaving for one deviation more of a factor, all others held fixed.

    Only employees whose answer is yes or no count. Without both answers there are no rows.
    """
    x, names = logistic.factors(_people(rows, codes).where("y IS NOT NULL"), [*MEASURES, *ORDINALS], FACTOR_CATEGORIES)
    weights = logistic.logistic_weights(x, len(names), FACTOR_PENALTY)
    found = [] if weights is None else [(name, float(math.exp(w))) for name, w in zip(names, weights[1:])]
    return rows.sparkSession.createDataFrame(found, "factor string, odds_ratio double")


def attrition_risk(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """(employee_number, part, has_left, risk): each employee's probability of leaving.

    The model of ``attrition_factors`` is learned from the training part alone, the scaling of its factors
    included; employees of the test part show how well it judges people it has not seen. A missing value
    counts as the mean. Without both leavers and stayers to learn from there are no rows.
    """
    parts = pf.split_by_class(rows, KEY, TARGET, TEST_SHARE, SPLIT_SEED).select(KEY, "part")
    checkpoint_root(rows.sparkSession)
    people = _people(rows, codes).join(parts, KEY).checkpoint()
    learned = "part = 'train' AND y IS NOT NULL"
    x, names = logistic.factors(people, [*MEASURES, *ORDINALS], FACTOR_CATEGORIES, people.where(learned))
    weights = logistic.logistic_weights(x.where(learned), len(names), FACTOR_PENALTY)
    if weights is None:
        return rows.sparkSession.createDataFrame([], f"{KEY} bigint, part string, has_left int, risk double")
    return x.select(F.col(KEY).cast("bigint").alias(KEY), "part", F.col("y").alias("has_left"), logistic.probability(weights).alias("risk"))


def _by_column(codes) -> dict:
    found: dict = {}
    for row in codes:
        found.setdefault(row["column_name"], []).append(row)
    return found


def attrition_factors_job(spark, tables_dir):
    return attrition_factors(survey(spark, tables_dir), read_table(spark, tables_dir, "survey_codes"))


def attrition_risk_job(spark, tables_dir):
    return attrition_risk(survey(spark, tables_dir), read_table(spark, tables_dir, "survey_codes"))


def survey_train_test_split_job(spark, tables_dir):
    """Employees dealt at random to a training and a test part, each attrition class in equal proportion."""
    return pf.split_by_class(survey(spark, tables_dir), KEY, TARGET, TEST_SHARE, SPLIT_SEED)


def survey_preview_job(spark, tables_dir):
    return pf.preview(survey(spark, tables_dir), [F.col(KEY).asc()], PREVIEW_ROWS)


def correlation_columns(df: DataFrame) -> list[str]:
    return pf.numeric_columns(df, exclude=CONSTANT_COLUMNS)


def correlation_matrix_job(spark, tables_dir):
    df = survey(spark, tables_dir)
    return pf.correlation_matrix(df, correlation_columns(df))


def strong_correlations_job(spark, tables_dir):
    return pf.strong_correlations(correlation_matrix_job(spark, tables_dir), CORRELATION_THRESHOLD)


def histogram_job(spark, tables_dir):
    return pf.histogram(survey(spark, tables_dir), MEASURES)


def kde_curve_job(spark, tables_dir):
    return pf.kde_curve(survey(spark, tables_dir), MEASURES)


def contingency_job(spark, tables_dir):
    return pf.contingency(survey(spark, tables_dir), CATEGORIES, TARGET)


def chi_square_job(spark, tables_dir):
    return pf.chi_square(contingency_job(spark, tables_dir), TARGET)


def box_stats_job(spark, tables_dir):
    return pf.box_stats(survey(spark, tables_dir), BOX_COLUMNS, TARGET)


def box_outliers_job(spark, tables_dir):
    return pf.box_outliers(survey(spark, tables_dir), BOX_COLUMNS, TARGET)


def grouped_counts_job(spark, tables_dir):
    return pf.grouped_counts(survey(spark, tables_dir), GROUPED_COLUMNS, TARGET)


def attrition_report(df: DataFrame, codes: DataFrame, out_dir: str) -> DataFrame:
    """Writes every report section as a Parquet folder and returns (section, path, rows)."""
    spark = df.sparkSession
    corr = pf.correlation_matrix(df, correlation_columns(df))
    table = pf.contingency(df, CATEGORIES, TARGET)
    sections = {
        "column_types": pf.column_types(df),
        "missing_counts": pf.missing_counts(df),
        "describe_numeric": pf.describe_numeric(df),
        "value_counts": pf.value_counts(df),
        "decoded_ordinals": pf.decode_ordinals(df, codes, ORDINALS, keep=[KEY]),
        "correlation_matrix": corr,
        "strong_correlations": pf.strong_correlations(corr, CORRELATION_THRESHOLD),
        "class_counts": pf.class_counts(df, TARGET),
        "histogram": pf.histogram(df, MEASURES),
        "kde_curve": pf.kde_curve(df, MEASURES),
        "contingency": table,
        "chi_square": pf.chi_square(table, TARGET),
        "box_stats": pf.box_stats(df, BOX_COLUMNS, TARGET),
        "box_outliers": pf.box_outliers(df, BOX_COLUMNS, TARGET),
        "grouped_counts": pf.grouped_counts(df, GROUPED_COLUMNS, TARGET),
    }
    index = []
    for name, section in sections.items():
        path = f"{out_dir}/{name}"
        section.write.mode("errorifexists").parquet(path)
        index.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(index, "section string, path string, rows bigint")


def attrition_report_job(spark, tables_dir):
    df = survey(spark, tables_dir)
    codes = read_table(spark, tables_dir, "survey_codes")
    return attrition_report(df, codes, work_dir(spark, "attrition_report"))


# Reference SQL (DuckDB) for the tests.
CLASS_COUNTS_SQL = "SELECT attrition, count(*) AS n FROM staff_survey WHERE attrition IS NOT NULL GROUP BY 1"

SURVEY_PREVIEW_SQL = "SELECT * FROM staff_survey ORDER BY employee_number LIMIT 5"

GROUPED_COUNTS_SQL = """
SELECT column_name, value, attrition, count(*) AS n FROM (
  UNPIVOT (SELECT attrition, over_time, CAST(work_life_balance AS VARCHAR) AS work_life_balance,
                  CAST(job_satisfaction AS VARCHAR) AS job_satisfaction, gender,
                  CAST(relationship_satisfaction AS VARCHAR) AS relationship_satisfaction
           FROM staff_survey)
  ON over_time, work_life_balance, job_satisfaction, gender, relationship_satisfaction
  INTO NAME column_name VALUE value)
WHERE value IS NOT NULL AND attrition IS NOT NULL
GROUP BY ALL
"""

VALUE_COUNTS_SQL = """
WITH l AS (
  SELECT * FROM (SELECT attrition, business_travel, department, education_field, gender,
                        job_role, marital_status, over18, over_time FROM staff_survey)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (attrition, business_travel, department,
    education_field, gender, job_role, marital_status, over18, over_time))),
c AS (SELECT column_name, value, count(*) AS n FROM l GROUP BY ALL)
SELECT column_name, value, n,
       row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC NULLS LAST) AS rank
FROM c
"""

DESCRIBE_NUMERIC_SQL = """
WITH l AS (
  SELECT * FROM (
    SELECT CAST(employee_number AS DOUBLE) employee_number, CAST(age AS DOUBLE) age,
           CAST(distance_from_home AS DOUBLE) distance_from_home, CAST(education AS DOUBLE) education,
           CAST(employee_count AS DOUBLE) employee_count,
           CASE WHEN isnan(monthly_income) THEN NULL ELSE monthly_income END AS monthly_income,
           CAST(standard_hours AS DOUBLE) standard_hours, CAST(total_working_years AS DOUBLE) total_working_years,
           CAST(years_at_company AS DOUBLE) years_at_company,
           CAST(environment_satisfaction AS DOUBLE) environment_satisfaction,
           CAST(job_involvement AS DOUBLE) job_involvement, CAST(job_satisfaction AS DOUBLE) job_satisfaction,
           CAST(performance_rating AS DOUBLE) performance_rating,
           CAST(relationship_satisfaction AS DOUBLE) relationship_satisfaction,
           CAST(work_life_balance AS DOUBLE) work_life_balance
    FROM staff_survey)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (employee_number, age, distance_from_home,
    education, employee_count, monthly_income, standard_hours, total_working_years, years_at_company,
    environment_satisfaction, job_involvement, job_satisfaction, performance_rating,
    relationship_satisfaction, work_life_balance)))
SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM l GROUP BY column_name
"""
