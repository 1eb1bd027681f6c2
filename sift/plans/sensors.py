"""Gripper sensor jobs: light hysteresis, gripper modes, gated hysteresis and gesture swipes over
``light_readings``, ``switch_events`` and ``gesture_samples``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sift.operators import signals as sg
from sift.sources.tables import read_table


def light_hysteresis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    readings = read_table(spark, tables_dir, "light_readings")
    return sg.hysteresis(readings).select("reading_id", "device", "ts", "value", "state")


def label_modes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = read_table(spark, tables_dir, "switch_events")
    return sg.label_modes(events).select("event_id", "device", "ts", "mode")


def gated_hysteresis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    readings = read_table(spark, tables_dir, "light_readings")
    return sg.gated_hysteresis(readings, label_modes_job(spark, tables_dir))


def gripper_day_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily use of every gripper, to see which ones work hard and which sensors fail."""
    return sg.day_report(label_modes_job(spark, tables_dir), gated_hysteresis_job(spark, tables_dir))


def burst_deltas_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sg.burst_deltas(read_table(spark, tables_dir, "gesture_samples"))


def classify_swipes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    samples = read_table(spark, tables_dir, "gesture_samples")
    sessions = samples.select("session", "device").dropDuplicates(["session"])
    return sg.classify_swipes(sg.burst_deltas(samples), sessions)


# Reference SQL (DuckDB) for the tests: plain per-device windows, no chunking.
LIGHT_HYSTERESIS_SQL = """
WITH r AS (SELECT DISTINCT reading_id, device, ts, value FROM light_readings)
SELECT reading_id, device, ts, value,
       coalesce(last_value(CASE WHEN value < 35 THEN 0 WHEN value > 150 THEN 1 END IGNORE NULLS)
                OVER (PARTITION BY device ORDER BY ts, reading_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS state
FROM r
"""

LABEL_MODES_SQL = """
WITH e AS (
  SELECT DISTINCT event_id, device, ts,
         CASE WHEN coalesce(close_low, false) THEN 0 WHEN coalesce(open_low, false) THEN 1 END AS act
  FROM switch_events),
o AS (
  SELECT *, lag(act IS NULL, 1, false) OVER (PARTITION BY device ORDER BY ts, event_id) AS prev_idle,
         row_number() OVER (PARTITION BY device ORDER BY ts, event_id) AS rn
  FROM e),
s AS (
  SELECT *, last_value(CASE WHEN act IS NULL AND (rn = 1 OR NOT prev_idle) THEN ts END IGNORE NULLS)
              OVER (PARTITION BY device ORDER BY ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_start,
            last_value(act IGNORE NULLS)
              OVER (PARTITION BY device ORDER BY ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS held
  FROM o)
SELECT event_id, device, ts,
       coalesce(act, CASE WHEN epoch_us(ts) - epoch_us(run_start) >= 200000 THEN 2 END, held, 0) AS mode
FROM s
"""

BURST_DELTAS_SQL = """
WITH s AS (SELECT DISTINCT * FROM gesture_samples),
b AS (
  SELECT session, burst, any_value(device) AS device, count(*) AS n,
         arg_min(CAST(trunc((u - d) * 100 / nullif(u + d, 0)) AS INT), (seq, sample_id))
           FILTER (WHERE u > 10 AND d > 10 AND l > 10 AND r > 10) AS ud1,
         arg_min(CAST(trunc((l - r) * 100 / nullif(l + r, 0)) AS INT), (seq, sample_id))
           FILTER (WHERE u > 10 AND d > 10 AND l > 10 AND r > 10) AS lr1,
         arg_max(CAST(trunc((u - d) * 100 / nullif(u + d, 0)) AS INT), (seq, sample_id))
           FILTER (WHERE u > 10 AND d > 10 AND l > 10 AND r > 10) AS ud2,
         arg_max(CAST(trunc((l - r) * 100 / nullif(l + r, 0)) AS INT), (seq, sample_id))
           FILTER (WHERE u > 10 AND d > 10 AND l > 10 AND r > 10) AS lr2
  FROM s GROUP BY session, burst)
SELECT session, burst, device, ud2 - ud1 AS ud_delta, lr2 - lr1 AS lr_delta
FROM b WHERE n BETWEEN 5 AND 32 AND ud1 IS NOT NULL
"""

GATED_HYSTERESIS_SQL = f"""
WITH modes AS ({LABEL_MODES_SQL}),
r AS (SELECT DISTINCT reading_id, device, ts, value FROM light_readings),
u AS (
  SELECT device, ts, 0 AS kind, event_id AS id, NULL::INT AS value, mode FROM modes
  UNION ALL
  SELECT device, ts, 1 AS kind, reading_id AS id, value, NULL::INT AS mode FROM r),
m AS (
  SELECT *, coalesce(last_value(mode IGNORE NULLS) OVER (PARTITION BY device ORDER BY ts, kind, id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS m
  FROM u),
s AS (
  SELECT *, coalesce(last_value(CASE WHEN kind = 1 THEN CASE WHEN m <> 0 THEN 0 WHEN value < 35 THEN 0
                                                          WHEN value > 150 THEN 1 END END IGNORE NULLS)
                     OVER (PARTITION BY device ORDER BY ts, kind, id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS state
  FROM m)
SELECT id AS reading_id, device, ts, value, m AS mode, state FROM s WHERE kind = 1
"""

GRIPPER_DAY_REPORT_SQL = f"""
WITH m AS ({LABEL_MODES_SQL}), g AS ({GATED_HYSTERESIS_SQL}),
e AS (SELECT *, lag(mode, 1, 0) OVER (PARTITION BY device ORDER BY ts, event_id) AS before FROM m),
r AS (SELECT *, lag(state, 1, 0) OVER (PARTITION BY device ORDER BY ts, reading_id) AS before FROM g),
d AS (
  SELECT device, CAST(ts AS DATE) AS day, 1 AS events, CAST(mode = 1 AND before <> 1 AS INT) AS closings,
         0 AS readings, 0 AS failed_readings, 0 AS measuring_readings, 0 AS switch_ons FROM e
  UNION ALL
  SELECT device, CAST(ts AS DATE), 0, 0, 1, CAST(value IS NULL OR value IN (-1, 65535) AS INT),
         CAST(mode = 0 AS INT), CAST(state = 1 AND before = 0 AS INT) FROM r)
SELECT device, day, CAST(sum(events) AS BIGINT) AS events, CAST(sum(closings) AS BIGINT) AS closings,
       CAST(sum(readings) AS BIGINT) AS readings, CAST(sum(failed_readings) AS BIGINT) AS failed_readings,
       CAST(sum(measuring_readings) AS BIGINT) AS measuring_readings, CAST(sum(switch_ons) AS BIGINT) AS switch_ons
FROM d GROUP BY device, day
"""
