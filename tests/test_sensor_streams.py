"""Streams of sensor rows against the batch operators over the same rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from sift.operators import signals as sg
from sift.streaming import sensors

T0 = dt.datetime(2024, 3, 1, 10)
READINGS = "reading_id long, device string, ts timestamp_ntz, value int, received_at timestamp_ntz"
EVENTS = "event_id long, device string, ts timestamp_ntz, open_low boolean, close_low boolean"


def at(ms):
    return T0 + dt.timedelta(milliseconds=ms)


def arrive(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def pairs(df, value):
    row_id = next(c for c in df.columns if c.endswith("_id"))
    return sorted(tuple(r) for r in df.select(row_id, value).collect())


def test_light_stream_corrects_late_rows(spark, scratch):
    first = [(1, "d", at(0), 200, T0), (3, "d", at(2000), 100, T0)]
    late = [(2, "d", at(1000), 10, T0), (3, "d", at(2000), 100, T0)]
    src, out = f"{scratch}/readings", f"{scratch}/levels"
    for rows in (first, late):
        arrive(spark, rows, READINGS, src)
        sensors.hysteresis_stream(spark, src, out, f"{scratch}/chk")
    got = pairs(sensors.read_light_states(spark, out), "state")
    assert got == pairs(sg.hysteresis(spark.createDataFrame(first + late, READINGS)), "state")
    assert got == [(1, 1), (2, 0), (3, 0)]


def test_mode_stream_relabels_after_late_events(spark, scratch):
    first = [(1, "d", at(0), False, True), (3, "d", at(300), False, False), (4, "d", at(450), False, False)]
    late = [(2, "d", at(100), True, False), (3, "d", at(300), False, False)]
    src, out = f"{scratch}/events", f"{scratch}/modes"
    for rows in (first, late):
        arrive(spark, rows, EVENTS, src)
        sensors.mode_label_stream(spark, src, out, f"{scratch}/chk")
    got = pairs(sensors.read_modes(spark, out), "mode")
    assert got == pairs(sg.label_modes(spark.createDataFrame(first + late, EVENTS)), "mode")
    # Before the late open press arrived, events 3 and 4 held measuring; now they hold closing.
    assert got == [(1, 0), (2, 1), (3, 1), (4, 1)]


def test_streams_equal_the_batch_over_many_hours_and_restarts(spark, scratch):
    rng = random.Random(5)
    hour = 3_600_000
    times = [rng.choice([rng.randrange(6 * hour), rng.randrange(6) * hour + rng.randrange(600)]) for _ in range(240)]
    readings = [(i, rng.choice("ab"), at(t), rng.choice([None, -1, 100, 100, 100, 160]), T0) for i, t in enumerate(times)]
    events = [(i, rng.choice("ab"), at(t), rng.choice([None, False, False, True]), rng.random() < 0.1) for i, t in enumerate(times)]
    for part in range(3):  # every part starts the streams anew; parts share rows
        arrive(spark, readings[70 * part : 70 * part + 100], READINGS, f"{scratch}/readings")
        arrive(spark, events[70 * part : 70 * part + 100], EVENTS, f"{scratch}/events")
        sensors.hysteresis_stream(spark, f"{scratch}/readings", f"{scratch}/levels", f"{scratch}/chk1")
        sensors.mode_label_stream(spark, f"{scratch}/events", f"{scratch}/modes", f"{scratch}/chk2")
    states = sensors.read_light_states(spark, f"{scratch}/levels")
    assert pairs(states, "state") == pairs(sg.hysteresis(spark.createDataFrame(readings, READINGS)), "state")
    assert sorted(r["reading_id"] for r in states.where("value IS NULL").collect()) == [r[0] for r in readings if r[3] is None]
    assert pairs(sensors.read_modes(spark, f"{scratch}/modes"), "mode") == pairs(sg.label_modes(spark.createDataFrame(events, EVENTS)), "mode")


def test_a_late_reading_writes_only_its_own_hour(spark, scratch):
    src, out = f"{scratch}/readings", f"{scratch}/levels"
    arrive(spark, [(h, "d", at(h * 3_600_000 + 1000), 100, T0) for h in range(5)], READINGS, src)
    sensors.hysteresis_stream(spark, src, out, f"{scratch}/chk")
    arrive(spark, [(9, "d", at(3_600_000), 200, T0)], READINGS, src)
    sensors.hysteresis_stream(spark, src, out, f"{scratch}/chk")
    written = spark.read.parquet(out).groupBy("reading_id").agg(F.count("*").alias("times"))
    assert pairs(written, "times") == [(0, 1), (1, 2), (2, 1), (3, 1), (4, 1), (9, 1)]
    # All later hours take the state over, though their rows were not written again.
    assert pairs(sensors.read_light_states(spark, out), "state") == [(0, 0), (1, 1), (2, 1), (3, 1), (4, 1), (9, 1)]


def test_streams_without_rows(spark, scratch):
    arrive(spark, [], READINGS, f"{scratch}/readings")
    sensors.hysteresis_stream(spark, f"{scratch}/readings", f"{scratch}/levels", f"{scratch}/chk")
    assert sensors.read_light_states(spark, f"{scratch}/levels").count() == 0
