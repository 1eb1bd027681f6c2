import datetime as dt

from sift.operators import signals as sg
from sift.plans import sensors

T0 = dt.datetime(2024, 3, 1, 10, 59)


def ms(n):
    return T0 + dt.timedelta(milliseconds=n)


def test_hysteresis_carries_state_across_hours(spark):
    rows = [
        (1, "d1", T0, 20),                                   # dark
        (2, "d1", T0 + dt.timedelta(minutes=31), 200),        # bright, next hour
        (3, "d1", T0 + dt.timedelta(minutes=71), 100),        # hold across an hour without decisive rows
        (4, "d1", T0 + dt.timedelta(hours=3), 100),           # an empty hour in between
        (4, "d1", T0 + dt.timedelta(hours=3), 100),           # an exact copy
        (5, "d1", T0 + dt.timedelta(hours=3, minutes=1), 10),
        (6, "d2", T0, 100),                                  # nothing decisive yet: starts low
        (7, "d2", T0, 151),                                  # same time, higher id comes later
    ]
    df = spark.createDataFrame(rows, "reading_id long, device string, ts timestamp_ntz, value int")
    got = sorted((r["reading_id"], r["state"]) for r in sg.hysteresis(df).collect())
    assert got == [(1, 0), (2, 1), (3, 1), (4, 1), (5, 0), (6, 0), (7, 1)]


def test_modes_follow_buttons_and_idle_runs(spark):
    rows = [
        (1, "d", ms(0), False, True),         # close pressed: measuring
        (2, "d", ms(50), False, False),       # idle run starts
        (3, "d", ms(249), False, False),      # 199 ms idle: hold
        (4, "d", ms(250), False, False),      # 200 ms idle: waiting
        (5, "d", ms(400), True, True),        # both pressed: close wins
        (6, "d", ms(500), True, False),       # open: closing
        (7, "d", ms(3_600_000), None, None),  # next hour, new idle run
        (8, "d", ms(3_600_250), False, False),
        (9, "e", ms(0), False, False),        # first row idle: measuring, run starts
        (10, "e", ms(200), False, False),
    ]
    df = spark.createDataFrame(rows, "event_id long, device string, ts timestamp_ntz, open_low boolean, close_low boolean")
    got = sorted((r["event_id"], r["mode"]) for r in sg.label_modes(df).collect())
    assert got == [(1, 0), (2, 0), (3, 0), (4, 2), (5, 0), (6, 1), (7, 1), (8, 2), (9, 0), (10, 2)]


def test_gate_forces_low_outside_measuring(spark):
    readings = spark.createDataFrame(
        [(1, "d", ms(10), 200), (2, "d", ms(600), 200), (3, "d", ms(900), 100), (4, "d", ms(1200), 100)],
        "reading_id long, device string, ts timestamp_ntz, value int",
    )
    modes = spark.createDataFrame(
        [(1, "d", ms(0), 0), (2, "d", ms(500), 1), (3, "d", ms(800), 0)],
        "event_id long, device string, ts timestamp_ntz, mode int",
    )
    got = sorted((r["reading_id"], r["mode"], r["state"]) for r in sg.gated_hysteresis(readings, modes).collect())
    # Reading 3 holds the forced-low state, not the bright state from before the gate.
    assert got == [(1, 0, 1), (2, 1, 0), (3, 0, 0), (4, 0, 0)]


def _bursts(spark, rows):
    return spark.createDataFrame(rows, "session long, burst long, device string, ud_delta int, lr_delta int")


def test_swipe_words(spark):
    rows = [
        (1, 1, "d", 60, 0),
        (2, 1, "d", 0, -70),
        (3, 1, "d", 30, 0), (3, 2, "d", 30, 0),
        (4, 1, "d", -80, 60),
        (5, 1, "d", 5, 5), (5, 2, "d", 5, 5), *[(5, 3 + i, "d", 0, 0) for i in range(10)],
        (6, 1, "d", 5, 5),
    ]
    sessions = spark.createDataFrame([(s, "d") for s in range(1, 8)], "session long, device string")
    got = {r["session"]: r["gesture"] for r in sg.classify_swipes(_bursts(spark, rows), sessions).collect()}
    assert got == {1: "DOWN", 2: "LEFT", 3: "DOWN", 4: "UP", 5: "NEAR", 6: "NONE", 7: "NONE"}


def test_sessions_are_folded_across_batches(spark):
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        rows = [(s, b, "d", 6 * (s % 3 - 1), 0) for s in range(9) for b in range(10)]
        sessions = spark.createDataFrame([(s, "d") for s in range(9)], "session long, device string")
        got = {r["session"]: r["gesture"] for r in sg.classify_swipes(_bursts(spark, rows), sessions).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert got == {s: ["UP", "NONE", "DOWN"][s % 3] for s in range(9)}


def test_burst_deltas_need_enough_samples_and_a_strong_one(spark):
    def sample(sid, burst, seq, u, d, l, r):
        return (sid, 1, burst, "d", seq, T0, u, d, l, r)

    rows = [sample(i, 1, i, 50, 50, 50, 50) for i in range(1, 5)] + [sample(5, 1, 5, 90, 10, 50, 50)]
    rows += [sample(10 + i, 2, i, 5, 5, 5, 5) for i in range(6)]
    rows += [sample(20 + i, 3, i, 60, 40, 30, 70) for i in range(4)]
    rows += [sample(23, 3, 3, 60, 40, 30, 70)]  # an exact copy does not count twice
    schema = "sample_id long, session long, burst long, device string, seq int, ts timestamp_ntz, u int, d int, l int, r int"
    out = {r["burst"]: (r["ud_delta"], r["lr_delta"]) for r in sg.burst_deltas(spark.createDataFrame(rows, schema)).collect()}
    # Burst 1: the last strong sample has u=d=50 (sample 5 is not strong); burst 2 has none; burst 3 too few.
    assert out == {1: (0, 0)}


def test_gesture_job_labels_every_session(spark, tables):
    sessions = spark.read.parquet(f"{tables}/gesture_samples.parquet").select("session").distinct().count()
    out = sensors.classify_swipes_job(spark, tables)
    assert out.count() == sessions
    assert {r["gesture"] for r in out.collect()} <= {"UP", "DOWN", "LEFT", "RIGHT", "NEAR", "FAR", "NONE"}
