"""Ordered-signal operators on device logs: light hysteresis, gripper modes, gated hysteresis,
gesture burst deltas and swipe classification.

State machines that run along each device's timeline are computed without putting a device in
one task: rows are partitioned by (device, time chunk), each chunk is scanned with window
functions, and the state entering each chunk is carried from a small per-chunk summary table
(one row per device and chunk) scanned in chunk order. A hot device is thus spread over as many
tasks as it has chunks. Exact duplicate rows (same id) are dropped inside the same scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sift.session import checkpoint_root

CHUNK = "_chunk"
# Light thresholds: below LOW reads dark (0), above HIGH reads bright (1), otherwise hold.
LIGHT_LOW, LIGHT_HIGH = 35, 150
# Modes of the gripper: measuring, closing, waiting; waiting follows IDLE_MS without input.
MEASURING, CLOSING, WAITING = 0, 1, 2
IDLE_MS = 200
# Gesture bursts: sample count bounds, strong-sample floor and swipe thresholds.
BURST_MIN, BURST_MAX, STRONG_FLOOR = 5, 32, 10
SWIPE_THRESHOLD, SMALL_DELTA, NEAR_COUNT, FAR_COUNT = 50, 20, 10, 2


def with_chunk(df: DataFrame, ts: str = "ts", unit: str = "hour") -> DataFrame:
    return df.withColumn(CHUNK, F.date_trunc(unit, F.col(ts)))


def _local(keys, order) -> Window:
    return Window.partitionBy(*keys, CHUNK).orderBy(*order)


def _running(keys, order) -> Window:
    return _local(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def drop_repeats(df: DataFrame, keys, order, id_col: str) -> DataFrame:
    """Drops exact copies (same id) that sit next to each other in the (keys, chunk) order."""
    prev = F.lag(id_col).over(_local(keys, order))
    return df.withColumn("_prev_id", prev).filter(
        F.col("_prev_id").isNull() | (F.col("_prev_id") != F.col(id_col))
    ).drop("_prev_id")


def carry_last(df: DataFrame, keys, order, value: str, out: str) -> DataFrame:
    """``out`` = the last non-NULL ``value`` at or before each row along (keys, order).

    Chunk-local running values are completed by the last value of earlier chunks, taken from a
    per-chunk summary (one row per key and chunk).
    """
    local = df.withColumn("_loc", F.last(F.col(value), ignorenulls=True).over(_running(keys, order)))
    ends = df.groupBy(*keys, CHUNK).agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.struct(*order))).alias("_end")
    )
    prior = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*keys, CHUNK, F.last("_end", ignorenulls=True).over(prior).alias("_in"))
    return (
        local.join(carried, [*keys, CHUNK], "left")
        .withColumn(out, F.coalesce(F.col("_loc"), F.col("_in")))
        .drop("_loc", "_in")
    )


def with_previous(df: DataFrame, keys, order, value: str, out: str, first: int) -> DataFrame:
    """``out`` = the never missing ``value`` of the row before along (keys, order), ``first`` where there is none.

    The first row of a chunk takes the last value of the chunk before it.
    """
    ends = df.groupBy(*keys, CHUNK).agg(F.max_by(value, F.struct(*order)).alias("_end"))
    carried = ends.select(*keys, CHUNK, F.lag("_end").over(Window.partitionBy(*keys).orderBy(CHUNK)).alias("_in"))
    local = df.withColumn("_lag", F.lag(value).over(_local(keys, order)))
    return local.join(carried, [*keys, CHUNK], "left").withColumn(out, F.coalesce("_lag", "_in", F.lit(first))).drop("_lag", "_in")


def light_level(value: Column, low: int = LIGHT_LOW, high: int = LIGHT_HIGH) -> Column:
    """0 below ``low``, 1 above ``high``, NULL (hold) otherwise."""
    return F.when(value < low, 0).when(value > high, 1)


def hysteresis(
    readings: DataFrame,
    key: str = "device",
    ts: str = "ts",
    id_col: str = "reading_id",
    value: str = "value",
    low: int = LIGHT_LOW,
    high: int = LIGHT_HIGH,
    initial: int = 0,
) -> DataFrame:
    """Two-threshold switch per device along (ts, id): low below ``low``, high above ``high``,
    otherwise the previous state (``initial`` before the first decisive reading)."""
    order = [ts, id_col]
    df = drop_repeats(with_chunk(readings, ts), [key], order, id_col)
    df = df.withColumn("_set", light_level(F.col(value), low, high))
    out = carry_last(df, [key], order, "_set", "_state")
    return out.withColumn("state", F.coalesce(F.col("_state"), F.lit(initial)).cast("int")).drop("_set", "_state", CHUNK)


def active_mode(open_low: str, close_low: str) -> Column:
    """The mode that an active input sets, close before open; NULL on idle rows."""
    return F.when(F.coalesce(F.col(close_low), F.lit(False)), MEASURING).when(F.coalesce(F.col(open_low), F.lit(False)), CLOSING)


def label_modes(
    events: DataFrame,
    key: str = "device",
    ts: str = "ts",
    id_col: str = "event_id",
    open_low: str = "open_low",
    close_low: str = "close_low",
    idle_ms: int = IDLE_MS,
) -> DataFrame:
    """Gripper mode per logged input: close active gives measuring (0, wins over open), open
    active gives closing (1); on idle rows the mode turns to waiting (2) once the idle run has
    lasted ``idle_ms`` and otherwise holds. The first mode is measuring.

    Each (device, hour) chunk is scanned locally; what a chunk needs from before it (the last
    active mode and the start of an idle run in progress) comes from a per-chunk summary.
    """
    keys, order = [key], [ts, id_col]
    df = drop_repeats(with_chunk(events, ts), keys, order, id_col)
    w, run = _local(keys, order), _running(keys, order)
    df = df.withColumn("act", active_mode(open_low, close_low)).withColumn("hour_mode", F.last("act", ignorenulls=True).over(run))
    # An idle row opens a run when it is the chunk's first row or follows an active row.
    prev = F.lag(F.struct("act"), 1).over(w)
    opens = F.col("act").isNull() & (prev.isNull() | prev["act"].isNotNull())
    df = df.withColumn("_start", F.when(opens, F.col(ts))).withColumn("idle_since", F.last("_start", ignorenulls=True).over(run))
    checkpoint_root(df.sparkSession)
    return join_hours(df.drop("_start").checkpoint(eager=True), keys, ts, id_col, idle_ms)


def join_hours(df: DataFrame, keys: list[str], ts: str, id_col: str, idle_ms: int = IDLE_MS) -> DataFrame:
    """Adds ``mode`` to rows that hold what their own chunk tells: ``act``, the mode set by an active input;
    ``hour_mode``, the last such mode of the chunk so far; ``idle_since``, the start of its last idle run.

    A chunk takes over the last mode before it and an idle run in progress. These three columns are dropped.
    """
    last = F.max_by(F.struct("act", "hour_mode", "idle_since"), F.struct(ts, id_col))
    ends = df.groupBy(*keys, CHUNK).agg(F.min(ts).alias("first_ts"), last.alias("e"))
    ends = ends.select(
        *keys, CHUNK, "first_ts",
        F.col("e.hour_mode").alias("end_mode"),
        F.when(F.col("e.act").isNull() & F.col("e.hour_mode").isNotNull(), F.col("e.idle_since")).alias("end_run"),
    )
    by_chunk = Window.partitionBy(*keys).orderBy(CHUNK)
    prior = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    # After the last chunk with an active input, the idle run began there or with the next chunk.
    ends = ends.withColumn("run", F.coalesce("end_run", F.lead("first_ts").over(by_chunk)))
    carried = ends.select(
        *keys, CHUNK,
        F.last("end_mode", ignorenulls=True).over(prior).alias("in_mode"),
        F.coalesce(
            F.last(F.when(F.col("end_mode").isNotNull(), F.col("run")), ignorenulls=True).over(prior), F.first("first_ts").over(prior)
        ).alias("in_run"),
    )
    out = df.join(carried, [*keys, CHUNK], "left")
    run_start = F.when(F.col("hour_mode").isNull(), F.coalesce("in_run", "idle_since")).otherwise(F.col("idle_since"))
    waited = F.timestamp_diff("MICROSECOND", run_start, F.col(ts)) >= idle_ms * 1000
    mode = F.coalesce(F.col("act"), F.when(waited, F.lit(WAITING)), "hour_mode", "in_mode", F.lit(MEASURING))
    return out.withColumn("mode", mode.cast("int")).drop("act", "hour_mode", "idle_since", "in_mode", "in_run", CHUNK)


def gated_hysteresis(
    readings: DataFrame,
    modes: DataFrame,
    key: str = "device",
    low: int = LIGHT_LOW,
    high: int = LIGHT_HIGH,
) -> DataFrame:
    """Light hysteresis forced low (and reset) whenever the gripper is not measuring.

    A reading's mode is its device's latest labelled event at or before it (ties to the higher
    event id), found by scanning readings and events together in time order.
    """
    r = readings.select(
        key, "ts", F.lit(1).alias("_kind"), F.col("reading_id").alias("_id"), "reading_id", "value",
        F.lit(None).cast("int").alias("_ev_mode"),
    )
    e = modes.select(
        key, "ts", F.lit(0).alias("_kind"), F.col("event_id").alias("_id"), F.lit(None).cast("bigint").alias("reading_id"),
        F.lit(None).cast("int").alias("value"), F.col("mode").alias("_ev_mode"),
    )
    order = ["ts", "_kind", "_id"]
    both = with_chunk(r.unionByName(e), "ts").withColumn("_uid", F.struct("_kind", "_id"))
    both = drop_repeats(both, [key], order, "_uid")
    both = carry_last(both, [key], order, "_ev_mode", "_mode")
    both = both.withColumn("mode", F.coalesce(F.col("_mode"), F.lit(MEASURING)).cast("int"))
    setter = F.when(F.col("_kind") == 1, F.when(F.col("mode") != MEASURING, F.lit(0)).otherwise(light_level(F.col("value"), low, high)))
    both = both.withColumn("_set", setter)
    both = carry_last(both, [key], order, "_set", "_state")
    return both.filter(F.col("_kind") == 1).select(
        "reading_id", key, "ts", "value", "mode", F.coalesce(F.col("_state"), F.lit(0)).cast("int").alias("state")
    )


# What a light sensor reports when a reading failed, besides nothing at all.
FAILED_VALUES = (-1, 65535)


def day_report(modes: DataFrame, readings: DataFrame) -> DataFrame:
    """Per device and day: events and closings of the gripper, and readings, failed ones, those taken while
    measuring, and how often the light switch came on.

    ``modes`` comes from ``label_modes``, ``readings`` from ``gated_hysteresis``. A closing or a lit state that
    lasts past midnight counts on the day it began.
    """
    checkpoint_root(modes.sparkSession)
    e = with_previous(with_chunk(modes).checkpoint(), ["device"], ["ts", "event_id"], "mode", "before", MEASURING)
    r = with_previous(with_chunk(readings).checkpoint(), ["device"], ["ts", "reading_id"], "state", "before", 0)
    day, none = F.to_date("ts").alias("day"), F.lit(False)
    failed = F.col("value").isNull() | F.col("value").isin(*FAILED_VALUES)
    flags = {
        "events": (F.lit(True), none),
        "closings": ((F.col("mode") == CLOSING) & (F.col("before") != CLOSING), none),
        "readings": (none, F.lit(True)),
        "failed_readings": (none, failed),
        "measuring_readings": (none, F.col("mode") == MEASURING),
        "switch_ons": (none, (F.col("state") == 1) & (F.col("before") == 0)),
    }
    rows = e.select("device", day, *(f.alias(c) for c, (f, _) in flags.items())).union(r.select("device", day, *(f.alias(c) for c, (_, f) in flags.items())))
    return rows.groupBy("device", "day").agg(*(F.count_if(c).alias(c) for c in flags))


def burst_deltas(samples: DataFrame) -> DataFrame:
    """Per burst of 5 to 32 samples with a strong sample (all four channels above 10): the
    up-down and left-right balance of the last strong sample minus that of the first."""
    ud = F.expr("CAST((u - d) * 100 DIV (u + d) AS INT)")
    lr = F.expr("CAST((l - r) * 100 DIV (l + r) AS INT)")
    strong = F.expr(f"u > {STRONG_FLOOR} AND d > {STRONG_FLOOR} AND l > {STRONG_FLOOR} AND r > {STRONG_FLOOR}")
    strong = F.coalesce(strong, F.lit(False))
    pos = F.when(strong, F.struct("seq", "sample_id"))
    # Bursts are small (at most tens of rows), so one shuffle by burst serves both steps.
    distinct = samples.repartition("session", "burst").dropDuplicates(["session", "burst", "sample_id"])
    per = distinct.groupBy("session", "burst").agg(
        F.count(F.lit(1)).alias("n"),
        F.first("device").alias("device"),
        F.min_by(F.struct(ud.alias("ud"), lr.alias("lr")), pos).alias("f"),
        F.max_by(F.struct(ud.alias("ud"), lr.alias("lr")), pos).alias("l"),
    )
    return per.filter(F.col("n").between(BURST_MIN, BURST_MAX) & F.col("f").isNotNull()).select(
        "session", "burst", "device",
        (F.col("l.ud") - F.col("f.ud")).cast("int").alias("ud_delta"),
        (F.col("l.lr") - F.col("f.lr")).cast("int").alias("lr_delta"),
    )


@dataclass
class Swipe:
    """What is known of one session's gesture after some of its bursts."""

    session: int
    up_down: int = 0
    left_right: int = 0
    near: int = 0
    far: int = 0
    held: str | None = None  # NEAR or FAR, once seen

    def add(self, ud: int, lr: int) -> None:
        self.up_down, self.left_right = self.up_down + ud, self.left_right + lr
        if abs(ud) >= SMALL_DELTA or abs(lr) >= SMALL_DELTA:
            return
        still = ud == 0 and lr == 0
        self.near += still
        if abs(self.up_down) < SWIPE_THRESHOLD and abs(self.left_right) < SWIPE_THRESHOLD:
            self.far += not still
            if self.near >= NEAR_COUNT and self.far >= FAR_COUNT:
                self.held = "NEAR" if still else "FAR" if ud and lr else self.held
        elif self.near >= NEAR_COUNT:
            self.up_down = self.left_right = 0

    def gesture(self) -> str:
        if self.held:
            return self.held
        far = [abs(t) if abs(t) >= SWIPE_THRESHOLD else 0 for t in (self.up_down, self.left_right)]
        if not any(far):
            return "NONE"
        if far[0] > far[1]:
            return "UP" if self.up_down < 0 else "DOWN"
        return "RIGHT" if self.left_right > 0 else "LEFT"


def _fold_swipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One gesture per session from rows sorted by session and burst; only the running state is held."""
    swipe = None
    for batch in batches:
        done = []
        for session, ud, lr in zip(*(batch.column(c).to_pylist() for c in ("session", "ud_delta", "lr_delta"))):
            if swipe is None or swipe.session != session:
                done += [swipe] if swipe else []
                swipe = Swipe(session)
            swipe.add(ud, lr)
        yield _gestures(done)
    yield _gestures([swipe] if swipe else [])


def _gestures(swipes: list[Swipe]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([s.session for s in swipes], pa.int64()), pa.array([s.gesture() for s in swipes], pa.string())], names=["session", "gesture"]
    )


def classify_swipes(deltas: DataFrame, sessions: DataFrame) -> DataFrame:
    """Folds each session's burst deltas, in burst order, into UP, DOWN, LEFT, RIGHT, NEAR, FAR or
    NONE; ``sessions`` (session, device) lists every session, including those with no burst.

    Bursts are sorted within their partition and read once, so a session of any length needs no more
    memory than a short one.
    """
    rows = deltas.where("session IS NOT NULL").select("session", "burst", "ud_delta", "lr_delta")
    ordered = rows.repartition("session").sortWithinPartitions("session", "burst")
    labelled = ordered.mapInArrow(_fold_swipes, "session bigint, gesture string")
    return sessions.join(labelled, "session", "left").select(
        "session", "device", F.coalesce(F.col("gesture"), F.lit("NONE")).alias("gesture")
    )
