"""Sensor logs labelled as they arrive, with late rows corrected in the hour they belong to.

Spark's state store holds the rows of each device and hour. A micro-batch reads the hours that it adds
rows to, and appends to the output only rows that are new or whose label changed. Labels say what the hour
alone tells; what an hour takes over from earlier ones is added on reading, from one summary row per
device and hour. So a late row never causes later hours to be written again, and a busy device
is spread over as many tasks as the batch has hours.

The output is a folder of Parquet files written by the stream's own file sink, which together with the
checkpoint makes every row appear once, also after a restart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sift.operators import signals as sg
from sift.streaming.runner import read_files, start

LIGHT_ROWS = "reading_id bigint, device string, ts timestamp_ntz, value int, level int, version int"
MODE_ROWS = "event_id bigint, device string, ts timestamp_ntz, act int, hour_mode int, idle_since timestamp_ntz, version int"


def _pack(rows: pd.DataFrame) -> bytes:
    table = pa.Table.from_pandas(rows, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpack(packed: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(packed).read_all().to_pandas()


def _hour_keeper(id_col: str, labels: list[str], label: Callable[[pd.DataFrame], pd.DataFrame]):
    """A state function that adds rows to one device's hour and returns those that are new or labelled anew."""

    def keep(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        added = pd.concat(list(batches)).drop(columns=sg.CHUNK)
        stored, version = None, 0
        if state.exists:
            packed, version = state.get
            stored = _unpack(packed)
            added = added[~added[id_col].isin(stored[id_col])]
        added = added.drop_duplicates(id_col)
        if added.empty:
            return
        rows = added if stored is None else pd.concat([stored.drop(columns=labels), added])
        rows = label(rows.sort_values(["ts", id_col], ignore_index=True))
        state.update((_pack(rows), version + 1))
        if stored is not None:
            before = rows[[id_col]].merge(stored[[id_col, *labels]], on=id_col, how="left")
            same = rows[id_col].isin(stored[id_col])
            for c in labels:
                same &= (rows[c] == before[c]) | (rows[c].isna() & before[c].isna())
            rows = rows[~same]
        yield rows.assign(version=version + 1)

    return keep


def _label_stream(rows: DataFrame, keeper, out: str, output_dir: str, checkpoint: str, **trigger) -> StreamingQuery:
    kept = sg.with_chunk(rows).groupBy("device", sg.CHUNK).applyInPandasWithState(
        keeper, out, "rows binary, version int", "append", GroupStateTimeout.NoTimeout
    )
    return start(kept.writeStream.format("parquet").outputMode("append").option("path", output_dir), checkpoint, **trigger)


def _newest(spark: SparkSession, folder: str, schema: str, id_col: str) -> DataFrame:
    """The last written form of every row."""
    rows = sg.with_chunk(spark.read.schema(schema).parquet(folder))
    keys = ["device", sg.CHUNK, id_col]
    rest = [c for c in rows.columns if c not in [*keys, "version"]]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), "version").alias("r")).select(*keys, "r.*")


def _light_levels(rows: pd.DataFrame) -> pd.DataFrame:
    level = pd.Series(float("nan"), rows.index)
    level[rows["value"] < sg.LIGHT_LOW] = 0
    level[rows["value"] > sg.LIGHT_HIGH] = 1
    return rows.assign(level=level.ffill())


def hysteresis_stream(
    spark: SparkSession, source_dir: str, output_dir: str, checkpoint: str, files_per_trigger: int | None = 1, **trigger
) -> StreamingQuery:
    """Keeps the light levels of streamed readings in ``output_dir``; ``read_light_states`` reads them.

    Readings (reading_id, device, ts, value) may come late, in any order and more than once.
    """
    readings = read_files(spark, source_dir, spark.read.parquet(source_dir).schema, files_per_trigger)
    keeper = _hour_keeper("reading_id", ["level"], _light_levels)
    return _label_stream(readings.select("reading_id", "device", "ts", "value"), keeper, LIGHT_ROWS, output_dir, checkpoint, **trigger)


def read_light_states(spark: SparkSession, output_dir: str) -> DataFrame:
    """(reading_id, device, ts, value, state) of all readings so far, equal to ``signals.hysteresis`` over them."""
    rows = _newest(spark, output_dir, LIGHT_ROWS, "reading_id")
    held = sg.carry_last(rows, ["device"], ["ts", "reading_id"], "level", "held")
    return held.select("reading_id", "device", "ts", "value", F.coalesce("held", F.lit(0)).alias("state"))


def _hour_modes(rows: pd.DataFrame) -> pd.DataFrame:
    idle = rows["act"].isna()
    opens = idle & ~idle.shift(fill_value=False)
    return rows.assign(hour_mode=rows["act"].ffill(), idle_since=rows["ts"].where(opens).ffill())


def mode_label_stream(
    spark: SparkSession, source_dir: str, output_dir: str, checkpoint: str, files_per_trigger: int | None = 1, **trigger
) -> StreamingQuery:
    """Keeps what each hour tells of the gripper's mode in ``output_dir``; ``read_modes`` reads it.

    Events (event_id, device, ts, open_low, close_low) may come late, in any order and more than once.
    """
    events = read_files(spark, source_dir, spark.read.parquet(source_dir).schema, files_per_trigger)
    keeper = _hour_keeper("event_id", ["hour_mode", "idle_since"], _hour_modes)
    active = sg.active_mode("open_low", "close_low").cast("int").alias("act")
    return _label_stream(events.select("event_id", "device", "ts", active), keeper, MODE_ROWS, output_dir, checkpoint, **trigger)


def read_modes(spark: SparkSession, output_dir: str) -> DataFrame:
    """(event_id, device, ts, mode) of all events so far, equal to ``signals.label_modes`` over them."""
    rows = _newest(spark, output_dir, MODE_ROWS, "event_id")
    return sg.join_hours(rows, ["device"], "ts", "event_id").select("event_id", "device", "ts", "mode")
