"""Reading Parquet files as a stream, and starting queries on them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def read_files(spark: SparkSession, source_dir: str, schema: T.StructType, files_per_trigger: int | None = 1) -> DataFrame:
    """The Parquet files of ``source_dir`` as a stream, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def start(writer: DataStreamWriter, checkpoint: str, available_now: bool = True, processing_time: str = "5 minutes") -> StreamingQuery:
    """Starts the query. With ``available_now`` it processes what is there, and the call waits for its
    end; otherwise it goes on at every ``processing_time``."""
    writer = writer.option("checkpointLocation", checkpoint)
    if not available_now:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def run_file_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    files_per_trigger: int | None = 1,
    **trigger,
) -> StreamingQuery:
    """Streams the files of ``source_dir`` into ``on_batch``; ``trigger`` goes to ``start``."""
    stream = read_files(spark, source_dir, schema, files_per_trigger)
    return start(stream.writeStream.foreachBatch(on_batch), checkpoint, **trigger)
