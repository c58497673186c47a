"""Incremental ingestion of snapshot files with Structured Streaming.

The landing folder is read as a file stream with a declared schema and each new file's rows are
appended to the target. The checkpoint records which files were taken and the file sink's log
records which outputs were committed, so a stopped and restarted job neither skips nor repeats a
file. `availableNow` processes everything that has landed and then stops, which suits scheduled
runs; a processing-time trigger keeps the job running.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def start_ingest(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    schema: T.StructType | str,
    file_format: str = "parquet",
    max_files_per_trigger: int = 1,
    partition_by: Sequence[str] = (),
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start appending every new file of `landing` to the `target` folder."""
    stream = (
        spark.readStream.schema(schema)
        .format(file_format)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(landing)
    )
    writer = stream.writeStream.format(file_format).outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start(target)


def ingest_available(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    schema: T.StructType | str,
    file_format: str = "parquet",
    max_files_per_trigger: int = 1,
) -> None:
    """Append every file that has landed and is not yet in the target, then return."""
    q = start_ingest(spark, landing, target, checkpoint, schema, file_format, max_files_per_trigger)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def read_target(spark: SparkSession, target: str, schema: T.StructType | str) -> DataFrame:
    """Read the target; the file sink's log makes readers see committed files only."""
    return spark.read.schema(schema).parquet(target)
