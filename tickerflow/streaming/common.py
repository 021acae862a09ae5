"""Shared pieces of the streaming jobs.

Each job reads a landed table as a file stream and, per micro-batch, merges
results into a versioned keyed table (see :mod:`tickerflow.sinks.versioned`).
Merges are idempotent, so a micro-batch replayed after a failure writes the
same table again; the stream's checkpoint records which batches are done.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickerflow.sources.tables import landed_schema, table_path


def landed_stream(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table folder (or file) read as a stream, timestamps as instants."""
    path = table_path(source, name)
    reader = spark.readStream.schema(landed_schema(spark, source, name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    # A table landed as a single file: watch its folder for files of that name.
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[-1]).parquet(path.rsplit("/", 1)[0])


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def run_to_end(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None] | None = None,
               output_mode: str = "append") -> None:
    """Process everything available now, then stop; resumable from ``checkpoint``."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if handler is not None:
        writer = writer.foreachBatch(handler)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
