"""Writers for stored layers, batch and streaming.

The table format is a parameter (Parquet by default; Delta where the
connector is installed).  A Parquet overwrite is idempotent but not atomic:
a reader of a complete-mode gold folder may see a partial table while it is
being replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def with_trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def append_stream(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    table: str | None = None,
    available_now: bool = True,
    interval: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Appends each micro-batch to ``path``; exactly once through the checkpoint.

    With ``table`` the folder is also a catalog table, created if absent.
    """
    writer = stream.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    writer = with_trigger(writer, available_now, interval)
    if table:
        return writer.option("path", path).toTable(table)
    return writer.start(path)


def complete_stream(
    aggregate: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    available_now: bool = True,
    interval: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Replaces ``path`` with the whole aggregate at every trigger.

    File sinks accept append mode only, so complete mode goes through
    ``foreachBatch`` with an overwrite; the state and offsets stay in the
    stream's checkpoint.
    """

    def replace(batch: DataFrame, _epoch: int) -> None:
        batch.write.format(fmt).mode("overwrite").save(path)

    writer = aggregate.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(replace)
    if query_name:
        writer = writer.queryName(query_name)
    return with_trigger(writer, available_now, interval).start()


def memory_stream(aggregate: DataFrame, name: str, checkpoint: str, available_now: bool = True,
                  interval: str | None = None) -> StreamingQuery:
    """Keeps the whole aggregate of the last trigger in memory, as the view ``global_temp.<name>``.

    The rows stay with the executors, in two copies that move to disk where memory is short,
    so the result may be larger than the driver.  It is gone when the application ends.
    """
    aggregate.sparkSession.createDataFrame([], aggregate.schema).createOrReplaceGlobalTempView(name)

    def keep(batch: DataFrame, _epoch: int) -> None:
        batch.localCheckpoint(storageLevel=StorageLevel.MEMORY_AND_DISK_2).createOrReplaceGlobalTempView(name)

    writer = aggregate.writeStream.queryName(name).outputMode("complete").option("checkpointLocation", checkpoint)
    return with_trigger(writer.foreachBatch(keep), available_now, interval).start()


def console_stream(aggregate: DataFrame, mode: str = "complete", interval: str | None = None) -> StreamingQuery:
    """Prints the result at every trigger and runs until stopped."""
    writer = aggregate.writeStream.format("console").outputMode(mode).option("truncate", "false")
    return with_trigger(writer, False, interval).start()


def run_to_end(query: StreamingQuery) -> None:
    """Waits for an available-now query to drain its source, then checks for errors."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def drain(queries: Sequence[StreamingQuery], keep_running: bool = False) -> None:
    """Waits until streams that follow each other have passed on all there is; upstream ones come first.

    They are stopped then, also after an error, unless they are to go on.
    """
    done = False
    try:
        for query in queries:
            query.processAllAvailable()
        done = True
    finally:
        if not (done and keep_running):
            for query in queries:
                query.stop()


def batch_append(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> None:
    """Appends a batch to a folder."""
    writer = df.write.format(fmt).mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def save_managed_table(df: DataFrame, name: str, fmt: str = "parquet") -> None:
    """Creates a managed catalog table from ``df``; fails if it exists."""
    df.write.format(fmt).mode("errorifexists").saveAsTable(name)


def external_table(spark: SparkSession, name: str, path: str, schema: T.StructType, fmt: str = "parquet") -> None:
    """Registers a catalog table over an existing folder.

    For a folder written by a stream sink the table lists files through the
    sink's commit log, so it sees committed files only, partitions included.
    A folder without rows has no files to take columns from and gets those of ``schema``.
    """
    empty = spark.read.format(fmt).schema(schema).load(path).isEmpty()
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {f'({columns})' if empty else ''} USING {fmt} LOCATION '{path}'")
