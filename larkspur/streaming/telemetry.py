"""An hourly health summary of every terminal, kept up to date by the three streams of readings.

Copies of a reading share its id.  Each topic first drops them and stores its readings
in one common form; a second stream folds the stored readings into the summary.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from larkspur.sinks.snapshots import PartedTable, merge_stream, read_snapshot
from larkspur.sinks.tables import append_stream
from larkspur.sources.files import file_stream

#: What a latency sensor reports when it has no measurement.
NO_LATENCY = -1

_TEXT, _LONG, _TIME, _DOUBLE = T.StringType(), T.LongType(), T.TimestampType(), T.DoubleType()


def _schema(fields: Mapping[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in fields.items()])


READING_SCHEMA = _schema({"topic": _TEXT, "reading_id": _LONG, "terminal_id": _TEXT, "at": _TIME, "text": _TEXT, "latency": _DOUBLE})
_LATEST = _schema({"at": _TIME, "reading_id": _LONG, "text": _TEXT})
HOUR_SCHEMA = _schema({
    "terminal_id": _TEXT, "hour": _TIME, "status_readings": _LONG, "fault_readings": _LONG, "latency_readings": _LONG,
    "status": _LATEST, "fault": _LATEST, "latencies": _LONG, "total": _DOUBLE, "most": _DOUBLE, "day": _TEXT})

#: Each topic's time column and reading column.
COLUMNS = {"status_readings": ("silverTimestamp", "systemStatus"), "fault_readings": ("datetime", "lnb_latched_fault"),
           "latency_readings": ("datetime", "latency")}


def common_form(readings: DataFrame, topic: str) -> DataFrame:
    """A topic's readings that have a time, as rows of one form for all topics."""
    time, value = COLUMNS[topic]
    is_latency = topic == "latency_readings"
    return readings.where(F.col(time).isNotNull()).select(
        F.lit(topic).alias("topic"), "reading_id", "terminal_id", F.col(time).alias("at"),
        (F.lit(None) if is_latency else F.col(value)).cast("string").alias("text"),
        (F.col(value) if is_latency else F.lit(None)).cast("double").alias("latency"))


def hourly_parts(readings: DataFrame) -> DataFrame:
    """Each reading as the summary of an hour that holds no other."""
    of = lambda topic: F.col("topic") == topic
    latest = F.struct("at", "reading_id", "text")
    latency = F.when(~F.isnan("latency") & (F.col("latency") != NO_LATENCY), F.col("latency"))
    return readings.select(
        "terminal_id", F.date_trunc("hour", "at").alias("hour"), *[of(topic).cast("long").alias(topic) for topic in COLUMNS],
        F.when(of("status_readings") & F.col("text").isNotNull(), latest).alias("status"),
        F.when(of("fault_readings") & F.col("text").isNotNull(), latest).alias("fault"),
        latency.isNotNull().cast("long").alias("latencies"), latency.alias("total"), latency.alias("most"),
        F.date_format("at", "yyyy-MM-dd").alias("day"))


def merged_hours(parts: DataFrame) -> DataFrame:
    """One row for each terminal and hour; the latest status and fault win, ties going to the higher reading_id."""
    return parts.groupBy("terminal_id", "hour", "day").agg(
        *[F.sum(topic).alias(topic) for topic in COLUMNS], F.max("status").alias("status"), F.max("fault").alias("fault"),
        F.sum("latencies").alias("latencies"), F.sum("total").alias("total"), F.max("most").alias("most"))


def _table(root: str) -> PartedTable:
    return PartedTable(f"{root}/hours", HOUR_SCHEMA, "day")


def start_health(spark: SparkSession, topics: Mapping[str, DataFrame], root: str, available_now: bool = True,
                 interval: str | None = None) -> list[StreamingQuery]:
    """One stream for each topic, then the one that keeps the summary; all follow their input until it ends or they are stopped.

    Copies are told by reading_id, whose state grows with the number of readings.
    """
    run = {"available_now": available_now, "interval": interval}
    queries = []
    for topic, readings in topics.items():
        single = common_form(readings.dropDuplicates(["reading_id"]), topic)
        queries.append(append_stream(single, f"{root}/{topic}", f"{root}/_checkpoints/{topic}", **run))
        if available_now:
            queries[-1].awaitTermination()
    stored = [file_stream(spark, f"{root}/{topic}", READING_SCHEMA) for topic in topics]
    together = stored[0]
    for part in stored[1:]:
        together = together.unionByName(part)
    return [*queries, merge_stream(together, _table(root), hourly_parts, merged_hours, f"{root}/_checkpoints/hours", **run)]


def health(spark: SparkSession, root: str) -> DataFrame:
    """The summary as the last finished micro-batch left it."""
    return read_snapshot(spark, _table(root)).select(
        "terminal_id", "hour", *COLUMNS, F.col("status.text").alias("last_status"), F.col("fault.text").alias("last_fault"),
        F.when(F.col("latencies") > 0, F.col("total") / F.col("latencies")).alias("avg_latency"), F.col("most").alias("max_latency"))
