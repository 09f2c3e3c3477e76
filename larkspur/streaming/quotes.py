"""Checkpointed stream jobs of the quote flow.

Layers are linked through storage: bronze reads the topic, silver reads the
stored bronze folder, gold reads the stored silver folder.  Each stream has
its own checkpoint, so any of them can stop and resume without losing or
repeating a message, and silver is parsed once for every later reader.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larkspur.operators.quotes import (
    BARS_SCHEMA,
    BRONZE_SCHEMA,
    SILVER_SCHEMA,
    decode_messages,
    latest_quotes,
    merged_bars,
    quote_silver,
    single_bars,
    window_max_price,
)
from larkspur.sinks.snapshots import PartedTable, merge_stream
from larkspur.sinks.tables import append_stream, complete_stream, memory_stream, run_to_end
from larkspur.sources.files import file_stream


@dataclass(frozen=True)
class QuoteLayout:
    """Folders of one deployment of the quote flow."""

    root: str
    fmt: str = "parquet"

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def board(self) -> str:
        return f"{self.root}/board"

    def checkpoint(self, layer: str) -> str:
        return f"{self.root}/_checkpoints/{layer}"


def start_bronze(messages: DataFrame, layout: QuoteLayout, table: str | None = None,
                 available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Lands every message as (value text, confluent_timestamp), tombstones included."""
    return append_stream(decode_messages(messages), layout.bronze, layout.checkpoint("bronze"), fmt=layout.fmt,
                         table=table, available_now=available_now, interval=interval)


def silver_stream(spark: SparkSession, layout: QuoteLayout) -> DataFrame:
    """Silver rows parsed from the stored bronze folder, as a stream; messages are parsed where they are read."""
    return quote_silver(file_stream(spark, layout.bronze, BRONZE_SCHEMA, fmt=layout.fmt))


def start_silver(spark: SparkSession, layout: QuoteLayout, table: str | None = None,
                 available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Parses stored bronze into the silver folder, with its own checkpoint."""
    return append_stream(silver_stream(spark, layout), layout.silver, layout.checkpoint("silver"),
                         fmt=layout.fmt, table=table, available_now=available_now, interval=interval)


def start_gold(spark: SparkSession, layout: QuoteLayout, size: str = "1 minute",
               available_now: bool = True, interval: str | None = None,
               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running max per symbol and window over stored silver, rewritten in full each trigger.

    There is no watermark: a late message updates its window whenever it
    arrives, so state keeps every window (see ``start_watermarked_gold``).
    """
    silver = file_stream(spark, layout.silver, SILVER_SCHEMA, fmt=layout.fmt,
                         max_files_per_trigger=max_files_per_trigger)
    return complete_stream(window_max_price(silver, size), layout.gold, layout.checkpoint("gold"), fmt=layout.fmt,
                           available_now=available_now, interval=interval)


def start_board(spark: SparkSession, layout: QuoteLayout, available_now: bool = True,
                interval: str | None = None) -> StreamingQuery:
    """Keeps the latest quote of every symbol over stored silver, rewritten in full each trigger."""
    silver = file_stream(spark, layout.silver, SILVER_SCHEMA, fmt=layout.fmt)
    return complete_stream(latest_quotes(silver), layout.board, layout.checkpoint("board"), fmt=layout.fmt,
                           available_now=available_now, interval=interval)


def bars_table(layout: QuoteLayout) -> PartedTable:
    return PartedTable(f"{layout.root}/bars", BARS_SCHEMA, "Date")


def start_bars(spark: SparkSession, layout: QuoteLayout, available_now: bool = True,
               interval: str | None = None) -> StreamingQuery:
    """Keeps each symbol's daily open, high, low and close over stored silver, rewriting only days with new quotes."""
    silver = file_stream(spark, layout.silver, SILVER_SCHEMA, fmt=layout.fmt)
    return merge_stream(silver, bars_table(layout), single_bars, merged_bars, layout.checkpoint("bars"),
                        available_now=available_now, interval=interval)


def run_layers(spark: SparkSession, messages: Callable[[], DataFrame], layout: QuoteLayout) -> None:
    """Runs bronze, silver and gold to the end of the available input, in order.

    ``messages`` builds the topic stream; calling this again after more
    messages arrived resumes every layer from its checkpoint.
    """
    run_to_end(start_bronze(messages(), layout))
    run_to_end(start_silver(spark, layout))
    run_to_end(start_gold(spark, layout))


def single_job(messages: DataFrame, name: str, checkpoint: str, size: str = "1 minute", sink: str = "memory",
               interval: str | None = None) -> StreamingQuery:
    """The whole flow as one query with no stored layer; result to memory (``global_temp.<name>``) or console."""
    silver = quote_silver(decode_messages(messages, time_name="timestamp"), ts_col="timestamp")
    gold = window_max_price(silver, size, ts_col="timestamp")
    if sink == "memory":
        return memory_stream(gold, name, checkpoint, available_now=interval is None, interval=interval)
    writer = gold.writeStream.format("console").outputMode("complete").option("truncate", "false")
    return writer.trigger(processingTime=interval).start() if interval else writer.start()


def publish_global_view(silver: DataFrame, name: str) -> DataFrame:
    """Publishes a silver stream under ``global_temp.<name>`` and reads it back by name.

    The view holds the plan, not data: every reader re-parses the source, so
    prefer the stored silver folder when several jobs read it.
    """
    silver.createOrReplaceGlobalTempView(name)
    spark = silver.sparkSession
    return spark.sql(f"SELECT * FROM global_temp.{name}")


def start_watermarked_gold(silver: DataFrame, path: str, checkpoint: str, delay: str = "10 minutes",
                           size: str = "1 minute", fmt: str = "parquet", available_now: bool = True,
                           ts_col: str = "confluent_timestamp") -> StreamingQuery:
    """Per-window max with a watermark: bounded state, each window written once it closes.

    Rows later than ``delay`` behind the latest event time are dropped, and
    a window is emitted only after the watermark passes its end.
    """
    gold = window_max_price(silver.withWatermark(ts_col, delay), size, ts_col=ts_col)
    return append_stream(gold, path, checkpoint, fmt=fmt, available_now=available_now)
