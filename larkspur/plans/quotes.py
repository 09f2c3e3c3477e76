"""End-to-end quote jobs over a folder of tables.

Each job takes the session and the folder holding ``quote_feed.parquet``
(Kafka rows of the quote topic, landed as files) and returns a DataFrame.
Stream jobs run to the end of the available input under a fresh folder of
the session's checkpoint root and return what they stored.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators import quotes as q
from larkspur.session import fresh_dir, pin_utc
from larkspur.sinks.snapshots import PartedTable, merge_stream, read_snapshot
from larkspur.sinks.tables import complete_stream, drain, run_to_end
from larkspur.sources.files import read_layer, spread, table_path
from larkspur.sources.kafka import kafka_stream, landed_messages, landed_messages_stream
from larkspur.streaming import quotes as sq

QUOTE_TOPIC = "quotes.equity"
QUOTE_FEED = "quote_feed"


def feed_stream(spark: SparkSession, tables_dir: str, topic: str = QUOTE_TOPIC) -> DataFrame:
    return landed_messages_stream(spark, table_path(tables_dir, QUOTE_FEED), topic)


def feed_batch(spark: SparkSession, tables_dir: str, topic: str = QUOTE_TOPIC) -> DataFrame:
    """The landed feed as a batch, spread over all cores before parsing."""
    return spread(landed_messages(spark, table_path(tables_dir, QUOTE_FEED), topic))


def silver_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows of the whole feed, computed as a batch (equal to the stream's)."""
    return q.quote_silver(q.decode_messages(feed_batch(spark, tables_dir)))


def gold_batch(spark: SparkSession, tables_dir: str, size: str = "1 minute") -> DataFrame:
    return q.window_max_price(silver_batch(spark, tables_dir), size)


def _layout(spark: SparkSession, name: str) -> sq.QuoteLayout:
    return sq.QuoteLayout(fresh_dir(spark, name))


def bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lands every message of the topic in an append-only bronze folder; returns it."""
    pin_utc(spark)
    layout = _layout(spark, "quote-bronze")
    run_to_end(sq.start_bronze(feed_stream(spark, tables_dir), layout))
    return read_layer(spark, layout.bronze, q.BRONZE_SCHEMA)


def silver_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze then silver as checkpointed streams; returns the stored silver rows."""
    pin_utc(spark)
    layout = _layout(spark, "quote-silver")
    run_to_end(sq.start_bronze(feed_stream(spark, tables_dir), layout))
    run_to_end(sq.start_silver(spark, layout))
    return read_layer(spark, layout.silver, q.SILVER_SCHEMA)


def stream_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic -> bronze -> silver -> gold, each stored and checkpointed; returns gold."""
    pin_utc(spark)
    layout = _layout(spark, "quote-layers")
    sq.run_layers(spark, lambda: feed_stream(spark, tables_dir), layout)
    return read_layer(spark, layout.gold, q.GOLD_SCHEMA)


def gold_minute_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-minute max over the silver stream, rewritten in full each trigger."""
    return stream_layers(spark, tables_dir)


def single_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One streaming query from topic to per-minute max, no stored layer, memory sink."""
    pin_utc(spark)
    name = f"quote_minute_max_{uuid.uuid4().hex[:8]}"
    run_to_end(sq.single_job(feed_stream(spark, tables_dir), name, fresh_dir(spark, "quote-single-job")))
    return spark.table(f"global_temp.{name}").select(F.col("Symbol"), F.col("window"), F.col("max_price"))


def silver_global_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver stream published as a global view; per-minute max read from the view."""
    pin_utc(spark)
    root = fresh_dir(spark, "quote-global-view")
    name = f"quote_silver_{uuid.uuid4().hex[:8]}"
    silver = q.quote_silver(q.decode_messages(feed_stream(spark, tables_dir)))
    from_view = sq.publish_global_view(silver, name)
    run_to_end(complete_stream(q.window_max_price(from_view), f"{root}/gold", f"{root}/_checkpoints/gold"))
    return read_layer(spark, f"{root}/gold", q.GOLD_SCHEMA)


def watermarked_gold(spark: SparkSession, tables_dir: str, delay: str = "10 minutes",
                     size: str = "1 minute") -> DataFrame:
    """Per-minute max with a watermark; returns the windows closed by the end of the input."""
    pin_utc(spark)
    root = fresh_dir(spark, "quote-watermarked")
    silver = q.quote_silver(q.decode_messages(feed_stream(spark, tables_dir)))
    run_to_end(sq.start_watermarked_gold(silver, f"{root}/gold", f"{root}/_checkpoints/gold", delay, size))
    return read_layer(spark, f"{root}/gold", q.GOLD_SCHEMA)


def live_board(spark: SparkSession, tables_dir: str, servers: str | None = None, topic: str = QUOTE_TOPIC,
               username: str | None = None, password: str | None = None, tables: str | None = None,
               root: str | None = None, interval: str | None = None) -> DataFrame:
    """Follows the topic into catalog tables and keeps a board with every symbol's latest quote.

    With ``servers`` the topic is read from Kafka, else from the landed feed.  The tables
    are ``<tables>_bronze``, ``<tables>_silver`` and ``<tables>_board``, stored under
    ``root``; calling again with the same ones resumes every stream.  With ``interval``
    the three streams run on side by side until stopped (see ``spark.streams.active``);
    otherwise they end with the available input.
    """
    pin_utc(spark)
    layout = sq.QuoteLayout(root or fresh_dir(spark, "quote-board"))
    tables = tables or f"quotes_{uuid.uuid4().hex[:8]}"
    messages = (kafka_stream(spark, servers, topic, starting_offsets="earliest", username=username, password=password)
                if servers else feed_stream(spark, tables_dir, topic))
    run = {"available_now": interval is None, "interval": interval}
    for start in (lambda: sq.start_bronze(messages, layout, table=f"{tables}_bronze", **run),
                  lambda: sq.start_silver(spark, layout, table=f"{tables}_silver", **run),
                  lambda: sq.start_board(spark, layout, **run)):
        query = start()
        if interval is None:
            run_to_end(query)
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in q.BOARD_SCHEMA.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {tables}_board ({columns}) USING {layout.fmt} LOCATION '{layout.board}'")
    spark.catalog.refreshTable(f"{tables}_board")
    return spark.table(f"{tables}_board")


def live_bars(spark: SparkSession, tables_dir: str, root: str | None = None, interval: str | None = None) -> DataFrame:
    """Each symbol's daily open, high, low and close, kept in a table that can be read while its stream runs.

    Calling again with the same ``root`` resumes every stream.  With ``interval`` they run
    on until stopped, and ``read_snapshot`` of ``streaming.quotes.bars_table`` gives the
    bars of the moment.
    """
    pin_utc(spark)
    layout = sq.QuoteLayout(root or fresh_dir(spark, "quote-bars"))
    run = {"available_now": interval is None, "interval": interval}
    queries = []
    for start in (lambda: sq.start_bronze(feed_stream(spark, tables_dir), layout, **run),
                  lambda: sq.start_silver(spark, layout, **run), lambda: sq.start_bars(spark, layout, **run)):
        queries.append(start())
        if interval is None:
            run_to_end(queries[-1])
    if interval is not None:
        drain(queries, keep_running=True)
    return read_snapshot(spark, sq.bars_table(layout)).drop("opened_at", "closed_at")


def topic_account(spark: SparkSession, tables_dir: str, root: str | None = None, interval: str | None = None) -> DataFrame:
    """What arrived, was lost and gave no quote, per partition and day of the topic.

    Two streams keep the day's counts and the ranges of offsets seen so far; gaps between
    micro-batches and across restarts show as missing until their messages arrive.  Calling again
    with the same ``root`` resumes them; with ``interval`` they run on until stopped.
    """
    pin_utc(spark)
    root = root or fresh_dir(spark, "quote-account")
    counts = PartedTable(f"{root}/counts", q.ACCOUNT_SCHEMA, "Date")
    offsets = PartedTable(f"{root}/offsets", q.OFFSETS_SCHEMA, "part")
    run = {"available_now": interval is None, "interval": interval}
    messages = feed_stream(spark, tables_dir)
    queries = [merge_stream(messages, counts, q.message_outcomes, q.added_outcomes, f"{root}/_checkpoints/counts", **run),
               merge_stream(messages, offsets, q.single_offsets, q.joined_offsets, f"{root}/_checkpoints/offsets", **run)]
    if interval is None:
        for query in queries:
            run_to_end(query)
    else:
        drain(queries, keep_running=True)
    lost = q.missing_offsets(read_snapshot(spark, offsets))
    return read_snapshot(spark, counts).join(lost, ["topic", "partition", "Date"], "left").select(
        "topic", "partition", "Date", "messages", F.coalesce("missing", F.lit(0)).alias("missing"), "unparsed", "quotes")


_UNITS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def window_size_seconds(size: str) -> int:
    """'1 hour' -> 3600; a whole number of seconds, minutes, hours or days."""
    parts = size.strip().lower().split()
    if len(parts) != 2 or not parts[0].isdigit() or parts[1].rstrip("s") not in _UNITS or int(parts[0]) <= 0:
        raise ValueError(f"window size must be a whole number of seconds, minutes, hours or days: {size!r}")
    return int(parts[0]) * _UNITS[parts[1].rstrip("s")]


def window_max_by_size(spark: SparkSession, tables_dir: str, size: str = "1 minute") -> DataFrame:
    """Highest price per symbol per tumbling window of ``size``, epoch-aligned."""
    pin_utc(spark)
    return gold_batch(spark, tables_dir, f"{window_size_seconds(size)} seconds")


def _gold(spark: SparkSession, tables_dir: str, gold_path: str | None) -> DataFrame:
    return read_layer(spark, gold_path, q.GOLD_SCHEMA) if gold_path else gold_batch(spark, tables_dir)


def gold_time_report(spark: SparkSession, tables_dir: str, gold_path: str | None = None) -> DataFrame:
    """Gold rows labelled 'MMM-dd HH:mm' by window end, in time then price order.

    Reads a stored gold folder when given, else the same aggregate as a batch.
    """
    pin_utc(spark)
    return q.time_report(_gold(spark, tables_dir, gold_path))


def gold_regroup_report(spark: SparkSession, tables_dir: str, gold_path: str | None = None) -> DataFrame:
    """Gold regrouped by label and symbol with the count of merged windows."""
    pin_utc(spark)
    return q.regroup_report(_gold(spark, tables_dir, gold_path))


def most_quoted_symbols(silver: DataFrame, n: int = 10) -> list[str]:
    """The ``n`` tickers with the most silver rows (a top-k, so the limit is the feature)."""
    top = (
        silver.where(F.col("Symbol").isNotNull() & (F.col("Symbol") != ""))
        .groupBy("Symbol")
        .count()
        .orderBy(F.col("count").desc(), F.col("Symbol"))
        .limit(n)
    )
    return [r["Symbol"] for r in top.collect()]


def symbol_slices(spark: SparkSession, tables_dir: str, symbols: Sequence[str] | None = None,
                  view_prefix: str = "quotes") -> DataFrame:
    """Per-ticker slices of silver, each published as a temp view; returns their union.

    Without a list, the ten most quoted tickers are sliced.
    """
    pin_utc(spark)
    silver = silver_batch(spark, tables_dir)
    chosen = list(symbols) if symbols is not None else most_quoted_symbols(silver)
    for symbol in chosen:
        q.symbol_slice(silver, symbol).createOrReplaceTempView(q.view_name(view_prefix, symbol))
    return q.symbol_slices(silver, chosen)


def unparsed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that give no silver row, so parsing losses can be inspected."""
    pin_utc(spark)
    return q.unparsed_messages(feed_batch(spark, tables_dir))


def resent_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resent quote messages (same key and value as an earlier one), for data-quality checks."""
    pin_utc(spark)
    return q.resent_messages(landed_messages(spark, table_path(tables_dir, QUOTE_FEED), QUOTE_TOPIC))
