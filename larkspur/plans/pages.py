"""Quote-page jobs over a folder of tables: field extraction, producers, round trip.

``quote_pages`` holds stored HTML fetches (page_id, url, fetched_at, html).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from larkspur.functions.json import rows_if
from larkspur.functions.quotes import ticker_symbol
from larkspur.operators.pages import quote_fields
from larkspur.operators.producer import publish_landing, quote_messages, rank_within, round_key
from larkspur.operators.quotes import decode_messages, newest_before, quote_silver
from larkspur.session import fresh_dir, pin_utc
from larkspur.sources.files import spread, table_path
from larkspur.sources.kafka import landed_messages

PAGES = "quote_pages"
QUOTE_TOPIC = "quotes.equity"


def page_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company name, price, change and percent of every stored page."""
    pages = spread(spark.read.parquet(table_path(tables_dir, PAGES)))
    return quote_fields(pages)


def _quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of pages that give a quote (a non-empty name), with the fetch time."""
    pages = spread(spark.read.parquet(table_path(tables_dir, PAGES)))
    fields = quote_fields(pages, keep=("page_id", "url", "fetched_at"))
    return fields.select(rows_if(F.col("stock_name") != "", *[F.col(c) for c in fields.columns]))


def page_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One unkeyed JSON quote message per page with a quote; message time is the fetch time."""
    return quote_messages(_quotes(spark, tables_dir).withColumnRenamed("fetched_at", "produced_at"))


def producer_json(spark: SparkSession, tables_dir: str, servers: str | None = None,
                  topic: str = QUOTE_TOPIC) -> DataFrame:
    """Publishes page quotes as unkeyed JSON messages; returns (key, value) as published.

    With ``servers`` the messages go to Kafka; otherwise to a landing folder
    of Kafka-shaped rows under the checkpoint root, read back here.
    """
    pin_utc(spark)
    messages = page_messages(spark, tables_dir)
    if servers:
        from larkspur.operators.producer import publish_kafka

        publish_kafka(messages, servers, topic)
        return messages.select("key", "value")
    landing = fresh_dir(spark, "quote-landing")
    publish_landing(messages, landing, topic)
    return landed_messages(spark, landing, topic).select("key", "value")


def producer_keyed(spark: SparkSession, tables_dir: str, servers: str | None = None, topic: str = QUOTE_TOPIC,
                   username: str | None = None, password: str | None = None) -> DataFrame:
    """Keyed messages 'group <round> key <position>', one per symbol per producer round.

    A symbol is the ticker the page was requested for (from its URL); its
    position is its place in the sorted list of symbols, and its n-th fetch
    (by time) belongs to round n.  With ``servers`` the messages
    go to Kafka over SASL_SSL with the given credentials; otherwise to a
    landing folder.  Returns (key, value, timestamp).
    """
    pin_utc(spark)
    requested = F.regexp_extract(F.col("url"), r"/quote/([^/?#]+)", 1)
    quotes = _quotes(spark, tables_dir).withColumn(
        "symbol", F.when(requested != "", requested).otherwise(ticker_symbol("stock_name"))
    )
    symbols = quotes.select("symbol").distinct()
    positions = symbols.select("symbol", (F.row_number().over(Window.orderBy("symbol")) - 1).alias("position"))
    rounds = rank_within(quotes, "symbol", ["fetched_at", "page_id"], name="round")
    numbered = rounds.join(positions, "symbol")
    keyed = quote_messages(numbered.withColumnRenamed("fetched_at", "produced_at"), key=round_key())
    if servers:
        from larkspur.operators.producer import publish_kafka

        publish_kafka(keyed, servers, topic, username, password)
        return keyed.select("key", "value", "timestamp")
    landing = fresh_dir(spark, "quote-landing-keyed")
    publish_landing(keyed, landing, topic)
    return landed_messages(spark, landing, topic).select("key", "value", "timestamp")


def feed_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page with a quote beside the newest quote of its symbol in the topic at that moment."""
    pin_utc(spark)
    pages = _quotes(spark, tables_dir).select("page_id", ticker_symbol("stock_name").alias("Symbol"), "fetched_at", F.col("price").alias("page_price"))
    feed = quote_silver(decode_messages(spread(landed_messages(spark, table_path(tables_dir, "quote_feed"), QUOTE_TOPIC))))
    return newest_before(pages, feed, "fetched_at").withColumn("difference", F.col("page_price") - F.col("feed_price"))


def pages_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages -> JSON messages -> silver rows, checking that producer and parser agree."""
    pin_utc(spark)
    messages = page_messages(spark, tables_dir)
    return quote_silver(decode_messages(messages))
