"""Transforms of the quote job: messages -> bronze -> silver -> gold -> reports.

Every function maps DataFrame to DataFrame and works the same on a batch or a
streaming frame (the reports sort, so they are batch only).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from larkspur.functions.json import parse_object, rows_if
from larkspur.functions.quotes import (
    company_name,
    date_string,
    finite,
    ticker_symbol,
    time_string,
    window_end_label,
)

# One quote message.  Prices are read as DOUBLE so 612.35 stays 612.35.
QUOTE_SCHEMA = T.StructType(
    [
        T.StructField("stock_name", T.StringType()),
        T.StructField("Indian_Market_Price", T.DoubleType()),
        T.StructField(
            "market_details",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("marketchange", T.DoubleType()),
                        T.StructField("marketchangepercent", T.StringType()),
                        T.StructField("data_produced_timestamp", T.DoubleType()),
                    ]
                )
            ),
        ),
    ]
)

BRONZE_SCHEMA = T.StructType(
    [T.StructField("value", T.StringType()), T.StructField("confluent_timestamp", T.TimestampType())]
)

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("Company_Name", T.StringType()),
        T.StructField("Symbol", T.StringType()),
        T.StructField("Indian_Market_Price", T.DoubleType()),
        T.StructField("Market_Price_Change", T.DoubleType()),
        T.StructField("Market_ChangePercent", T.StringType()),
        T.StructField("confluent_timestamp", T.TimestampType()),
        T.StructField("Date", T.StringType()),
        T.StructField("Time", T.StringType()),
    ]
)

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("Symbol", T.StringType()),
        T.StructField(
            "window",
            T.StructType([T.StructField("start", T.TimestampType()), T.StructField("end", T.TimestampType())]),
        ),
        T.StructField("max_price", T.DoubleType()),
    ]
)


BOARD_COLUMNS = ["Symbol", "Company_Name", "Indian_Market_Price", "Market_Price_Change", "Market_ChangePercent",
                 "confluent_timestamp"]
BOARD_SCHEMA = T.StructType([SILVER_SCHEMA[c] for c in BOARD_COLUMNS])


# Daily bars as stored: open and close keep their times, so that bars of parts of a day can be merged.
BARS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("Symbol", "Date")]
    + [T.StructField(c, T.DoubleType()) for c in ("open", "high", "low", "close")]
    + [T.StructField("quotes", T.LongType())]
    + [T.StructField(c, T.TimestampType()) for c in ("opened_at", "closed_at")]
)


ACCOUNT_SCHEMA = T.StructType(
    [T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()), T.StructField("Date", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in ("messages", "unparsed", "quotes")]
)
OFFSETS_SCHEMA = T.StructType(
    [T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()), T.StructField("lo", T.LongType()),
     T.StructField("hi", T.LongType()), T.StructField("Date", T.StringType()), T.StructField("part", T.StringType())]
)


def decode_messages(messages: DataFrame, time_name: str = "confluent_timestamp") -> DataFrame:
    """Kafka rows -> (value text, broker time); key, topic, partition, offset dropped."""
    return messages.select(F.col("value").cast("string").alias("value"), F.col("timestamp").alias(time_name))


def _parsed(bronze: DataFrame, ts_col: str, keep: Iterable[str] = ()) -> DataFrame:
    first = bronze.select(*keep, F.col("value"), F.col(ts_col), parse_object(F.col("value"), QUOTE_SCHEMA).alias("_q"))
    return first.select(
        *keep,
        F.col("value"),
        F.col(ts_col),
        F.col("_q"),
        F.col("_q").isNotNull().alias("_is_object"),
    )


def _yields_rows() -> Column:
    return F.col("_is_object") & (F.coalesce(F.size(F.col("_q.market_details")), F.lit(0)) > 0)


def quote_silver(bronze: DataFrame, ts_col: str = "confluent_timestamp") -> DataFrame:
    """Bronze (value, time) -> one typed silver row per market detail.

    Text that is not one JSON object (cut off, holding ``None``) and messages
    without details give no row; a price written as text is NULL.
    """
    parsed = _parsed(bronze, ts_col)
    exploded = parsed.select(
        F.col("_q.stock_name").alias("_name"),
        finite(F.col("_q.Indian_Market_Price")).alias("Indian_Market_Price"),
        F.explode(F.when(F.col("_is_object"), F.col("_q.market_details"))).alias("_d"),
        F.col(ts_col),
    )
    return exploded.select(
        company_name("_name").alias("Company_Name"),
        ticker_symbol("_name").alias("Symbol"),
        F.col("Indian_Market_Price"),
        finite(F.col("_d.marketchange")).alias("Market_Price_Change"),
        F.col("_d.marketchangepercent").alias("Market_ChangePercent"),
        F.col(ts_col),
        date_string(ts_col).alias("Date"),
        time_string(ts_col).alias("Time"),
    )


def unparsed_messages(messages: DataFrame) -> DataFrame:
    """Kafka rows that give no silver row: tombstones, broken text, no details."""
    bronze = messages.select(
        F.col("partition"), F.col("offset"), F.col("value").cast("string").alias("value"), F.col("timestamp")
    )
    parsed = _parsed(bronze, "timestamp", keep=("partition", "offset"))
    return parsed.select(rows_if(~_yields_rows(), *[F.col(c).alias(c) for c in ("partition", "offset", "value", "timestamp")]))


def window_max_price(
    silver: DataFrame,
    size: str = "1 minute",
    ts_col: str = "confluent_timestamp",
    key: str = "Symbol",
    price: str = "Indian_Market_Price",
) -> DataFrame:
    """Highest price per symbol and tumbling window [start, start + size).

    Windows align to multiples of ``size`` from the epoch (UTC).  NULL prices
    are ignored; a window whose prices are all NULL gives NULL.  The partial
    max runs before the shuffle, so a symbol holding a large share of the
    rows sends one row per window and task, not its rows.
    """
    return silver.groupBy(F.col(key), F.window(F.col(ts_col), size).alias("window")).agg(
        F.max(F.col(price)).alias("max_price")
    )


def single_bars(silver: DataFrame) -> DataFrame:
    """Each priced silver row as the bar of a day that holds no other quote."""
    price = F.col("Indian_Market_Price")
    return silver.where(price.isNotNull()).select(
        "Symbol", F.date_format("confluent_timestamp", "yyyy-MM-dd").alias("Date"),
        *[price.alias(c) for c in ("open", "high", "low", "close")], F.lit(1).cast("long").alias("quotes"),
        *[F.col("confluent_timestamp").alias(c) for c in ("opened_at", "closed_at")])


def merged_bars(bars: DataFrame) -> DataFrame:
    """One bar per symbol and day; the earliest open and the latest close win, ties going to the higher price."""
    first = F.min(F.struct("opened_at", (-F.col("open")).alias("price")))
    last = F.max(F.struct("closed_at", F.col("close").alias("price")))
    merged = bars.groupBy("Symbol", "Date").agg(
        first.alias("f"), last.alias("l"), F.max("high").alias("high"), F.min("low").alias("low"), F.sum("quotes").alias("quotes"))
    return merged.select(
        "Symbol", "Date", (-F.col("f.price")).alias("open"), "high", "low", F.col("l.price").alias("close"), "quotes",
        F.col("f.opened_at").alias("opened_at"), F.col("l.closed_at").alias("closed_at"))


def latest_quotes(silver: DataFrame) -> DataFrame:
    """The newest silver row of every symbol; ties go to the higher price, change, percent and name.

    A structure's maximum compares field by field with NULL lowest, so state is one row per symbol.
    """
    order = ["confluent_timestamp", "Indian_Market_Price", "Market_Price_Change", "Market_ChangePercent", "Company_Name"]
    newest = silver.groupBy("Symbol").agg(F.max(F.struct(*order)).alias("_q"))
    return newest.select("Symbol", *[f"_q.{c}" for c in BOARD_COLUMNS[1:]])


def newest_before(events: DataFrame, silver: DataFrame, at: str) -> DataFrame:
    """``events`` with ``feed_price`` and ``feed_time`` of the newest priced quote of their Symbol by the time ``at``.

    Ties go to the higher price; an empty or missing Symbol matches nothing.  Every symbol
    is cut by day, and only each day's last quote is carried to later days, so that a
    symbol quoted all the time is worked off by many tasks.
    """
    quote = F.struct(F.col("confluent_timestamp").alias("feed_time"), F.col("Indian_Market_Price").alias("feed_price"))
    quotes = silver.where("Indian_Market_Price IS NOT NULL AND Symbol <> ''").select(
        "Symbol", F.col("confluent_timestamp").alias("_at"), quote.alias("_quote"), F.lit(None).cast(events.schema).alias("_event"))
    asked = events.select("Symbol", F.col(at).alias("_at"), F.lit(None).cast(quotes.schema["_quote"].dataType).alias("_quote"),
                          F.struct(*events.columns).alias("_event"))
    both = quotes.unionByName(asked).withColumn("_day", F.to_date("_at"))
    days = both.groupBy("Symbol", "_day").agg(F.max("_quote").alias("_last"))
    earlier = Window.partitionBy("Symbol").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("Symbol", "_day", F.max("_last").over(earlier).alias("_before"))
    # At one time quotes come before events, in the order of their price.
    so_far = Window.partitionBy("Symbol", "_day").orderBy("_at", F.col("_event").isNotNull(), "_quote").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("_today", F.last("_quote", ignorenulls=True).over(so_far)).where("_event IS NOT NULL")
    same = found["Symbol"].eqNullSafe(days["Symbol"]) & found["_day"].eqNullSafe(days["_day"])
    newest = F.coalesce("_today", "_before")
    return found.join(days, same, "left").select("_event.*", newest["feed_price"].alias("feed_price"), newest["feed_time"].alias("feed_time"))


def message_outcomes(messages: DataFrame) -> DataFrame:
    """Each message of a topic as the account of a day that holds no other: what it gave, and whether it gave nothing."""
    parsed = _parsed(messages.select("topic", "partition", F.col("value").cast("string").alias("value"), "timestamp"),
                     "timestamp", keep=("topic", "partition"))
    details = F.when(_yields_rows(), F.size("_q.market_details")).otherwise(0).cast("long")
    counted = parsed.select("topic", "partition", date_string("timestamp").alias("Date"), details.alias("quotes"))
    return counted.withColumn("messages", F.lit(1).cast("long")).withColumn("unparsed", (F.col("quotes") == 0).cast("long"))


def added_outcomes(account: DataFrame) -> DataFrame:
    return account.groupBy("topic", "partition", "Date").agg(*[F.sum(c).alias(c) for c in ("messages", "unparsed", "quotes")])


def single_offsets(messages: DataFrame) -> DataFrame:
    """Each message as a range of offsets that holds no other, with the day of its first message."""
    offset = F.col("offset")
    return messages.select("topic", "partition", offset.alias("lo"), offset.alias("hi"), date_string("timestamp").alias("Date"),
                           F.concat(F.lit("p"), "partition").alias("part"))


def joined_offsets(ranges: DataFrame, block: int = 100_000) -> DataFrame:
    """Ranges of offsets that touch or overlap put together; first within blocks, so that a busy partition is shared out."""
    def joined(rows: DataFrame, *keys: str) -> DataFrame:
        order = Window.partitionBy("topic", "partition", "part", *keys).orderBy("lo", "hi")
        reach = F.max("hi").over(order.rowsBetween(Window.unboundedPreceding, -1))
        rows = rows.withColumn("_new", F.coalesce(F.col("lo") > reach + 1, F.lit(True)).cast("int"))
        rows = rows.withColumn("_n", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        return rows.groupBy("topic", "partition", "part", *keys, "_n").agg(
            F.min(F.struct("lo", "Date")).alias("_first"), F.max("hi").alias("hi")).select(
            "topic", "partition", *keys, F.col("_first.lo").alias("lo"), "hi", F.col("_first.Date").alias("Date"), "part")

    return joined(joined(ranges.withColumn("_block", F.floor(F.col("lo") / block)), "_block").drop("_block"))


def missing_offsets(ranges: DataFrame) -> DataFrame:
    """Offsets missing before each range, by the day of the message that follows them."""
    before = F.lag("hi").over(Window.partitionBy("topic", "partition").orderBy("lo"))
    gaps = ranges.select("topic", "partition", "Date", F.coalesce(F.col("lo") - before - 1, F.lit(0)).alias("missing"))
    return gaps.groupBy("topic", "partition", "Date").agg(F.sum("missing").alias("missing"))


def time_report(gold: DataFrame) -> DataFrame:
    """Gold rows labelled by window end, ordered by window end then price."""
    return (
        gold.select(
            F.col("Symbol").alias("symbol"),
            window_end_label("window").alias("time"),
            F.col("max_price"),
            F.col("window.end").alias("_end"),
        )
        .orderBy(F.col("_end").asc(), F.col("max_price").asc_nulls_first())
        .select("symbol", "time", "max_price")
    )


def regroup_report(gold: DataFrame) -> DataFrame:
    """Gold regrouped by (window-end label, symbol).

    ``symbol_count`` counts the merged windows (0 for the NULL symbol); rows
    are ordered by the pair's earliest window end, then price.
    """
    labelled = gold.select(
        window_end_label("window").alias("time"),
        F.col("Symbol").alias("symbol"),
        F.col("max_price"),
        F.col("window.end").alias("_end"),
    )
    return (
        labelled.groupBy("time", "symbol")
        .agg(
            F.max("max_price").alias("max_price"),
            F.count("symbol").alias("symbol_count"),
            F.min("_end").alias("_first_end"),
        )
        .orderBy(F.col("_first_end").asc(), F.col("max_price").asc_nulls_first())
        .select("time", "symbol", "max_price", "symbol_count")
    )


def symbol_slice(silver: DataFrame, symbol: str) -> DataFrame:
    """Silver rows of one ticker, compared exactly."""
    return silver.where(F.col("Symbol") == F.lit(symbol))


def symbol_slices(silver: DataFrame, symbols: Iterable[str]) -> DataFrame:
    """Silver rows of any listed ticker, in one scan."""
    return silver.where(F.col("Symbol").isin(list(symbols)))


def view_name(prefix: str, symbol: str) -> str:
    """A catalog-safe view name of one ticker alone ('SBIN.NS' -> 'quotes_sbin_ns_' and a checksum).

    The checksum of the exact ticker keeps apart names that differ only in case or signs.
    """
    safe = "".join(ch if ch.isalnum() else "_" for ch in symbol.lower())
    return f"{prefix}_{safe}_{zlib.crc32(symbol.encode()):08x}"


def minute_max_report(messages: DataFrame, size: str = "1 minute") -> DataFrame:
    """Messages -> silver -> per-window max -> (symbol, time label, max_price)."""
    return time_report(window_max_price(quote_silver(decode_messages(messages)), size))


def resent_messages(messages: DataFrame) -> DataFrame:
    """Messages that repeat the key and value of an earlier message of the topic.

    One row per repeat (tombstones excluded): partition, offset, broker time,
    value text and ``copy``, the number of earlier messages with the same key
    and value (1 for the first resend), in (time, partition, offset) order.
    Copy groups are numbered hour by hour, so a group that
    holds a large share of the messages is still spread over many tasks.
    """
    from larkspur.operators.producer import rank_within

    keyed = messages.where(F.col("value").isNotNull()).select("partition", "offset", "timestamp", "key", "value")
    ranked = rank_within(keyed, ["key", "value"], ["timestamp", "partition", "offset"], name="copy")
    return ranked.where(F.col("copy") >= 1).select(
        "partition", "offset", F.col("value").cast("string").alias("value"), "timestamp", "copy")
