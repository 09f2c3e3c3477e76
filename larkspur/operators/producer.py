"""Building and publishing quote messages.

A quote becomes the nested record the parser expects, serialised as UTF-8
JSON.  Publishing goes to Kafka through Spark's sink (which flushes before
the job ends), or to a landing folder of Kafka-shaped rows that the landed
message source reads back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from larkspur.functions.quotes import epoch_seconds, message_key
from larkspur.sources.kafka import sink_options


def quote_record(stock_name: Column, price: Column, change: Column, percent: Column, produced_at: Column) -> Column:
    """The nested quote record with a one-element ``market_details``."""
    detail = F.struct(
        change.cast("double").alias("marketchange"),
        percent.cast("string").alias("marketchangepercent"),
        epoch_seconds(produced_at).alias("data_produced_timestamp"),
    )
    return F.struct(
        stock_name.cast("string").alias("stock_name"),
        price.cast("double").alias("Indian_Market_Price"),
        F.array(detail).alias("market_details"),
    )


def encode_json(record: Column) -> Column:
    """A record as UTF-8 JSON bytes; NULL fields are left out."""
    return F.to_json(record).cast("binary")


def quote_messages(quotes: DataFrame, stock_name: str = "stock_name", price: str = "price", change: str = "change",
                   percent: str = "percent", produced_at: str = "produced_at", key: Column | None = None) -> DataFrame:
    """Messages (key, value, timestamp) from quote columns; unkeyed unless ``key`` is given.

    ``timestamp`` is the time the message is produced at.
    """
    record = quote_record(F.col(stock_name), F.col(price), F.col(change), F.col(percent), F.col(produced_at))
    return quotes.select(
        (key if key is not None else F.lit(None)).cast("binary").alias("key"),
        encode_json(record).alias("value"),
        F.col(produced_at).cast("timestamp").alias("timestamp"),
    )


def round_key(round_col: str = "round", position_col: str = "position") -> Column:
    """The producer key 'group <round> key <position>'."""
    return message_key(round_col, position_col)


def publish_kafka(messages: DataFrame, servers: str, topic: str, username: str | None = None,
                  password: str | None = None) -> None:
    """Writes (key, value) rows to a Kafka topic; the sink flushes before returning."""
    messages.select("key", "value").write.format("kafka").options(**sink_options(servers, topic, username, password)).save()


def as_landed_rows(messages: DataFrame, topic: str, partition: int = 0) -> DataFrame:
    """Messages as Kafka-shaped rows for a landing folder.

    Offsets are unique and rise within each landing partition; they are not
    the broker's offsets, which only a broker can assign.
    """
    return messages.select(
        F.monotonically_increasing_id().alias("offset"),
        F.lit(partition).cast(T.IntegerType()).alias("partition"),
        F.lit(topic).alias("topic"),
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.col("timestamp").cast("timestamp").alias("timestamp"),
        F.lit(0).cast(T.IntegerType()).alias("timestampType"),
    )


def publish_landing(messages: DataFrame, path: str, topic: str) -> None:
    """Appends messages to a landing folder of Kafka-shaped Parquet rows."""
    as_landed_rows(messages, topic).write.mode("append").parquet(path)


def rank_within(df: DataFrame, key, order: list[str], name: str = "rank", bucket: Column | None = None) -> DataFrame:
    """Adds ``name``: the 0-based position of each row within its ``key`` by ``order``.

    ``key`` is a column name or a list of them; NULL keys form groups of
    their own.  A window partitioned by the key alone would sort a hot key's
    rows in one task.  So each key is cut by ``bucket``, which must not fall as
    the first order column rises (by default that column's hour); rows are
    numbered within key and bucket, and the running count of the key's earlier
    buckets is added.
    """
    keys = [key] if isinstance(key, str) else list(key)
    placed = df.withColumn("_bucket", F.date_trunc("hour", F.col(order[0])) if bucket is None else bucket)
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(*[F.col(k).alias(f"_o{i}") for i, k in enumerate([*keys, "_bucket"])],
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    same = F.lit(True)
    for i, k in enumerate([*keys, "_bucket"]):
        same = same & F.col(k).eqNullSafe(F.col(f"_o{i}"))
    ranked = placed.withColumn("_local", F.row_number().over(within) - 1).join(offsets, same)
    return ranked.withColumn(name, F.col("_offset") + F.col("_local")).select(*df.columns, name)
