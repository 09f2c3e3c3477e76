"""Checkpointed stream jobs of the profile flow.

Landed responses -> bronze (parsed) -> silver (flattened, cleaned, joined to
the static lookup) -> two gold tables split on nationality, partitioned by
Date.  Every stored layer is read by the next as a stream, and every stream
has its own checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from larkspur.functions.quotes import date_string
from larkspur.operators import profiles as p
from larkspur.sinks.tables import append_stream, external_table, run_to_end
from larkspur.sources.files import file_stream, read_layer

RESPONSE_COLUMNS = T.StructType(
    [
        T.StructField("request_url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)


@dataclass(frozen=True)
class ProfileLayout:
    """Folders of one deployment of the profile flow."""

    root: str
    fmt: str = "parquet"

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    def gold(self, table: str) -> str:
        return f"{self.root}/gold/{table}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def start_bronze(responses: DataFrame, layout: ProfileLayout, available_now: bool = True,
                 interval: str | None = None) -> StreamingQuery:
    """Parses landed responses into bronze; see ``start_quarantine`` for bodies that are not JSON objects.

    Spark's file sink commits each micro-batch as a whole, so that a batch repeated after
    a failure never reaches the streams that follow bronze twice.
    """
    return append_stream(p.profile_bronze(responses), layout.bronze, layout.checkpoint("bronze"), fmt=layout.fmt,
                         available_now=available_now, interval=interval)


def start_quarantine(responses: DataFrame, layout: ProfileLayout, available_now: bool = True,
                     interval: str | None = None) -> StreamingQuery:
    """Keeps the landed responses that give no bronze row, as landed."""
    return append_stream(p.unparsed_responses(responses), layout.quarantine, layout.checkpoint("quarantine"),
                         fmt=layout.fmt, available_now=available_now, interval=interval)


def bronze_stream(spark: SparkSession, layout: ProfileLayout) -> DataFrame:
    return file_stream(spark, layout.bronze, p.BRONZE_SCHEMA, fmt=layout.fmt)


def silver_stream(spark: SparkSession, layout: ProfileLayout, lookup: DataFrame) -> DataFrame:
    return p.join_lookup(p.flatten_profiles(bronze_stream(spark, layout)), lookup)


def start_silver(spark: SparkSession, layout: ProfileLayout, lookup: DataFrame,
                 table: str | None = None, available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Flattens, cleans and joins stored bronze; appends each micro-batch to silver."""
    return append_stream(silver_stream(spark, layout, lookup), layout.silver, layout.checkpoint("silver"),
                         fmt=layout.fmt, table=table, available_now=available_now, interval=interval)


def start_gold(spark: SparkSession, layout: ProfileLayout, available_now: bool = True,
               interval: str | None = None) -> list[StreamingQuery]:
    """Two streams over stored silver, one per gold table, each partitioned by Date."""
    queries = []
    for table, keep in ((p.GOLD_AVAILABLE, p.available), (p.GOLD_NOT_AVAILABLE, p.not_available)):
        silver = file_stream(spark, layout.silver, p.SILVER_SCHEMA, fmt=layout.fmt)
        queries.append(
            append_stream(keep(silver), layout.gold(table), layout.checkpoint(f"gold_{table}"), fmt=layout.fmt,
                          partition_by=("Date",), available_now=available_now, interval=interval)
        )
    return queries


def run_layers(spark: SparkSession, responses: DataFrame, lookup: DataFrame, layout: ProfileLayout) -> None:
    """Runs bronze, quarantine, silver and both gold streams to the end of the available input."""
    run_to_end(start_bronze(responses, layout))
    run_to_end(start_quarantine(responses, layout))
    run_to_end(start_silver(spark, layout, lookup))
    for query in start_gold(spark, layout):
        run_to_end(query)


def start_live_layers(spark: SparkSession, responses: DataFrame, lookup: DataFrame, layout: ProfileLayout,
                      interval: str | None = None) -> list[StreamingQuery]:
    """All layers at once, each following the stored one before it until stopped; upstream streams come first."""
    live = {"available_now": False, "interval": interval}
    return [start_bronze(responses, layout, **live), start_quarantine(responses, layout, **live),
            start_silver(spark, layout, lookup, **live), *start_gold(spark, layout, **live)]


def layer_account(spark: SparkSession, layout: ProfileLayout, lookup: DataFrame) -> DataFrame:
    """What each stored layer kept and lost, per UTC day on which a response landed.

    A stream commits whole micro-batches, so the account may be taken while the layers
    run; layers further down then lag behind.
    """
    bronze = read_layer(spark, layout.bronze, p.BRONZE_SCHEMA, fmt=layout.fmt)
    quarantine = read_layer(spark, layout.quarantine, RESPONSE_COLUMNS, fmt=layout.fmt)
    users = F.greatest(F.coalesce(F.size("results"), F.lit(0)), F.lit(0))
    counted = [
        bronze.select(date_string("curr_timestamp").alias("Date"), F.lit("parsed").alias("what"), users.alias("users")),
        quarantine.select(date_string("fetched_at").alias("Date"), F.lit("unparsed").alias("what"), F.lit(0).alias("users")),
        p.join_drops(bronze, lookup).select(date_string("curr_timestamp").alias("Date"), F.lit("dropped").alias("what"), F.lit(0).alias("users")),
        *[read_gold(spark, layout, table).select("Date", F.lit(table).alias("what"), F.lit(0).alias("users"))
          for table in (p.GOLD_AVAILABLE, p.GOLD_NOT_AVAILABLE)],
    ]
    count = lambda *names: F.count_if(F.col("what").isin(*names))
    return reduce(DataFrame.unionByName, counted).groupBy("Date").agg(
        count("parsed", "unparsed").alias("responses"), count("unparsed").alias("unparsed"),
        F.sum("users").cast("long").alias("users"), count("dropped").alias("dropped"),
        count(p.GOLD_AVAILABLE).alias("available"), count(p.GOLD_NOT_AVAILABLE).alias("not_available"))


def register_gold_tables(spark: SparkSession, layout: ProfileLayout, prefix: str) -> dict[str, str]:
    """Catalog tables over both gold folders; returns gold table -> catalog name."""
    names = {}
    for table in (p.GOLD_AVAILABLE, p.GOLD_NOT_AVAILABLE):
        name = f"{prefix}_{table}"
        external_table(spark, name, layout.gold(table), p.SILVER_SCHEMA, fmt=layout.fmt)
        names[table] = name
    return names


def as_silver_columns(df: DataFrame) -> DataFrame:
    """Silver column order and types; a Date partition read back as a date becomes text again."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in p.SILVER_SCHEMA.fields])


def read_gold(spark: SparkSession, layout: ProfileLayout, table: str) -> DataFrame:
    """A gold folder with Date kept as text, in silver column order."""
    return as_silver_columns(spark.read.format(layout.fmt).schema(p.SILVER_SCHEMA).load(layout.gold(table)))
