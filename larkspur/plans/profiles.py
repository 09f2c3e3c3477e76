"""End-to-end profile jobs over a folder of tables.

Inputs are ``profile_responses`` (landed REST responses) and ``user_lookup``
(a static table of known handles).  Stream jobs run to the end of the
available input under a fresh folder of the session's checkpoint root.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators import profiles as p
from larkspur.session import fresh_dir, pin_utc
from larkspur.sinks.tables import append_stream, drain, run_to_end
from larkspur.sources.files import file_stream, read_layer, spread, table_path
from larkspur.streaming import polls
from larkspur.streaming import profiles as sp

RESPONSES = "profile_responses"
LOOKUP = "user_lookup"


def responses_stream(spark: SparkSession, landing: str) -> DataFrame:
    """Landed responses (a folder or one file) as a stream."""
    return file_stream(spark, landing, sp.RESPONSE_COLUMNS)


def responses_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(spark.read.schema(sp.RESPONSE_COLUMNS).parquet(table_path(tables_dir, RESPONSES)))


def lookup_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(p.LOOKUP_SCHEMA).parquet(table_path(tables_dir, LOOKUP))


def bronze_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return p.profile_bronze(responses_batch(spark, tables_dir))


def run_profile_layers(spark: SparkSession, landing: str, lookup: DataFrame, layout: sp.ProfileLayout) -> None:
    """Runs every profile stream over a landing folder; call again to resume."""
    pin_utc(spark)
    sp.run_layers(spark, responses_stream(spark, landing), lookup, layout)


def gold_union(spark: SparkSession, layout: sp.ProfileLayout) -> DataFrame:
    """Both gold tables with ``gold_table`` naming each row's table."""
    parts = [sp.read_gold(spark, layout, t).withColumn("gold_table", F.lit(t))
             for t in (p.GOLD_AVAILABLE, p.GOLD_NOT_AVAILABLE)]
    return parts[0].unionByName(parts[1])


def _layers(spark: SparkSession, tables_dir: str, name: str) -> sp.ProfileLayout:
    pin_utc(spark)
    layout = sp.ProfileLayout(fresh_dir(spark, name))
    run_profile_layers(spark, table_path(tables_dir, RESPONSES), lookup_table(spark, tables_dir), layout)
    return layout


def bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed responses parsed into the bronze folder by a checkpointed stream; returns bronze.

    Bodies that are JSON objects land (error objects too, without results).
    """
    pin_utc(spark)
    layout = sp.ProfileLayout(fresh_dir(spark, "profile-bronze"))
    run_to_end(sp.start_bronze(responses_stream(spark, table_path(tables_dir, RESPONSES)), layout))
    return read_layer(spark, layout.bronze).select(*[f.name for f in p.BRONZE_SCHEMA.fields])


def silver_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze then silver (flatten, clean, lookup join) as streams; returns stored silver."""
    pin_utc(spark)
    layout = sp.ProfileLayout(fresh_dir(spark, "profile-silver"))
    lookup = lookup_table(spark, tables_dir)
    run_to_end(sp.start_bronze(responses_stream(spark, table_path(tables_dir, RESPONSES)), layout))
    run_to_end(sp.start_silver(spark, layout, lookup))
    return read_layer(spark, layout.silver, p.SILVER_SCHEMA)


def silver_evolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver appended into a registered silver table with fewer columns.

    The table is registered over its folder before the first append, with
    only some columns; the columns the stream adds are added to the table
    before the stream starts, so older files read the new columns as NULL.
    """
    pin_utc(spark)
    layout = sp.ProfileLayout(fresh_dir(spark, "profile-silver-evolve"))
    lookup = lookup_table(spark, tables_dir)
    table = f"profile_silver_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE {table} (nationality STRING, nameoftheuser STRING) USING {layout.fmt} "
              f"LOCATION '{layout.silver}'")
    run_to_end(sp.start_bronze(responses_stream(spark, table_path(tables_dir, RESPONSES)), layout))
    stream = sp.silver_stream(spark, layout, lookup)
    widen_table(spark, table, stream)
    run_to_end(append_stream(stream, layout.silver, layout.checkpoint("silver"), fmt=layout.fmt, table=table))
    return spark.table(table)


def widen_table(spark: SparkSession, table: str, incoming: DataFrame) -> None:
    """Adds to ``table`` the columns of ``incoming`` it lacks (additive evolution only)."""
    have = {f.name.lower() for f in spark.table(table).schema.fields}
    extra = [f for f in incoming.schema.fields if f.name.lower() not in have]
    if extra:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in extra)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")


def gold_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver split into two Date-partitioned gold tables; returns their union."""
    return gold_union(spark, _layers(spark, tables_dir, "profile-gold"))


def layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole profile job, with catalog tables over both gold folders."""
    layout = _layers(spark, tables_dir, "profile-layers")
    names = sp.register_gold_tables(spark, layout, f"profile_gold_{uuid.uuid4().hex[:8]}")
    parts = [sp.as_silver_columns(spark.table(n)).withColumn("gold_table", F.lit(t)) for t, n in names.items()]
    return parts[0].unionByName(parts[1])


def live_layers(spark: SparkSession, tables_dir: str, root: str | None = None, interval: str | None = None) -> DataFrame:
    """All profile layers running side by side, with a daily account of what each kept and lost.

    Every layer is stored under ``root`` and follows the one before it; calling again with
    the same root resumes all of them.  With ``interval`` they run on until stopped (see
    ``spark.streams.active``); otherwise they are stopped once all landed responses went through.
    """
    pin_utc(spark)
    layout = sp.ProfileLayout(root or fresh_dir(spark, "profile-live"))
    lookup = lookup_table(spark, tables_dir)
    responses = responses_stream(spark, table_path(tables_dir, RESPONSES))
    drain(sp.start_live_layers(spark, responses, lookup, layout, interval), keep_running=interval is not None)
    return sp.layer_account(spark, layout, lookup)


def gold_catalog(spark: SparkSession, tables_dir: str, rows: int = 10, stored: str | None = None) -> DataFrame:
    """Catalog tables over both gold folders and a preview of up to ``rows`` rows of each.

    ``stored`` names the root folder of layers that are there already; without it they are built first.
    """
    layout = sp.ProfileLayout(stored) if stored else _layers(spark, tables_dir, "profile-catalog")
    names = sp.register_gold_tables(spark, layout, f"profile_gold_{uuid.uuid4().hex[:8]}")
    parts = [sp.as_silver_columns(spark.table(n)).limit(rows).withColumn("gold_table", F.lit(t))
             for t, n in names.items()]
    return parts[0].unionByName(parts[1])


def gold_by_date(spark: SparkSession, tables_dir: str, day: str | None = None, stored: str | None = None) -> DataFrame:
    """One day's rows of the available gold table (partition-pruned on Date).

    Without ``day``, the earliest day present is read.  ``stored`` names the
    root folder of layers that are there already; without it they are built first.
    """
    layout = sp.ProfileLayout(stored) if stored else _layers(spark, tables_dir, "profile-by-date")
    gold = sp.read_gold(spark, layout, p.GOLD_AVAILABLE)
    if day is None:
        day = gold.agg(F.min("Date")).first()[0]
    return gold.where(F.col("Date") == F.lit(day))


def nationality_counts(spark: SparkSession, tables_dir: str, stored: str | None = None) -> DataFrame:
    """Profiles and distinct users per day and nationality over both gold tables.

    A missing nationality is a group of its own.  ``stored`` names the root folder of
    layers that are there already; without it they are built first.
    """
    layout = sp.ProfileLayout(stored) if stored else _layers(spark, tables_dir, "profile-nationalities")
    return gold_union(spark, layout).groupBy("Date", "nationality").agg(
        F.count("*").alias("profiles"), F.count_distinct("nameoftheuser").alias("users"))


def unparsed_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses that give no bronze row, as written to the quarantine folder."""
    pin_utc(spark)
    layout = sp.ProfileLayout(fresh_dir(spark, "profile-quarantine"))
    run_to_end(sp.start_quarantine(responses_stream(spark, table_path(tables_dir, RESPONSES)), layout))
    quarantined = read_layer(spark, layout.quarantine)
    return quarantined.select(*[F.col(f.name) for f in sp.RESPONSE_COLUMNS.fields])


def poll_changes(spark: SparkSession, tables_dir: str, root: str | None = None, interval: str | None = None) -> DataFrame:
    """Polled responses landed only when the body at their URL changed, with the polls that found it unchanged counted.

    Calling again with the same ``root`` resumes both streams; with ``interval`` they run on until stopped.
    """
    pin_utc(spark)
    layout = polls.PollLayout(root or fresh_dir(spark, "poll-changes"))
    answers = responses_stream(spark, table_path(tables_dir, RESPONSES))
    now = {"available_now": interval is None, "interval": interval}
    queries = [polls.start_bodies(answers, layout, **now), polls.start_answers(answers, layout, **now)]
    if interval is None:
        for query in queries:
            run_to_end(query)
    else:
        drain(queries, keep_running=True)
    return polls.stored_changes(spark, layout)


def join_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened users that the inner lookup join drops, with the name that failed."""
    pin_utc(spark)
    lookup = lookup_table(spark, tables_dir)
    return p.join_drops(bronze_batch(spark, tables_dir), lookup)


def lookup_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed user with the lookup attributes valid at the time, one row per user."""
    pin_utc(spark)
    return p.lookup_as_of(bronze_batch(spark, tables_dir), lookup_table(spark, tables_dir))


def username_merge_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned user names shared by several distinct raw names."""
    pin_utc(spark)
    return p.username_merges(bronze_batch(spark, tables_dir))
