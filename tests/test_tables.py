"""Stored layers: appends that add columns, catalog tables as stream sources and sinks, Avro."""

import tempfile

from pyspark.sql import functions as F

from larkspur.sinks.tables import append_stream, batch_append, external_table, run_to_end
from larkspur.sources.files import AVRO_FORMAT, avro_scan, file_stream, read_evolved, stream_from_table


def _folder(spark):
    return tempfile.mkdtemp(prefix="tables-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))


def test_batch_append_that_adds_columns(spark):
    path = _folder(spark) + "/bronze"
    batch_append(spark.createDataFrame([(1, "a")], "id int, name string"), path)
    batch_append(spark.createDataFrame([(2, "b", "x@example.invalid")], "id int, name string, email string"), path)
    rows = sorted(tuple(r) for r in read_evolved(spark, path).select("id", "name", "email").collect())
    assert rows == [(1, "a", None), (2, "b", "x@example.invalid")]


def test_stream_into_catalog_table_and_back(spark):
    root = _folder(spark)
    source = spark.createDataFrame([(i, f"v{i}") for i in range(5)], "id int, v string")
    source.write.parquet(root + "/in")
    stream = file_stream(spark, root + "/in", source.schema)
    run_to_end(append_stream(stream, root + "/table", root + "/_cp1", table="landed_rows_test"))
    assert spark.table("landed_rows_test").count() == 5
    again = stream_from_table(spark, "landed_rows_test").withColumn("twice", F.col("id") * 2)
    run_to_end(append_stream(again, root + "/out", root + "/_cp2"))
    assert sorted(r.twice for r in spark.read.parquet(root + "/out").collect()) == [0, 2, 4, 6, 8]
    external_table(spark, "landed_rows_copy", root + "/out", again.schema)
    assert spark.table("landed_rows_copy").count() == 5


def test_avro_by_class_name(spark):
    path = _folder(spark) + "/lookup"
    spark.createDataFrame([("redfox", "basic")], "username string, account_tier string").write.format(
        AVRO_FORMAT).save(path)
    assert [tuple(r) for r in avro_scan(spark, path).collect()] == [("redfox", "basic")]


def test_console_sink_runs_until_stopped(spark):
    from larkspur.sinks.tables import console_stream

    root = _folder(spark)
    rows = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "id int, v string")
    rows.write.parquet(root + "/in")
    query = console_stream(file_stream(spark, root + "/in", rows.schema).groupBy("v").count(), interval="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive and query.lastProgress is not None
    finally:
        query.stop()
    assert not query.isActive
