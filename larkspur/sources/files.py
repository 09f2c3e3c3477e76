"""File and catalog readers, batch and streaming."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Class name of Spark's Avro file format; the short name "avro" needs the
# spark-avro package to register it, the class name does not.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

_FILE_SUFFIXES = (".parquet", ".json", ".avro", ".orc", ".csv")


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as one Parquet file or folder in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def _as_glob(path: str) -> str:
    """A table's path as a glob that matches only itself, be it one file or a folder of part files.

    A plain stream source takes folders only; a glob may match both.
    """
    folder, name = posixpath.split(path.rstrip("/"))
    return f"{folder}/{{{name}}}" if name.endswith(_FILE_SUFFIXES) else path


def file_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream of the rows of a folder: existing files first, then each new one.

    A folder written by a Spark file sink is read through the sink's commit
    log, so only committed files are seen.  ``path`` may also name a table
    stored as one file or as a folder of part files.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(_as_glob(path))


def read_layer(spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """Snapshot of a stored layer (an explicit schema keeps text partition columns text)."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_evolved(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Reads a folder whose appends added columns: Parquet merges the file schemas on read.

    Rows written before a column existed read it as NULL.
    """
    return spark.read.format(fmt).option("mergeSchema", "true").load(path)


def stream_from_table(spark: SparkSession, name: str) -> DataFrame:
    """Stream of a catalog table: its rows, then each append."""
    return spark.readStream.table(name)


def avro_scan(spark: SparkSession, path: str) -> DataFrame:
    """Reads an Avro file or folder by the format's class name."""
    return spark.read.format(AVRO_FORMAT).load(path)


def json_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads JSON documents under a fixed schema (fields absent are NULL)."""
    return spark.read.schema(schema).json(path)


def spread(df: DataFrame, partitions: int | None = None, always: bool = False) -> DataFrame:
    """Round-robin repartition of a batch scan that gives fewer partitions than cores.

    A table stored as a few large row groups is read by a few tasks; before
    CPU-heavy row work (JSON parsing, regular expressions, rule expansion)
    its rows are spread over all cores.  Inputs that already have enough
    splits are returned unchanged, so large tables pay no extra shuffle.

    Several splits may lie in one row group, which a single task then reads whole.  With
    ``always`` such inputs are spread too; use it where a row costs far more than its shuffle.
    """
    if df.isStreaming:
        return df
    try:
        target = partitions or df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (remote clients) keep the scan as planned
        return df
    return df.repartition(max(current, target)) if always or current < target else df
