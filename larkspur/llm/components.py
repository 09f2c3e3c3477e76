"""Connected components of a table of links, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.session import fresh_dir


def _large_star(links: DataFrame) -> DataFrame:
    """Every larger neighbour of a node is linked to the node's smallest neighbour."""
    both = links.union(links.select("b", "a")).toDF("u", "v")
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Every smaller neighbour of a node, and the node, are linked to the smallest one."""
    down = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v")
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(least, "u").where("v > m").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return moved.union(least.toDF("a", "b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """From links (a, b) to rows (node, root), root being the smallest node reachable.

    Roots themselves have no row.  The stars stay tables: nothing is gathered on the
    driver but a count and a checksum per step, and each step is stored.
    """
    spark, seen = links.sparkSession, None
    current = links.select("a", "b").where("a <> b")
    while True:
        folder = fresh_dir(spark, "components")
        (_small_star(current) if seen is None else _small_star(_large_star(current))).write.parquet(folder)
        current = spark.read.schema("a long, b long").parquet(folder)
        state = tuple(current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == seen:
            return current.toDF("node", "root")
        seen = state
