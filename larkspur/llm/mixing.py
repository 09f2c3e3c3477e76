"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a share of the mix by its weight, but no more than a fixed
multiple of its own size; the excess is shared again among the others.  A source
first gives all its documents as often as whole epochs fit into its target.  For
the rest, each document draws an exponential key divided by its quality weight;
in the order of the keys, documents are taken until the token budget is met.

Texts are read once, to count words and symbols.  The budget is met at one key of each
source; it is found from keys and sizes alone, so the documents themselves are never
shuffled.  Running sums never need a whole source in one task: keys are cut into as many
buckets as the root of the source's row count, so that totals of buckets and rows
within a bucket are summed apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.llm.texts import documents
from larkspur.session import fresh_dir

SHARES = (3, 1, 2)
MIX = 1.5
MOST_EPOCHS = 2
_WORD = r"[^\x20\x09-\x0D]+"
_ODD = r"[#*$%&|<>!]"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def cleanliness(text: Column, size: Column) -> Column:
    """A quality weight between 0.05 and 1 that falls with the symbols per word."""
    odd = F.coalesce(F.regexp_count(text, F.lit(_ODD)), F.lit(0)) / F.greatest(size, F.lit(1))
    return F.greatest(1 / (1 + 10 * odd), F.lit(0.05))


def source_targets(sized: DataFrame, mix: float = MIX, most: float = MOST_EPOCHS) -> DataFrame:
    """Each source with its size, row count, mean weight and target.

    Sources take the weights 3, 1, 2 in turn, in code point order with NULL last.
    With sources ordered by size per weight, the level at which the capped shares add up
    to the mix is the highest of the levels found by leaving out each prefix.
    """
    by_source = sized.groupBy("_source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("_rows"), F.avg("_weight").alias("_mean"))
    place = F.row_number().over(Window.orderBy(F.col("_source").asc_nulls_last())) - 1
    shares = F.array(*[F.lit(float(s)) for s in SHARES])
    ranked = by_source.withColumn("_share", F.get(shares, place % len(SHARES)))
    cap = most * F.col("source_size")
    before = Window.orderBy(cap / F.col("_share"), F.col("_source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy(cap / F.col("_share"), F.col("_source").asc_nulls_last()).rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (mix * F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("_share").over(after)
    return ranked.withColumn("_level", level).withColumn(
        "target", F.least(cap.cast("double"), F.max("_level").over(everything) * F.col("_share"))
    ).select("_source", "source_size", "_rows", "_mean", "target")


def _stored(frame: DataFrame, name: str) -> DataFrame:
    folder = fresh_dir(frame.sparkSession, name)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def _epochs() -> Column:
    return F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)


def first_left_out(keyed: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source (``_of``) the key ``_end`` at which its budget is met, and how many rows with this key still fit (``_fit``).

    Sources that are taken whole have no row.
    """
    bucket = F.floor((1 - F.exp(-F.col("_key") * F.col("_mean"))) * F.ceil(F.sqrt("_rows")))
    rows = keyed.select("_source", "size", "_key").join(targets.withColumnRenamed("_source", "_of"), F.col("_source").eqNullSafe(F.col("_of")))
    rows = rows.drop("_of").withColumn("_bucket", bucket)
    earlier = Window.partitionBy("_of").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(F.col("_source").alias("_of"), F.col("_bucket").alias("_at")).agg(F.sum("size").alias("_sum"))
    totals = totals.withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).drop("_sum")
    placed = rows.join(totals, rows["_source"].eqNullSafe(totals["_of"]) & (rows["_bucket"] == totals["_at"]))
    by_key = Window.partitionBy("_source", "_bucket").orderBy("_key")
    so_far = F.sum("size").over(by_key.rowsBetween(Window.unboundedPreceding, 0))
    middle = F.col("_before") + so_far - F.col("size") / 2
    placed = placed.select("_of", "_key", (F.row_number().over(by_key) - F.rank().over(by_key)).alias("_fit"),
                           (middle > F.col("target") - _epochs() * F.col("source_size")).alias("_out"))
    return placed.where("_out").groupBy("_of").agg(F.min(F.struct("_key", "_fit")).alias("_least")).select(
        "_of", F.col("_least._key").alias("_end"), "_least._fit")


def mix_sources(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs`` plus ``size``, ``source_size``, ``target``, ``times`` and ``taken``.

    ``size`` counts words (0 for a NULL text), ``times`` says how often the mix takes the
    document and ``taken`` how many words that gives.  Keys come from a hash of id and
    text, so reruns agree; repeated rows draw the same key and are summed one after the
    other.  NULL is a source like any other.  An empty table gives an empty mix, and
    columns of ``docs`` named like a result are replaced.
    """
    results = ["size", "source_size", "target", "times", "taken"]
    size = word_count(F.col("text"))
    drawn = (F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id", "text"), 11) + 0.5) / float(1 << 53)
    sized = docs.drop(*results).withColumn("_source", F.col("source")).withColumn("size", size).withColumn(
        "_weight", cleanliness(F.col("text"), F.col("size"))).withColumn("_key", -F.ln(drawn) / F.col("_weight"))
    sized = _stored(sized, "sized-documents")
    targets = _stored(source_targets(sized), "source-targets")
    ends = first_left_out(sized, targets)
    ends = _stored(targets.join(ends, targets["_source"].eqNullSafe(ends["_of"]), "left").select(
        targets["_source"].alias("_of"), "source_size", "target", "_end", "_fit"), "source-ends")
    placed = sized.join(ends, F.col("_source").eqNullSafe(F.col("_of")))
    chosen = F.coalesce(F.col("_key") < F.col("_end"), F.lit(True))
    if ends.where("_fit > 0").isEmpty():
        placed = placed.withColumn("_chosen", chosen)
    else:
        # Of repeated rows at the end only some fit.
        at_end = F.coalesce((F.col("_key") == F.col("_end")) & (F.col("_fit") > 0), F.lit(False))
        place = F.row_number().over(Window.partitionBy("_source").orderBy("_key"))
        placed = placed.where(~at_end).withColumn("_chosen", chosen).union(
            placed.where(at_end).withColumn("_chosen", place <= F.col("_fit")))
    times = _epochs() + F.when(F.col("size") > 0, F.col("_chosen").cast("int")).otherwise(0)
    mixed = placed.withColumn("times", times.cast("int")).withColumn("taken", F.col("times") * F.col("size"))
    return mixed.select(*[c for c in docs.columns if c not in results], *results)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Say how many words of every stored document the mix takes."""
    return mix_sources(documents(spark, tables_dir).select("doc_id", "source", "text")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")
