"""Near-duplicate documents by locality-sensitive hashing with tensored tables.

Each document has two small collections of keys, left and right, each key joining a few
minhashes.  Every left key paired with every right key is the key of one hash table, so
HALVES x HALVES tables need only 2 x HALVES keys to be computed.  A pair of documents of
similarity s meets in some table unless all its left or all its right keys differ:
with p = s ** JOINED, the chance to miss it is at most 2 * (1 - p) ** HALVES, which is
1 in 100,000 at a similarity of 0.8 and falls steeply above.

Documents that meet in a table are candidates; links are confirmed on whole shingle sets.
Members of a table are first compared with a few hubs; where these connect them all, the
table is done.  In the others, documents that share too few shingles with the rest are
ruled out, and what is left is compared in blocks, but for documents known to belong together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.blocks import PERCENT, links_in_groups
from larkspur.llm.components import components
from larkspur.llm.shingle_join import shingle_sets
from larkspur.llm.texts import documents, flat_strings, in_small_batches, mixed, pieces
from larkspur.session import fresh_dir

WORDS = 4
HALVES = 12
JOINED = 2
HUBS = 2

_FACTORS = mixed(np.arange(1, 2 * HALVES * JOINED + 1)) | np.uint64(1)


def half_keys(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The left and right keys of each set, one row for each set and a column for each key; sets are not empty."""
    keys = np.zeros((2 * HALVES, len(starts) - 1), np.uint64)
    for k, factor in enumerate(_FACTORS):
        least = np.minimum.reduceat(mixed_by(hashes, factor), starts[:-1]) if len(starts) > 1 else keys[0]
        keys[k // JOINED] = mixed(keys[k // JOINED] + least + np.uint64(k + 1))
    return keys.T


def mixed_by(hashes: np.ndarray, factor: np.uint64) -> np.ndarray:
    """Another order of the hashes, told by the odd factor."""
    spread = hashes * factor
    return spread ^ (spread >> np.uint64(32))


def _set_hash(hashes: np.ndarray, starts: np.ndarray, way: int) -> pa.Array:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes + np.uint64(way)))])
    return pa.array((total[starts[1:]] - total[starts[:-1]]).view(np.int64))


def sketch(docs: DataFrame) -> DataFrame:
    """Each document's number of shingles, a 128-bit hash of its set, and its half keys (none for an empty set)."""
    names = ["doc_id", "n", "h1", "h2", "keys"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            hashes, starts = shingle_sets(flat_strings(piece["text"]), WORDS)
            size = np.diff(starts)
            found = half_keys(hashes, np.append(starts[:-1][size > 0], len(hashes)))
            ends = np.concatenate([[0], np.cumsum((size > 0) * 2 * HALVES)]).astype(np.int32)
            keys = pa.ListArray.from_arrays(pa.array(ends), pa.array(found.reshape(-1).view(np.int64)))
            both = [_set_hash(hashes, starts, way) for way in (1, 2)]
            yield pa.RecordBatch.from_arrays([piece["doc_id"].cast(pa.int64()), pa.array(size), *both, keys], names=names)

    return in_small_batches(docs).select("doc_id", "text").mapInArrow(run, "doc_id long, n long, h1 long, h2 long, keys array<long>")


def whole_sets(docs: DataFrame) -> DataFrame:
    """Each document's distinct shingles, as hashes, with their number and the hash of the set."""
    names = ["doc_id", "n", "h1", "shingles"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            hashes, starts = shingle_sets(flat_strings(piece["text"]), WORDS)
            sets = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [piece["doc_id"].cast(pa.int64()), pa.array(np.diff(starts)), _set_hash(hashes, starts, 1), sets], names=names)

    return in_small_batches(docs).select("doc_id", "text").mapInArrow(run, "doc_id long, n long, h1 long, shingles array<long>")


def _one_each(rows: DataFrame) -> DataFrame:
    """One row for each doc_id: of several, the one with the most shingles."""
    rest = [c for c in rows.columns if c != "doc_id"]
    return rows.groupBy("doc_id").agg(F.max(F.struct(*rest)).alias("row")).select("doc_id", "row.*")


def _stored(frame: DataFrame, name: str) -> DataFrame:
    folder = fresh_dir(frame.sparkSession, name)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def _crowded(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose key several documents hold, with their number as ``size``."""
    sizes = rows.groupBy(key).agg(F.count("*").alias("size")).where("size > 1")
    return rows.join(sizes.hint("merge"), key)


def tables(sketches: DataFrame) -> DataFrame:
    """Rows (table, doc_id, n, size): the members of every hash table key that several documents share.

    Two documents can only share a pair of half keys whose halves they share, so half keys
    held by one document alone are dropped before any pairs are formed.
    """
    half = sketches.select("doc_id", "n", F.posexplode("keys").alias("at", "key"))
    half = half.select("doc_id", "n", (F.col("at") < HALVES).alias("left"), F.xxhash64("at", "key").alias("half"))
    shared = _crowded(half, "half").groupBy("doc_id", "n").agg(
        F.collect_list(F.when(F.col("left"), F.col("half"))).alias("lefts"),
        F.collect_list(F.when(~F.col("left"), F.col("half"))).alias("rights"))
    paired = shared.select("doc_id", "n", F.explode("lefts").alias("one"), "rights")
    paired = paired.select("doc_id", "n", "one", F.explode("rights").alias("other"))
    return _crowded(paired.select("doc_id", "n", F.xxhash64("one", "other").alias("table")), "table")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    a = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("one")).hint("merge")
    b = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("other")).hint("merge")
    both = F.size(F.array_intersect("one", "other"))
    return pairs.join(a, "a").join(b, "b").where(
        100 * both >= PERCENT * (F.size("one") + F.size("other") - both)).select("a", "b")


def _order(doc_id: str) -> Column:
    """A fixed random number from 0 to 1 for each document; the lowest of a table are its first hubs."""
    return F.pmod(F.xxhash64(F.lit("hub"), doc_id), F.lit(1 << 30)) / F.lit(float(1 << 30))


def _through_hubs(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Rows (node, root) for the documents connected by links to the first hubs of their tables."""
    hub = members.where(_order("doc_id") * F.col("size") < HUBS)
    hub = hub.select("table", F.col("doc_id").alias("hub"), F.col("n").alias("hub_n"))
    near = 100 * F.least("n", "hub_n") >= PERCENT * F.greatest("n", "hub_n")
    pairs = members.join(hub, "table").where((F.col("doc_id") != F.col("hub")) & near).select(
        F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b")).distinct()
    return components(_stored(_confirmed(pairs, sets), "links-to-hubs"))


def _open(members: DataFrame, found: DataFrame) -> DataFrame:
    """The members, with their root, of those tables that hold documents not yet connected."""
    rooted = members.join(found.select(F.col("node").alias("doc_id"), "root").hint("merge"), "doc_id", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "doc_id"))
    several = rooted.groupBy("table").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most")
    return rooted.join(several.select("table").hint("merge"), "table", "left_semi")


def _shared_sets(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """The documents (doc_id, n, root) with those of their shingles that others of them have too.

    A document that shares too few of its shingles has no partner left and goes.
    """
    single = docs.join(sets.hint("merge"), "doc_id").select("doc_id", "n", "root", F.explode("shingles").alias("shingle"))
    shared = _crowded(single, "shingle").groupBy("doc_id", "n", "root").agg(F.collect_list("shingle").alias("shingles"))
    return shared.where(100 * F.size("shingles") >= PERCENT * F.col("n"))


def _linked(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Rows (node, root) for the documents that links between members of a table connect."""
    found = _through_hubs(members, sets)
    members = _stored(_open(members, found), "open-tables")
    docs = _stored(_shared_sets(members.select("doc_id", "n", "root").distinct(), sets), "open-sets")
    members = members.join(docs.select("doc_id").hint("merge"), "doc_id", "left_semi")
    first = members.groupBy("table").agg(F.min("doc_id").alias("b"))
    groups = components(members.join(first.hint("merge"), "table").select(F.col("doc_id").alias("a"), "b").distinct())
    return components(found.select(F.col("node").alias("a"), F.col("root").alias("b")).union(links_in_groups(docs, groups)))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest doc_id reachable by links, ``kept`` tells whether the
    document is that one.  NULL texts and texts without words have no shingles and stay
    alone.  Documents without an id are kept, with a NULL component.  Rows with one
    id are one document, told by the text with the most shingles; each row is answered.  An empty table gives an empty result,
    and other columns are ignored.
    """
    sketches = _stored(sketch(docs), "sketches")
    known = _one_each(sketches.where("n > 0 AND doc_id IS NOT NULL"))
    classes = known.groupBy("n", "h1", "h2").agg(F.min("doc_id").alias("first"))
    classes = _stored(known.drop("keys").join(classes, ["n", "h1", "h2"]).select("doc_id", "first"), "equal-sets")
    # Copies grow with the corpus, so they are never broadcast.
    copies = classes.where("doc_id <> first").select("doc_id").hint("merge")
    members = _stored(tables(known.join(copies, "doc_id", "left_anti")), "hash-tables")
    wanted = members.select("doc_id").distinct().hint("merge")
    sets = _stored(_one_each(whole_sets(docs.join(wanted, "doc_id", "left_semi"))).select("doc_id", "shingles"), "candidate-sets")
    found = _linked(members, sets)
    named = classes.join(found.hint("merge"), F.col("first") == F.col("node"), "left").select(
        "doc_id", F.coalesce("root", "first").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return sketches.join(named.hint("merge"), "doc_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all stored documents that are near duplicates of each other."""
    return near_duplicate_groups(documents(spark, tables_dir))
