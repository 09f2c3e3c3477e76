"""Near-duplicate documents by an exact Jaccard self-join over word shingles, partitioned vertically.

The order of all shingles (by hash) is cut into fragments.  Each fragment gets every
document's shingles in its range and finds those that occur in several documents;
shingles of one document alone, by far the most, go no further.  A document whose
shared shingles over all fragments sum to less than the threshold has no partner.  The
others are grouped through their rarest shingles (a pair above the threshold must share
one of them).  Each document is paired with the first holder of such a shingle, the pair's
overlaps are counted part by part of the order, and summed.  Documents of a group that
these links leave apart are compared in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.blocks import PERCENT, links_in_groups
from larkspur.llm.components import components
from larkspur.llm.fingerprints import text_hashes
from larkspur.llm.texts import (
    BATCH_ROWS, documents, flat_strings, fragments_for, in_small_batches, key_groups, mixed, pieces, shingle_hashes, split_words,
)
from larkspur.session import fresh_dir

WORDS = 5
PARTS = 8
#: Shingles that one fragment holds at most, about; a task needs some 60 bytes for each.
FRAGMENT_SHINGLES = 4_000_000


def shingle_sets(texts: pa.Array, width: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes in ascending order, and where each text's begin.

    Letters A to Z are lowered.  A text with fewer than ``width`` words has one shingle of
    all its words, one without words has none.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    coded = words.dictionary_encode()
    codes = text_hashes(coded.dictionary)[coded.indices.to_numpy()]
    size = np.diff(offsets)
    hashes = shingle_hashes(codes, width)
    # The last words of a text begin no shingle of it.
    inside = np.ones(len(hashes), bool)
    for k in range(1, width):
        last = offsets[1:] - k
        inside[last[(last >= 0) & (last < len(hashes))]] = False
    few = np.flatnonzero((size > 0) & (size < width))
    count = np.maximum(size - width + 1, 0)
    count[few] = 1
    starts = np.concatenate([[0], np.cumsum(count)])
    found = np.empty(starts[-1], np.uint64)
    long = np.ones(len(found), bool)
    long[starts[few]] = False
    found[long] = hashes[inside]
    for i in few:
        found[starts[i]] = _whole_hash(codes[offsets[i] : offsets[i + 1]])
    # Sorting text by text is much faster than sorting all by text and hash.
    for a, b in zip(starts.tolist(), starts[1:].tolist()):
        found[a:b].sort()
    new = np.ones(len(found), bool)
    new[1:] = found[1:] != found[:-1]
    new[starts[:-1][count > 0]] = True
    return found[new], np.concatenate([[0], np.cumsum(new)])[starts]


def _whole_hash(codes: np.ndarray) -> np.uint64:
    return shingle_hashes(codes, len(codes))[0] + np.uint64(len(codes))


def describe_sets(docs: DataFrame) -> DataFrame:
    """Each document's number of shingles and a 128-bit hash of its set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            hashes, starts = shingle_sets(flat_strings(piece["text"]))
            total = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes + np.uint64(k)))]) for k in (1, 2)]
            parts = [pa.array((t[starts[1:]] - t[starts[:-1]]).view(np.int64)) for t in total]
            yield pa.RecordBatch.from_arrays([piece["doc_id"], pa.array(np.diff(starts)), *parts], names=["doc_id", "n", "h1", "h2"])

    return in_small_batches(docs).select("doc_id", "text").mapInArrow(run, "doc_id long, n long, h1 long, h2 long")


def _fragment_rows(docs: DataFrame, fragments: int) -> DataFrame:
    """Every document's shingles, packed by fragment: documents, shingles per document, and the low hash bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            hashes, starts = shingle_sets(flat_strings(piece["text"]))
            ids = piece["doc_id"].to_numpy(zero_copy_only=False).astype(np.int64)
            owner = np.repeat(np.arange(len(ids)), np.diff(starts))
            fragment = ((hashes >> np.uint64(32)) % np.uint64(fragments)).astype(np.min_scalar_type(fragments))
            order = np.argsort(fragment, kind="stable")
            low, owner = hashes.astype("<u4")[order], owner[order]
            cuts = np.searchsorted(fragment[order], np.arange(fragments + 1))
            rows = []
            for f in np.flatnonzero(np.diff(cuts)):
                of = owner[cuts[f] : cuts[f + 1]]
                first = np.flatnonzero(np.diff(of, prepend=-1))
                rows.append((f, ids[of[first]].tobytes(), np.diff(first, append=len(of)).astype("<u4").tobytes(),
                             low[cuts[f] : cuts[f + 1]].tobytes()))
            if rows:
                kinds = pa.int32(), pa.binary(), pa.binary(), pa.binary()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(c), k) for c, k in zip(zip(*rows), kinds)], names=["fragment", "ids", "counts", "low"])

    return docs.select("doc_id", "text").mapInArrow(run, "fragment int, ids binary, counts binary, low binary")


def _unpacked(group: pa.Table, name: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(group[name].to_pylist()), kind)


def _shared(fragments: int):
    """In each fragment, every document's shingles that others have too, with the number of documents.

    They are packed by bucket of documents, so that a fragment gives one row per bucket
    rather than one per document.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in key_groups(batches, ["fragment"]):
            low = _unpacked(group, "low", "<u4")
            docs = np.repeat(_unpacked(group, "ids", "<i8"), _unpacked(group, "counts", "<u4"))
            order = np.argsort(low)
            first = np.flatnonzero(np.diff(low[order].astype(np.int64), prepend=-1))
            often = np.diff(first, append=len(low))
            spread = np.empty(len(low), "<i4")
            spread[order] = np.repeat(often, often)
            keep = np.flatnonzero(spread > 1)
            bucket = (mixed(docs[keep]) % np.uint64(fragments)).astype(np.min_scalar_type(fragments))
            order = np.argsort(bucket, kind="stable")
            keep, cuts = keep[order], np.searchsorted(bucket[order], np.arange(fragments + 1))
            shingles = low[keep].astype("<i8") + (int(group["fragment"][0].as_py()) << 32)
            full = np.flatnonzero(np.diff(cuts))
            packed = [pa.array([c[cuts[b] : cuts[b + 1]].tobytes() for b in full], pa.binary())
                      for c in (docs[keep].astype("<i8"), shingles, spread[keep])]
            yield pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), *packed], names=["bucket", "ids", "shingles", "spread"])

    return run


def _by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shared shingles of all fragments put together, one row per document, from rare to common."""
    for group in key_groups(batches, ["bucket"]):
        docs, shingles = _unpacked(group, "ids", "<i8"), _unpacked(group, "shingles", "<i8")
        order = np.lexsort((shingles, _unpacked(group, "spread", "<i4"), docs))
        docs = docs[order]
        start = np.flatnonzero(np.append(True, docs[1:] != docs[:-1]))
        lists = pa.ListArray.from_arrays(pa.array(np.append(start, len(docs)).astype(np.int32)), pa.array(shingles[order]))
        whole = pa.RecordBatch.from_arrays([pa.array(docs[start]), lists], names=["doc_id", "shingles"])
        for at in range(0, whole.num_rows, BATCH_ROWS):
            yield whole.slice(at, BATCH_ROWS)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's shared shingles, cut at fixed places in the order of all shingles."""
    for batch in batches:
        lists = batch["shingles"]
        shingles = lists.flatten().to_numpy()
        part = (mixed(shingles) % np.uint64(PARTS)).astype(np.int64)
        key = np.repeat(np.arange(batch.num_rows), pc.list_value_length(lists).to_numpy(zero_copy_only=False)) * PARTS + part
        order = np.argsort(key, kind="stable")
        start = np.flatnonzero(np.diff(key[order], prepend=-1))
        full = key[order[start]]
        cut = pa.ListArray.from_arrays(pa.array(np.append(start, len(order)).astype(np.int32)), pa.array(shingles[order]))
        owner = pa.array(full // PARTS)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].take(owner), batch["n"].take(owner), pa.array((full % PARTS).astype(np.int32)), cut],
            names=["doc_id", "n", "part", "shingles"])


def _similar(pairs: DataFrame, whole: DataFrame) -> DataFrame:
    """The pairs (a, b) that link: their overlaps are counted part by part and summed.

    A document in very many pairs is thereby spread over several tasks.
    """
    parts = whole.select("doc_id", "n", "shingles").mapInArrow(_parts, "doc_id long, n long, part int, shingles array<long>")
    a, b = parts.toDF("a", "n", "part", "one").hint("merge"), parts.toDF("b", "m", "part", "other").hint("merge")
    overlap = F.size(F.array_intersect("one", "other"))
    counted = pairs.join(a, "a").join(b, ["b", "part"]).select("a", "b", "n", "m", overlap.alias("both"))
    counted = counted.groupBy("a", "b", "n", "m").agg(F.sum("both").alias("both"))
    return counted.where(100 * F.col("both") >= PERCENT * (F.col("n") + F.col("m") - F.col("both"))).select("a", "b")


def near_duplicates(docs: DataFrame, fragment_shingles: int = FRAGMENT_SHINGLES) -> DataFrame:
    """One row per document: doc_id, ``n_shingles`` and ``component_id``, the smallest doc_id reachable by links.

    Two documents link when their sets' similarity is at least PERCENT.  NULL texts and
    texts without words have no shingles and stay alone.  Documents without an id are
    left alone too, with a NULL component.  Rows with one id count as that one document.
    An empty table gives an empty result, and other columns are ignored.  There are as many
    fragments as it takes for one to hold about ``fragment_shingles``.
    """
    spark = docs.sparkSession
    store = lambda frame, name: (frame.write.parquet(folder := fresh_dir(spark, name)), spark.read.schema(frame.schema).parquet(folder))[1]
    sets = store(describe_sets(docs), "shingle-sets")
    known = sets.where("n > 0 AND doc_id IS NOT NULL")
    classes = known.groupBy("n", "h1", "h2").agg(F.min("doc_id").alias("first"))
    members = store(known.join(classes, ["n", "h1", "h2"]).select("doc_id", "first", "n").distinct(), "shingle-classes")
    # Copies grow with the corpus, so they are never broadcast.
    copies = members.where("doc_id <> first").select("doc_id").distinct().hint("merge")

    fragments = fragments_for(spark, sets.agg(F.sum("n")).first()[0], fragment_shingles)
    originals = docs.select("doc_id", "text").where("doc_id IS NOT NULL").join(copies, "doc_id", "left_anti")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = _fragment_rows(originals, fragments).repartition(tasks, "fragment").sortWithinPartitions("fragment")
    shared = dealt.mapInArrow(_shared(fragments), "bucket int, ids binary, shingles binary, spread binary")
    shared = shared.repartition(tasks, "bucket").sortWithinPartitions("bucket")
    whole = shared.mapInArrow(_by_document, "doc_id long, shingles array<long>")
    whole = whole.join(members.where("doc_id = first").select("doc_id", "n"), "doc_id").withColumn("shared", F.size("shingles"))
    whole = store(whole.where(100 * F.col("shared") >= PERCENT * F.col("n")), "possible-duplicates")
    # In the order from rare to common, shingles of one document alone come first and take up their share of the prefix.
    prefix = F.col("n") - F.ceil(F.col("n") * PERCENT / 100) + 1 - (F.col("n") - F.col("shared"))
    rare = whole.select("doc_id", F.explode(F.slice("shingles", F.lit(1), prefix.cast("int"))).alias("shingle"))
    hubs = rare.groupBy("shingle").agg(F.min("doc_id").alias("hub"))
    near = store(rare.join(hubs, "shingle").where("doc_id <> hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")).distinct(), "hubs")

    # Most groups are connected through one hub for each document; only what is not gets compared in blocks.
    linked = components(_similar(near.groupBy("a").agg(F.min("b").alias("b")), whole))
    rooted = whole.join(linked.withColumnRenamed("node", "doc_id").hint("merge"), "doc_id", "left").select(
        "doc_id", "n", "shingles", F.coalesce("root", "doc_id").alias("root"))
    links = links_in_groups(rooted, components(near))
    found = components(linked.toDF("a", "b").union(links))

    named = members.join(found, F.col("first") == F.col("node"), "left").groupBy("doc_id").agg(
        F.min(F.coalesce("root", "first")).alias("component_id"))
    return sets.join(named, "doc_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all stored documents that are near duplicates of each other."""
    return near_duplicates(documents(spark, tables_dir))
