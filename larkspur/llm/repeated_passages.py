"""Removing passages that occur earlier in the corpus, byte-exact and across all documents.

A byte goes if some string of LENGTH bytes around it also starts earlier: in a document
with a smaller id, or earlier in the same one.  Strings are found in shards that can
each be searched alone.  Every string is filed under the least hash of the short grams in
it, so equal strings are filed alike; neighbouring strings filed under one hash form a
stretch of text.  Hashes that occur once in the corpus drop out, and with them most of the
text.  A stretch equal to an earlier one goes as a whole; this takes only a hash of its
bytes.  The bytes themselves are fetched for distinct stretches that may share strings,
and these are searched, shard by shard, with a suffix array.

A phrase in many documents can bring more distinct stretches under one hash than a task
can sort.  The strings of such a crowded hash are filed again one by one, each under a hash
of all its bytes, so equal strings still meet while the others spread over all shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.repeated_strings import later_strings
from larkspur.llm.texts import documents, flat_strings, fragments_for, in_small_batches, key_groups, mixed, pieces, text_bytes
from larkspur.session import fresh_dir

LENGTH = 100
GRAM = 40  # a multiple of 8; longer ones are shared by chance less often, but make more stretches
SHARD_ROWS = 8_000  # stretches sorted at once, about 1 MB; sorting takes some 100 bytes for each of theirs
HASHED_BYTES = 128 << 10
CROWDED = 10_000  # distinct stretches under one hash that are still searched in one shard
FRAGMENT_BYTES = 64 << 20  # of text; its stretches take a few times that in a task
_BASE = np.uint64(0x9FB21C651E98DF25)
_BACK = np.uint64(pow(0x9FB21C651E98DF25, -1, 1 << 64))
_LISTED = "doc_id long, text_key long, copied boolean, crowded boolean, hashes array<long>, starts array<int>, ends array<int>"
_STRETCH = "hash long, doc_id long, text_key long, start int, bytes binary"


def _contents(data: np.ndarray, first: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each range."""
    powers = np.cumprod(np.full(len(data), _BASE, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data * powers)])
    del powers
    return mixed((sums[ends] - sums[first]) * np.cumprod(np.full(len(data), _BACK, np.uint64))[first])


def stretches(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings whose first gram with the least hash is the same.

    Gives each one's hash, text, first byte, last byte and one, and a hash of its bytes.
    Texts are hashed some at a time, so that what this takes stays in the processor's cache.
    """
    found, before = [], 0
    for part in pieces(iter([pa.RecordBatch.from_arrays([texts], names=["text"])]), "text", HASHED_BYTES):
        hashes, owner, *rest = _stretches(flat_strings(part["text"]))
        found.append((hashes, owner + before, *rest))
        before += part.num_rows
    return tuple(np.concatenate(column) for column in zip(*found)) if found else _stretches(texts)


def _stretches(texts: pa.Array) -> tuple[np.ndarray, ...]:
    data, at = text_bytes(texts)
    count = len(data) - LENGTH + 1
    if count <= 0:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3)), np.zeros(0, np.uint64)
    data = np.ascontiguousarray(data)
    word = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    gram = np.zeros(len(data) - GRAM + 1, np.uint64)
    for k in range(0, GRAM, 8):
        gram = mixed(gram + word[k : k + len(gram)])
    least = gram
    span, grams = 1, LENGTH - GRAM + 1
    while 2 * span <= grams:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < grams:
        least = np.minimum(least[: len(least) - (grams - span)], least[grams - span :])
    owner = np.repeat(np.arange(len(texts)), np.diff(at))
    inside = owner[:count] == owner[LENGTH - 1 :]
    new = np.ones(count, bool)
    new[1:] = (least[1:] != least[:-1]) | (gram[: count - 1] == least[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new & inside)
    ends = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True)) + 1
    ends += LENGTH - 1
    begin = at[owner[first]]
    return least[first], owner[first], first - begin, ends - begin, _contents(data, first, ends)


def _single_strings(piece: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Every string of the listed stretches as a stretch of its own, under the hash of its bytes."""
    data, at = text_bytes(flat_strings(piece["text"]))
    starts, ends = (piece[c].flatten().to_numpy().astype(np.int64) for c in ("starts", "ends"))
    count = ends - starts - LENGTH + 1
    owner = np.repeat(np.repeat(np.arange(piece.num_rows), pc.list_value_length(piece["starts"]).to_numpy()), count)
    start = np.repeat(starts - np.cumsum(count) + count, count) + np.arange(count.sum())
    first = at[owner] + start
    content = _contents(data, first, first + LENGTH)
    return content, owner, start, start + LENGTH, content


def _filed(docs: DataFrame, fragments: int, find: Callable[[pa.RecordBatch], tuple[np.ndarray, ...]]) -> DataFrame:
    """What ``find`` gives, packed by fragment of the hash range: documents, stretches in each, and what describes these."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            hashes, owner, start, end, content = find(piece)
            fragment = ((hashes >> np.uint64(32)) % np.uint64(fragments)).astype(np.int64)
            order = np.argsort(fragment, kind="stable")
            cuts = np.searchsorted(fragment[order], np.arange(fragments + 1))
            ids, keys = (piece[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("doc_id", "text_key"))
            rows = []
            for f in np.flatnonzero(np.diff(cuts)):
                at = order[cuts[f] : cuts[f + 1]]
                first = np.flatnonzero(np.diff(owner[at], prepend=-1))
                of = owner[at[first]]
                packed = [ids[of], keys[of], np.diff(first, append=len(at)).astype("<u4"), hashes[at].astype("<u4"),
                          start[at].astype("<u4"), end[at].astype("<u4"), content[at]]
                rows.append([f, *(p.tobytes() for p in packed)])
            if rows:
                kinds = [pa.int32()] + [pa.binary()] * 7
                yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(zip(*rows), kinds)], names=names)

    names = ["fragment", "ids", "keys", "each", "hashes", "starts", "ends", "contents"]
    packed = in_small_batches(docs).mapInArrow(run, "fragment int, " + ", ".join(f"{n} binary" for n in names[1:]))
    return packed.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "fragment").sortWithinPartitions("fragment")


def _repeated(batches: Iterator[pa.RecordBatch], crowded: int) -> Iterator[pa.RecordBatch]:
    """By document, the stretches that copy an earlier one, and those to be searched.

    To be searched is the first of each kind of equal stretches, if its hash has several
    kinds; with more than ``crowded`` kinds they are marked.
    """
    for group in key_groups(batches, ["fragment"]):
        joined = lambda name, kind: np.frombuffer(b"".join(group[name].to_pylist()), kind)
        hashes, each = joined("hashes", "<u4"), joined("each", "<u4")
        order = np.argsort(hashes, kind="stable")
        often = np.diff(np.flatnonzero(np.diff(hashes[order].astype(np.int64), prepend=-1)), append=len(hashes))
        at = order[np.repeat(often > 1, often)]
        if not len(at):
            continue
        row = np.repeat(np.arange(len(each)), each)
        ids, keys, starts, ends, contents = (joined(n, k) for n, k in (
            ("ids", np.int64), ("keys", np.int64), ("starts", "<u4"), ("ends", "<u4"), ("contents", np.uint64)))
        at = at[np.lexsort((starts[at], ids[row[at]], contents[at], hashes[at]))]
        new_hash = np.diff(hashes[at].astype(np.int64), prepend=-1) != 0
        first = new_hash | np.append(True, contents[at][1:] != contents[at][:-1])
        kinds = np.add.reduceat(first.astype(np.int64), np.flatnonzero(new_hash))[np.cumsum(new_hash) - 1]
        # Repeated rows have their stretches in the same places; those are no copies of each other.
        leader = at[np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))]
        same_place = (ids[row[at]] == ids[row[leader]]) & (starts[at] == starts[leader])
        searched = same_place & (kinds > 1)
        for copied, many, chosen in (
            (True, False, at[~same_place]), (False, False, at[searched & (kinds <= crowded)]), (False, True, at[searched & (kinds > crowded)]),
        ):
            chosen = np.sort(chosen)  # back to the order of documents
            start = np.flatnonzero(np.diff(row[chosen], prepend=-1))
            offsets = pa.array(np.append(start, len(chosen)).astype(np.int32))
            whole = hashes[chosen].astype(np.int64) + (int(group["fragment"][0].as_py()) << 32)
            lists = whole, starts[chosen].astype(np.int32), ends[chosen].astype(np.int32)
            of = row[chosen[start]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[of]), pa.array(keys[of]), pa.array(np.full(len(of), copied)), pa.array(np.full(len(of), many)),
                 *(pa.ListArray.from_arrays(offsets, pa.array(x)) for x in lists)],
                names=["doc_id", "text_key", "copied", "crowded", "hashes", "starts", "ends"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each listed stretch."""
    for batch in batches:
        for i in range(batch.num_rows):
            text = memoryview(batch["text"][i].as_buffer())
            hashes, starts, ends = (batch[c][i].values for c in ("hashes", "starts", "ends"))
            n = len(hashes)
            yield pa.RecordBatch.from_arrays(
                [hashes, pa.array(np.full(n, batch["doc_id"][i].as_py())), pa.array(np.full(n, batch["text_key"][i].as_py())),
                 starts, pa.array([bytes(text[a:b]) for a, b in zip(starts.to_pylist(), ends.to_pylist())], pa.binary())],
                names=["hash", "doc_id", "text_key", "start", "bytes"])


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In each shard of distinct stretches, the strings that start earlier elsewhere, as ranges of bytes."""
    for group in key_groups(batches, ["hash"], SHARD_ROWS):
        ids, keys, starts = (group[c].to_numpy() for c in ("doc_id", "text_key", "start"))
        row, place = later_strings(group["bytes"].combine_chunks(), ids, starts.astype(np.int64), LENGTH)
        if len(row):
            first = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(place, prepend=-2) != 1))
            last = np.append(first[1:], len(row)) - 1
            at = starts[row[first]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[row[first]]), pa.array(keys[row[first]]), pa.array((at + place[first]).astype(np.int32)),
                 pa.array((at + place[last] + LENGTH).astype(np.int32))], names=["doc_id", "text_key", "start", "end"])


def _by_document(listed: DataFrame) -> DataFrame:
    """One row per document with all its listed stretches."""
    return listed.groupBy("doc_id", "text_key").agg(
        *[F.flatten(F.collect_list(c)).alias(c) for c in ("hashes", "starts", "ends")]).hint("merge")  # grows with the corpus


def listed_stretches(docs: DataFrame, crowded: int = CROWDED, fragment_bytes: int = FRAGMENT_BYTES) -> DataFrame:
    """Stretches that copy an earlier one, and those to be searched, of which no hash has more than ``crowded`` kinds.

    Hashes are dealt to as many fragments as it takes for one to describe about ``fragment_bytes`` of text.
    """
    spark = docs.sparkSession
    fragments = fragments_for(spark, docs.agg(F.sum(F.octet_length("text"))).first()[0], fragment_bytes)

    def stored(filed: DataFrame) -> DataFrame:
        folder = fresh_dir(spark, "stretches")
        filed.mapInArrow(partial(_repeated, crowded=crowded), _LISTED).write.option("compression", "zstd").parquet(folder)
        return spark.read.schema(_LISTED).parquet(folder)

    listed = stored(_filed(docs, fragments, lambda piece: stretches(flat_strings(piece["text"]))))
    full = listed.where("crowded")
    if full.isEmpty():
        return listed
    again = docs.join(_by_document(full), ["doc_id", "text_key"])
    return listed.where("NOT crowded").union(stored(_filed(again, fragments, _single_strings)))


def repeated_ranges(docs: DataFrame, crowded: int = CROWDED, fragment_bytes: int = FRAGMENT_BYTES) -> DataFrame:
    """Ranges of bytes to remove: doc_id, text_key, and lists of starts and ends; they may overlap."""
    listed = listed_stretches(docs, crowded, fragment_bytes)
    found = docs.join(_by_document(listed.where("NOT copied")), ["doc_id", "text_key"]).mapInArrow(_cut_out, _STRETCH)
    later = found.repartition("hash").sortWithinPartitions("hash").mapInArrow(_later, "doc_id long, text_key long, start int, end int")
    later = later.select("doc_id", "text_key", F.array("start").alias("starts"), F.array("end").alias("ends"))
    return listed.where("copied").select("doc_id", "text_key", "starts", "ends").union(later)


def remove_repeats(docs: DataFrame, keep: list[str], crowded: int = CROWDED, fragment_bytes: int = FRAGMENT_BYTES) -> DataFrame:
    """The ``keep`` columns of every document, its remaining ``kept`` bytes, ``n_bytes``, ``n_removed`` and ``n_spans``.

    NULL is the empty text.  Rows with one id and one text are the same document and get
    the same result.  Documents without an id are neither searched nor changed.  An empty
    table gives an empty result; kept columns named like a result are replaced.  Hashes with
    more than ``crowded`` distinct stretches are split before the search; see ``listed_stretches``
    for ``fragment_bytes``.
    """
    results = ["kept", "n_bytes", "n_removed", "n_spans"]
    keyed = docs.drop(*results).withColumn("text", F.coalesce("text", F.lit(""))).withColumn("text_key", F.xxhash64("text"))
    searched = keyed.where("doc_id IS NOT NULL").select("doc_id", "text_key", "text")
    ranges = repeated_ranges(searched, crowded, fragment_bytes).groupBy("doc_id", "text_key").agg(
        *[F.flatten(F.collect_list(c)).alias(f"_{c}") for c in ("starts", "ends")]).hint("merge")
    kept = [c for c in keep if c not in results]
    sent = keyed.join(ranges, ["doc_id", "text_key"], "left").select(*kept, F.col("text").alias("_text"), "_starts", "_ends")
    schema = ", ".join([f"`{c}` {sent.schema[c].dataType.simpleString()}" for c in kept]
                       + ["kept binary", "n_bytes long", "n_removed long", "n_spans long"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "_text"):
            rows = [_without(*row) for row in zip(piece["_text"], piece["_starts"], piece["_ends"])]
            kinds = pa.binary(), pa.int64(), pa.int64(), pa.int64()
            yield pa.RecordBatch.from_arrays(
                [piece[c] for c in kept] + [pa.array(list(c), k) for c, k in zip(zip(*rows), kinds)], names=kept + results)

    return sent.mapInArrow(run, schema)


def _without(text: pa.Scalar, starts: pa.Scalar, ends: pa.Scalar) -> tuple[bytes, int, int, int]:
    """The bytes outside all ranges, the size before, the bytes removed and the runs they form."""
    data = np.frombuffer(text.as_buffer(), np.uint8)
    if not starts.is_valid:
        return data.tobytes(), len(data), 0, 0
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, starts.values.to_numpy(), 1)
    np.add.at(change, ends.values.to_numpy(), -1)
    gone = np.cumsum(change[:-1]) > 0
    spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
    return data[~gone].tobytes(), len(data), int(gone.sum()), spans


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove repeated passages from all stored documents and digest what remains."""
    found = remove_repeats(documents(spark, tables_dir).select("doc_id", "text"), ["doc_id"])
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
