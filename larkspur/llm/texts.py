"""Shared steps of the text operators: Arrow passes over a text column, word splitting, labelled samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Text bytes handled at once in a Python worker; a longer text is handled alone.
PIECE_BYTES = 2 << 20


#: Rows that Spark hands to a Python worker at once; texts may be long.
BATCH_ROWS = 1000

#: How finely a sample's share of all rows is told: in steps, each cut again.
STEPS, FINE_STEPS = 1_000_000, 1 << 40


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, with the session set to hand its rows to Python workers in small batches."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return docs


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def labelled(spark: SparkSession, tables_dir: str, label: str) -> DataFrame:
    """Rows of (doc_id, text, label) with a known 0/1 label; repeated label rows count once."""
    labels = (
        spark.read.parquet(f"{tables_dir}/labels.parquet")
        .where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max(label).alias("label"))
    )
    return documents(spark, tables_dir).select("doc_id", "text").join(labels, "doc_id")


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: the crc32 of its id written as text, modulo the number of folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def spread_sample(rows: DataFrame, size: int) -> DataFrame:
    """About ``size`` rows, the same ones on every run: those whose id hash falls below a cutoff."""
    total = rows.count()
    if total <= size:
        return rows
    # Two hashes tell a row's place, one coarse and one within its step, so that any table leaves a sample.
    coarse, fine = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(steps)) for seed, steps in (("sample", STEPS), ("finer", FINE_STEPS)))
    return rows.where(coarse * FINE_STEPS + fine < size * STEPS * FINE_STEPS // total)


def pieces(batches: Iterator[pa.RecordBatch], column: str, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches again, cut so that ``column`` holds about ``most`` bytes at once."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = size[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(size, done + most, side="right")))
            yield batch.slice(start, end - start)
            start = end
    # Python processes wait for further tasks; what this one no longer needs goes back to the machine.
    pa.default_memory_pool().release_unused()


def with_text_columns(
    docs: DataFrame, compute: Callable[[pa.Array], Sequence[pa.Array]], fields: str, keep: Sequence[str]
) -> DataFrame:
    """The ``keep`` columns of ``docs`` plus the columns that ``compute`` derives from the column ``text``.

    ``compute`` gets the texts of some rows, NULL as the empty text, and returns one
    array for each of ``fields`` (a DDL string).  A kept column whose name is also in
    ``fields`` is replaced.
    """
    added = StructType.fromDDL(fields)
    kept = [c for c in keep if c not in added.names]
    sent = docs.select(*kept) if "text" in kept else docs.select(*kept, "text")
    schema = StructType([sent.schema[c] for c in kept] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            new = compute(flat_strings(piece["text"]))
            yield pa.RecordBatch.from_arrays([piece[c] for c in kept] + list(new), names=schema.names)

    return in_small_batches(sent).mapInArrow(run, schema)


def key_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str], least: int = 1) -> Iterator[pa.Table]:
    """The rows of each key as one table; the input holds the rows of a key one after the other.

    Small keys are put together until a table has ``least`` rows; no key is ever split.
    """
    held: list[pa.RecordBatch] = []
    key, count = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch[k].to_numpy(zero_copy_only=False) for k in keys]
        new = np.zeros(batch.num_rows - 1, bool)
        for c in columns:
            new |= c[1:] != c[:-1]
        ends = np.append(np.flatnonzero(new) + 1, batch.num_rows)
        start = 0
        while start < batch.num_rows:
            if count >= least and tuple(c[start] for c in columns) != key:
                yield pa.Table.from_batches(held)
                held, count = [], 0
            end = int(ends[np.searchsorted(ends, max(start + 1, min(start + least - count, batch.num_rows)))])
            key = tuple(c[end - 1] for c in columns)
            held.append(batch.slice(start, end - start))
            start, count = end, count + end - start
    if held:
        yield pa.Table.from_batches(held)
    held = []
    pa.default_memory_pool().release_unused()


def fragments_for(spark: SparkSession, size: int | None, each: int) -> int:
    """Into how many fragments to cut something of ``size`` so that one holds about ``each``; one for each shuffle task at least.

    A task may get several fragments and handles them one after the other.
    """
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-(size or 0) // each))


def flat_strings(texts: pa.Array) -> pa.Array:
    """The texts without NULLs, in buffers that start at their own first byte."""
    return pa.concat_arrays([pc.fill_null(texts, "").cast(pa.string()), pa.array([], pa.string())])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in one array, and where each text starts (with the end as last entry)."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words (runs without ASCII white space) in one array, and where each text's words start."""
    parts = pc.ascii_split_whitespace(texts)
    flat = parts.flatten()
    offsets = parts.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0]
    full = pc.greater(pc.binary_length(flat), 0)
    before = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    return flat.filter(full), before[offsets]


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the values of each range between neighbouring offsets, 0 for empty ranges."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64 if values.dtype.kind in "biu" else np.float64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def mixed(values: np.ndarray) -> np.ndarray:
    """Well spread 64-bit hashes of 64-bit values (the splitmix64 finaliser)."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash for each run of ``width`` neighbouring codes."""
    n = len(codes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = mixed(out + codes[k : k + n].astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)) if k == 0 else \
            out * np.uint64(0x9FB21C651E98DF25) + codes[k : k + n].astype(np.uint64)
    return mixed(out)


def encode_by_word(
    texts: pa.Array, odd: np.ndarray, prefix_first: bool, words: Callable, whole: Callable
) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the texts in a row and how many each text has, each distinct word being encoded once.

    Words are cut at single spaces, and a space stands before each but the first (before
    the first one too with ``prefix_first``).  ``words`` and ``whole`` turn lists of strings
    into all their ids in a row and how many each has; the texts marked ``odd`` are encoded by ``whole``.
    """
    parts = pc.split_pattern(pc.if_else(pa.array(odd, pa.bool_()), "", texts), " ")
    first = parts.offsets.to_numpy()[:-1] - parts.offsets[0].as_py()
    coded = parts.flatten().dictionary_encode()
    code = coded.indices.to_numpy().astype(np.int64) * 2 + 1
    if not prefix_first:
        code[first] -= 1
    seen = np.zeros(2 * len(coded.dictionary), bool)
    seen[code] = True
    used, code = np.flatnonzero(seen), (np.cumsum(seen) - 1)[code]
    plain = coded.dictionary.take(pa.array(used // 2))
    found = words(pc.if_else(pa.array(used % 2 == 1), pc.binary_join_element_wise(" ", plain, ""), plain).to_pylist())
    # An odd text stands here as one empty word; it takes the ids of its whole text instead.
    at = np.flatnonzero(odd)
    code[first[at]] = len(found[1]) + np.arange(len(at))
    ids, total = chosen(*map(np.concatenate, zip(found, whole(texts.take(pa.array(at)).to_pylist()))), code)
    return ids, np.diff(total[np.append(first, len(code))])


def in_a_row(arrays: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All arrays as one, and the size of each."""
    return np.concatenate(arrays) if arrays else np.zeros(0, np.uint32), np.array([len(a) for a in arrays], np.int64)


def chosen(flat: np.ndarray, size: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of arrays in a row, those that ``code`` names, one after the other, and where each begins (with the end as last entry)."""
    taken = size[code]
    total = np.concatenate([[0], np.cumsum(taken)])
    start = (np.cumsum(size) - size)[code] - total[:-1]
    return flat[np.repeat(start, taken) + np.arange(total[-1])], total
