"""Document fingerprints that add up over paragraphs (a homomorphic multiset hash).

Each paragraph is hashed to a wide vector, and a document's fingerprint is the sum of
its paragraphs' vectors modulo a power of two.  The sum does not depend on the order of
the paragraphs, and a paragraph is put in or taken out by adding or subtracting its
vector.  The vector has two parts: EXACT lanes hashed from the whole paragraph, which
tell equal multisets from others, and LIKE lanes in which each run of three words adds
or subtracts one, so that the angle between two fingerprints tells how much text they
share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.llm.texts import documents, flat_strings, in_small_batches, mixed, pieces, shingle_hashes, split_words
from larkspur.session import fresh_dir

EXACT = 16  # lanes of 64 bits
LIKE = 512  # lanes of 64 bits, of which the written digest takes the lowest 16
RUN = 3
_RESULTS = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def text_hashes(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    if not len(values):
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(values.to_numpy(zero_copy_only=False), categorize=False).astype(np.uint64)


def fingerprints(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The exact lanes and the likeness lanes of each text.

    Paragraphs are lines; empty lines add nothing.
    """
    n = len(texts)
    lines = pc.split_pattern(texts, "\n")
    flat = lines.flatten()
    owner = np.repeat(np.arange(n), np.diff(lines.offsets.to_numpy()))
    full = pc.greater(pc.binary_length(flat), 0)
    flat, owner = flat.filter(full), owner[full.to_numpy(zero_copy_only=False)]
    exact = np.zeros((n, EXACT), np.uint64)
    seeds = mixed(np.arange(1, EXACT + 1, dtype=np.uint64))
    np.add.at(exact, owner, mixed(text_hashes(flat)[:, None] + seeds))
    words, offsets = split_words(flat)
    coded = words.dictionary_encode()
    codes = text_hashes(coded.dictionary)[coded.indices.to_numpy()]
    # Short lines are padded by their end, so that every line has as many runs as words.
    ends = offsets[1:][np.diff(offsets) > 0]
    padded = np.insert(codes, np.repeat(ends, RUN - 1), np.uint64(0))
    of_line = np.repeat(owner, np.diff(offsets) + (RUN - 1) * (np.diff(offsets) > 0))
    runs = shingle_hashes(padded, RUN)
    real = np.insert(np.ones(len(codes), bool), np.repeat(ends, RUN - 1), False)[: len(runs)]
    runs, of_line = runs[real], of_line[: len(real)][real]
    sign = np.where(runs >> np.uint64(63), 1.0, -1.0)
    like = np.bincount(of_line * LIKE + (runs % np.uint64(LIKE)).astype(np.int64), sign, n * LIKE)
    return exact, like.reshape(n, LIKE).astype(np.int64)


def as_text(exact: np.ndarray, like: np.ndarray) -> list[str]:
    """Fingerprints written in hexadecimal; the likeness lanes are kept as a digest."""
    return [e.tobytes().hex() + hashlib.blake2b(v.tobytes(), digest_size=8).hexdigest() for e, v in zip(exact, like.astype(np.int16))]


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The cosine of two fingerprints' likeness lanes, at least 0; 1 for two without words."""
    one, other = one.astype(np.float32), other.astype(np.float32)
    size = np.linalg.norm(one, axis=1) * np.linalg.norm(other, axis=1)
    both_empty = ~one.any(1) & ~other.any(1)
    return np.where(both_empty, 1.0, np.clip((one * other).sum(1) / np.maximum(size, 1e-9), 0, 1)).astype(float)


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by as many first characters of ``following``."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def compare(texts: pa.Array) -> list[pa.Array]:
    """The results for each text but the last, whose successor is not there."""
    values = texts.to_pylist()
    changed = [edited(a, b) for a, b in zip(values, values[1:])]
    exact, like = fingerprints(texts)
    new_exact, new_like = fingerprints(flat_strings(pa.array(changed, pa.string())))
    return [
        pa.array([len(v) for v in values[:-1]], pa.int64()),
        pa.array([hashlib.sha256(c.encode()).hexdigest() for c in changed], pa.string()),
        pa.array(as_text(exact[:-1], like[:-1]), pa.string()), pa.array(as_text(new_exact, new_like), pa.string()),
        pa.array(likeness(like[:-1], new_like)), pa.array(likeness(like[:-1], like[1:])),
    ]


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, its fingerprint, that of its edited text, and how like both and the next one are.

    The next document is the one with the next smaller doc_id, and for the last one the
    first; the edited text takes its last third from it.  NULL is the empty text, rows
    with one doc_id follow each other by their text, rows without an id come last, and a
    single document follows itself.  An empty table gives an empty result.

    Partitions hold ranges of ids in order.  Only the first and last text of each meet
    those of the neighbouring partitions, in a second small step.
    """
    spark = docs.sparkSession
    names = [f.split()[0] for f in _RESULTS.split(", ")]
    schema = f"doc_id long, {_RESULTS}, part int, edge int, text string"

    def edge(part: int, side: int, doc_id: pa.Scalar, text: str) -> pa.RecordBatch:
        row = [pa.array([doc_id.as_py()], pa.int64())]
        row += [pa.nulls(1, t) for t in (pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())]
        row += [pa.array([part], pa.int32()), pa.array([side], pa.int32()), pa.array([text], pa.string())]
        return pa.RecordBatch.from_arrays(row, names=["doc_id", *names, "part", "edge", "text"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, last = TaskContext.get().partitionId(), None
        for piece in pieces(batches, "text"):
            texts, ids = flat_strings(piece["text"]), piece["doc_id"]
            if last is None:
                yield edge(part, 0, ids[0], texts[0].as_py())
            else:
                texts = flat_strings(pa.concat_arrays([pa.array([last[1]], pa.string()), texts]))
                ids = pa.concat_arrays([pa.array([last[0].as_py()], pa.int64()), ids])
            last = ids[-1], texts[-1].as_py()
            n = len(ids) - 1
            if n:
                none = [pa.nulls(n, pa.int32()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.string())]
                yield pa.RecordBatch.from_arrays([ids[:-1], *compare(texts), *none], names=["doc_id", *names, "part", "edge", "text"])
        if last is not None:
            yield edge(part, 1, *last)

    def join_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                pair = flat_strings(pa.array([batch["text"][i].as_py(), batch["following"][i].as_py()], pa.string()))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(i, 1), *compare(pair)], names=["doc_id", *names])

    stored = fresh_dir(spark, "fingerprints")
    ordered = in_small_batches(docs).select("doc_id", "text").repartitionByRange(F.col("doc_id").desc_nulls_last()).sortWithinPartitions(
        F.col("doc_id").desc_nulls_last(), "text")
    ordered.mapInArrow(run, schema).write.parquet(stored)
    rows = spark.read.schema(schema).parquet(stored)
    in_order = Window.orderBy("part", "edge")  # two rows per partition
    edges = rows.where("edge IS NOT NULL")
    first = F.first("text").over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    met = edges.withColumn("following", F.coalesce(F.lead("text").over(in_order), first)).where("edge = 1")
    closed = met.select("doc_id", "text", "following").mapInArrow(join_edges, f"doc_id long, {_RESULTS}")
    return rows.where("edge IS NULL").select("doc_id", *names).unionByName(closed)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint all stored documents and their edited texts."""
    return fingerprint_documents(documents(spark, tables_dir))
