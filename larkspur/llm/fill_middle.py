"""Fill-in-the-middle rearrangement of documents, held as piece tables.

A document is never copied while it is cut and moved: it is a short list of pieces, each
naming a buffer (the text or the markers) and a range of it.  Cutting splits a piece in
two, an arrangement permutes the pieces, and the inverse permutation brings them back.
Hashes are taken piece by piece; only the finished example is joined into one text.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from larkspur.llm.texts import documents, flat_strings, in_small_batches, pieces

PLAIN, PSM, SPM = "plain", "psm", "spm"
#: The order in which prefix, middle and suffix (0, 1, 2) stand in each form.
ORDERS = {PSM: (0, 2, 1), SPM: (2, 0, 1)}
#: What stands before prefix, middle and suffix.
MARKERS = b"<P>", b"<M>", b"<S>"

FACTS = "n long, form string, prefix_chars long, middle_chars long, output_sha256 string"
NAMES = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "output"]

#: A piece: the buffer it lies in, and the range of bytes it takes there.
Piece = tuple[bytes, int, int]


def _as_bytes(texts: pa.Array) -> list[bytes]:
    return flat_strings(texts).cast(pa.binary()).to_pylist()


def cut(table: Sequence[Piece], at: int) -> list[Piece]:
    """The piece table again, the piece that holds the byte offset ``at`` being split there in two."""
    for k, (buffer, start, stop) in enumerate(table):
        if at <= stop - start:
            return [*table[:k], (buffer, start, start + at), (buffer, start + at, stop), *table[k + 1 :]]
        at -= stop - start
    raise ValueError("the cut lies behind the end")


def arranged(parts: Sequence[Piece], form: str) -> list[Piece]:
    """Prefix, middle and suffix in the order of ``form``, each behind its marker."""
    return [piece for k in ORDERS[form] for piece in ((MARKERS[k], 0, len(MARKERS[k])), parts[k])]


def original(output: bytes, form: str) -> list[Piece]:
    """The document's text as pieces of its rearranged ``output``: the permutation of ``form`` undone."""
    if form == PLAIN:
        return [(output, 0, len(output))]
    order = ORDERS[form]
    starts = [0]
    for k in order[1:]:
        starts.append(output.index(MARKERS[k], starts[-1] + len(MARKERS[k])))
    stops = [*starts[1:], len(output)]
    found = [(output, start + len(MARKERS[k]), stop) for k, start, stop in zip(order, starts, stops)]
    return [found[order.index(k)] for k in range(len(order))]


def joined(table: Sequence[Piece]) -> bytes:
    return b"".join(memoryview(buffer)[start:stop] for buffer, start, stop in table)


def digest(table: Sequence[Piece]) -> str:
    """The sha256 of the text that the pieces stand for, in hexadecimal."""
    total = hashlib.sha256()
    for buffer, start, stop in table:
        total.update(memoryview(buffer)[start:stop])
    return total.hexdigest()


def _characters(piece: Piece) -> int:
    buffer, start, stop = piece
    return int(np.count_nonzero((np.frombuffer(buffer, np.uint8, stop - start, start) & 0xC0) != 0x80))


def rearrange(text: bytes, key: str, rate: int, spm_rate: int) -> tuple[int, str, int | None, int | None, list[Piece]]:
    """Lines, form, characters of prefix and middle, and the pieces of one rearranged document.

    ``key`` alone decides on the cuts, which fall between lines, and on the form.
    """
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    ends = np.concatenate([[0], ends, [len(text)] if not text.endswith(b"\n") and text else []]).astype(np.int64)
    lines = len(ends) - 1
    one, other, chance, way = struct.unpack(">4I", hashlib.sha256(key.encode()).digest()[:16])
    whole = [(text, 0, len(text))]
    if not text or any(m in text for m in MARKERS) or chance % 100 >= rate:
        return lines, PLAIN, None, None, whole
    first, second = sorted((one % (lines + 1), other % (lines + 1)))
    parts = cut(cut(whole, int(ends[second])), int(ends[first]))
    form = SPM if way % 100 < spm_rate else PSM
    return lines, form, _characters(parts[0]), _characters(parts[1]), arranged(parts, form)


def fill_in_middle(docs: DataFrame, seed: int = 7, rate: int = 100, spm_rate: int = 50) -> DataFrame:
    """One row per document: doc_id, ``n`` lines, ``form``, ``prefix_chars``, ``middle_chars``, ``output``, ``output_sha256``.

    ``rate`` percent of the documents are rearranged, ``spm_rate`` percent of those with
    the suffix first.  The cuts follow from ``seed`` and doc_id, so reruns and repeated
    rows agree; a NULL doc_id counts as the empty text.  A text that is NULL or empty, or that
    already holds a marker, stays as it is (form plain).  Other columns are ignored.
    """

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {FACTS}, output string"
    kinds = pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches, "text"):
            rows = []
            for doc_id, text in zip(part["doc_id"].to_pylist(), _as_bytes(part["text"])):
                *facts, table = rearrange(text, f"{seed}:{'' if doc_id is None else doc_id}", rate, spm_rate)
                rows.append((*facts, digest(table), joined(table)))
            *columns, output = [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays([part["doc_id"], *columns, output.cast(pa.string())], names=NAMES)

    return in_small_batches(docs).select("doc_id", "text").mapInArrow(run, schema)


def restore(examples: DataFrame) -> DataFrame:
    """Rearranged documents with ``restored``, the text rebuilt from ``output`` and ``form`` alone, and its sha256."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches, "output"):
            found = [original(output, form) for output, form in zip(_as_bytes(part["output"]), part["form"].to_pylist())]
            texts = pa.array([joined(table) for table in found], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [*part.columns, texts, pa.array([digest(table) for table in found])],
                names=[*part.schema.names, "restored", "restored_sha256"])

    schema = StructType(examples.schema.fields + StructType.fromDDL("restored string, restored_sha256 string").fields)
    return in_small_batches(examples).mapInArrow(run, schema)


def document_middles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rearrange all stored documents and restore each from its output; texts are given as their hashes."""
    return restore(fill_in_middle(documents(spark, tables_dir))).drop("output", "restored")
