"""Token ids in compact files: canonical length-limited Huffman codes over blocks of documents.

An archive is a folder with two Parquet tables.  ``codes`` gives the bit length of every
id; the code words follow from the lengths alone.  ``blocks`` has one row per block of
whole documents in ascending doc_id order: ``start`` (ids before the block), the
documents' ids and sizes, the packed bits, and the bit offset of every CHECKPOINT-th
id.  Blocks decode independently; within one, all stretches between checkpoints are
decoded side by side with a lookup table.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.llm.texts import chosen, documents, encode_by_word, flat_strings, in_a_row, in_small_batches, pieces
from larkspur.session import fresh_dir

END_ID = 2
MOST_BITS = 16
CHECKPOINT = 256
BLOCK_IDS = 1 << 18
MEMO_WORDS = 400_000
SPACE = "Ġ"  # how byte-level tokens write a space
RAW = "part int, place int, before long, doc_ids array<long>, sizes array<int>, ids binary"
BLOCKS = "start long, doc_ids array<long>, sizes array<int>, checkpoints binary, bits binary"


class WordwiseTokenizer:
    """Encodes texts with a byte-level BPE tokenizer file, each distinct word once.

    Such a tokenizer never merges across the start of a word: a single space after a
    character that is no white space.  Texts with other runs of spaces are encoded whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        #: The place of each word met lately among ``ids``, which has the ids of all of them in a row, and ``size``.
        self.memo: dict[str, int] = {}
        self.ids, self.size = np.zeros(0, np.uint32), np.zeros(0, np.int64)

        vocabulary = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.spaced[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return in_a_row([np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)])

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self.memo) > MEMO_WORDS:
            self.memo, self.ids, self.size = {}, self.ids[:0], self.size[:0]
        memo = self.memo
        if new := [w for w in words if w not in memo]:
            ids, size = self._new(new)
            memo.update(zip(new, range(len(memo), len(memo) + len(new))))
            self.ids, self.size = np.concatenate([self.ids, ids]), np.concatenate([self.size, size])
        ids, total = chosen(self.ids, self.size, np.fromiter(map(memo.__getitem__, words), np.int64, len(words)))
        return ids, np.diff(total)

    def _new(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        spaced = np.array([w.startswith(" ") and len(w) > 1 for w in words], bool)
        ids, size = self._whole([w for w, s in zip(words, spaced) if not s])
        # Words with their space are encoded many at once; each begins where an id starts with a space.
        together = [w for w, s in zip(words, spaced) if s]
        more = self._whole(["".join(together[i : i + 200]) for i in range(0, len(together), 200)])[0]
        sizes = np.diff(np.flatnonzero(self.spaced[more]), append=len(more)) if together else np.zeros(0, np.int64)
        place = np.where(spaced, len(size) + np.cumsum(spaced), np.cumsum(~spaced)) - 1
        ids, total = chosen(np.concatenate([ids, more]), np.concatenate([size, sizes]), place)
        return ids, np.diff(total)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and how many each text has."""
        odd = pc.match_substring_regex(texts, r"[\s\pZ\x{85}\x{0B}\x{1C}-\x{1F}] ").to_numpy(zero_copy_only=False)
        return encode_by_word(texts, odd, False, self._words, self._whole)


_loaded: dict[str, WordwiseTokenizer] = {}


def loaded(path: str) -> WordwiseTokenizer:
    """The tokenizer of a file, loaded once in each Python process."""
    if path not in _loaded:
        _loaded[path] = WordwiseTokenizer(path)
    return _loaded[path]


def tokenised_blocks(docs: DataFrame, path: str, end_id: int = END_ID) -> DataFrame:
    """Blocks of whole documents in ascending doc_id order, with raw ids and an end id after each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, part = loaded(path), TaskContext.get().partitionId()
        place, before, count_held, names, sizes, held = 0, 0, 0, [], [], []

        def block() -> pa.RecordBatch:
            row = {"part": part, "place": place, "before": before, "doc_ids": names, "sizes": sizes,
                   "ids": np.concatenate(held).astype("<u4").tobytes()}
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("part", pa.int32()), ("place", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                ("sizes", pa.list_(pa.int32())), ("ids", pa.binary())]))

        for piece in pieces(batches, "text"):
            ids, count = encoder.encode(flat_strings(piece["text"]))
            ends = np.cumsum(count)
            ids = np.insert(ids, ends, end_id)
            ends = ends + np.arange(1, len(ends) + 1)
            done = 0
            for doc_id, end in zip(piece["doc_id"].to_pylist(), ends):
                names.append(doc_id)
                sizes.append(int(end - done))
                held.append(ids[done:end])
                done = end
                count_held += sizes[-1]
                if count_held >= BLOCK_IDS or len(sizes) >= BLOCK_IDS // 64:
                    yield block()
                    place, before, count_held, names, sizes, held = place + 1, before + count_held, 0, [], [], []
        if names:
            yield block()

    ordered = in_small_batches(docs).select("doc_id", "text").repartitionByRange(F.col("doc_id").asc_nulls_first())
    return ordered.sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text").mapInArrow(run, RAW)


def count_ids(blocks: DataFrame) -> dict[int, int]:
    """How often each id occurs; one row per task and id is shuffled, one per id reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                seen = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"), minlength=len(total))
                seen[: len(total)] += total
                total = seen
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["id", "n"])

    counted = blocks.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return {r.id: r.n for r in counted.collect()}


def code_lengths(counts: np.ndarray, most_bits: int) -> np.ndarray:
    """Optimal code lengths of at most ``most_bits`` bits, by package-merge."""
    n = len(counts)
    if n == 1:
        return np.array([1])
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.int64)
    levels, packages = [], np.zeros(0, np.int64)
    for _ in range(most_bits):
        merged = np.concatenate([leaves, packages])
        rank = np.argsort(merged, kind="stable")
        levels.append(rank < n)
        merged = merged[rank]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(1)
    lengths, wanted = np.zeros(n, np.int64), 2 * n - 2
    for is_leaf in reversed(levels):
        taken = int(is_leaf[:wanted].sum())
        lengths[:taken] += 1
        wanted = 2 * (wanted - taken)
    out = np.zeros(n, np.int64)
    out[order] = lengths
    return out


class HuffmanCode:
    """Canonical code words from the bit length of each id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.ids, self.lengths = np.asarray(ids)[order], np.asarray(lengths)[order]
        self.bits = int(self.lengths.max(initial=1))
        step = 1 << (self.bits - self.lengths)
        first = np.cumsum(step) - step
        size = int(self.ids.max(initial=0)) + 1
        self.word, self.length = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        self.word[self.ids] = first >> (self.bits - self.lengths)
        self.length[self.ids] = self.lengths
        self.symbol = np.zeros(1 << self.bits, np.uint32)
        self.used = np.ones(1 << self.bits, np.uint8)
        self.symbol[: step.sum()] = np.repeat(self.ids, step)
        self.used[: step.sum()] = np.repeat(self.lengths, step)

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The packed bits, first bit highest, and the bit offset of every CHECKPOINT-th id."""
        length = self.length[ids]
        at = np.cumsum(length) - length
        total = int(at[-1] + length[-1])
        word, room = at >> 6, 64 - (at & 63) - length
        value = self.word[ids]
        # What does not fit into its 64-bit word goes on at the top of the next one.
        fits = np.where(room >= 0, value << np.maximum(room, 0).astype(np.uint64), value >> np.maximum(-room, 0).astype(np.uint64))
        first = np.flatnonzero(np.diff(word, prepend=-1))
        out = np.zeros((total >> 6) + 2, np.uint64)
        out[word[first]] = np.bitwise_or.reduceat(fits, first)
        over = np.flatnonzero(room < 0)
        out[word[over] + 1] |= value[over] << (64 + room[over]).astype(np.uint64)
        return out.astype(">u8").tobytes()[: total // 8 + 1], at[::CHECKPOINT].astype("<u8").tobytes()

    def decode(self, bits: bytes, checkpoints: bytes, count: int) -> np.ndarray:
        """The ids again: one step reads the next id after every checkpoint at once."""
        at = np.frombuffer(checkpoints, "<u8").astype(np.int64)
        data = np.frombuffer(bits + bytes(8), np.uint8).astype(np.uint32)
        window = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
        out = np.zeros((CHECKPOINT, len(at)), np.uint32)
        last = len(window) - 1
        for step in range(min(CHECKPOINT, count)):
            peek = (window[np.minimum(at >> 3, last)] << (at & 7).astype(np.uint32)) >> np.uint32(32 - self.bits)
            out[step] = self.symbol[peek]
            at = at + self.used[peek]
        return out.T.reshape(-1)[:count]


def write_archive(docs: DataFrame, folder: str, tokenizer: str) -> None:
    """Tokenise ``docs`` and write them as an archive into the new folder ``folder``.

    A NULL text is empty and gives only the end id.  Documents with one doc_id follow each
    other in the order of their texts, those without an id come first.  An empty table
    gives an archive without blocks.  Other columns are ignored.
    """
    spark = docs.sparkSession
    raw = fresh_dir(spark, "token-blocks")
    tokenised_blocks(docs, tokenizer).write.option("compression", "zstd").parquet(raw)
    blocks = spark.read.parquet(raw)
    counts = count_ids(blocks)
    ids = np.array(sorted(counts), np.int64)
    most = max(MOST_BITS, len(ids).bit_length() + 1)
    lengths = code_lengths(np.array([counts[i] for i in ids]), most) if len(ids) else np.zeros(0, np.int64)
    spark.createDataFrame(pd.DataFrame({"id": ids, "bits": lengths}), "id long, bits long").coalesce(1).write.parquet(f"{folder}/codes")
    code = spark.sparkContext.broadcast(HuffmanCode(ids, lengths))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                packed, marks = code.value.encode(np.frombuffer(row["ids"][0].as_buffer(), "<u4"))
                yield pa.RecordBatch.from_arrays(
                    [row["start"], row["doc_ids"], row["sizes"], pa.array([marks]), pa.array([packed])],
                    names=["start", "doc_ids", "sizes", "checkpoints", "bits"])

    totals = blocks.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    placed = blocks.join(F.broadcast(offsets), "part")  # one row per partition
    placed.select((F.col("offset") + F.col("before")).alias("start"), "doc_ids", "sizes", "ids").mapInArrow(
        run, BLOCKS).write.option("compression", "uncompressed").parquet(f"{folder}/blocks")


def read_archive(spark: SparkSession, folder: str, compute: Callable[[np.ndarray], tuple], fields: str) -> DataFrame:
    """One row per stored document: doc_id, ``start``, ``n_tokens`` and what ``compute`` makes of its ids."""
    codes = spark.read.parquet(f"{folder}/codes").toPandas()
    code = spark.sparkContext.broadcast(HuffmanCode(codes["id"].to_numpy(np.int64), codes["bits"].to_numpy(np.int64)))
    names = ["doc_id", "start", "n_tokens"] + [f.split()[0] for f in fields.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                sizes = batch["sizes"][i].values.to_numpy().astype(np.int64)
                ends = np.cumsum(sizes)
                ids = code.value.decode(batch["bits"][i].as_py(), batch["checkpoints"][i].as_py(), int(ends[-1]))
                made = zip(*(compute(ids[end - size : end]) for size, end in zip(sizes, ends)))
                start = batch["start"][i].as_py() + ends - sizes
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_ids"][i].values, pa.array(start), pa.array(sizes), *(pa.array(list(m)) for m in made)], names=names)

    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")
    return blocks.mapInArrow(run, f"doc_id long, start long, n_tokens long, {fields}")


def checksum(ids: np.ndarray) -> tuple[int]:
    return (zlib.crc32(ids.astype("<u4").tobytes()),)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all stored documents, read the archive back and digest what it returns."""
    folder = fresh_dir(spark, "token-archive")
    write_archive(documents(spark, tables_dir), folder, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_archive(spark, folder, checksum, "ids_crc32 long")
