"""Ranked search of documents by their terms, over an index stratified by document length.

A document's score depends on its length only through a whole number, its normaliser.
The index is cut into shards; in a shard, documents of equal normaliser form a stratum,
and a term's postings in a stratum are ordered by their frequency.  So each pair of
normaliser and frequency has its impact computed once, and the highest frequency of a
term in a stratum bounds what it can add there.  A search visits the strata in the order
of their bounds and stops where no document can enter the best ones any more.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.llm.texts import documents, flat_strings, in_small_batches, pieces, split_words, text_bytes
from larkspur.session import fresh_dir

BEST = 10
#: How much of the normaliser follows the document's length, in percent.
LENGTH_PERCENT = 90
#: Kinds of terms looked up in one pass over the documents; more queries take more passes.
MOST_TERMS = 200_000
#: Postings searched as one shard.
SHARD = 4_000_000

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_byte = np.arange(256, dtype=np.uint8)
#: Each byte of a text as it stands in a term: A to Z lowered, ASCII other than letters and digits as a space.
_IN_TERM = np.where((_byte >= 65) & (_byte <= 90), _byte + 32, _byte)
_IN_TERM[:128][~np.isin(_IN_TERM[:128], np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyz", np.uint8))] = 32


def terms_of(text: Column) -> Column:
    """The terms of a text: its runs of letters, digits and characters beyond ASCII, A to Z lowered."""
    return F.regexp_extract_all(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(TERM), 0)


def _split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of the texts in a row, and where each text's terms start."""
    raw, offsets = text_bytes(texts)
    plain = pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(_IN_TERM[raw])])
    return split_words(plain)


def build_index(docs: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Rows of packed postings for every document; postings are kept for the terms of the vocabulary.

    ``ids`` and ``sizes`` are the documents of a row and how many terms each has in all;
    ``doc`` (a place in ``ids``), ``term`` (a place in the vocabulary) and ``tf`` are its postings.
    """
    terms = pa.array(vocabulary, pa.string())
    names = ["ids", "sizes", "doc", "term", "tf", "found", "df"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            words, offsets = _split_terms(flat_strings(piece["text"]))
            coded = words.dictionary_encode()
            place = pc.fill_null(pc.index_in(coded.dictionary, terms), -1).to_numpy(zero_copy_only=False).astype(np.int64)
            term = place[coded.indices.to_numpy()] if len(words) else np.zeros(0, np.int64)
            doc = np.repeat(np.arange(piece.num_rows), np.diff(offsets))
            pairs, tf = np.unique(doc[term >= 0] * len(terms) + term[term >= 0], return_counts=True)
            doc, term = np.divmod(pairs, max(1, len(terms)))
            found, df = np.unique(term, return_counts=True)
            packed = [a.astype("<i4").tobytes() for a in (doc, term, tf)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([c]) for c in (piece["doc_id"].cast(pa.int64()).to_pylist(), np.diff(offsets), *packed, found, df)], names=names)

    schema = "ids array<long>, sizes array<long>, doc binary, term binary, tf binary, found array<long>, df array<long>"
    return in_small_batches(docs).select("doc_id", "text").mapInArrow(run, schema)


@dataclass
class Shard:
    """Postings ordered by term, stratum and falling frequency, with each run of one term in one stratum."""

    ids: np.ndarray  # by document
    impact: np.ndarray  # by posting
    doc: np.ndarray  # by posting
    starts: np.ndarray  # by run, with the end as last entry
    stratum: np.ndarray  # by run
    runs: np.ndarray  # by term: its first run, with the end as last entry


def stratify(ids: np.ndarray, normaliser: np.ndarray, doc: np.ndarray, term: np.ndarray, tf: np.ndarray, terms: int) -> Shard:
    strata, stratum = np.unique(normaliser, return_inverse=True)
    order = np.lexsort((-tf, stratum[doc], term))
    doc, term, tf = doc[order], term[order], tf[order]
    at = stratum[doc]
    kinds, kind = np.unique(at * (int(tf.max(initial=0)) + 1) + tf, return_inverse=True)
    height, often = np.divmod(kinds, int(tf.max(initial=0)) + 1)
    impact = (1_000_000_000 * often) // (1000 * often + 8 * strata[height])
    first = np.flatnonzero(np.append(True, (term[1:] != term[:-1]) | (at[1:] != at[:-1]))) if len(doc) else np.zeros(0, np.int64)
    return Shard(ids, impact[kind], doc, np.append(first, len(doc)), at[first],
                 np.searchsorted(term[first], np.arange(terms + 1)))


def search(shard: Shard, terms: np.ndarray, weights: np.ndarray, best: list[tuple[int, int]], k: int) -> list[tuple[int, int]]:
    """The ``k`` best of ``best`` and the shard's documents, as (-score, doc_id) in ascending order."""
    runs = np.concatenate([np.arange(shard.runs[t], shard.runs[t + 1]) for t in terms])
    if not len(runs):
        return best
    weight = np.repeat(weights, shard.runs[terms + 1] - shard.runs[terms])
    # A run's first posting has the highest frequency of its stratum.
    strata, place = np.unique(shard.stratum[runs], return_inverse=True)
    bounds = np.zeros(len(strata), np.int64)
    np.add.at(bounds, place, weight * shard.impact[shard.starts[runs]])
    order = np.argsort(-bounds, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    by_visit = np.argsort(rank[place], kind="stable")
    runs, weight, visit = runs[by_visit], weight[by_visit], rank[place][by_visit]
    done, step = 0, 1
    while done < len(order) and not (len(best) == k and bounds[order[done]] < -best[-1][0]):
        a, b = np.searchsorted(visit, [done, done + step])
        size = shard.starts[runs[a:b] + 1] - shard.starts[runs[a:b]]
        postings = np.repeat(shard.starts[runs[a:b]] - np.cumsum(size) + size, size) + np.arange(size.sum())
        docs, at = np.unique(shard.doc[postings], return_inverse=True)
        scores = np.zeros(len(docs), np.int64)
        np.add.at(scores, at, np.repeat(weight[a:b], size) * shard.impact[postings])
        floor = -best[-1][0] if len(best) == k else 1
        good = np.flatnonzero(scores >= floor)
        if len(good) > k:
            good = good[np.lexsort((shard.ids[docs[good]], -scores[good]))[:k]]
        best = sorted(best + [(-int(scores[g]), int(shard.ids[docs[g]])) for g in good])[:k]
        done, step = done + step, 2 * step
    return best


def _shards(batches: Iterator[pa.RecordBatch], documents: int, total: int, terms: int, least: int) -> Iterator[Shard]:
    """The index rows of a task put together until a shard has the ``least`` number of postings."""
    held, count = [], 0

    def built() -> Shard:
        ids, sizes, doc, term, tf = (np.concatenate(c) for c in zip(*held))
        normaliser = 100 - LENGTH_PERCENT + (LENGTH_PERCENT * sizes * documents) // max(1, total)
        return stratify(ids, normaliser, doc, term, tf, terms)

    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1)
            ids, sizes = (row[c].flatten().to_numpy(zero_copy_only=False) for c in ("ids", "sizes"))
            doc, term, tf = (np.frombuffer(row[c][0].as_py(), "<i4").astype(np.int64) for c in ("doc", "term", "tf"))
            held.append((ids, sizes, doc + sum(len(h[0]) for h in held), term, tf))
            count += len(doc)
            if count >= least:
                yield built()
                held, count = [], 0
    if held:
        yield built()


def _search_block(docs: DataFrame, asked: DataFrame, k: int, shard_size: int) -> DataFrame:
    spark = docs.sparkSession
    queries = [(r.item_id, r.terms) for r in asked.groupBy("item_id").agg(F.collect_set("term").alias("terms")).collect()]
    vocabulary = sorted({t for _, terms in queries for t in terms})
    folder = fresh_dir(spark, "term-index")
    index = build_index(docs, vocabulary)
    index.write.parquet(folder)
    index = spark.read.schema(index.schema).parquet(folder)
    size = F.filter("sizes", lambda n: n > 0)
    count, total = index.select(F.size(size).alias("n"), F.aggregate(size, F.lit(0).cast("long"), lambda a, n: a + n).alias("l")).agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("l"), F.lit(0))).first()
    held = index.select(F.explode(F.arrays_zip("found", "df")).alias("t")).groupBy("t.found").agg(F.sum("t.df").alias("df"))
    weight = F.floor(1000 * F.log((F.lit(2.0) * count + 2) / (2 * F.col("df") + 1))).cast("long")
    weights = np.zeros(len(vocabulary), np.int64)
    for term, w in held.select("found", weight).collect():
        weights[term] = w
    places = {t: i for i, t in enumerate(vocabulary)}
    coded = [(item, np.array(sorted(places[t] for t in terms))) for item, terms in queries]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in coded]
        for shard in _shards(batches, count, total, len(weights), shard_size):
            best = [search(shard, terms, weights[terms], b, k) for (_, terms), b in zip(coded, best)]
        rows = [(item, doc_id, -score) for (item, _), found in zip(coded, best) for score, doc_id in found]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=["item_id", "doc_id", "score"])

    packed = index.select("ids", "sizes", "doc", "term", "tf")
    return packed.mapInArrow(run, "item_id long, doc_id long, score long")


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = BEST, shard_size: int = SHARD) -> DataFrame:
    """The ``k`` best documents of each query, as (item_id, rank, doc_id, score), scores above 0 only.

    ``queries`` has item_id and text; rows of one item_id are one query with the terms of
    all of them.  Equal scores rank by ascending doc_id.  Texts that are NULL or hold no
    term find nothing and are never found; rows without an item_id or doc_id are left out.
    Repeated rows of a document are documents of their own.  Other columns are ignored.
    Queries are worked off in blocks of about MOST_TERMS terms, each one pass over all documents.
    """
    spark = docs.sparkSession
    asked = queries.where("item_id IS NOT NULL").select(
        F.col("item_id").cast("long"), F.explode(terms_of(F.col("text"))).alias("term")).distinct()
    blocks = 1 + asked.count() // MOST_TERMS
    known = docs.where("doc_id IS NOT NULL")
    found = None
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block) if blocks > 1 else asked
        rows = _search_block(known, part, k, shard_size)
        found = rows if found is None else found.union(rows)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank all stored documents for each item of the stored benchmark."""
    return ranked_search(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
