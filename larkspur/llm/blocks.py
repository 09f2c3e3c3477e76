"""Comparing all documents of a group that are not yet known to belong together, in pairs of blocks.

A block holds at most about BLOCK documents, so groups may be of any size, and only a
spanning forest of the links found leaves a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.llm.texts import key_groups

PERCENT = 80
BLOCK = 1000
_COLUMNS = 4096
_KEYS = ["root", "one", "other"]


def dealt(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Each group's documents copied to pairs of blocks, so that any two not yet connected meet.

    The group's largest connected part has blocks of its own, which need not meet each other.
    """
    placed = docs.join(groups.select(F.col("node").alias("doc_id"), F.col("root").alias("place")).hint("merge"), "doc_id", "left")
    placed = placed.withColumn("place", F.coalesce("place", "doc_id"))
    parts = placed.groupBy("place", "root").agg(F.count("*").alias("docs"))
    whole = parts.groupBy("place").agg(
        F.max(F.struct("docs", "root")).alias("main"), F.sum("docs").alias("docs"))
    whole = whole.where(F.col("docs") > 1).select(
        "place", F.col("main.root").alias("main"), F.ceil(F.col("main.docs") / BLOCK).cast("int").alias("own"),
        F.ceil((F.col("docs") - F.col("main.docs")) / BLOCK).cast("int").alias("rest"))
    placed = placed.join(whole.hint("merge"), "place").where("rest > 0")
    at = F.xxhash64("doc_id")
    placed = placed.withColumn("block", F.when(F.col("root") == F.col("main"), F.pmod(at, F.col("own"))).otherwise(
        F.col("own") + F.pmod(at, F.col("rest"))).cast("int"))
    others = F.sequence(F.when(F.col("root") == F.col("main"), F.col("own")).otherwise(F.lit(0)), F.col("own") + F.col("rest") - 1)
    placed = placed.select("doc_id", "n", "shingles", F.col("place").alias("root"), "block", F.explode(others).alias("with"))
    return placed.select("root", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("other"), "doc_id", "n", "shingles")


def block_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A spanning forest of the links in each pair of blocks."""
    for group in key_groups(batches, _KEYS):
        ids, sizes = group["doc_id"].to_numpy(), group["n"].to_numpy()
        lists = group["shingles"].combine_chunks()
        count = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
        owner, kinds = np.repeat(np.arange(len(ids)), count), np.unique(lists.flatten().to_numpy(), return_inverse=True)[1]
        order = np.argsort(kinds, kind="stable")
        owner, kinds = owner[order], kinds[order]
        both = np.zeros((len(ids), len(ids)), np.float32)
        for start in range(0, int(kinds[-1]) + 1 if len(kinds) else 0, _COLUMNS):
            a, b = np.searchsorted(kinds, [start, start + _COLUMNS])
            part = np.zeros((len(ids), min(_COLUMNS, int(kinds[-1]) + 1 - start)), np.float32)
            part[owner[a:b], kinds[a:b] - start] = 1
            both += part @ part.T
        linked = 100 * both >= PERCENT * (sizes[:, None] + sizes[None, :] - both)
        left, pairs = np.ones(len(ids), bool), []
        for root in range(len(ids)):
            reached = [root] if left[root] else []
            left[root] = False
            while reached:
                at = reached.pop()
                new = np.flatnonzero(linked[at] & left)
                left[new] = False
                reached += new.tolist()
                pairs += [(ids[at], ids[i]) for i in new]
        if pairs:
            a, b = zip(*pairs)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def links_in_groups(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Links (a, b) that connect whatever is similar within each of ``groups`` (node, root).

    ``docs`` has doc_id, n (all shingles), shingles (those that others have too) and root,
    which tells the documents known to be connected.
    """
    return dealt(docs, groups).repartition(*_KEYS).sortWithinPartitions(*_KEYS).mapInArrow(block_links, "a long, b long")
