"""Quality scores by nearest-neighbour voting in a latent-semantic space.

A text is described by how often each pair of character kinds and each kind of
word repetition occurs in it.  A truncated singular value decomposition of a
labelled sample gives a small latent space.  The sample's vectors are broadcast;
every document is compared with all of them in blocks, and its nearest
neighbours vote with their labels, weighted by cosine similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.texts import (
    documents, flat_strings, fold, labelled, split_words, spread_sample, sums, text_bytes, with_text_columns,
)

SAMPLE = 4000
DIMENSIONS = 32
NEIGHBOURS = 15
WORD_WEIGHT = 4  # three word terms stand beside a thousand pairs
FOLDS, HELD_OUT = 5, 0

_MARKS = " \n.,;:'\"!?#*$%&|<>@()-/+_="
_KINDS = 32
_WORD_TERMS = 3


def _kinds() -> np.ndarray:
    """Each byte's kind: lower case, capital, digit, non-ASCII, other, or one of its own for each mark."""
    kind = np.full(256, 4, np.int64)
    kind[97:123], kind[65:91], kind[48:58], kind[128:] = 0, 1, 2, 3
    for i, mark in enumerate(_MARKS):
        kind[ord(mark)] = 5 + i
    return kind


_KIND = _kinds()


def terms(texts: pa.Array) -> np.ndarray:
    """One row per text: how often each term occurs, in thousandths of the text, on a log scale."""
    data, at = text_bytes(texts)
    n, cells = len(texts), _KINDS * _KINDS
    out = np.zeros((n, cells + _WORD_TERMS), np.float32)
    if len(data):
        kind = _KIND[data]
        text = np.repeat(np.arange(n), np.diff(at))
        pair = (text[1:] * _KINDS + kind[:-1]) * _KINDS + kind[1:]
        pair = pair[text[1:] == text[:-1]]
        out[:, :cells] = np.bincount(pair, minlength=n * cells).reshape(n, cells)
    out[:, :cells] /= np.maximum(np.diff(at), 1)[:, None]
    words, offsets = split_words(texts)
    codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    owner = np.repeat(np.arange(n), np.diff(offsets))
    count = np.maximum(np.diff(offsets), 1)
    same = np.zeros(len(codes), bool)
    same[1:] = (codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1])
    out[:, cells] = sums(same, offsets) / count
    out[:, cells + 1] = np.diff(offsets) < 10
    out[:, cells + 2] = np.diff(offsets) == 0
    out = np.log1p(1000 * out)
    out[:, cells:] *= WORD_WEIGHT
    return out


@dataclass
class Neighbours:
    """A latent space with the labelled vectors in it."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def place(self, rows: np.ndarray) -> np.ndarray:
        latent = rows @ self.projection
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, texts: pa.Array, block: int = 512) -> np.ndarray:
        """The similarity-weighted share of label 1 among each text's nearest neighbours."""
        latent = self.place(terms(texts))
        k = min(NEIGHBOURS, len(self.labels))
        out = np.empty(len(latent))
        for start in range(0, len(latent), block):
            near = latent[start : start + block] @ self.vectors.T
            best = np.argpartition(-near, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(near, best, 1), 0) ** 8 + 1e-9
            out[start : start + block] = (weight * self.labels[best]).sum(1) / weight.sum(1)
        return np.clip(out, 0, 1)


def train(texts: list[str], labels: list[int]) -> Neighbours:
    """Fit the latent space on labelled texts at hand."""
    return fit([terms(flat_strings(pa.array(texts[i : i + 500], pa.string()))) for i in range(0, len(texts), 500)], labels)


def fit(blocks: list[np.ndarray], labels: list[int]) -> Neighbours:
    """Fit the latent space on the terms of labelled texts.  With no text at all every score is 0.5."""
    width = _KINDS * _KINDS + _WORD_TERMS
    if not blocks:
        return Neighbours(np.zeros((width, 1), np.float32), np.zeros((1, 1), np.float32), np.array([0.5]))
    rows = np.concatenate(blocks).reshape(-1, width)
    idf = np.log((1 + len(rows)) / (1 + (rows > 0).sum(0)).astype(np.float32)) + 0.2
    weighted = rows * idf
    values, vectors = np.linalg.eigh(weighted.T @ weighted)
    top = np.argsort(-values)[:DIMENSIONS]
    model = Neighbours((idf[:, None] * vectors[:, top]).astype(np.float32), None, np.asarray(labels, float))
    model.vectors = model.place(rows)
    return model


def score_quality(docs: DataFrame, model: Neighbours) -> DataFrame:
    """One row per document: doc_id and ``score``.

    NULL and empty texts are scored like the empty text.  Repeated rows are scored one
    by one, an empty table gives an empty result, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(
        docs.select("doc_id", "text"), lambda texts: [pa.array(shared.value.score(texts))], "score double", ["doc_id"])


def document_quality_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every stored document; labels of the held-out fold are never learned from."""
    known = labelled(spark, tables_dir, "quality").where(fold(F.col("doc_id"), FOLDS) != HELD_OUT)
    described = lambda texts: [pa.array([row.tobytes() for row in terms(texts)], pa.binary())]
    sample = with_text_columns(spread_sample(known, SAMPLE), described, "terms binary", ["label"]).collect()
    model = fit([np.frombuffer(r.terms, np.float32) for r in sample], [r.label for r in sample])
    scored = score_quality(documents(spark, tables_dir), model)
    return scored.select(
        "doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
