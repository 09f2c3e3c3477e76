"""Language identification with a convolutional network over bytes.

The network embeds each byte, applies filters of several widths, takes each
filter's maximum over a window of fixed length, and ends in a softmax over the
languages.  It is trained in numpy on labelled text.  A document is read in
whole, window by window; the windows' log-probabilities are summed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.texts import documents, fold, spread_sample, text_bytes, with_text_columns

UNKNOWN = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDING = 8
SAMPLE = 4000
FOLDS, HELD_OUT = 4, 2


@dataclass
class ByteNetwork:
    """Byte embeddings, one matrix with the filters of all widths, and the softmax layer."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each window's patches, and each filter's maximum with its position."""
        n, span = len(windows), max(WIDTHS)
        steps = windows.shape[1] - span + 1
        embedded = self.embedding[windows].reshape(n, -1)
        shape, strides = (n, steps, span * EMBEDDING), (embedded.strides[0], EMBEDDING * 4, 4)
        patches = np.ascontiguousarray(np.lib.stride_tricks.as_strided(embedded, shape, strides))
        found = (patches.reshape(n * steps, -1) @ self.filters).reshape(n, steps, -1)
        return patches, found.max(1), found

    def log_odds(self, windows: np.ndarray) -> np.ndarray:
        """The log-probability of each language for each window."""
        best = np.maximum(self.pooled(windows)[1] + self.bias, 0)
        scores = best @ self.output + self.output_bias
        scores -= scores.max(1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(1, keepdims=True))

    def predict(self, texts: pa.Array, block: int = 256) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest language of each text (its index) and its probability."""
        windows, owner = cut_windows(texts)
        total = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(windows), block):
            found = self.log_odds(windows[start : start + block])
            for k in range(found.shape[1]):
                total[:, k] += np.bincount(owner[start : start + block], found[:, k], len(texts))
        total -= total.max(1, keepdims=True)
        share = np.exp(total)
        share /= share.sum(1, keepdims=True)
        return share.argmax(1), share.max(1)


def cut_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into windows of WINDOW bytes, the last one filled up with zeros, and each window's text."""
    data, at = text_bytes(texts)
    size = np.diff(at)
    count = -(-size // WINDOW)
    owner = np.repeat(np.arange(len(size)), count)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    start = at[:-1][owner] + place * WINDOW
    index = start[:, None] + np.arange(WINDOW)
    inside = index < at[1:][owner][:, None]
    return np.where(inside, np.append(data, 0)[np.minimum(index, len(data))], 0).astype(np.uint8), owner


def _mask() -> np.ndarray:
    """Filters of a width see only the first bytes of a patch."""
    mask = np.zeros((max(WIDTHS) * EMBEDDING, len(WIDTHS) * FILTERS), np.float32)
    for i, width in enumerate(WIDTHS):
        mask[: width * EMBEDDING, i * FILTERS : (i + 1) * FILTERS] = 1
    return mask


def train(texts: list[str], languages: list[str], epochs: int = 6, batch: int = 64, rate: float = 0.01) -> ByteNetwork:
    """Fit the network with Adam.  Without labelled text it knows no language but UNKNOWN."""
    names = sorted(set(languages)) or [UNKNOWN]
    random = np.random.default_rng(7)
    normal = lambda *shape: (random.standard_normal(shape) * 0.3).astype(np.float32)
    mask = _mask()
    net = ByteNetwork(names, normal(256, EMBEDDING), normal(*mask.shape) * mask, np.zeros(mask.shape[1], np.float32),
                      normal(mask.shape[1], len(names)), np.zeros(len(names), np.float32))
    if len(names) < 2:
        return net
    windows, owner = cut_windows(pa.array(texts, pa.string()))
    wanted = np.array([names.index(x) for x in languages])[owner]
    weight = 1 / np.bincount(wanted, minlength=len(names)).clip(1)
    weight = (weight / weight.mean())[wanted].astype(np.float32)
    parameters = [net.embedding, net.filters, net.bias, net.output, net.output_bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(windows))
        for start in range(0, len(order), batch):
            rows = order[start : start + batch]
            step += 1
            for p, g, (m, v) in zip(parameters, _gradients(net, windows[rows], wanted[rows], weight[rows], mask), moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def _gradients(net: ByteNetwork, windows: np.ndarray, wanted: np.ndarray, weight: np.ndarray, mask: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy; through the pooling they reach only each filter's best patch."""
    patches, best, found = net.pooled(windows)
    n, width = best.shape
    peak = found.argmax(1)
    active = np.maximum(best + net.bias, 0)
    scores = active @ net.output + net.output_bias
    share = np.exp(scores - scores.max(1, keepdims=True))
    share /= share.sum(1, keepdims=True)
    share[np.arange(n), wanted] -= 1
    share *= weight[:, None] / n
    back = (share @ net.output.T) * (active > 0)
    chosen = patches[np.arange(n)[:, None], peak]
    filters = np.einsum("nfe,nf->ef", chosen, back) * mask
    spread = np.einsum("ef,nf->nfe", net.filters, back).reshape(n, width, max(WIDTHS), EMBEDDING)
    seen = windows[np.arange(n)[:, None, None], peak[:, :, None] + np.arange(max(WIDTHS))]
    embedding = np.zeros_like(net.embedding)
    np.add.at(embedding, seen.ravel(), spread.reshape(-1, EMBEDDING))
    return [embedding, filters, back.sum(0), active.T @ share, share.sum(0)]


def predict_language(docs: DataFrame, net: ByteNetwork, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every document, its likeliest language ``lang_pred`` and that one's probability ``score``.

    A NULL text, an empty one, or one without a letter gets UNKNOWN with score 0.
    Kept columns named like the two results are replaced.  Repeated rows are read one by
    one, and an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def compute(texts: pa.Array) -> list[pa.Array]:
        best, share = shared.value.predict(texts)
        letters = pc.match_substring_regex(texts, r"\pL")
        names = pa.array(shared.value.languages, pa.string()).take(pa.array(best))
        return [pc.if_else(letters, names, UNKNOWN), pc.if_else(letters, pa.array(share), 0.0)]

    return with_text_columns(docs, compute, "lang_pred string, score double", keep)


def fit_languages(docs: DataFrame) -> ByteNetwork:
    """Train on a bounded, spread sample of the documents with a language, one stretch of each.

    The held-out fold is never learned from.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & (fold(F.col("doc_id"), FOLDS) != HELD_OUT))
    start = 1 + F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - 2 * WINDOW, F.lit(1)))
    sample = spread_sample(known.select("doc_id", "text", "lang"), SAMPLE)
    rows = sample.select(F.substring("text", start.cast("int"), F.lit(2 * WINDOW)).alias("text"), "lang").collect()
    return train([r.text for r in rows], [r.lang for r in rows])


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every stored document."""
    docs = documents(spark, tables_dir)
    found = predict_language(docs.select("doc_id", "text"), fit_languages(docs))
    return found.select("doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "lang_pred", "score")
