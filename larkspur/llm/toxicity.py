"""Toxic spans by a linear-chain conditional random field.

Labels say which documents are toxic, not which words.  Words and word stems that
occur in toxic documents far beyond chance mark the tokens to learn from.  A
two-state chain over the words is then trained; forward-backward marginals give each
word's probability of being toxic, the offending spans, and the document's score.

Most words carry no feature and share one transition matrix.  Runs of them are
crossed by a matrix power, so inference only steps through the marked words.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.fingerprints import text_hashes
from larkspur.llm.texts import (
    documents, flat_strings, fold, in_small_batches, labelled, pieces, shingle_hashes, split_words, spread_sample, with_text_columns,
)
from larkspur.session import fresh_dir

SAMPLE = 8000
STEM = 5
SEGMENT = 40
BATCH = 3000  # kinds of segments in one step of the fit
FOLDS, HELD_OUT = 5, 0
SPANS = "array<struct<start:int,end:int,probability:double>>"
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_TRIM = ".,;:!?\"'()[]{}#*$%&|<>"


def normal_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words in lower case without marks around them, each word's place in that list, and text starts."""
    words, offsets = split_words(texts)
    coded = words.dictionary_encode()
    plain = pc.utf8_trim(pc.utf8_lower(coded.dictionary), _TRIM)
    return plain, coded.indices.to_numpy().astype(np.int64), offsets


@dataclass
class ToxicChain:
    """Marked words and stems with their weights, the chain's other weights, and the scale of document scores."""

    words: list[str] = field(default_factory=list)
    stems: list[str] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    chain: np.ndarray = field(default_factory=lambda: np.array([-3.0, -3.0, 0.0, 0.0]))
    scale: tuple[float, float] = (0.0, -3.0)

    def features(self, plain: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For each distinct word its number among the words and among the stems, -1 for none."""
        find = lambda values, known: pc.fill_null(pc.index_in(values, pa.array(known, pa.string())), -1).to_numpy(zero_copy_only=False)
        stems = pc.utf8_slice_codeunits(plain, 0, STEM)
        return find(plain, self.words), find(stems, self.stems)

    def emissions(self, plain: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For each distinct word whether it is marked, and what speaks for toxic over clean."""
        word, stem = self.features(plain)
        padded = np.append(self.weights, 0.0)
        total = self.chain[0] + padded[np.where(word >= 0, word, -1)] + padded[np.where(stem >= 0, len(self.words) + stem, -1)]
        return (word >= 0) | (stem >= 0), total

    def moves(self) -> np.ndarray:
        """Transition factors from clean or toxic to clean or toxic."""
        return np.exp(np.array([[0.0, self.chain[1]], [self.chain[2], self.chain[3]]]))

    def marginals(self, emission: np.ndarray, gap: np.ndarray, starts: np.ndarray, tail: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each marked word's probability of being toxic, and for each text the expected count over its marked words.

        ``emission`` and ``gap`` (plain words before it) describe the marked words of all
        texts in a row, ``starts`` where each text begins among them, ``tail`` the plain
        words after the last one.
        """
        moves = self.moves()
        plain = moves * np.array([1.0, np.exp(self.chain[0])])
        count = np.diff(starts)
        order = np.argsort(-count, kind="stable")
        steps = int(count.max()) if len(count) else 0
        factor = np.stack([np.ones_like(emission), np.exp(np.minimum(emission, 50))], 1)
        forward = np.zeros((len(emission), 2))
        state = np.tile([1.0, 0.0], (len(count), 1))
        live = np.searchsorted(-count[order], -np.arange(steps), side="left")
        for t in range(steps):
            rows = order[: live[t]]
            at = starts[rows] + t
            state[rows] = _unit(_cross(state[rows], plain, gap[at]) @ moves * factor[at])
            forward[at] = state[rows]
        back = _cross(np.ones((len(count), 2)), plain.T, tail)
        toxic = np.zeros(len(emission))
        for t in range(steps - 1, -1, -1):
            rows = order[: live[t]]
            at = starts[rows] + t
            both = _unit(forward[at] * back[rows])
            toxic[at] = both[:, 1]
            back[rows] = _unit(_cross(_unit((back[rows] * factor[at]) @ moves.T), plain.T, gap[at]))
        total = np.concatenate([[0], np.cumsum(toxic)])
        return toxic, total[starts[1:]] - total[starts[:-1]]

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Marked words' places in their text, their toxic probabilities, text starts among them, and expected counts."""
        plain, codes, offsets = normal_words(texts)
        marked, emission = self.emissions(plain)
        at = np.flatnonzero(marked[codes])
        starts = np.searchsorted(at, offsets)
        owner = np.repeat(np.arange(len(texts)), np.diff(starts))
        place = at - offsets[owner]
        gap = np.diff(place, prepend=-1) - 1
        first = starts[:-1][np.diff(starts) > 0]
        gap[first] = place[first]
        tail = np.diff(offsets).copy()
        last = starts[1:][np.diff(starts) > 0] - 1
        tail[owner[last]] -= place[last] + 1
        toxic, expected = self.marginals(emission[codes[at]], gap, starts, tail)
        return place, toxic, starts, expected

    def score(self, texts: pa.Array) -> list[pa.Array]:
        """Document scores and toxic spans in code points."""
        place, toxic, starts, expected = self.read(texts)
        score = 1 / (1 + np.exp(-(self.scale[0] * np.log1p(20 * expected) + self.scale[1])))
        spans: list[list[dict]] = [[] for _ in range(len(texts))]
        for i in np.unique(np.searchsorted(starts, np.flatnonzero(toxic >= 0.5), side="right") - 1):
            wanted = {int(place[k]): float(toxic[k]) for k in range(starts[i], starts[i + 1]) if toxic[k] >= 0.5}
            for n, match in enumerate(_WORD.finditer(texts[int(i)].as_py())):
                if n in wanted:
                    spans[i].append({"start": match.start(), "end": match.end(), "probability": wanted[n]})
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]))
        return [pa.array(score), pa.array(spans, kind)]


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(rows.sum(1, keepdims=True), 1e-300)


def _cross(rows: np.ndarray, step: np.ndarray, times: np.ndarray) -> np.ndarray:
    """``rows`` times ``step`` to the power ``times`` (one power a row), up to a factor."""
    values, vectors = np.linalg.eig(step)
    largest = values.argmax()
    power = (values[None, :] / values[largest]) ** times[:, None]
    return np.maximum((rows @ vectors * power) @ np.linalg.inv(vectors), 1e-300)


def word_counts(sample: DataFrame) -> DataFrame:
    """How often each word stands ``inside`` and ``outside`` toxic texts.

    Copies would make all their words look toxic, so a word counts once for each pair of
    neighbours on either side.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            plain, codes, offsets = normal_words(flat_strings(piece["text"]))
            owner = np.repeat(np.arange(piece.num_rows), np.diff(offsets))
            toxic = piece["label"].to_numpy(zero_copy_only=False)[owner] == 1
            padded = np.insert(text_hashes(plain)[codes], offsets, np.uint64(0))
            around = shingle_hashes(padded, 3)[np.arange(len(codes)) + owner] ^ toxic.astype(np.uint64)
            around, single = np.unique(around, return_index=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(around.view(np.int64)), plain.take(pa.array(codes[single])), pa.array(toxic[single])], names=["around", "word", "toxic"])

    single = in_small_batches(sample).mapInArrow(run, "around long, word string, toxic boolean").distinct()
    return single.groupBy("word").agg(F.count_if("toxic").alias("inside"), F.count_if(~F.col("toxic")).alias("outside"))


def beyond_chance(counts: DataFrame) -> list[str]:
    """The words that stand in toxic texts so often that chance would not give one such word."""
    size, within, without = counts.agg(F.count("*"), F.sum("inside"), F.sum("outside")).first()
    if not size:
        return []
    share = max(within / (within + without), 1e-3)
    inside = F.col("inside")
    rare = inside * math.log(share) + math.log(size) < math.log(0.01)
    often = inside * (1 - share) > 20 * share * F.greatest(F.col("outside").cast("double"), F.lit(0.5))
    return sorted(r.word for r in counts.where(rare & often).select("word").collect())


def segment_kinds(sample: DataFrame, model: ToxicChain) -> DataFrame:
    """The texts in segments of SEGMENT words: each ``kind`` of segment and how many ``times`` it occurs.

    A kind lists the marked words: place, number among the words and among the stems, and
    whether the text is toxic, as 32-bit integers.
    """
    shared = sample.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            plain, codes, offsets = normal_words(flat_strings(piece["text"]))
            word, stem = (x[codes] for x in shared.value.features(plain))
            at = np.flatnonzero((word >= 0) | (stem >= 0))
            owner = np.searchsorted(offsets, at, side="right") - 1
            toxic = piece["label"].to_numpy(zero_copy_only=False)[owner] == 1
            count = -(-np.diff(offsets) // SEGMENT)
            place = at - offsets[owner]
            cuts = np.flatnonzero(np.diff((np.cumsum(count) - count)[owner] + place // SEGMENT, prepend=-1))
            marks = np.stack([place % SEGMENT, word[at], stem[at], toxic], 1).astype("<i4")
            kinds = Counter(marks[a:b].tobytes() for a, b in zip(cuts, np.append(cuts[1:], len(at))))
            kinds[b""] = int(count.sum()) - len(cuts)
            yield pa.RecordBatch.from_arrays([pa.array(list(kinds), pa.binary()), pa.array(list(kinds.values()), pa.int64())], names=["kind", "times"])

    return in_small_batches(sample).mapInArrow(run, "kind binary, times long").groupBy("kind").agg(F.sum("times").alias("times"))


def fit(sample: DataFrame) -> ToxicChain:
    """Fit the chain on rows of (text, label).  Without toxic and clean examples nothing is marked and every score is low.

    Texts are read whole, where they are stored; only marked words, kinds of segments and
    one number a text are collected.
    """
    spark, model = sample.sparkSession, ToxicChain()

    def stored(rows: DataFrame, name: str) -> DataFrame:
        folder = fresh_dir(spark, name)
        rows.write.parquet(folder)
        return spark.read.schema(rows.schema).parquet(folder)

    sample = stored(sample.select("text", "label"), "toxic-sample")
    if sample.select("label").distinct().count() < 2:
        return model
    counts = stored(word_counts(sample), "toxic-words")
    stems = counts.groupBy(F.substring("word", 1, STEM).alias("word")).agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
    model.words = [w for w in beyond_chance(counts) if w]
    model.stems = [w for w in beyond_chance(stems) if len(w) == STEM]
    model.weights = np.zeros(len(model.words) + len(model.stems))
    kinds = sorted((bytes(r.kind), r.times) for r in segment_kinds(sample, model).collect())
    _fit_chain(model, [k for k, _ in kinds if k], np.array([n for k, n in kinds if k], float), sum(n for k, n in kinds if not k))
    shared = spark.sparkContext.broadcast(model)
    read = with_text_columns(sample, lambda texts: [pa.array(shared.value.read(texts)[3])], "expected double", ["label"]).collect()
    model.scale = _fit_scale(np.log1p(20 * np.array([r.expected for r in read])), np.array([r.label for r in read], float))
    return model


def train(texts: list[str], labels: list[int]) -> ToxicChain:
    """Fit the chain on texts at hand."""
    return fit(SparkSession.builder.getOrCreate().createDataFrame(list(zip(texts, labels)), "text string, label int"))


def _fit_chain(model: ToxicChain, kinds: list[bytes], times: np.ndarray, unmarked: float, rate: float = 0.1, steps: int = 150) -> None:
    """Maximise the likelihood of the marked tokens over all segments.

    Segments without a toxic token weigh as much together as those with one.  Each step
    takes a part of the kinds, and each part comes up at least 30 times.
    """
    toxic = np.array([k[12] == 1 for k in kinds], bool)
    clean = times[~toxic].sum() + unmarked
    share = min(1.0, max(times[toxic].sum(), 100) / max(clean, 1))
    parts = np.array_split(np.random.default_rng(0).permutation(len(kinds)), max(1, -(-len(kinds) // BATCH)))
    size, split = len(model.weights), len(model.words)
    moments = [np.zeros(size + 4), np.zeros(size + 4)]
    for step in range(1, max(steps, 30 * len(parts)) + 1):
        part = parts[step % len(parts)]
        # The last row is a segment without marked words, which every part has its share of.
        weight = np.append(np.where(toxic[part], 1, share) * times[part], share * unmarked / len(parts))[:, None]
        place, word, stem, is_toxic = np.frombuffer(b"".join(kinds[i] for i in part), "<i4").reshape(-1, 4).T
        row = np.repeat(np.arange(len(part)), [len(kinds[i]) // 16 for i in part])
        index, truth = np.full((len(weight), SEGMENT, 2), size), np.zeros((len(weight), SEGMENT))
        index[row, place] = np.stack([np.where(word >= 0, word, size), np.where(stem >= 0, split + stem, size)], 1)
        truth[row, place] = is_toxic
        previous = np.concatenate([np.zeros((len(truth), 1)), truth[:, :-1]], 1)
        seen_moves = np.array([(weight * x).sum() for x in ((1 - previous) * truth, previous * (1 - truth), previous * truth)])
        emission = model.chain[0] + np.append(model.weights, 0.0)[index].sum(2)
        one, moved = _dense_marginals(emission, model.moves(), weight[:, 0])
        gap = weight * (one - truth)
        by_feature = sum(np.bincount(index[:, :, k].ravel(), gap.ravel(), size + 1)[:size] for k in (0, 1))
        gradient = len(parts) * np.concatenate([by_feature, [gap.sum()], moved - seen_moves]) + 0.1 * np.concatenate([model.weights, model.chain])
        moments[0] = 0.9 * moments[0] + 0.1 * gradient
        moments[1] = 0.99 * moments[1] + 0.01 * gradient**2
        change = rate * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        model.weights -= change[:size]
        model.chain = model.chain - change[size:]


def _dense_marginals(emission: np.ndarray, moves: np.ndarray, weight: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward word by word: toxic probabilities, and expected moves clean-toxic, toxic-clean, toxic-toxic.

    Moves count by the ``weight`` of their row.
    """
    n, length = emission.shape
    factor = np.stack([np.ones_like(emission), np.exp(np.minimum(emission, 50))], 2)
    forward, back = np.zeros((length, n, 2)), np.ones((length, n, 2))
    state = np.tile([1.0, 0.0], (n, 1))
    for t in range(length):
        state = forward[t] = _unit(state @ moves * factor[:, t])
    for t in range(length - 1, 0, -1):
        back[t - 1] = _unit((back[t] * factor[:, t]) @ moves.T)
    both = forward * back
    one = (both[:, :, 1] / both.sum(2)).T
    before = np.concatenate([np.tile([1.0, 0.0], (1, n, 1)), forward[:-1]])
    pair = before[:, :, :, None] * moves * (factor.transpose(1, 0, 2) * back)[:, :, None, :]
    pair = np.tensordot(np.ones(n) if weight is None else weight, (pair / pair.sum((2, 3), keepdims=True)).sum(0), 1)
    return one, np.array([pair[0, 1], pair[1, 0], pair[1, 1]])


def _fit_scale(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the labels on one measure, by Newton's method with a small ridge."""
    rows = np.stack([x, np.ones_like(x)], 1)
    weight = np.zeros(2)
    for _ in range(30):
        share = 1 / (1 + np.exp(-np.clip(rows @ weight, -30, 30)))
        curve = (rows * (share * (1 - share))[:, None]).T @ rows + 0.5 * np.eye(2)
        weight -= np.linalg.solve(curve, rows.T @ (share - y) + 0.5 * weight)
    return float(weight[0]), float(weight[1])


def score_toxicity(docs: DataFrame, model: ToxicChain) -> DataFrame:
    """One row per document: doc_id, ``score`` and the toxic ``spans`` in code points.

    NULL and empty texts have no span and the lowest score.  Repeated rows are scored one
    by one, an empty table gives an empty result, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(
        docs.select("doc_id", "text"), lambda texts: shared.value.score(texts), f"score double, spans {SPANS}", ["doc_id"])


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every stored document; labels of the held-out fold are never learned from."""
    known = labelled(spark, tables_dir, "toxic").where(fold(F.col("doc_id"), FOLDS) != HELD_OUT)
    scored = score_toxicity(documents(spark, tables_dir), fit(spread_sample(known, SAMPLE)))
    return scored.select(
        "doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
