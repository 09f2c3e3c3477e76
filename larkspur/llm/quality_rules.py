"""Quality rules by weak supervision.

Each rule looks at one measure of a text and votes good or bad, or abstains.
Expectation-maximisation estimates, from the agreement of the rules over all
documents, how often each rule casts each vote on good and on bad texts.  A
document is kept by its posterior probability of being good, not by passing
every rule.
"""

from __future__ import annotations

import functools
import operator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.texts import documents, shingle_hashes, split_words, sums, text_bytes, with_text_columns
from larkspur.session import fresh_dir

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_upper long, n_odd long"


@dataclass(frozen=True)
class Rule:
    """Votes bad where ``share`` is at least ``bad``, good where it is at most ``good``, and else abstains.

    Without ``good`` the rule only speaks up against a text: most texts lack most
    defects, so lacking one says little.
    """

    name: str
    share: str
    bad: float
    good: float = -1.0


RULES = (
    Rule("symbols", "n_symbols / n_words", 0.2, 0.02),
    Rule("odd_characters", "n_odd / n_words", 0.3, 0.1),
    Rule("repeats", "n_repeat_words / n_words", 0.2),
    Rule("repeated_lines", "n_dup_lines / n_words", 0.02),
    Rule("capitals", "n_upper / word_chars", 0.3),
    Rule("word_length", "abs(word_chars / n_words - 6)", 6.0),
)


def _table(members: bytes) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[list(members)] = 1
    return table


_SPACE = _table(b" \t\n\v\f\r")
_SYMBOL = _table(SYMBOLS)
_UPPER = _table(bytes(range(65, 91)))
_ODD = _table(bytes(b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:'-@+()/"))
_CONTINUES = _table(bytes(range(0x80, 0xC0)))


def repeated_words(codes: np.ndarray, offsets: np.ndarray, width: int = WINDOW) -> np.ndarray:
    """For each text, its words that lie in a window of ``width`` words found twice or more in that text."""
    hashes = shingle_hashes(codes, width)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    covered = np.zeros(len(codes), bool)
    if len(hashes):
        inside = text[: len(hashes)] == text[width - 1 :]
        keys = hashes + text[: len(hashes)].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        at = np.flatnonzero(inside)
        at = at[pd.Series(keys[at]).duplicated(keep=False).to_numpy()]
        for k in range(width):
            covered[at + k] = True
    return sums(covered, offsets)


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """For each text, its lines with a word that equal an earlier line."""
    out = np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts.to_pylist()):
        if "\n" in text:
            lines = [line for line in text.split("\n") if line.encode().strip()]
            out[i] = len(lines) - len(set(lines))
    return out


def measure(texts: pa.Array) -> list[pa.Array]:
    """The counts named in MEASURES for each text."""
    data, at = text_bytes(texts)
    words, offsets = split_words(texts)
    codes = words.dictionary_encode().indices.to_numpy()
    chars = np.diff(at) - sums(_CONTINUES[data] | _SPACE[data], at)
    counts = [
        np.diff(offsets), chars, sums(_SYMBOL[data], at), repeated_lines(texts), repeated_words(codes, offsets),
        sums(_UPPER[data], at), sums(_ODD[data], at),
    ]
    return [pa.array(c.astype(np.int64)) for c in counts]


def vote(rule: Rule) -> Column:
    """1 for good, -1 for bad, 0 for no vote."""
    share = F.expr(rule.share)
    return F.when(share >= rule.bad, -1).when(share <= rule.good, 1).otherwise(0)


def fit(votes: np.ndarray, counts: np.ndarray, steps: int = 100) -> tuple[float, np.ndarray]:
    """Prior log-odds of good, and for each rule the log-odds that a bad, missing and good vote add.

    ``votes`` holds the distinct vote patterns, ``counts`` how many documents have
    each.  The first guess calls a pattern bad in proportion to its bad votes.
    """
    counts = np.asarray(counts, float)
    good = np.clip(1 - 0.9 * np.minimum((votes < 0).sum(1), 1), 0.05, 0.95)
    prior, table = 0.0, np.zeros((votes.shape[1], 3))
    for _ in range(steps):
        weights = np.stack([counts * good, counts * (1 - good)])
        total = weights.sum(1)
        prior = np.log((total[0] + 1) / (total[1] + 1))
        for r in range(votes.shape[1]):
            cast = np.stack([weights[:, votes[:, r] == v].sum(1) for v in (-1, 0, 1)], 1)
            odds = np.log((cast[0] + 1) / (total[0] + 3)) - np.log((cast[1] + 1) / (total[1] + 3))
            # A rule is taken to be better than chance: a bad vote never speaks for a text.
            table[r] = min(odds[0], 0.0), odds[1], max(odds[2], 0.0)
        score = prior + table[np.arange(votes.shape[1]), votes + 1].sum(1)
        good = 1 / (1 + np.exp(-np.clip(score, -50, 50)))
    return float(prior), table


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: doc_id, the measures, base_failed, the posterior ``quality`` and ``kept``.

    ``base_failed`` marks texts under ten words or with over a fifth of their words in
    repeated windows; they are not kept whatever the rules say.  NULL and empty texts
    have no words and fail.  Repeated rows are judged one by one, an empty table gives
    an empty result, and other columns are ignored.
    """
    spark = docs.sparkSession
    stored = fresh_dir(spark, "text-measures")
    with_text_columns(docs.select("doc_id", "text"), measure, MEASURES, ["doc_id"]).write.parquet(stored)
    measured = spark.read.parquet(stored)
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    votes = measured.where("n_words > 0").select(*[vote(r).alias(r.name) for r in rules])
    patterns = votes.groupBy(*[r.name for r in rules]).count().collect()
    quality = F.lit(0.5)
    if patterns:
        grid = np.array([tuple(p) for p in patterns])
        prior, table = fit(grid[:, :-1], grid[:, -1])
        added = [F.when(vote(r) < 0, float(t[0])).when(vote(r) > 0, float(t[2])).otherwise(float(t[1]))
                 for r, t in zip(rules, table)]
        quality = 1 / (1 + F.exp(-functools.reduce(operator.add, added, F.lit(prior))))
    quality = F.when(F.col("n_words") > 0, quality).otherwise(0.0)
    return measured.withColumn("base_failed", base).withColumn("quality", quality).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every stored document by the quality rules."""
    return judge(documents(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
