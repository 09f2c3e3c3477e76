"""SentencePiece encoding and decoding as a weighted finite-state transducer.

The transducer is compiled from a model file: a normaliser that writes spaces as ▁ and
puts one before the text, an arc for every piece, and byte arcs for characters without
a piece.  Composing it with a text gives a lattice; the encoding is its shortest path in
the tropical semiring (weights add along a path, the least one wins).

In a unigram model an arc weighs minus its piece's score.  A BPE model has no such
weights: there a sequence of pieces is the model's encoding exactly when merging any two
neighbours' text gives these two pieces again.  So the arc from one piece to the next
weighs nothing if the pair stands that test and is infinite otherwise, and one finite
path is left.  Pairs are tested when a text first needs them and then remembered.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.texts import chosen, documents, encode_by_word, in_a_row, with_text_columns

SPACE = "▁"
#: Words remembered in each of two generations, and pairs of pieces, in each Python process, at about 300 bytes each.
MEMO_WORDS, MEMO_PAIRS = 75_000, 250_000
UNKNOWN_COST = 1e6
HEAD = 3
_SHORTER = tuple(range(HEAD - 1, 0, -1))
_SEGMENT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceTransducer:
    """The compiled transducer; ``encode`` and ``decode`` work on whole columns of texts."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        count = model.get_piece_size()
        self.names = [model.id_to_piece(i) for i in range(count)]
        self.byte = {int(self.names[i][3:5], 16): i for i in range(count) if model.is_byte(i)}
        self.unknown = model.unk_id()
        special = {i for i in range(count) if model.is_byte(i) or model.is_control(i) or model.is_unknown(i)}
        self.special = special
        self.arcs = {self.names[i]: i for i in range(count) if i not in special}
        self.score = {self.names[i]: model.get_score(i) for i in range(count) if i not in special}
        self.longest = max(map(len, self.arcs), default=1)
        #: By the first HEAD characters, how long the pieces that begin so are, longest first, then all shorter lengths.
        lengths: dict[str, set[int]] = {}
        for name in self.arcs:
            lengths.setdefault(name[:HEAD], set()).add(len(name))
        self.lengths = {head: tuple(sorted({*found, *_SHORTER}, reverse=True)) for head, found in lengths.items() if len(head) == HEAD}
        self.merges = all(float(s).is_integer() for s in self.score.values())
        #: Texts can be cut before ▁ if no piece has one after another character.
        self.cuts = not any(SPACE in name.lstrip(SPACE) for name in self.arcs)
        #: By piece, so that it has no more entries than the vocabulary and the characters without a piece.
        self.growth: dict[str, tuple | None] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        #: Words met lately, and those met before them, which are dropped unless they are met again.
        self.memo: dict[str, np.ndarray] = {}
        self.older: dict[str, np.ndarray] = {}
        self.bytes = in_a_row(self._output_bytes())

    def _output_bytes(self) -> list[np.ndarray]:
        """What each id writes when decoding."""
        values = {i: bytes([b]) for b, i in self.byte.items()}
        text = lambda i: b"" if i in self.special else self.names[i].replace(SPACE, " ").encode()
        return [np.frombuffer(values.get(i, text(i)), np.uint8) for i in range(len(self.names))]

    def edges(self, piece: str) -> tuple[list[tuple[str, float]], list[tuple[str, float]]] | None:
        """How the first and the last part of a piece grow while its characters are merged.

        Each part comes with the cost of the merge that makes it grow.  Pieces that merging
        never makes have none.
        """
        parts, first, last = list(piece), [], []
        while len(parts) > 1:
            found = [(-self.score[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.score]
            if not found:
                return None
            cost, i = min(found)
            if i == 0:
                first.append((parts[0], cost))
            if i == len(parts) - 2:
                last.append((parts[-1], cost))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [*first, (piece, np.inf)], [*last, (piece, np.inf)]

    def grown(self, piece: str) -> tuple[list[tuple[str, float]], list[tuple[str, float]]] | None:
        if piece not in self.growth:
            self.growth[piece] = self.edges(piece)
        return self.growth[piece]

    def _stands(self, before: str, after: str) -> bool:
        """Whether the arc from one piece to the next has a finite weight; an empty ``before`` is the start.

        It has if, at no time while both grow, merging their neighbouring parts is cheaper
        than what makes either part grow next; of equal merges the left one comes first.
        """
        one, other = before and self.grown(before), self.grown(after)
        if other is None or one is None:
            return False
        if not before:
            return True
        i = j = 0
        while True:
            (left, left_next), (right, right_next) = one[1][i], other[0][j]
            score = self.score.get(left + right)
            if score is not None and -score < left_next and -score <= right_next:
                return False
            if left_next == right_next == np.inf:
                return True
            if left_next <= right_next:
                i += 1
            else:
                j += 1

    def shortest_path(self, text: str) -> list[str]:
        """The least-weight path through the lattice of a normalised text, as its pieces."""
        return self._finite_path(text) if self.merges else self._best_path(text)

    def _finite_path(self, text: str) -> list[str]:
        """The one path of finite weight, found by taking the longest piece and stepping back where no arc goes on.

        Only one finite path leads to any place, so a place once left is never tried again.
        """
        n, arcs, longest, pairs, lengths = len(text), self.arcs, self.longest, self.pairs, self.lengths
        path, dead, at, most = [""], set(), 0, longest
        while at < n:
            before = path[-1]
            for length in lengths.get(text[at : at + HEAD], _SHORTER):
                end = at + length
                if length > most or end > n:
                    continue
                piece = text[at:end]
                if piece in arcs:
                    stands = pairs.get((before, piece))
                    if stands is None:
                        stands = pairs[before, piece] = self._stands(before, piece)
                else:
                    stands = end == at + 1
                if stands and end not in dead:
                    path.append(piece)
                    at, most = end, longest
                    break
            else:
                dead.add(at)
                most = len(path[-1]) - 1
                at -= len(path.pop())
        return path[1:]

    def _best_path(self, text: str) -> list[str]:
        n, arcs, longest = len(text), self.arcs, self.longest
        weight, last = [0.0] + [np.inf] * n, [""] * (n + 1)
        for end in range(1, n + 1):
            for start in range(max(0, end - longest), end):
                piece = text[start:end]
                if piece not in arcs and end - start > 1:
                    continue
                total = weight[start] + (-self.score[piece] if piece in arcs else UNKNOWN_COST)
                if total < weight[end]:
                    weight[end], last[end] = total, piece
        path, end = [], n
        while end:
            path.append(last[end])
            end -= len(last[end])
        return path[::-1]

    def _ids(self, text: str) -> list[int]:
        path, out = self.shortest_path(text), []
        ids = list(map(self.arcs.get, path))
        if None not in ids:
            return ids
        for piece in path:
            known = self.arcs.get(piece)
            if known is not None:
                out.append(known)
            else:
                out += [self.byte.get(b, self.unknown) for b in piece.encode()] if self.byte else [self.unknown]
        return out

    def _words(self, words: list[str]) -> list[np.ndarray]:
        if len(self.memo) > MEMO_WORDS:
            self.older, self.memo = self.memo, {}
        if len(self.growth) > 2 * len(self.names):
            self.growth.clear()
        if len(self.pairs) > MEMO_PAIRS:
            self.pairs.clear()
        memo, older = self.memo, self.older
        for word in words:
            if word not in memo:
                known = older.pop(word, None)
                memo[word] = np.array(self._ids(word.replace(" ", SPACE)), np.int32) if known is None else known
        return [memo[w] for w in words]

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        out = []
        for text in texts:
            normal = (SPACE + text.replace(" ", SPACE)) if text else ""
            parts = _SEGMENT.findall(normal) if self.cuts else [normal]
            out.append(np.concatenate([np.zeros(0, np.int32), *self._words(parts)]))
        return out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and how many each text has.  Texts with runs of spaces or ▁ are cut apart."""
        odd = pc.match_substring_regex(texts, f"^ |  |{SPACE}|^$") if self.cuts else pc.is_valid(texts)
        return encode_by_word(texts, odd.to_numpy(zero_copy_only=False), True, lambda words: in_a_row(self._words(words)), lambda whole: in_a_row(self._whole(whole)))

    def decode(self, ids: np.ndarray, count: np.ndarray) -> list[str]:
        """The texts again, without the space that the normaliser put before them."""
        data, total = chosen(*self.bytes, ids)
        ends = total[np.concatenate([[0], np.cumsum(count)])]
        raw = data.astype(np.uint8).tobytes()
        texts = (raw[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:]))
        return [t[1:] if t.startswith(" ") else t for t in texts]


_compiled: dict[str, PieceTransducer] = {}


def compiled(path: str) -> PieceTransducer:
    """The transducer of a model file, compiled once in each Python process."""
    if path not in _compiled:
        _compiled[path] = PieceTransducer(path)
    return _compiled[path]


def with_pieces(docs: DataFrame, model: str, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of every document, its ``piece_ids``, and the text ``decoded`` from them.

    NULL and empty texts have no pieces and decode to the empty text.  Kept columns named
    like a result are replaced.  Repeated rows are encoded one by one, and an empty table
    gives an empty result.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        transducer = compiled(model)
        ids, count = transducer.encode(texts)
        offsets = np.concatenate([[0], np.cumsum(count)]).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids.astype(np.int32))),
                pa.array(transducer.decode(ids, count), pa.string())]

    return with_text_columns(docs, compute, "piece_ids array<int>, decoded string", keep)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every stored document."""
    found = with_pieces(documents(spark, tables_dir).select("doc_id", "text"), default_model(), ["doc_id"])
    return found.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "decoded")
