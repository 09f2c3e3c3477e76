"""Repeated strings of a shard from its suffix array, built by external induced sorting.

All strings of a shard form one text.  A suffix is small if it is less than the one after
it, else large; the small ones after a large one are the seeds.  The seeds are sorted
first, by naming the pieces between them and sorting the text of names in the same spirit.
From the seeds one pass in ascending order induces the places of all large suffixes, and
one in descending order those of all small ones.

What a pass induces goes into a priority queue that keeps, for each first character, the
suffixes in the order of their arrival, each with the length of the prefix it shares with
its neighbour.  The queue lives on disk beyond a fixed amount of memory, in Spark's own
folders for spilled data, and is read back one character at a time.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

QUEUE_BYTES = 64 << 20
_BASE = np.uint64(0x9FB21C651E98DF25)
_BACK = np.uint64(pow(0x9FB21C651E98DF25, -1, 1 << 64))
_FAR = np.iinfo(np.int32).max


class BucketQueue:
    """A priority queue of (suffix, shared prefix) by first character, then by arrival."""

    def __init__(self, memory: int = QUEUE_BYTES):
        self.memory, self.held, self.file = memory, 0, None
        self.parts: dict[int, list] = {}

    def put(self, character: int, suffixes: np.ndarray, shared: np.ndarray) -> None:
        block = np.stack([suffixes, shared]).astype(np.int64)
        self.parts.setdefault(character, []).append(block)
        self.held += block.nbytes
        if self.held > self.memory:
            self._spill()

    def _spill(self) -> None:
        from pyspark.shuffle import _get_local_dirs

        if self.file is None:
            folder = _get_local_dirs("suffixes")[0]
            os.makedirs(folder, exist_ok=True)
            self.file = tempfile.TemporaryFile(dir=folder)
        self.file.seek(0, 2)
        for blocks in self.parts.values():
            for i, block in enumerate(blocks):
                if isinstance(block, np.ndarray):
                    blocks[i] = self.file.tell(), block.shape[1]
                    self.file.write(block.tobytes())
        self.held = 0

    def take(self, character: int) -> np.ndarray | None:
        """All that has arrived for a character since it was last asked for, as two rows."""
        blocks = self.parts.pop(character, None)
        if blocks is None:
            return None
        out = []
        for block in blocks:
            if isinstance(block, np.ndarray):
                self.held -= block.nbytes
            else:
                self.file.seek(block[0])
                block = np.frombuffer(self.file.read(16 * block[1]), np.int64).reshape(2, -1)
            out.append(block)
        return np.concatenate(out, axis=1)


class _Lows:
    """Least values of ranges, from tables of the least values of all ranges of 1, 2, 4, ... entries."""

    def __init__(self, values: np.ndarray):
        self.tables = [values]

    def of(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The least value from ``first`` to ``last``, both included; not empty."""
        level = np.frexp((last - first + 1).astype(float))[1] - 1
        out = np.empty(len(first), np.int64)
        for k in np.unique(level):
            at = level == k
            while k >= len(self.tables):
                half = 1 << (len(self.tables) - 1)
                self.tables.append(np.minimum(self.tables[-1][:-half], self.tables[-1][half:]))
            table = self.tables[k]
            out[at] = np.minimum(table[first[at]], table[last[at] - (1 << k) + 1])
        return out


class SuffixSorter:
    """The sorted suffixes of a text of characters 1 to 256 in which every string ends with a 0.

    Order and shared prefixes are exact up to ``depth`` characters.
    """

    def __init__(self, text: np.ndarray, depth: int, memory: int = QUEUE_BYTES):
        self.text, self.depth, self.memory = text.astype(np.uint16), depth, memory  # two bytes sort fastest
        n = len(text)
        change = np.append(np.flatnonzero(text[1:] != text[:-1]) + 1, n)
        size = np.diff(change, prepend=0)
        self.run = np.repeat(change, size) - np.arange(n)
        rises = np.append(text[change[:-1]] > text[change[:-1] - 1], True)
        self.small = np.repeat(rises, size)
        seeds = np.flatnonzero(self.small[1:] & ~self.small[:-1]) + 1
        self.seeds = seeds
        with np.errstate(over="ignore"):
            powers = np.cumprod(np.full(n, _BASE, np.uint64))
            self.sums = np.concatenate([[np.uint64(0)], np.cumsum(text.astype(np.uint64) * powers)])
            self.back = np.cumprod(np.full(n, _BACK, np.uint64))

    def _hash(self, at: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return (self.sums[np.minimum(at + size, len(self.text))] - self.sums[at]) * self.back[at]

    def _shared(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many characters pairs of suffixes share, up to the depth, by halving."""
        low, high = np.zeros(len(one), np.int64), np.full(len(one), self.depth)
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self._hash(one, middle) == self._hash(other, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def _sorted_seeds(self) -> np.ndarray:
        """The seeds in the order of their suffixes."""
        seeds, text = self.seeds, self.text
        order = np.argsort(text[seeds], kind="stable")
        found = [part[:, self._is_seed(part[0])][0] for part in self._buckets(seeds[order], None)]
        # The zero after the last string is the least suffix; no other one induces the zeros.
        zeros = seeds[text[seeds] == 0]
        by_piece = np.concatenate([zeros, *found[::-1]])
        number = np.zeros(len(text), np.int32)
        number[seeds] = np.arange(len(seeds))
        place = number[by_piece]
        size = np.append(np.diff(seeds) + 1, 1)[place]
        mark = self._hash(by_piece, size)
        name = np.empty(len(seeds), np.int64)
        name[place] = np.cumsum((np.diff(mark, prepend=mark[:1]) != 0) | (np.diff(size, prepend=size[:1]) != 0))
        # Zeros are not in order among themselves; their names are that of a zero alone.
        name[text[seeds] == 0] = 0
        name = np.unique(name + (text[seeds] != 0), return_inverse=True)[1]
        step = 1
        while 2 * step <= self.depth + 1 and name.max(initial=0) + 1 < len(name):
            # Names of neighbours are joined to names of twice as many pieces.
            following = np.append(name[step:] + 1, np.zeros(min(step, len(name)), np.int64))[: len(name)]
            both = (name << 32) | following
            order = np.argsort(both)
            name[order] = np.cumsum(np.diff(both[order], prepend=both[order[:1]]) != 0)
            step *= 2
        return seeds[np.argsort(name, kind="stable")]

    def _is_seed(self, at: np.ndarray) -> np.ndarray:
        return (at > 0) & self.small[at] & ~self.small[at - 1]

    def _induce(self, queue: BucketQueue, since: np.ndarray | None, suffixes: np.ndarray, shared: np.ndarray | None, small: bool) -> None:
        """Put the suffixes one character longer into the queue, if they are of the wanted kind."""
        if since is not None:
            lows = _Lows(shared)
            running = np.minimum.accumulate(shared)
            after = np.append(np.minimum.accumulate(shared[::-1])[::-1], _FAR)
        at = np.flatnonzero(suffixes > 0)
        at = at[self.small[suffixes[at] - 1] == small]
        longer = suffixes[at] - 1
        first = self.text[longer]
        order = np.argsort(first, kind="stable")
        at, longer, first = at[order], longer[order], first[order].astype(np.int64)
        cuts = np.flatnonzero(np.diff(first, prepend=-1))
        ends = np.append(cuts[1:], len(first))[: len(cuts)]
        common = np.zeros(len(at), np.int64)
        if since is not None and len(at):
            inner = np.ones(len(at), bool)
            inner[cuts] = False
            k = np.flatnonzero(inner)
            common[k] = lows.of(at[k - 1] + 1, at[k])
            common[cuts] = np.minimum(since[first[cuts]], running[at[cuts]])
            common = np.minimum(common + 1, self.depth)
        if since is not None:
            np.minimum(since, running[-1], out=since)
            if len(at):
                since[first[ends - 1]] = after[at[ends - 1] + 1]
        for start, end in zip(cuts, ends):
            if first[start]:
                queue.put(int(first[start]), longer[start:end], common[start:end])

    def _buckets(self, seeds: np.ndarray, shared: np.ndarray | None) -> Iterator[np.ndarray]:
        """From sorted seeds all suffixes by first character, from the last character to the first.

        Each array has the suffixes in ascending order and what each shares with the one
        before it.  Without ``shared`` only the order is induced.
        """
        exact = shared is not None
        top = int(self.text.max(initial=0)) + 1
        large, kept = BucketQueue(self.memory), BucketQueue(self.memory)
        since = np.zeros(top, np.int64) if exact else None
        cuts = np.concatenate([[0], np.cumsum(np.bincount(self.text[seeds], minlength=top))])
        seam = lambda a, b: min(int(self.run[a]), int(self.run[b]), self.depth)
        for character in range(top):
            last = None
            while (part := large.take(character)) is not None:
                if last is None:
                    part[1, 0] = 0
                last = part[0, -1]
                kept.put(character, *part)
                self._induce(large, since, part[0], part[1] if exact else None, False)
            some = seeds[cuts[character] : cuts[character + 1]]
            if len(some):
                common = None
                if exact:
                    common = shared[cuts[character] : cuts[character + 1]].copy()
                    common[0] = 0 if last is None else seam(last, some[0])
                self._induce(large, since, some, common, False)
        little = BucketQueue(self.memory)
        since = np.zeros(top, np.int64) if exact else None
        for character in range(top - 1, 0, -1):
            smalls = []
            while (part := little.take(character)) is not None:
                if not smalls:
                    part[1, 0] = 0
                smalls.append(part)
                self._induce(little, since, part[0], part[1] if exact else None, True)
            falling = np.concatenate(smalls, axis=1) if smalls else np.zeros((2, 0), np.int64)
            # Falling order keeps what is shared with the next larger suffix; rising order needs it one place on.
            rising = np.stack([falling[0, ::-1], np.append(0, falling[1, :0:-1])]) if smalls else falling
            larges = kept.take(character)
            if larges is not None:
                turned = np.stack([larges[0, ::-1], np.append(0, larges[1, :0:-1])])
                if smalls:
                    turned[1, 0] = rising[1, 0] = seam(larges[0, -1], rising[0, 0])
                self._induce(little, since, turned[0], turned[1] if exact else None, True)
                rising = np.concatenate([larges, rising], axis=1)
            yield rising

    def buckets(self) -> Iterator[np.ndarray]:
        """All suffixes but the zeros, by first character from the last to the first (see _buckets)."""
        if len(self.seeds):
            order = self._sorted_seeds()
            yield from self._buckets(order, np.append(0, self._shared(order[:-1], order[1:])))


def later_strings(texts: pa.Array, ids: np.ndarray, starts: np.ndarray, length: int, memory: int = QUEUE_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Strings of ``length`` bytes that also start earlier: their text and their place in it, in this order.

    Each text is a part of document ``ids`` from byte ``starts`` on.  A string is earlier in
    a smaller document, or before the other one in the same document; one place of one
    document may lie in several texts.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    size = np.diff(offsets)
    begin = offsets[:-1] - offsets[0] + np.arange(len(size))
    text = np.insert(data.astype(np.uint16) + 1, offsets[1:] - offsets[0], 0)
    owner = np.repeat(np.arange(len(size)), size + 1)
    rows, places = [], []
    for suffixes, shared in SuffixSorter(text, length, memory).buckets():
        same = shared >= length
        group = np.cumsum(~same)
        member = same | np.append(same[1:], False)
        at, group = suffixes[member], group[member]
        row = owner[at]
        place = at - begin[row]
        whole = place + length <= size[row]
        row, place, group = row[whole], place[whole], group[whole]
        order = np.lexsort((starts[row] + place, ids[row], group))
        row, place, group = row[order], place[order], group[order]
        new = np.diff(group, prepend=-1) != 0
        first = np.flatnonzero(new)[np.cumsum(new) - 1] if len(new) else np.zeros(0, np.int64)
        later = (ids[row] != ids[row[first]]) | (starts[row] + place != starts[row[first]] + place[first])
        rows.append(row[later])
        places.append(place[later])
    if not rows:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    row, place = np.concatenate(rows), np.concatenate(places)
    order = np.lexsort((place, row))
    return row[order], place[order]
