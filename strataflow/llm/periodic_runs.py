"""Runs of words that repeat with a period, such as a line pasted over and over.

A run is a stretch of consecutive words that are the same ``period`` words apart, at least
four periods and six words long, which neither neighbour extends. Every run of a text is
found, in time about linear in its length.

A suffix tree of the words (Ukkonen 1995) and one of the words reversed tell how far the
text goes on alike from any two places: the depth of the two suffixes' lowest common
ancestor, which is the least depth between them in the tree's Euler tour. Each run holds
the longest Lyndon word from some place on, in one of the two orders of the words
(Bannai et al. 2017). So that one candidate for each place and order, extended to both
sides, yields every run with its smallest period.

Trees are built only for stretches in which a run is possible: any five words of a run
occur in it again, no more than one period away.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS, LEAST_PERIODS = 6, 4
GRAM = 5  # the longest gram that every run of these lengths repeats
PASSES = 8  # over the stretches that can hold a run; only speed depends on it


class SuffixTree:
    """Suffix tree of a list of integers from 1 on, ended by a 0, that tells how far the list
    goes on alike from two places. ``rank`` has each suffix's place in their order."""

    def __init__(self, symbols: list[int]):
        self._build([*symbols, 0])
        self._tour()

    def _build(self, text: list[int]) -> None:
        size = len(text)
        begin, end, link = [0], [0], [0]  # of the edge that leads to each node
        below: list[dict[int, int] | None] = [{}]  # the nodes below by first symbol; None for leaves
        node = edge = length = waiting = 0  # the active point, and the suffixes still to be added
        for i, symbol in enumerate(text):
            waiting += 1
            inner = 0  # the inner node that awaits its suffix link
            while waiting:
                first = text[edge] if length else symbol
                nodes = below[node]
                child = nodes.get(first)
                if child is None:
                    nodes[first] = len(begin)
                    begin.append(i)
                    end.append(size)
                    link.append(0)
                    below.append(None)
                    if inner:
                        link[inner] = node
                        inner = 0
                else:
                    if not length:
                        edge = i
                    start = begin[child]
                    span = end[child] - start
                    if length >= span:
                        node = child
                        edge += span
                        length -= span
                        continue
                    after = text[start + length]
                    if after == symbol:
                        length += 1
                        if inner:
                            link[inner] = node
                        break
                    split = len(begin)
                    begin += (start, i)
                    end += (start + length, size)
                    link += (0, 0)
                    below += ({after: child, symbol: split + 1}, None)
                    nodes[first] = split
                    begin[child] = start + length
                    if inner:
                        link[inner] = split
                    inner = split
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge += 1
        self.spans = [b - a for a, b in zip(begin, end)]
        self.below = below

    def _tour(self) -> None:
        """Walk around the tree and keep, from its Euler tour, the depth at which it turns
        between one leaf and the next: that of their lowest common ancestor. Minima over
        every power of two answer any range at once."""
        spans, below = self.spans, self.below
        depths, turns = [], []
        stack = [(0, 0, 0)]
        while stack:
            node, depth, turn = stack.pop()
            nodes = below[node]
            if nodes is None:
                depths.append(depth)
                turns.append(turn)
                continue
            first, *others = sorted(nodes)
            for symbol in reversed(others):
                child = nodes[symbol]
                stack.append((child, depth + spans[child], depth))
            child = nodes[first]
            stack.append((child, depth + spans[child], turn))
        del self.spans, self.below
        self.rank = np.empty(len(depths), dtype=np.int64)
        self.rank[len(depths) - np.array(depths)] = np.arange(len(depths))
        self.least = [np.array(turns)]
        while 2 << len(self.least) - 1 <= len(turns):
            half = 1 << len(self.least) - 1
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def alike(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many symbols are the same from ``i`` and from ``j`` on (i and j differ)."""
        a, b = np.minimum(self.rank[i], self.rank[j]) + 1, np.maximum(self.rank[i], self.rank[j]) + 1
        power = np.frexp(b - a)[1] - 1
        out = np.empty(len(a), dtype=np.int64)
        for k in range(len(self.least)):
            at = np.flatnonzero(power == k)
            out[at] = np.minimum(self.least[k][a[at]], self.least[k][b[at] - (1 << k)])
        return out


def next_smaller(rank: list[int]) -> list[int]:
    """For each place, the next one of a smaller rank, or 0 if none follows."""
    found, larger = [0] * len(rank), []
    for i, r in enumerate(rank):
        while larger and rank[larger[-1]] > r:
            found[larger.pop()] = i
        larger.append(i)
    return found


def find_runs(symbols: list[int]) -> np.ndarray:
    """All runs (start, length, period) of a list of integers from 1 on, by start and period.

    The longest Lyndon word from a place on ends where the next smaller suffix starts; in
    the reverse order of the symbols, that is the next larger one.
    """
    n = len(symbols)
    tree, back = SuffixTree(symbols), SuffixTree(symbols[::-1])
    i = np.tile(np.arange(n + 1), 2)
    j = np.array(next_smaller(tree.rank.tolist()) + next_smaller((-tree.rank).tolist()))
    i, j = i[j > 0], j[j > 0]
    before = back.alike(n - i, n - j)
    period = j - i
    length = before + period + tree.alike(i, j)
    long = (length >= LEAST_WORDS) & (length >= LEAST_PERIODS * period)
    return np.unique(np.column_stack([i - before, period, length])[long], axis=0)[:, [0, 2, 1]]


def possible_stretches(words: list[bytes]) -> list[tuple[int, int]]:
    """The stretches that can hold a run: any five words of it occur again in the run, and
    no farther away than a quarter of its length."""
    n = len(words) - GRAM + 1
    if len(words) < LEAST_WORDS:
        return []
    hashes = np.fromiter(map(hash, words), dtype=np.int64, count=len(words))
    grams = hashes[:n].copy()
    for k in range(1, GRAM):
        grams *= 0x9E3779B97F4A7C1
        grams += hashes[k: n + k]
    order = np.argsort(grams, kind="stable")
    same = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
    if not len(same):
        return []
    apart = np.full(n, len(words))  # how far away the nearest equal gram is
    one, other = order[same], order[same + 1]
    apart[one] = other - one
    apart[other] = np.minimum(apart[other], other - one)
    possible = np.zeros(n + 2, dtype=np.int8)
    possible[1:-1] = apart < len(words)
    for _ in range(PASSES):
        a, b = np.flatnonzero(np.diff(possible)).reshape(-1, 2).T
        size = b - a + GRAM - 1
        inside = np.flatnonzero(possible[1:-1])
        far = inside[apart[inside] > np.repeat(size // LEAST_PERIODS, b - a)]
        if not len(far):
            break
        possible[far + 1] = 0
    a, b = np.flatnonzero(np.diff(possible)).reshape(-1, 2).T
    return [(i, j + GRAM - 1) for i, j in zip(a.tolist(), b.tolist()) if j + GRAM - 1 - i >= LEAST_WORDS]


def text_runs(text: str | None) -> tuple[list[tuple[int, int, int]], str]:
    """The runs (start, length, period) of a text's words, by start and period, and the text
    with each run's first period only."""
    words = (text or "").encode().split()  # at blanks, tabs and line breaks
    runs = []
    for a, b in possible_stretches(words):
        number: dict[bytes, int] = {}
        found = find_runs([number.setdefault(w, len(number) + 1) for w in words[a:b]])
        runs += [(a + start, length, period) for start, length, period in found.tolist()]
    if runs:
        keep = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            keep[start + period: start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return runs, b" ".join(words).decode()


def collapse_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``runs``, an array of (start, length, period) in words, and ``collapsed``, the
    words that no run repeats, joined by single spaces.

    Words are what stands between blanks, tabs and line breaks. A NULL or empty text has no
    runs and collapses to an empty one. An empty table gives an empty table.
    """

    @F.pandas_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def collapse(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            found = [text_runs(t) for t in batch]
            yield pd.DataFrame({"runs": [[dict(zip(("start", "length", "period"), r)) for r in runs] for runs, _ in found],
                                "collapsed": [text for _, text in found]})

    return docs.withColumn("found", collapse(F.col(text_col))).select("*", "found.*").drop("found")
