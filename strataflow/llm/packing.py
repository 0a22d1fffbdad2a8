"""Packing documents into training sequences by best-two-fit.

Only lengths matter for packing, and there are no more of them than a sequence has
tokens. So the packing is worked out once on the histogram of lengths, as patterns
that many sequences share, and each document finds its place by its rank among the
documents of its length. The work on the driver doesn't grow with the corpus.

Best-two-fit: a sequence is filled greedily, always with the longest document that
fits. Then its smallest document is replaced by two unpacked ones if these fit the
gap that opens more tightly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strataflow.llm.tokens import text_encoder
from strataflow.plans.panel import write_table

PIECES = "id bigint, no_id boolean, piece int, start long, length int, ids_crc32 long, part int, place long"


def best_two_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Patterns (how many sequences, lengths in each) that use up ``counts``, a number
    of documents for each length from 1 to ``capacity``."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    sizes = np.arange(capacity + 1)
    patterns = []
    while left.any():
        free, fill, gap = left.copy(), [], capacity

        def longest(free: np.ndarray) -> np.ndarray:
            """For each room, the longest free length that fits it (0: none)."""
            return np.maximum.accumulate(np.where(free > 0, sizes, 0))

        while (take := int(longest(free)[gap])) > 0:
            fill.append(take)
            free[take] -= 1
            gap -= take
        while gap and len(fill) > 1:
            room = gap + fill[-1]
            first = np.flatnonzero(free[: room + 1])
            second = longest(free)[room - first]
            twice = (second == first) & (free[first] < 2)
            second = np.where(twice, longest(free)[np.maximum(first - 1, 0)], second)
            both = np.where((second > 0) & (first + second <= room), first + second, 0)
            if not len(both) or both.max() <= fill[-1]:
                break
            best = int(both.argmax())
            free[fill.pop()] += 1
            pair = sorted((int(first[best]), int(second[best])), reverse=True)
            fill += pair
            fill.sort(reverse=True)
            free[pair[0]] -= 1
            free[pair[1]] -= 1
            gap = capacity - sum(fill)
        times = min(int(left[length]) // n for length, n in Counter(fill).items())
        for length in fill:
            left[length] -= times
        patterns.append((times, fill))
    return patterns


def _places(patterns: list[tuple[int, list[int]]]) -> dict[int, np.ndarray]:
    """For each length: rows (first rank, first sequence, offset), by first rank. The
    document of rank r goes to sequence ``first sequence + r - first rank``."""
    used: Counter = Counter()
    rows: dict[int, list] = {}
    sequence = 0
    for times, fill in patterns:
        offset = 0
        for length in fill:
            rows.setdefault(length, []).append((used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return {length: np.array(r, dtype=np.int64) for length, r in rows.items()}


def cut_documents(docs: DataFrame, vocabulary: str, capacity: int, end_id: int, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Encode whole texts, end each with ``end_id`` and cut those over ``capacity`` tokens.

    One row per piece; ``place`` counts the earlier pieces of its length in the same
    task (``part``). Of a document that is cut, only the first piece is shorter.
    """
    import zlib

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, seen, part = text_encoder(vocabulary), Counter(), TaskContext.get().partitionId()
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, no_id, ids in zip(batch["id"], batch["no_id"], encoder.encode(batch["text"])):
                ids, start, piece = ids + end, 0, 0
                n = len(ids) // 4
                length = (n - 1) % capacity + 1
                while start < n:
                    rows.append((doc, no_id, piece, start, length, zlib.crc32(ids[4 * start: 4 * (start + length)]), part, seen[length]))
                    seen[length] += 1
                    start, piece, length = start + length, piece + 1, capacity
            yield pd.DataFrame(rows, columns=["id", "no_id", "piece", "start", "length", "ids_crc32", "part", "place"])

    key = F.col(id_col).cast("bigint")
    chosen = docs.select(F.coalesce(key, F.lit(0)).alias("id"), key.isNull().alias("no_id"), F.col(text_col).alias("text"))
    return chosen.mapInPandas(pieces, PIECES)


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` tokens.

    Returns one row per piece: (id_col, piece, start, length, ids_crc32, sequence_id,
    offset). Every input row is a document of its own, also one that repeats an id or
    has none; an empty text is a document of its end token. An empty table gives no rows.
    """
    spark = docs.sparkSession
    pieces = write_table(spark, cut_documents(docs, vocabulary, capacity, end_id, id_col, text_col), "token_pieces")
    per_part = write_table(spark, pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")), "piece_lengths")
    lengths = per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()  # one row per length
    places = _places(best_two_fit({r.length: r.n for r in lengths}, capacity))

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_part.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    ranked = pieces.join(ranks, ["part", "length"])

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rank = (b["before"] + b["place"]).to_numpy()
            sequence, offset = np.zeros(len(b), np.int64), np.zeros(len(b), np.int64)
            for length, rows in b.groupby("length").indices.items():
                table = places[length]
                at = table[np.searchsorted(table[:, 0], rank[rows], side="right") - 1]
                sequence[rows], offset[rows] = at[:, 1] + rank[rows] - at[:, 0], at[:, 2]
            yield b[["id", "no_id", "piece", "start", "length", "ids_crc32"]].assign(sequence_id=sequence, offset=offset)

    out = ranked.mapInPandas(place, "id bigint, no_id boolean, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
    return out.select(F.when(~F.col("no_id"), F.col("id")).alias(id_col), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
