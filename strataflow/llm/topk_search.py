"""Exact top-k search by inner product with a bit-sliced index.

Components are integers. The index keeps, for blocks of vectors, one bitmap per
dimension and binary digit, without the lowest digits. For a query the bitmaps are
added up, weighted by the query's components, with carry-save adders over 64 rows at
a time. The sum is bit-sliced again. Going down from its most significant slice finds
the k-th largest sum, and a second pass the rows that come within the rounding error
of it. Only these boundary rows are resolved with their exact components.

Queries meet all rows of the index in blocks of packed vectors. Each task reads some
blocks of the index and some blocks of queries from the written tables, one after the
other, so nothing is shuffled before the search and a task's memory doesn't grow with the
table. It gives k rows per query at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strataflow.plans.panel import write_table

INDEX_SIZE, QUERY_SIZE = 1 << 20, 1 << 15  # components in a block: 16,384 and 512 vectors of length 64
DROPPED_BITS = 2  # lowest binary digits that are left out of the slices
LARGEST = 1 << 22  # components must be smaller, so that scores stay in 63 bits


class BitSlices:
    """Bit-sliced index of the rows of an integer matrix."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.low = vectors.min(axis=0)
        digits = (vectors - self.low) >> DROPPED_BITS
        self.bits = max(1, int(digits.max()).bit_length())
        n, dims = vectors.shape
        self.words = -(-n // 64)
        planes = (digits.T[:, None, :] >> np.arange(self.bits)[None, :, None]) & 1
        self.slices = self._pack(planes.reshape(dims * self.bits, n).astype(np.uint8))
        self.rows = self._pack(np.ones((1, n), dtype=np.uint8))[0]

    def _pack(self, planes: np.ndarray) -> np.ndarray:
        packed = np.packbits(planes, axis=1, bitorder="little")
        return np.pad(packed, ((0, 0), (0, 8 * self.words - packed.shape[1]))).view("<u8")

    def weighted_sum(self, query: np.ndarray) -> list[np.ndarray]:
        """Slices, from the lowest, of the sum of |query| times the digits, or times their
        complement where the query is negative."""
        weight = np.abs(query)
        flip = np.where(query < 0, ~np.uint64(0), np.uint64(0))
        places: dict[int, list[np.ndarray]] = {}
        dims, bits = np.nonzero((weight[:, None] >> np.arange(max(1, int(weight.max()).bit_length()))) & 1)
        for digit in range(self.bits):
            for bit in np.unique(bits):
                d = dims[bits == bit]
                places.setdefault(int(bit) + digit, []).append(self.slices[d * self.bits + digit] ^ flip[d, None])
        out, place = [], 0
        while places:
            rows = np.concatenate(places.pop(place, [np.zeros((1, self.words), np.uint64)]))
            while len(rows) > 1:
                if len(rows) == 2:
                    rows = np.vstack([rows, np.zeros((1, self.words), np.uint64)])
                third = len(rows) // 3
                a, b, c = rows[:third], rows[third: 2 * third], rows[2 * third: 3 * third]
                odd = a ^ b
                places.setdefault(place + 1, []).append((a & b) | (odd & c))
                rows = np.concatenate([odd ^ c, rows[3 * third:]])
            out.append(rows[0])
            place += 1
        return out

    def top(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and exact scores that include the k highest with all ties."""
        sums = self.weighted_sum(query) if query.any() else []
        sure, open_, kth = np.zeros_like(self.rows), self.rows, 0
        for place in range(len(sums) - 1, -1, -1):
            found = sure | (open_ & sums[place])
            if int(np.bitwise_count(found).sum()) >= k:
                open_, kth = open_ & sums[place], kth | 1 << place
            else:
                sure, open_ = found, open_ & ~sums[place]
        # The digits left out add less than their largest value times each weight.
        margin = ((1 << DROPPED_BITS) - 1) * int(np.abs(query).sum())
        floor = max(0, kth - -(-margin >> DROPPED_BITS) - 1)
        above, equal = np.zeros_like(self.rows), self.rows
        for place in range(len(sums) - 1, -1, -1):
            if floor >> place & 1:
                equal = equal & sums[place]
            else:
                above, equal = above | (equal & sums[place]), equal & ~sums[place]
        rows = np.flatnonzero(np.unpackbits((above | equal).view(np.uint8), bitorder="little"))
        return rows, self.vectors[rows] @ query


def _packed(vectors: DataFrame, size: int) -> DataFrame:
    """Blocks of vectors of one length with at most ``size`` components: (dims, ids, components)."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[int, list] = {}

        def block(dims: int) -> pd.DataFrame:
            ids, vectors = zip(*waiting.pop(dims))
            return pd.DataFrame([(dims, np.array(ids, "<i8").tobytes(), np.array(vectors, "<i4").tobytes())], columns=["dims", "ids", "components"])

        for batch in batches:
            for i, v in zip(batch["id"], batch["v"]):
                waiting.setdefault(len(v), []).append((i, v))
                if len(waiting[len(v)]) >= size // len(v):
                    yield block(len(v))
        for dims in list(waiting):
            yield block(dims)

    # Parts differ a little in size; with some room in each, one block holds it.
    total = vectors.agg(F.sum(F.size("v"))).first()[0] or 0
    return vectors.repartition(1 + total * 9 // (8 * size)).mapInPandas(pack, "dims int, ids binary, components binary")


def top_k(vectors: DataFrame, is_query: Column, k: int, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` highest inner products of each query with all other rows.

    Components x count as floor(scale * x). Returns (query_id, rank, id_col, score),
    ranks from 1, ties to the smaller id; fewer rows if there are fewer candidates.
    Vectors that are NULL or empty or hold a NULL or non-finite component take no part,
    nor do rows without an id. Vectors meet those of their own length. Rows that repeat
    an id are candidates of their own, but never for that id. Components whose size
    reaches 2^22 after scaling raise an error.
    """
    spark = vectors.sparkSession
    x = F.col(vector_col)
    sound = x.isNotNull() & (F.size(x) > 0) & F.forall(x, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    scaled = F.transform(x, lambda c: F.floor(c.cast("double") * scale))
    too_large = F.exists(scaled, lambda c: F.abs(c) >= LARGEST)
    checked = F.when(too_large, F.raise_error(F.lit("vector components are too large"))).otherwise(scaled.cast("array<int>"))
    rows = write_table(spark, vectors.where(sound & F.col(id_col).isNotNull())
                       .select(F.col(id_col).cast("bigint").alias("id"), checked.alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks")), "scaled_vectors")
    index = write_table(spark, _packed(rows.select("id", "v"), INDEX_SIZE), "vector_blocks")
    asked = _packed(rows.where("asks").select("id", "v"), QUERY_SIZE).withColumn("part", F.monotonically_increasing_id())
    asked = write_table(spark, asked.select("dims", "part", F.col("ids").alias("query_ids"), F.col("components").alias("queries")), "query_blocks")
    # All blocks have the same few lengths: a join by length would bring them all to one task.
    pairs = index.join(asked.hint("shuffle_replicate_nl"), "dims")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[int, pd.DataFrame] = {}
        block, slices = None, None
        for batch in batches:
            for r in batch.itertuples():
                if r.ids != block:  # all queries of a task meet one block before the next
                    block, slices = r.ids, BitSlices(np.frombuffer(r.components, "<i4").reshape(-1, r.dims).astype(np.int64))
                ids, queries = np.frombuffer(r.ids, "<i8"), np.frombuffer(r.queries, "<i4").reshape(-1, r.dims).astype(np.int64)
                found = []
                for q, query in zip(np.frombuffer(r.query_ids, "<i8"), queries):
                    own = int((ids == q).sum())
                    at, score = slices.top(query, min(k + own, len(ids)))
                    at, score = at[ids[at] != q], score[ids[at] != q]
                    first = np.lexsort((ids[at], -score))[:k]
                    found.append((np.full(len(first), q), ids[at[first]], score[first]))
                columns = dict(zip(("query_id", "id", "score"), map(np.concatenate, zip(*found))))
                both = pd.concat([*([best[r.part]] if r.part in best else []), pd.DataFrame(columns)])
                best[r.part] = both.sort_values(["query_id", "score", "id"], ascending=[True, False, True]).groupby("query_id").head(k)
        yield from best.values()

    found = pairs.mapInPandas(search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
