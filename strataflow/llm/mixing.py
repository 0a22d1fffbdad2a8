"""Mixing sources to target weights by a multivariate-hypergeometric splitting tree.

Every source has a target, in words. Its documents fall into blocks by a hash of
their ids, which is a random permutation that any run repeats. A source gives whole
passes over its blocks, then as many blocks of one more pass as the target asks for.
The last block is divided the same way into ever smaller ones, down to a document that
is longer than the words still missing. The pass goes on behind it with the documents
that fit, and the longest that fits fills a gap of less than two such documents. That
halves the gap each time, until no document left is short enough.

The drawn blocks go to output shards of equal size. A tree halves the shards again
and again; at each node the blocks of every source are divided by a multivariate
hypergeometric draw, so quotas add up exactly and each shard has the mix that a full
shuffle of all blocks would give it. Documents are then shuffled within their shard.

Only sums per source and block reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strataflow.operators.joins import bounded_broadcast
from strataflow.plans.panel import write_table

BLOCK_BITS = 8  # a pass over a source has 256 blocks, a block 256 smaller ones, and so on
HASH_BITS = 32
RANGE = "range_source string, low long, high long, longest double"  # documents of a source by hash, up to a length


def word_count(text: Column) -> Column:
    """Number of runs of characters other than blanks, tabs and line breaks."""
    marks = F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\x20\x09-\x0D]+", "x")
    return F.length(F.translate(marks, " \t\n\x0b\f\r", "")).cast("bigint")


def source_targets(sizes: list[int], weights: list[float], share: float, limit: float) -> list[float]:
    """Split ``share`` times all sizes by weight. No target is above ``limit`` times its
    source's size; what that leaves over is shared again by weight among the others."""
    total, targets, open_ = share * sum(sizes), [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        rest = total - sum(t for i, t in enumerate(targets) if i not in open_)
        unit = rest / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > limit * sizes[i]}
        for i in full or open_:
            targets[i] = limit * sizes[i] if full else unit * weights[i]
        open_ = open_ - full if full else set()
    return targets


def split_quotas(blocks: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source for each shard (shards x sources); shards differ by one block at most."""
    if shards == 1:
        return blocks[None, :]
    left = shards // 2
    total = int(blocks.sum())
    n = total // shards * left + min(left, total % shards)
    taken = rng.multivariate_hypergeometric(blocks, n, method="marginals") if total else blocks
    return np.vstack([split_quotas(taken, left, rng), split_quotas(blocks - taken, shards - left, rng)])


@dataclass(frozen=True)
class Mixture:
    """``blocks``: per source and block the shards of its copies; ``fills``: (source, hash)
    of the documents that fill gaps; ``sizes``: (id, source, size) of the documents."""

    sizes: DataFrame
    blocks: DataFrame
    fills: DataFrame
    seed: int

    def place(self, rows: DataFrame) -> DataFrame:
        """Add to rows with ``id`` and ``source`` the columns source_size, target and
        ``shards``, which has the shard of each copy that the mix takes."""
        rows = rows.withColumn("hash", _hash(F.col("id"), self.seed)).withColumn("block", _block(F.col("hash"), 1))
        b = bounded_broadcast(self.blocks).alias("b")
        rows = rows.alias("r").join(b, F.col("r.source").eqNullSafe(F.col("b.source")) & (F.col("r.block") == F.col("b.block")))
        rows = rows.join(bounded_broadcast(self.fills), F.col("r.source").eqNullSafe(F.col("fill_source")) & (F.col("r.hash") == F.col("fill_hash")), "left")
        copies = F.col("passes") + ((F.col("hash") < F.col("below")) | F.col("fill_hash").isNotNull()).cast("int")
        return rows.select("r.*", "source_size", "target", F.slice("copies", F.lit(1), copies).alias("shards")).drop("hash", "block")

    def draw(self, docs: DataFrame, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
        """The mixed documents, in shards that are shuffled within: rows of ``docs`` as
        often as the mix takes them."""
        rows = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("bigint").alias("id"), F.col(source_col).alias("source"))
        copies = self.place(rows).select("row", "id", F.posexplode("shards").alias("copy", "shard"))
        mixed = copies.repartition("shard").sortWithinPartitions("shard", F.xxhash64("id", "copy", F.lit(self.seed)))
        return mixed.select("row.*")


def _hash(key: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << HASH_BITS))


def _block(hashed: Column, level: int) -> Column:
    return F.shiftright(hashed, HASH_BITS - BLOCK_BITS * level)


def _descend(units: DataFrame, place: dict[str | None, int], gap: list[float]) -> list[int]:
    """Fill the gap of each source with its units in order of their hash, up to the first
    that doesn't fit. Returns the hashes where that ends, and lowers ``gap``."""
    spark, n_blocks, below = units.sparkSession, 1 << BLOCK_BITS, [0] * len(place)
    for level in range(HASH_BITS // BLOCK_BITS):
        edge = spark.createDataFrame([(s, below[i] >> (HASH_BITS - BLOCK_BITS * level)) for s, i in place.items()], "edge_source string, edge long")
        inside = units.join(F.broadcast(edge), F.col("source").eqNullSafe(F.col("edge_source")) & (_block(F.col("hash"), level) == F.col("edge")))
        cell = np.zeros((len(place), n_blocks), dtype=np.int64)
        for r in inside.groupBy("source", (_block(F.col("hash"), level + 1) % n_blocks).alias("block")).agg(F.sum("size").alias("size")).collect():
            cell[place[r.source], r.block] = r.size
        for i in range(len(place)):
            whole = int(np.searchsorted(np.cumsum(cell[i]), gap[i], side="right")) if gap[i] > 0 else 0
            gap[i] -= int(cell[i][:whole].sum())
            below[i] += whole << (HASH_BITS - BLOCK_BITS * (level + 1))
    return below


def _within(units: DataFrame, ranges: list[tuple], how: str) -> DataFrame:
    """The units that are in one of the ranges (``left_semi``) or in none (``left_anti``)."""
    r = F.broadcast(units.sparkSession.createDataFrame(ranges, RANGE))
    return units.join(r, F.col("source").eqNullSafe(F.col("range_source")) & (F.col("hash") >= F.col("low")) & (F.col("hash") < F.col("high"))
                      & (F.col("size") <= F.col("longest")), how)


def _fill(units: DataFrame, place: dict[str | None, int], gap: list[float], below: list[int]) -> list[tuple]:
    """Ranges of units behind ``below`` that fill the gaps, until no unit left fits."""
    passed, ranges = [(s, 0, below[i], float("inf")) for s, i in place.items()], []
    while True:
        fits = _within(units.where("size > 0"), [(s, 0, 1 << HASH_BITS, float(gap[i])) for s, i in place.items()], "left_semi")
        left = _within(fits, passed + ranges, "left_anti")
        longest = {r.source: r.best for r in left.groupBy("source").agg(F.max(F.struct("size", "hash")).alias("best")).collect()}
        if not longest:
            return ranges
        wide = {s for s, best in longest.items() if 2 * best.size <= gap[place[s]]}
        rest = [gap[i] if s in wide else 0.0 for s, i in place.items()]
        ends = _descend(left, place, rest) if wide else []
        for s, best in longest.items():
            i = place[s]
            ranges.append((s, below[i], ends[i], float(gap[i])) if s in wide else (s, best.hash, best.hash + 1, float(best.size)))
            gap[i] = rest[i] if s in wide else gap[i] - best.size


def mix_sources(docs: DataFrame, weights: tuple[float, ...], share: float, limit: int = 2, shards: int = 64, seed: int = 17,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> Mixture:
    """Plan a mix of ``share`` times all words, by ``weights`` that repeat over the sources.

    Sources are in order of code points, NULL last. No document is taken more than
    ``limit`` times. Rows that repeat an id are taken alike, and so are rows without one.
    """
    spark = docs.sparkSession
    sizes = write_table(spark, docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(source_col).cast("string").alias("source"),
                                           word_count(F.col(text_col)).alias("size")), "document_sizes")
    units = sizes.groupBy("source", _hash(F.col("id"), seed).alias("hash")).agg(F.sum("size").alias("size"))
    units = write_table(spark, units, "hash_sizes")
    size_of = {r.source: r.size for r in units.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    sources = sorted(size_of, key=lambda s: (s is None, s or ""))
    place = {s: i for i, s in enumerate(sources)}
    k, n_blocks = len(sources), 1 << BLOCK_BITS
    totals = np.array([size_of[s] for s in sources], dtype=np.int64)
    targets = source_targets(totals.tolist(), [weights[i % len(weights)] for i in range(k)], share, limit)
    passes = [min(limit, int(t // n)) if n else 0 for t, n in zip(targets, totals)]
    gap = [t - p * n if p < limit else 0.0 for t, p, n in zip(targets, passes, totals)]

    # below[i]: documents of source i whose hash is lower are in its last, partial pass.
    below = _descend(units, place, gap) if k else []
    ranges = _fill(units, place, gap, below) if k else []
    fills = _within(units, ranges, "left_semi").select(F.col("source").alias("fill_source"), F.col("hash").alias("fill_hash"))
    fills = write_table(spark, fills, "gap_fills")

    last = [min(n_blocks - 1, b >> (HASH_BITS - BLOCK_BITS)) for b in below]  # block where the partial pass ends
    drawn = np.array([p * n_blocks + e + 1 for p, e in zip(passes, last)], dtype=np.int64)
    rng = np.random.default_rng(seed)
    rows = []
    if k:
        quotas = split_quotas(drawn, shards, rng)
        for s, i in place.items():
            shard = rng.permutation(np.repeat(np.arange(shards), quotas[:, i]))  # of each drawn block
            for b in range(n_blocks):
                copies = [int(shard[p * n_blocks + b]) for p in range(passes[i])] + [int(shard[passes[i] * n_blocks + b % (last[i] + 1)])]
                rows.append((s, b, int(totals[i]), float(targets[i]), passes[i], below[i], copies))
    blocks = spark.createDataFrame(rows, "source string, block long, source_size long, target double, passes int, below long, copies array<int>")
    return Mixture(sizes, blocks, fills, seed)
