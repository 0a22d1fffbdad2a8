"""Near-duplicate texts by an n-gram Jaccard join over a MinHash LSH forest.

A text is the set of its word n-grams. Its MinHash signature is cut into labels, one
for each tree of the forest. Sorting the labels of a tree puts texts that share the
longest prefixes side by side, as in a prefix trie, and near neighbours are candidates.
Matching starts with whole labels and then shortens the prefix, step by step, until
pairs at the similarity threshold share one in some tree with the target recall. A
shorter prefix is only followed between texts that aren't in one class yet, so a
large group of near copies mostly costs a few candidates per text.

Neighbours don't cover a crowd: more texts with one prefix than a text has neighbours.
Where a crowd still has several classes at the end, all its texts of different classes
are compared, block by block, and only links that join classes are returned.

Every candidate pair is verified on the exact n-gram sets. Texts with equal sets are
copies; one of them stands for all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataflow.llm.components import connected_components
from strataflow.llm.hashing import Substrings
from strataflow.operators.joins import bounded_broadcast
from strataflow.plans.panel import write_table

TREES, DEPTH = 25, 6
SEED = 29
STEP = 2048  # n-grams hashed at a time
NEIGHBOURS = 2  # texts before it in a tree's order that a text is paired with; groups that are larger are compared in full
HOT_TEXTS = 10_000  # at most this many texts can hold a hot share of the rows
BLOCK_TEXTS = 500  # texts of a class or crowd that are compared with as many others at a time
SURE_MISS = 5  # standard errors below the threshold from which an estimate rules a pair out


def ngram_hashes(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word n-grams; a shorter text is one n-gram.

    Words are separated by white space and compared as they are.
    """
    words = (text or "").split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    data = np.frombuffer(" ".join(words).encode("utf-8", "replace"), np.uint8)
    spaces = np.flatnonzero(data == 32)
    starts, ends = np.append(0, spaces + 1), np.append(spaces, len(data))
    starts, ends = starts[: max(1, len(starts) - n + 1)], ends[min(n, len(ends)) - 1:]
    return np.unique(Substrings(data).hashes(starts, ends))


def signature(hashes: np.ndarray) -> np.ndarray:
    """TREES * DEPTH MinHash values of a non-empty set."""
    rng = np.random.default_rng(SEED)
    factors = rng.integers(0, 1 << 31, TREES * DEPTH, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    flips = rng.integers(0, 1 << 32, TREES * DEPTH, dtype=np.uint32)
    low = np.full(TREES * DEPTH, np.iinfo(np.uint32).max, dtype=np.uint32)
    h = (hashes >> np.uint64(20)).astype(np.uint32)
    for i in range(0, len(h), STEP):
        np.minimum(low, ((h[i: i + STEP, None] ^ flips) * factors).min(axis=0), out=low)
    return low


def shortest_prefix(threshold: float, recall: float) -> int:
    """The longest prefix that pairs at the threshold share in some tree with this recall."""
    for depth in range(DEPTH, 1, -1):
        if 1 - (1 - threshold**depth) ** TREES >= recall:
            return depth
    return 1


def _sketches(docs: DataFrame, n: int) -> DataFrame:
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [ngram_hashes(t, n) for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "content": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                                "sketch": [signature(s).astype(">u4").tobytes() if len(s) else None for s in sets]})

    return docs.mapInPandas(sketch, "id long, content binary, sketch binary")


def _labels(texts: DataFrame) -> DataFrame:
    """(tree, label, id) of every text in every tree."""
    trees = F.explode(F.expr(f"transform(sequence(0, {TREES - 1}), t -> struct(t AS tree, substring(sketch, 1 + t * {4 * DEPTH}, {4 * DEPTH}) AS label))"))
    return texts.where("sketch IS NOT NULL").select("id", trees.alias("t")).select("t.tree", "t.label", "id")


def _neighbours(texts: DataFrame, shortest: int) -> DataFrame:
    """Candidates (a, b, depth): near neighbours in a tree that share ``depth`` values, ``shortest`` at least."""
    rows = _labels(texts)

    def pair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            old = 0 if last is None else len(last)
            batch = batch if last is None else pd.concat([last, batch], ignore_index=True)
            last = batch.tail(NEIGHBOURS)
            labels = np.frombuffer(b"".join(batch["label"]), ">u4").reshape(-1, DEPTH)
            ids, tree = batch["id"].to_numpy(), batch["tree"].to_numpy()
            found = []
            for gap in range(1, min(NEIGHBOURS, len(ids) - 1) + 1):
                depth = np.cumprod(labels[gap:] == labels[:-gap], axis=1).sum(axis=1)
                near = np.flatnonzero((depth >= shortest) & (tree[gap:] == tree[:-gap]))
                near = near[near + gap >= old]
                found.append(np.column_stack([np.minimum(ids[near], ids[near + gap]), np.maximum(ids[near], ids[near + gap]), depth[near]]))
            if found:
                yield pd.DataFrame(np.unique(np.concatenate(found), axis=0), columns=["a", "b", "depth"])

    # The id in the order lets equal labels spread over several tasks.
    ordered = rows.repartitionByRange("tree", "label", "id").sortWithinPartitions("tree", "label", "id")
    return ordered.mapInPandas(pair, "a long, b long, depth long").groupBy("a", "b").agg(F.max("depth").alias("depth"))


def _ngrams(n: int) -> Callable:
    @F.pandas_udf("binary")
    def ngrams(t: pd.Series) -> pd.Series:
        return pd.Series([ngram_hashes(x, n).tobytes() for x in t], dtype=object)

    return ngrams


def _verify(docs: DataFrame, texts: DataFrame, pairs: DataFrame, n: int, threshold: float) -> DataFrame:
    """Those pairs whose exact similarity reaches the threshold: (a, b, similarity)."""
    spark = docs.sparkSession
    floor = threshold - SURE_MISS * (threshold * (1 - threshold) / (TREES * DEPTH)) ** 0.5

    @F.pandas_udf("double")
    def estimate(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([float((np.frombuffer(p, np.uint32) == np.frombuffer(q, np.uint32)).mean()) for p, q in zip(x, y)], dtype=float)

    left, right = (texts.select(F.col("id").alias(c), F.col("sketch").alias(f"sketch_{c}")) for c in "ab")
    likely = pairs.select("a", "b").join(left, "a").join(right, "b").where(estimate("sketch_a", "sketch_b") >= floor).select("a", "b")
    likely = write_table(spark, likely, "likely_pairs")
    ends = likely.select(F.col("a").alias("id")).union(likely.select("b")).distinct()

    ends = docs.join(bounded_broadcast(ends), "id", "left_semi")
    sets = write_table(spark, ends.select("id", _ngrams(n)("text").alias("ngrams")), "ngram_sets")

    @F.pandas_udf("double")
    def similarity(x: pd.Series, y: pd.Series) -> pd.Series:
        out = []
        for p, q in zip(x, y):
            p, q = np.frombuffer(p, np.uint64), np.frombuffer(q, np.uint64)
            both = len(np.intersect1d(p, q, assume_unique=True))
            out.append(both / (len(p) + len(q) - both))
        return pd.Series(out, dtype=float)

    # Else Spark compares each pair twice, for the filter and for the result, with twice the Python workers.
    once = similarity.asNondeterministic()
    left, right = (sets.select(F.col("id").alias(c), F.col("ngrams").alias(f"ngrams_{c}")) for c in "ab")
    exact = likely.join(left, "a").join(right, "b").select("a", "b", once("ngrams_a", "ngrams_b").alias("similarity"))
    return write_table(spark, exact.where(F.col("similarity") >= threshold), "similar_pairs")


def _similar(ngrams: pd.Series, threshold: float) -> np.ndarray:
    """Which of the n-gram sets reach the threshold with which others (a square matrix)."""
    parts = [np.frombuffer(x, np.uint64) for x in ngrams]
    size = np.array([len(p) for p in parts], dtype=np.float32)
    doc = np.repeat(np.arange(len(parts)), size.astype(int))
    _, place, uses = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    shared = uses > 1
    column = (np.cumsum(shared) - 1)[place]
    doc, column = doc[shared[place]], column[shared[place]]
    order = np.argsort(column, kind="stable")
    doc, column = doc[order], column[order]
    both = np.zeros((len(parts), len(parts)), dtype=np.float32)
    for start in range(0, int(shared.sum()), STEP):
        a, b = np.searchsorted(column, [start, start + STEP])
        has = np.zeros((len(parts), STEP), dtype=np.float32)
        has[doc[a:b], column[a:b] - start] = 1
        both += has @ has.T
    similar = both / (size[:, None] + size - both) >= np.float32(threshold)
    np.fill_diagonal(similar, False)
    return similar


def spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links of a symmetric matrix that connect all that it connects, without a cycle."""
    links, new = [], np.ones(len(linked), dtype=bool)
    for root in range(len(linked)):
        reached = [root] if new[root] else []
        new[root] = False
        while reached:
            at = reached.pop()
            found = np.flatnonzero(linked[at] & new).tolist()
            new[found] = False
            links += [(at, other) for other in found]
            reached += found
    return links


def _crowd_links(docs: DataFrame, texts: DataFrame, classes: DataFrame, shortest: int, n: int, threshold: float) -> DataFrame:
    """Links (a, b) that join classes within crowds: more texts with one prefix than neighbours cover.

    Texts of a crowd's largest class are only compared with the others, as they are in
    one class already. A task compares two blocks of texts.
    """
    spark = docs.sparkSession
    prefixes = _labels(texts).select(F.xxhash64("tree", F.substring("label", 1, 4 * shortest)).alias("crowd"), "id")
    crowds = prefixes.groupBy("crowd").agg(F.count(F.lit(1)).alias("texts")).where(F.col("texts") > NEIGHBOURS + 1).select("crowd")
    crowds = prefixes.join(bounded_broadcast(write_table(spark, crowds, "crowded_prefixes")), "crowd")
    crowds = crowds.join(classes, "id", "left").select("crowd", "id", F.coalesce("component", "id").alias("class_id"))
    crowds = write_table(spark, crowds, "crowd_texts")

    sizes = crowds.groupBy("crowd", "class_id").agg(F.count(F.lit(1)).alias("texts")).groupBy("crowd").agg(
        F.sum("texts").alias("texts"), F.max(F.struct("texts", "class_id")).alias("main"), F.count(F.lit(1)).alias("classes"))
    apart = F.when(F.col("texts") > BLOCK_TEXTS, F.col("main.texts")).otherwise(0)  # a small crowd is one block
    sizes = sizes.where(F.col("classes") > 1).select("crowd", F.col("main.class_id").alias("main"), F.ceil(apart / BLOCK_TEXTS).cast("int").alias("main_blocks"),
                                                     F.ceil((F.col("texts") - apart) / BLOCK_TEXTS).cast("int").alias("blocks"))
    in_main = (F.col("main_blocks") > 0) & (F.col("class_id") == F.col("main"))
    block = F.when(in_main, F.pmod(F.xxhash64("id"), F.greatest("main_blocks", F.lit(1)))).otherwise(F.col("main_blocks") + F.pmod(F.xxhash64("id"), "blocks"))
    others = F.sequence(F.when(in_main, F.col("main_blocks")).otherwise(0), F.col("main_blocks") + F.col("blocks") - 1)
    mixed = crowds.join(bounded_broadcast(write_table(spark, sizes, "crowd_sizes")), "crowd")
    mixed = write_table(spark, mixed.select("crowd", "id", "class_id", block.cast("int").alias("block"), others.alias("others")), "mixed_crowds")

    sets = docs.join(bounded_broadcast(mixed.select("id").distinct()), "id", "left_semi").select("id", _ngrams(n)("text").alias("ngrams")).dropDuplicates(["id"])
    pairs = mixed.withColumn("other", F.explode("others")).join(sets, "id").select(
        "crowd", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "id", "class_id", "ngrams")

    def link(group: pd.DataFrame) -> pd.DataFrame:
        ids, class_id = group["id"].to_numpy(), group["class_id"].to_numpy()
        if (class_id == class_id[0]).all():
            return pd.DataFrame({"a": ids[:0], "b": ids[:0]})
        links = spanning_links(_similar(group["ngrams"], threshold) & (class_id[:, None] != class_id))
        ends = np.array(links, dtype=np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": ids[ends[:, 0]], "b": ids[ends[:, 1]]})

    return write_table(spark, pairs.groupBy("crowd", "i", "j").applyInPandas(link, "a long, b long").distinct(), "crowd_links")


def near_duplicates(docs: DataFrame, n: int = 5, threshold: float = 0.8, recall: float = 0.99999, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Classes of texts that links of at least ``threshold`` Jaccard similarity connect.

    Returns one row per document: (id_col, class_id, text_id), where ``class_id`` is the
    smallest id of its class and ``text_id`` that of its exact copies.

    Texts without words are copies of each other and like nothing else. A document is
    named by its id: rows that repeat an id are in the class of the first text that
    comes with it, and rows without an id take no part and aren't returned.
    """
    spark = docs.sparkSession
    rows = _named(docs, id_col, text_col)
    sketches = write_table(spark, _sketches(rows, n), "text_sketches")
    copies = sketches.groupBy("content").agg(F.min("id").alias("id"), F.first("sketch").alias("sketch"), F.count(F.lit(1)).alias("copies"))
    copies = write_table(spark, copies, "distinct_texts")
    texts = copies.select("id", "sketch")
    shortest = shortest_prefix(threshold, recall)
    candidates = write_table(spark, _neighbours(texts, shortest), "candidate_pairs")

    links, classes = None, None
    for depth in range(DEPTH, shortest - 1, -1):
        pairs = candidates.where(F.col("depth") == depth)
        if classes is not None:
            a, b = (classes.select(F.col("id").alias(c), F.col("component").alias(f"class_{c}")) for c in "ab")
            apart = F.coalesce(F.col("class_a"), F.col("a")) != F.coalesce(F.col("class_b"), F.col("b"))
            pairs = pairs.join(a, "a", "left").join(b, "b", "left").where(apart)
        found = _verify(rows, texts, pairs, n, threshold).select("a", "b")
        links = found if links is None else links.unionByName(found)
        classes = write_table(spark, connected_components(links), "near_classes")
    links = links.unionByName(_crowd_links(rows, texts, classes, shortest, n, threshold))
    classes = write_table(spark, connected_components(links), "near_classes")

    # A text with a hot share of the rows would fill one task of the join below; only so many texts can have one.
    hot_size = max(2, -(-sketches.count() // HOT_TEXTS))
    named = copies.join(classes, "id", "left").select("content", "copies", F.col("id").alias("text_id"), F.coalesce("component", "id").alias("class_id"))
    named = write_table(spark, named, "text_classes")
    hot, rest = F.broadcast(named.where(F.col("copies") >= hot_size)), named.where(F.col("copies") < hot_size)
    members = sketches.select("id", "content")
    out = members.join(hot, "content").unionByName(members.join(hot, "content", "left_anti").join(rest, "content"))
    return out.select(F.col("id").alias(id_col), "class_id", "text_id")


def _named(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))


def count_links(docs: DataFrame, members: DataFrame, n: int = 5, threshold: float = 0.8, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Add to the result of :func:`near_duplicates` how many different texts each document
    is linked to (``n_links``).

    Every pair of different texts of a class is compared, without making a row for it:
    a class is cut into blocks, and a task counts the links between two of them. The
    work grows with the square of the different texts of a class.
    """
    spark = docs.sparkSession
    sizes = members.where(F.col(id_col) == F.col("text_id")).select("class_id", "text_id").distinct().groupBy("class_id").agg(F.count(F.lit(1)).alias("texts"))
    many = sizes.where(F.col("texts") > 1).withColumn("blocks", F.ceil(F.col("texts") / BLOCK_TEXTS).cast("int"))
    linked = members.where(F.col(id_col) == F.col("text_id")).select("class_id", F.col("text_id").alias("id")).distinct().join(many, "class_id")
    linked = write_table(spark, linked.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")), "linked_texts")
    rows = _named(docs, id_col, text_col).join(bounded_broadcast(linked.select("id")), "id", "left_semi")
    sets = rows.select("id", _ngrams(n)("text").alias("ngrams")).dropDuplicates(["id"]).join(linked, "id")
    pairs = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "class_id", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "id", "ngrams")

    def count(group: pd.DataFrame) -> pd.DataFrame:
        similar = _similar(group["ngrams"], threshold)
        if group["i"].iat[0] != group["j"].iat[0]:
            block = group["block"].to_numpy()
            similar &= block[:, None] != block
        return pd.DataFrame({"text_id": group["id"], "n_links": similar.sum(axis=1)})

    found = pairs.groupBy("class_id", "i", "j").applyInPandas(count, "text_id long, n_links long").groupBy("text_id").agg(F.sum("n_links").alias("n_links"))
    return members.join(bounded_broadcast(write_table(spark, found, "link_counts")), "text_id", "left").select(
        id_col, "class_id", "text_id", F.coalesce("n_links", F.lit(0)).alias("n_links"))
