"""Removing repeated passages, found by hashes at anchors.

A byte is removed if it lies in a string of ``length`` bytes that also starts earlier,
in a document with a smaller id or further up in the same one. Strings are judged on
the input, and matches never cross documents.

Sorting every suffix would move many times the input. Two equal strings have equal
substrings, so it is enough to compare strings at anchors: of the short grams in a
string, the one with the smallest hash, wherever the string occurs. Each anchor
stands for the run of strings that have it, and a run is equal to another if their
whole context is.

Anchors are range-partitioned by the leading bytes of their suffix, at splitters from
a sample. Equal suffixes so never cross a boundary. A bucket is sorted locally by the
hashes of grams and then of contexts, and the first of equal runs stays. Where runs share an
anchor but differ in context, around the ends of a passage, their strings are
compared one by one in the same way. A task only sends the first of its own equal
runs, so a passage that a third of all documents share costs a row per task.

Contexts are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strataflow.llm.hashing import Substrings, mix
from strataflow.llm.samples import first_by_hash
from strataflow.operators.joins import bounded_broadcast
from strataflow.plans.panel import write_table

GRAM = 32  # bytes of a gram; shorter than the strings that count as repeats
SEGMENT = 1 << 20  # strings of a document that are looked at together
SAMPLE_DOCS = 1000  # documents whose suffixes give the splitters
#: A run of strings: hash of its context, its gram, document, first start and further starts.
RUN = np.dtype([("context", "<u8"), ("gram", "<u4"), ("doc", "<i8"), ("start", "<u4"), ("more", "<u4")])
#: Starts of strings in a document.
STARTS = np.dtype([("doc", "<i8"), ("start", "<u4"), ("more", "<u4")])


def text_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def anchored_runs(data: np.ndarray, doc: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The runs of a text's strings of ``length`` bytes, and the 8 leading bytes of the
    suffix at each one's anchor as a number."""
    runs, tokens = [], []
    span = length - GRAM + 1
    for first in range(0, len(data) - length + 1, SEGMENT):
        part = data[first: first + SEGMENT + length - 1]
        sums = Substrings(part)
        grams = sums.windows(GRAM)
        n = len(part) - length + 1
        # The smallest hash in each span, the leftmost if there are several.
        key = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
        blocks = np.pad(key, (0, -len(key) % span), constant_values=np.iinfo(np.uint64).max).reshape(-1, span)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        anchor = (np.minimum(behind[:n], ahead[span - 1: span - 1 + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        low = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        high = np.append(low[1:], n) - 1
        at = anchor[low]
        out = np.zeros(len(low), dtype=RUN)
        place = (at - low).astype(np.uint64) << np.uint64(32) | (high - low).astype(np.uint64)
        out["context"] = mix(sums.hashes(low, high + length) ^ mix(place))
        out["gram"] = (grams[at] & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        out["doc"], out["start"], out["more"] = doc, first + low, high - low
        runs.append(out)
        tokens.append(part[at[:, None] + np.arange(8)].copy().view(">u8").ravel().astype(np.uint64))
    return (np.concatenate(runs), np.concatenate(tokens)) if runs else (np.zeros(0, RUN), np.zeros(0, np.uint64))


def packed_runs(runs: np.ndarray) -> bytes:
    """Runs as bytes that a shuffle compresses well: sorted by document, with the same byte
    of all runs side by side and what one field tells about another left out."""
    runs = runs[np.lexsort((runs["start"], runs["doc"]))]
    runs["doc"][1:] -= runs["doc"][:-1].copy()
    runs["gram"] ^= (runs["context"] >> np.uint64(32)).astype(np.uint32)
    return runs.view(np.uint8).reshape(-1, RUN.itemsize).T.tobytes()


def unpacked_runs(data: bytes) -> np.ndarray:
    runs = np.frombuffer(data, np.uint8).reshape(RUN.itemsize, -1).T.copy().view(RUN).ravel()
    runs["doc"] = np.cumsum(runs["doc"])
    runs["gram"] ^= (runs["context"] >> np.uint64(32)).astype(np.uint32)
    return runs


def later_runs(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the runs by gram, context and place, and which of them in that order
    repeat an earlier one. A run that is there twice doesn't repeat itself."""
    order = np.lexsort((runs["start"], runs["doc"], runs["context"], runs["gram"]))
    r = runs[order]
    new = np.append(True, (r["context"][1:] != r["context"][:-1]) | (r["gram"][1:] != r["gram"][:-1]))[: len(r)]
    first = r[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(r) else r
    return order, (r["doc"] != first["doc"]) | (r["start"] != first["start"])


def joined_starts(found: np.ndarray) -> np.ndarray:
    """Runs of starts, sorted, with those that touch or overlap as one."""
    if not len(found):
        return found
    found = np.sort(found, order=["doc", "start", "more"])
    start, end = found["start"].astype(np.int64), found["start"].astype(np.int64) + found["more"]
    group = np.cumsum(np.append(True, found["doc"][1:] != found["doc"][:-1]))
    shift = group * (1 << 33)  # keeps documents apart
    reach = np.maximum.accumulate(end + shift)
    new = np.append(True, start[1:] + shift[1:] > reach[:-1] + 1)
    at = np.flatnonzero(new)
    out = np.zeros(len(at), dtype=STARTS)
    out["doc"], out["start"] = found["doc"][at], found["start"][at]
    out["more"] = reach[np.append(at[1:], len(found)) - 1] - shift[at] - start[at]
    return out


def _starts(runs: np.ndarray) -> np.ndarray:
    out = np.zeros(len(runs), dtype=STARTS)
    for name in STARTS.names:
        out[name] = runs[name]
    return out


def _by_doc(found: np.ndarray, groups: int, kind: str) -> pd.DataFrame:
    """Starts packed by groups of documents."""
    group = found["doc"] % groups
    order = np.argsort(group, kind="stable")
    keys, at = np.unique(group[order], return_index=True)
    return pd.DataFrame({"bucket": keys, "kind": kind, "data": [x.tobytes() for x in np.split(found[order], at[1:])] if len(keys) else []})


def _find(runs_of: Callable, docs: DataFrame, buckets: int) -> DataFrame:
    """Send the runs of all documents through sorted buckets: (bucket, kind, data), where
    kind ``later`` has the starts of strings that repeat earlier ones and ``mixed`` those
    that must be compared one by one, packed by groups of documents."""

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs, buckets_of = [], []
        for batch in batches:
            for r, b in runs_of(batch):
                runs.append(r)
                buckets_of.append(b)
        if not runs:
            return
        runs, bucket = np.concatenate(runs), np.concatenate(buckets_of)
        order, later = later_runs(runs)
        runs, bucket = runs[order], bucket[order]
        yield _by_doc(joined_starts(_starts(runs[later])), buckets, "later")
        runs, bucket = runs[~later], bucket[~later]
        order = np.argsort(bucket, kind="stable")
        keys, at = np.unique(bucket[order], return_index=True)
        if len(keys):
            yield pd.DataFrame({"bucket": keys, "kind": "runs", "data": [packed_runs(x) for x in np.split(runs[order], at[1:])]})

    def resolve(group: pd.DataFrame) -> pd.DataFrame:
        sent = group["kind"] == "runs"
        runs = np.concatenate([np.zeros(0, RUN), *map(unpacked_runs, group.loc[sent, "data"])])
        order, later = later_runs(runs)
        runs = runs[order]
        first = runs[~later]
        other = first["gram"][1:] == first["gram"][:-1]
        mixed = first[np.append(False, other) | np.append(other, False)] if len(first) else first
        return pd.concat([group[~sent], _by_doc(_starts(runs[later]), buckets, "later"), _by_doc(joined_starts(_starts(mixed)), buckets, "mixed")])

    packed = "bucket long, kind string, data binary"
    return docs.mapInPandas(send, packed).groupBy("bucket").applyInPandas(resolve, packed)


def _per_document(found: DataFrame) -> DataFrame:
    """(id, starts): the starts of each document, joined."""

    def join(group: pd.DataFrame) -> pd.DataFrame:
        starts = joined_starts(np.frombuffer(b"".join(group["data"]), STARTS))
        docs, at = np.unique(starts["doc"], return_index=True)
        return pd.DataFrame({"id": docs, "starts": [x.tobytes() for x in np.split(starts, at[1:])]})

    return found.groupBy("bucket").applyInPandas(join, "id long, starts binary")


def repeated_spans(docs: DataFrame, length: int = 100, bucket_bytes: int = 8 << 20) -> DataFrame:
    """(id, starts) for rows (id, text): packed starts of the strings that also start earlier."""
    spark = docs.sparkSession
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, total // bucket_bytes)
    drawn = docs.join(F.broadcast(first_by_hash(docs.select("id"), "id", SAMPLE_DOCS)), "id", "left_semi").select("text").toPandas()
    tokens = np.sort(np.concatenate([anchored_runs(text_bytes(t), 0, length)[1] for t in drawn["text"]] + [np.zeros(0, np.uint64)]))
    splitters = tokens[np.linspace(0, len(tokens), buckets + 1)[1:-1].astype(int)] if len(tokens) else tokens

    def anchored(batch: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for doc, text in zip(batch["id"], batch["text"]):
            runs, tokens = anchored_runs(text_bytes(text), doc, length)
            yield runs, np.searchsorted(splitters, tokens, side="right")

    found = write_table(spark, _find(anchored, docs, buckets), "suffix_runs")

    def single(batch: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Every string of the mixed runs as a run of its own."""
        for doc, text, starts in zip(batch["id"], batch["text"], batch["starts"]):
            data = text_bytes(text)
            for part in np.frombuffer(starts, STARTS):
                start = int(part["start"])
                hashes = Substrings(data[start: start + int(part["more"]) + length]).windows(length)
                runs = np.zeros(len(hashes), dtype=RUN)
                runs["context"], runs["gram"], runs["doc"] = hashes, hashes >> np.uint64(32), doc
                runs["start"] = start + np.arange(len(hashes))
                yield runs, (hashes % np.uint64(buckets)).astype(np.int64)

    mixed = write_table(spark, _per_document(found.where("kind = 'mixed'")), "mixed_runs")
    # Most documents have mixed runs, so these are no small table beside the texts.
    again = write_table(spark, _find(single, docs.join(mixed, "id"), buckets).where("kind = 'later'"), "single_runs")
    return write_table(spark, _per_document(found.where("kind = 'later'").unionByName(again)), "repeated_spans")


def remove_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove passages that repeat earlier ones.

    Returns one row per document: (id_col, n_bytes, n_removed, n_spans, kept), where
    ``kept`` has the remaining bytes. They may end inside a character. An id names one
    text: rows repeated in full all keep what one of them would. Rows without an id
    have no place in the order, so nothing is removed from them or because of them.
    """
    if length < GRAM + 8:
        raise ValueError(f"repeats are of {GRAM + 8} bytes at least")
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    spans = repeated_spans(rows.where(F.col("id").isNotNull()), length)

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, starts):
            data, at, kept, spans = text_bytes(text).tobytes(), 0, [], 0
            for s in np.frombuffer(found, STARTS) if found is not None else ():
                start, end = int(s["start"]), int(s["start"]) + int(s["more"]) + length
                spans += start > at or not spans
                kept.append(data[at: max(at, start)])
                at = max(at, end)
            kept = b"".join([*kept, data[at:]])
            out.append((len(data), len(data) - len(kept), spans, kept))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    joined = rows.join(bounded_broadcast(spans), "id", "left")
    return joined.select(F.col("id").alias(id_col), cut("text", "starts").alias("cut")).select(id_col, "cut.*")
