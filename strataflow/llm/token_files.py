"""Token-id files with random access: directly addressable codes (DAC).

A file holds the ids of consecutive documents. Ids are split into 8-bit chunks, one
level each: level 0 has the lowest chunk of every id, the next level the second
chunk of those ids that have one, and so on. A bitmap per level says which ids go
on, and a rank directory counts its set bits before every 512th, so the place of an
id on the next level is one lookup and a few bytes of bitmap away. Any token is
read without decoding its neighbours.

Layout, all little-endian: the 8 bytes ``DACIDS01``; the counts of documents, tokens
and levels (uint64 each); the ids of the documents (int64), a byte for each that is 1
if it has an id, and the tokens before each (uint64, with the total at the end); for
each level the number of its chunks (uint64), the chunks, the bitmap (padded to 64
bytes) and the directory (uint64).
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strataflow.llm.tokens import text_encoder
from strataflow.plans.panel import new_run_dir, write_table

MAGIC = b"DACIDS01"
BLOCK = 64  # bytes of bitmap per entry of the rank directory
FILE_TOKENS = 8_000_000  # a file is closed at the end of the document that reaches this
ONES = np.array([bin(x).count("1") for x in range(256)], dtype=np.uint8)


def encode_file(doc_ids: list[int | None], lengths: list[int], ids: np.ndarray) -> bytes:
    """The bytes of a file with these documents; ``ids`` has all their tokens in order."""
    has_id = np.array([d is not None for d in doc_ids], dtype=np.uint8)
    parts = [np.array([d or 0 for d in doc_ids], dtype="<i8").tobytes(), has_id.tobytes(),
             np.concatenate([[0], np.cumsum(lengths)]).astype("<u8").tobytes()]
    rest, levels = ids.astype(np.uint32), 0
    while len(rest) or not levels:
        more = rest > 255
        bitmap = np.packbits(more, bitorder="little")
        bitmap = np.pad(bitmap, (0, -len(bitmap) % BLOCK))
        ranks = np.concatenate([[0], np.cumsum(ONES[bitmap].reshape(-1, BLOCK).sum(axis=1, dtype=np.int64))])
        parts += [np.array([len(rest)], dtype="<u8").tobytes(), (rest & 255).astype(np.uint8).tobytes(), bitmap.tobytes(),
                  ranks.astype("<u8").tobytes()]
        rest, levels = rest[more] >> 8, levels + 1
    return MAGIC + np.array([len(doc_ids), len(ids), levels], dtype="<u8").tobytes() + b"".join(parts)


class TokenFile:
    """Reads tokens through ``read(offset, length)``, which returns bytes of the file."""

    def __init__(self, read: Callable[[int, int], bytes]):
        self.read = read
        head = read(0, 32)
        if head[:8] != MAGIC:
            raise ValueError("not a token-id file")
        self.n_docs, self.n_tokens, n_levels = (int(x) for x in np.frombuffer(head[8:], "<u8"))
        at = 32 + 17 * self.n_docs + 8
        self.levels = []
        for _ in range(n_levels):
            n = int(np.frombuffer(read(at, 8), "<u8")[0])
            bits = -(-n // (8 * BLOCK)) * BLOCK
            self.levels.append((n, at + 8, at + 8 + n, at + 8 + n + bits))
            at += 8 + n + bits + 8 * (bits // BLOCK + 1)

    def doc_ids(self) -> list[int | None]:
        ids = np.frombuffer(self.read(32, 8 * self.n_docs), "<i8").tolist()
        known = self.read(32 + 8 * self.n_docs, self.n_docs)
        return [d if k else None for d, k in zip(ids, known)]

    def starts(self) -> np.ndarray:
        """The tokens of the file before each document, and their total."""
        return np.frombuffer(self.read(32 + 9 * self.n_docs, 8 * self.n_docs + 8), "<u8").astype(np.int64)

    def _rank(self, level: int, i: int) -> int:
        """The ids before the i-th of a level that go on to the next."""
        _, _, bitmap, ranks = self.levels[level]
        block = i // (8 * BLOCK)
        before = int(np.frombuffer(self.read(ranks + 8 * block, 8), "<u8")[0])
        bits = int.from_bytes(self.read(bitmap + block * BLOCK, BLOCK), "little")
        return before + (bits & ((1 << (i % (8 * BLOCK))) - 1)).bit_count()

    def token(self, i: int) -> int:
        """The i-th token, from a few bytes of each level."""
        if not 0 <= i < self.n_tokens:
            raise IndexError(i)
        value = 0
        for level, (_, chunks, bitmap, _) in enumerate(self.levels):
            value |= self.read(chunks + i, 1)[0] << (8 * level)
            if not self.read(bitmap + i // 8, 1)[0] >> (i % 8) & 1:
                break
            i = self._rank(level, i)
        return value

    def tokens(self, start: int, end: int) -> np.ndarray:
        """The tokens from ``start`` up to ``end``."""
        start, end = max(0, start), min(end, self.n_tokens)
        out = np.zeros(max(0, end - start), dtype="<u4")
        rows = np.arange(len(out))
        for level, (_, chunks, bitmap, _) in enumerate(self.levels):
            if start >= end:
                break
            out[rows] |= np.frombuffer(self.read(chunks + start, end - start), np.uint8).astype(np.uint32) << np.uint32(8 * level)
            bits = np.frombuffer(self.read(bitmap + start // 8, (end - 1) // 8 - start // 8 + 1), np.uint8)
            more = np.unpackbits(bits, bitorder="little")[start % 8:][: end - start].astype(bool)
            rows = rows[more]
            start = self._rank(level, start) if len(rows) else 0
            end = start + len(rows)
        return out


def open_token_file(uri: str) -> TokenFile:
    """Open a file in any store that pyarrow reaches; only the bytes asked for are read."""
    from pyarrow import fs

    store, path = fs.FileSystem.from_uri(uri)
    file = store.open_input_file(path)
    return TokenFile(lambda offset, length: file.read_at(length, offset))


def write_token_files(docs: DataFrame, vocabulary: str, end_id: int, folder: str | None = None, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Encode whole texts, end each with ``end_id`` and write them in ascending id order.

    Returns the files: (uri, part, number, n_docs, n_tokens, start), where (part,
    number) is their order and ``start`` counts the tokens of the files before. Rows
    without an id come first; rows that repeat an id are all written. A task that runs
    again writes files of its own, and only those that it reports belong to the result.
    """
    spark = docs.sparkSession
    folder = folder or new_run_dir(spark, "token_files")
    folder = folder if ":" in folder.split("/")[0] else "file://" + folder

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs
        from pyspark import TaskContext

        encoder, part = text_encoder(vocabulary), TaskContext.get().partitionId()
        end = np.array([end_id], dtype="<u4").tobytes()
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        doc_ids: list[int | None] = []
        ids: list[bytes] = []
        number = 0

        def close() -> pd.DataFrame:
            nonlocal number
            tokens = np.frombuffer(b"".join(ids), "<u4")
            name = f"{part:06d}-{number:06d}-{uuid.uuid4().hex}.dac"
            with store.open_output_stream(f"{path}/{name}") as out:
                out.write(encode_file(doc_ids, [len(x) // 4 for x in ids], tokens))
            row = pd.DataFrame([(f"{folder}/{name}", part, number, len(doc_ids), len(tokens))], columns=["uri", "part", "number", "n_docs", "n_tokens"])
            doc_ids.clear()
            ids.clear()
            number += 1
            return row

        size = 0
        for batch in batches:
            for doc, unknown, x in zip(batch["id"], batch["no_id"], encoder.encode(batch["text"])):
                doc_ids.append(None if unknown else doc)
                ids.append(x + end)
                size += len(x) // 4 + 1
                if size >= FILE_TOKENS:
                    yield close()
                    size = 0
        if ids:
            yield close()

    key = F.col(id_col).cast("bigint")
    ordered = (docs.select(key.isNull().alias("no_id"), F.coalesce(key, F.lit(0)).alias("id"), F.col(text_col).alias("text"))
               .repartitionByRange(F.col("no_id").desc(), "id").sortWithinPartitions(F.col("no_id").desc(), "id"))
    files = write_table(spark, ordered.mapInPandas(write, "uri string, part int, number int, n_docs long, n_tokens long"), "token_file_list")
    # One row per file, so a single task orders them.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Read files back: (id_col, start, n_tokens, ids_crc32) for each document, where
    ``start`` counts the tokens of all documents before it."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri, start in zip(batch["uri"], batch["start"]):
                file = open_token_file(uri)
                starts, ids = file.starts(), file.tokens(0, file.n_tokens)
                yield pd.DataFrame({
                    "id": pd.array(file.doc_ids(), dtype="Int64"), "start": start + starts[:-1], "n_tokens": np.diff(starts),
                    "ids_crc32": [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts[:-1], starts[1:])]})

    spread = files.select("uri", "start").repartition(max(1, files.sparkSession.sparkContext.defaultParallelism * 4), "uri")
    return spread.mapInPandas(read, "id bigint, start long, n_tokens long, ids_crc32 long").withColumnRenamed("id", id_col)
