"""Texts to pieces and back, against the sentencepiece library."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from strataflow.llm import pieces


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_file=model)


def test_ids_and_texts_are_the_librarys(model, library):
    """Made-up texts of odd parts, and ids that no text gives."""
    rng = random.Random(3)
    parts = [" ", "  ", "▁", "a", "the", "123", "\n", "\r\n", "\t", "é", "日本", "😀", "‍", "\xa0", "\x00", "<s>", "<unk>", "<0x0A>", "'", "ing"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(5000)] + ["word " * 50_000, "x" * 20_000]
    coder = pieces.PieceCoder(model)
    assert coder.by_word
    for text, found in zip(texts, coder.encode(texts)):
        ids = library.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(found, "<u4").tolist() == ids, text[:100]
        assert coder.decode(found) == library.decode(ids)
    for _ in range(3000):
        ids = [1, *rng.choices([*range(270), 259, 28705, 31999], k=rng.randint(0, 6)), 2]
        assert coder.decode(pieces.id_bytes(ids)) == library.decode(ids), ids


def test_table_starts_anew(model, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED", 3)
    coder, texts = pieces.PieceCoder(model), [f"some words {i} here" for i in range(20)]
    assert [coder.encode([t])[0] for t in texts] == pieces.PieceCoder(model).encode(texts)


def test_columns(spark, model):
    """NULL and empty texts, a repeated row, and a column named like a result."""
    df = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "a b", 5), (3, "a b", 5)], "doc_id long, text string, ids int")
    coded = df.withColumn("coded", pieces.encode_pieces(F.col("text"), model))
    rows = coded.withColumn("back", pieces.decode_pieces(F.col("coded"), model)).collect()
    assert [(r.ids, len(r.coded) // 4, r.back) for r in rows] == [(5, 2, ""), (5, 2, ""), (5, 4, "a b"), (5, 4, "a b")]
    assert coded.limit(0).count() == 0
