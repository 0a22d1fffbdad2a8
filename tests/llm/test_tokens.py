"""Token ids of texts put together from parts must be those of the whole text."""

import os
import random
import time
import tracemalloc
import weakref

import numpy as np

from strataflow.llm import tokens
from strataflow.llm.tokens import TextEncoder, text_encoder

# Made up for the test: signs on which the split into parts depends.
SIGNS = [*"ab'stmdrevl  \n\t\r\x0b\x1c\x85\xa012²½,.!-éÀ€—_\x00", "'s", "'ll", "'re", " '", "中", "ǅ", "￿", "  ", "<|endoftext|>"]


def test_ids_equal_those_of_the_library():
    encoder = text_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(5)
    texts = ["", None, "'", "x'", "'s", "'r", " ", *("".join(rng.choices(SIGNS, k=rng.randrange(14))) for _ in range(20_000))]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_parts_with_one_hash_keep_their_own_ids():
    """Two made-up words of 2,048 letters whose 64-bit hashes are the same, together and one after the other."""
    one, other = "a", "b"
    for _ in range(11):
        one, other = one + other, other + one
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for groups in ([[one], [other]], [[one, f"x {other} y", other]]):
        encoder = TextEncoder(vocabulary)
        for texts in groups:
            wanted = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
            assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == wanted


def test_an_idle_encoder_frees_its_memory(monkeypatch):
    monkeypatch.setattr(tokens, "IDLE_SECONDS", 1)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = weakref.ref(text_encoder(vocabulary))
    assert encoder() is text_encoder(vocabulary)
    until = time.monotonic() + 30
    while encoder() and time.monotonic() < until:
        time.sleep(0.1)
    assert encoder() is None


def test_an_encoder_of_many_words_stays_small():
    """Made-up words, nearly all different; several encoders share an executor's memory."""
    rng = random.Random(6)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=7)) for _ in range(400)) for _ in range(500)]
    tracemalloc.start()
    try:
        for _ in TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode(texts):
            pass
        assert tracemalloc.get_traced_memory()[1] < 50e6
    finally:
        tracemalloc.stop()
