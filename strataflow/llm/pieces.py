"""Texts to token ids and back, by a model file of the ``sentencepiece`` library.

The library replaces each blank by a marker and puts one before the text. Where no piece of
the model has a marker behind another character, no piece reaches from one marked word into
the next, so each word is segmented for itself. Most words of a corpus occur many times.
So a task keeps a table of the distinct marked words it has met: the library segments each
of them once, and a text's ids are joined from the table in the order of its words. The
ids are the library's own; a model that doesn't allow this encodes whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MARK = "▁"
MARKED_WORD = re.compile(" +[^ ]*")
REMEMBERED = 400_000  # words in the table, about 80 MB; only speed depends on it
AT_A_TIME = 100  # words; the library takes longer for each one in a long text
# Normalization that changes any of these characters rules out segmenting words alone.
PROBE = " a  ﬁ① É\t\n　x "


def id_bytes(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


class PieceCoder:
    def __init__(self, model: str):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_file=model)
        size = self.library.get_piece_size()
        pieces = [self.library.id_to_piece(i) for i in range(size)]
        plain = self.library.normalize(PROBE) == MARK + PROBE.replace(" ", MARK)
        self.by_word = plain and MARK in pieces and not any(MARK in p.lstrip(MARK) for p in pieces)
        self.begin, self.end = id_bytes([self.library.bos_id()]), id_bytes([self.library.eos_id()])
        self.marked = np.array([p.startswith(MARK) for p in pieces])
        self.words: dict[str, bytes] = {}
        # What each id adds to a text; the library itself decodes ids that aren't here.
        self.surfaces = {i: bytes([int(p[3:5], 16)]) if self.library.is_byte(i) else p.replace(MARK, " ").encode()
                         for i, p in enumerate(pieces) if not (self.library.is_control(i) or self.library.is_unknown(i) or p == "<0x20>")}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text between the begin and the end id, as little-endian unsigned 32-bit integers."""
        if not self.by_word:
            return [self.begin + id_bytes(ids) + self.end for ids in self.library.encode(texts, num_threads=1)]
        known = self.words
        rows = [self._words(t) if t else [] for t in texts]
        ids = [list(map(known.get, words)) for words in rows]
        missing = [i for i, found in enumerate(ids) if None in found]
        new = list({w for i in missing for w, found in zip(rows[i], ids[i]) if found is None})
        known.update(zip(new, self._segment(new)))
        for i in missing:
            ids[i] = map(known.__getitem__, rows[i])
        out = [b"".join([self.begin, *found, self.end]) for found in ids]
        if len(known) > REMEMBERED:
            known.clear()
        return out

    @staticmethod
    def _words(text: str) -> list[str]:
        """The marked words of a text, each without its first marker. Further markers stay
        with the word behind them."""
        text = text.replace(MARK, " ")
        if text[0] == " " or "  " in text:
            return [w[1:] for w in MARKED_WORD.findall(" " + text)]
        return text.split(" ")

    def _segment(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each distinct marked word. Those with one marker go to the library many
        at a time, as a text whose ids fall apart again at the pieces that begin with a marker."""
        one = [w for w in words if w and w[0] != " "]
        together = (ids for i in range(0, len(one), AT_A_TIME) for ids in self._apart(" ".join(one[i: i + AT_A_TIME])))
        for w in words:
            if w:
                yield id_bytes(self.library.encode(w)) if w[0] == " " else next(together)
            else:  # the library gives an empty text no marker
                yield id_bytes([self.library.piece_to_id(MARK)])

    def _apart(self, text: str) -> list[bytes]:
        ids = np.array(self.library.encode(text), dtype="<u4")
        starts = np.flatnonzero(self.marked[ids]).tolist()
        return [ids[a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(ids)])]

    def decode(self, ids: bytes) -> str:
        """The text of ids that :meth:`encode` gave, and of any others as the library decodes them."""
        numbers = np.frombuffer(ids, dtype="<u4").tolist()
        if self.by_word and ids.startswith(self.begin) and ids.endswith(self.end):
            try:
                text = b"".join(map(self.surfaces.__getitem__, numbers[1:-1])).decode()
                if not text or text.startswith(" "):
                    return text[1:]
            except (KeyError, UnicodeDecodeError):
                pass
        return self.library.decode(numbers)


@lru_cache(maxsize=1)
def piece_coder(model: str) -> PieceCoder:
    """The coder of this Python process, which later tasks find with its words."""
    return PieceCoder(model)


def _groups(batch: pd.Series, chars: int = 1_000_000) -> Iterator[list]:
    group, size = [], 0
    for value in batch:
        group.append(value)
        size += len(value or "")
        if size >= chars:
            yield group
            group, size = [], 0
    yield group


def encode_pieces(text: Column, model: str) -> Column:
    """The ids of each text with begin and end ids, as little-endian unsigned 32-bit integers.
    A NULL text counts as an empty one."""

    @F.pandas_udf("binary")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = piece_coder(model)
        for batch in texts:
            yield pd.Series([ids for group in _groups(batch) for ids in coder.encode([t or "" for t in group])], dtype=object)

    return encode(text)


def decode_pieces(ids: Column, model: str) -> Column:
    """The texts of ids in the form that :func:`encode_pieces` gives; NULL stays NULL."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = piece_coder(model)
        for batch in batches:
            yield pd.Series([None if ids is None else coder.decode(ids) for ids in batch], dtype=object)

    return decode(ids)
