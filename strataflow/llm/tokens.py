"""Token ids of whole texts, by a vocabulary file of the ``tokenizers`` library.

The vocabulary is a byte-level BPE, which first splits a text into words, numbers, signs
and white space and then merges inside each part alone. So the library's model encodes
each distinct part once, and texts are put together from the remembered ids. Numpy finds
these by the parts' 64-bit hashes for many texts at a time, and compares the characters
before it uses them. Texts that hold an added token
or letters of scripts other than Latin go through the library whole, since it may class
them by another Unicode version.
"""

from __future__ import annotations

import ctypes
import gc
import os
import re
import threading
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

from strataflow.llm.hashing import Substrings

LATIN = "".join(map(chr, range(0x250)))
NOT_LATIN = re.compile("[^\x00-ɏ‐-‧‰-⁞€]")  # general punctuation counts as Latin
SPACE, LETTER, NUMBER, SIGN, END = range(5)
KINDS = np.full(1 << 16, SIGN, dtype=np.uint8)
for kind, members in ((SPACE, r"\t-\r \x85\xa0"), (LETTER, "a-zA-ZªµºÀ-ÖØ-öø-ɏ"), (NUMBER, "0-9²³¹¼-¾")):
    KINDS[[ord(c) for c in re.findall(f"[{members}]", LATIN)]] = kind
END_MARK = "\uffff"  # follows each text of a group; texts that hold it aren't Latin
KINDS[ord(END_MARK)] = END
ROW_BITS = 18  # remembers up to 262,144 parts, in 6 MB; only speed depends on it
REMEMBERED = 1_000_000  # ids of parts
GROUP_CHARS = 100_000  # texts are encoded in groups of about this size
IDLE_SECONDS = 5  # after which an encoder is let go
_timer: threading.Timer | None = None


def byte_letters() -> dict[int, int]:
    """The character that stands for each byte in a byte-level vocabulary: printable ones
    for themselves, the others for characters from 256 on, in order."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}


def same_parts(a: np.ndarray, a_starts: np.ndarray, b: np.ndarray, b_starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether the characters of ``a`` and ``b`` are the same in each pair of parts; no part is empty."""
    if not len(lengths):
        return np.zeros(0, dtype=bool)
    before = np.cumsum(lengths) - lengths
    place = np.arange(before[-1] + lengths[-1])
    return np.logical_and.reduceat(a[np.repeat(a_starts - before, lengths) + place] == b[np.repeat(b_starts - before, lengths) + place], before)


def part_starts(chars: np.ndarray) -> np.ndarray:
    """Where the parts of texts begin; each text ends with END_MARK, a part of its own.

    A part is a run of letters, numbers or signs with the blank before it, or a run of
    white space. White space before a word leaves its last character to the word if
    that is a blank, or else to a part of its own. The English endings 's 't 'm 'd 're 've
    'll are parts, unless a blank or another sign comes before the apostrophe.
    """
    kind = KINDS[chars]
    new = np.ones(len(chars), dtype=bool)
    new[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == END)
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & (kind[1:] != END))
    new[last] = True
    new[last + 1] = chars[last] != ord(" ")

    quote = np.flatnonzero((chars == ord("'")) & new)
    quote = quote[kind[quote + 1] == LETTER]
    after, then = chars[quote + 1], chars[quote + 2]
    short = quote[np.isin(after, [ord(c) for c in "stmd"])]
    long = quote[np.logical_or.reduce([(after == ord(a)) & (then == ord(b)) for a, b in ("re", "ve", "ll")])]
    new[short + 1], new[long + 1] = False, False
    new[short + 2], new[long + 3] = True, True
    return np.flatnonzero(new)


class TextEncoder:
    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        """Each row of ``hashes`` and ``known`` has a part's hash, where its ids begin in
        ``ids``, how many there are, where its characters begin in ``chars`` and how many
        these are. The hash decides the row, and a later part may take it over."""
        self.hashes = np.zeros(1 << ROW_BITS, dtype=np.uint64)
        self.known = np.zeros((1 << ROW_BITS, 4), dtype=np.uint32)
        self.ids = np.zeros(0, dtype="<u4")
        self.chars = np.zeros(0, dtype="<u2")  # parts of Latin texts need no more

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        group, chars = [], 0
        for t in texts:
            group.append(t or "")
            chars += len(group[-1])
            if chars >= GROUP_CHARS:
                yield from self._group(group)
                group, chars = [], 0
        yield from self._group(group)

    def _group(self, texts: list[str]) -> Iterator[bytes]:
        whole = [bool(NOT_LATIN.search(t)) or any(a in t for a in self.added) for t in texts]
        known = self._latin([t for t, w in zip(texts, whole) if not w])
        for text, w in zip(texts, whole):
            yield np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes() if w else next(known)

    def _latin(self, texts: list[str]) -> Iterator[bytes]:
        if not texts:
            return
        joined = END_MARK.join([*texts, ""])
        chars = np.frombuffer(joined.encode("utf-32-le"), dtype="<u4")
        starts = part_starts(chars)
        first, count = self._find(joined, chars, starts, Substrings(chars).hashes(starts, np.append(starts[1:], len(chars))))
        ends = np.cumsum(count)
        ids = self.ids[np.repeat(first - ends + count, count) + np.arange(ends[-1])]
        start = 0
        for end in ends[chars[starts] == ord(END_MARK)]:
            yield ids[start:end].tobytes()
            start = end

    def _find(self, text: str, chars: np.ndarray, starts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each part begin in ``ids`` and how many there are; new parts are encoded."""
        if len(self.ids) > REMEMBERED:
            self._forget()
        chars = chars.astype("<u2")
        lengths = np.diff(starts, append=len(chars))
        row = (hashes >> np.uint64(64 - ROW_BITS)).astype(np.int64)
        found = self.known[row]
        first, count, at = (found[:, k].astype(np.int64) for k in (0, 1, 2))
        old = (self.hashes[row] == hashes) & (found[:, 3] == lengths)
        likely = np.flatnonzero(old)
        old[likely] = same_parts(chars, starts[likely], self.chars, at[likely], lengths[likely])
        new = np.flatnonzero(~old)
        if len(new):
            _, one, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            like = new[one][which]  # the first new part with the same hash, and most likely the same characters
            alike = lengths[new] == lengths[like]
            alike[alike] = same_parts(chars, starts[new[alike]], chars, starts[like[alike]], lengths[new[alike]])
            one = np.concatenate([new[one], new[~alike]])
            which[~alike] = np.arange(len(one) - np.count_nonzero(~alike), len(one))
            parts = [self._part(text[a: a + n]) for a, n in zip(starts[one], lengths[one])]
            n = np.array([len(p) for p in parts], dtype=np.int64)
            begin = len(self.ids) + np.cumsum(n) - n
            first[new], count[new] = begin[which], n[which]
            self.ids = np.concatenate([self.ids, np.array([i for p in parts for i in p], dtype="<u4")])
            size = lengths[one]
            place = len(self.chars) + np.cumsum(size) - size
            self.chars = np.concatenate([self.chars, chars[np.repeat(starts[one] - place, size) + np.arange(len(self.chars), place[-1] + size[-1])]])
            rows, last = np.unique(row[one], return_index=True)
            self.hashes[rows] = hashes[one][last]
            self.known[rows] = np.column_stack([begin, n, place, size])[last]
        return first, count

    def _part(self, part: str) -> list[int]:
        if part == END_MARK:
            return []
        return [t.id for t in self.model.tokenize(part.encode("utf-8").decode("latin-1").translate(self.letters))]


def _trim() -> None:
    """Give freed memory back to the system; glibc keeps it otherwise."""
    gc.collect()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> TextEncoder:
    encoder = TextEncoder(vocabulary)
    _trim()  # of what reading the vocabulary and earlier tasks left
    return encoder


def _let_go() -> None:
    _encoder.cache_clear()
    _trim()


def text_encoder(vocabulary: str) -> TextEncoder:
    """The encoder of this Python process, which later tasks find with its parts.

    Spark's workers live on and run other work, which needs the memory. So the encoder is
    let go if no task has asked for it for a while; a task that still uses it keeps it.
    """
    global _timer
    if _timer:
        _timer.cancel()
    _timer = threading.Timer(IDLE_SECONDS, _let_go)
    _timer.daemon = True
    _timer.start()
    return _encoder(vocabulary)
