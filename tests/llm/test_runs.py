"""Repeated stretches of words against a search through every period."""

import random

import pytest

from strataflow.llm.periodic_runs import collapse_runs, find_runs, text_runs


def every_period(words):
    """Runs by (start, length, period), found by comparing words at each distance."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        alike = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, same in enumerate(alike):
            if not same:
                length = i - start + period
                within = any(s <= start and s + n >= i + period and period % p == 0 for s, n, p in found)
                if length >= max(6, 4 * period) and i > start and not within:
                    found.append((start, length, period))
                start = i + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("seed", range(4))
def test_all_runs_are_found(seed):
    rng = random.Random(seed)
    for _ in range(600):
        letters = "abcd"[: rng.randint(1, 4)]
        part = lambda n: rng.choices(letters, k=rng.randint(0, n))
        words = part(30) + part(6) * rng.randint(1, 7) + part(12) + part(9) * rng.randint(1, 5) + part(4)
        assert text_runs(" ".join(words))[0] == every_period(words), words
        if words:
            assert [tuple(r) for r in find_runs([ord(w) - 96 for w in words]).tolist()] == every_period(words), words


def test_long_and_nested_runs():
    line = [f"w{i}" for i in range(3000)]
    assert text_runs(" ".join(line * 5 + line[:7])) == ([(0, 15007, 3000)], " ".join(line))
    assert text_runs("a " * 50_000) == ([(0, 50_000, 1)], "a")
    # "a a a a a a b", five times: each row of a's is a run inside the longer one
    runs, text = text_runs("a a a a a a b " * 5)
    assert runs == [(0, 6, 1), (0, 35, 7), (7, 6, 1), (14, 6, 1), (21, 6, 1), (28, 6, 1)] and text == "a b"


def test_odd_rows(spark):
    """Made-up texts: NULL, empty, blank, white space of other kinds, a repeated row and a column named like a result."""
    texts = [None, "", " \n\t ", "x\x0by\x0c" * 4, "no\xa0break " * 6, "one two", "one two"]
    df = spark.createDataFrame([(i // 2, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, start string")
    found = collapse_runs(df).collect()
    assert [(r.start, [tuple(x) for x in r.runs], r.collapsed) for r in found] == [
        ("mine", [], ""), ("mine", [], ""), ("mine", [], ""), ("mine", [(0, 8, 2)], "x y"), ("mine", [(0, 6, 1)], "no\xa0break"),
        ("mine", [], "one two"), ("mine", [], "one two")]
    assert collapse_runs(df.limit(0)).count() == 0
