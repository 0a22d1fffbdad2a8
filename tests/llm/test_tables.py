"""Each operator on small made-up documents, against a brute-force version or a round trip."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from strataflow.llm import exact_dedup, jaccard_join, mixing, packing, suffix_dedup, token_files, topk_search

SCHEMA = "doc_id long, text string, source string, sketch int"


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, a shared passage, odd characters, empty, NULL and long ones."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passage, base = text(40), text(120)
    near = base.split()
    near[7] = "changed"
    texts = [base, base.replace(" ", "\n\t", 3), " ".join(near), None, "", " \n", "a", "a", passage + text(60), text(50) + passage,
             text(5000), "naïve Привет 東京 <|endoftext|> it's 1234  \n\n x", "ab " * 300] + [text(rng.randint(1, 200)) for _ in range(60)]
    return [(i * 3 + 1, t, None if i % 7 == 0 else f"s{i % 4}", i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_dedup(spark, docs, rows, empty):
    index = exact_dedup.new_index(spark)
    found = {r.doc_id: r for r in index.add(docs).collect()}
    digests = {i: hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", t or "").encode()).hexdigest() for i, t, *_ in rows}
    for i, digest in digests.items():
        same = [j for j, d in digests.items() if d == digest]
        assert tuple(found[i]) == (i, min(same), len(same), i == min(same), digest)
    assert {r.doc_id: r.kept for r in index.add(docs).collect()} == {i: r.kept for i, r in found.items()}
    later = spark.createDataFrame([(500, "a"), (501, "new text"), (None, "new text"), (None, None)], "doc_id long, text string")
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in index.add(later).collect()}
    assert got == {(500, 19, 1, False), (501, 501, 2, True), (None, 501, 2, False), (None, 10, 1, False)}
    assert index.add(empty).count() == 0


def test_near_duplicates(docs, rows, empty):
    members = jaccard_join.near_duplicates(docs)
    found = {r.doc_id: r for r in jaccard_join.count_links(docs, members).collect()}

    def grams(t):
        w = (t or "").split()
        return frozenset(tuple(w[i: i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()

    sets = {i: grams(t) for i, t, *_ in rows}
    for i, a in sets.items():
        alike = {b for b in sets.values() if b != a and a and b and len(a & b) >= 0.8 * len(a | b)}
        assert found[i].n_links == len(alike)
        assert found[i].text_id == min(j for j, b in sets.items() if b == a)
        assert found[i].class_id == min(j for j, b in sets.items() if b == a or b in alike)
    assert jaccard_join.near_duplicates(empty).count() == 0


def test_large_groups_of_near_copies(spark):
    """Made-up texts: two groups of 150, each text with two words of its own."""
    rng = random.Random(8)
    rows = []
    for group in range(2):
        base = [f"w{rng.randrange(10**6)}" for _ in range(200)]
        for i in range(150):
            words = list(base)
            for place in rng.sample(range(200), 2):
                words[place] = f"own{i}"
            rows.append((2 * i + group, " ".join(words)))
    members = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.doc_id, r.class_id) for r in members.collect()} == {(i, i % 2) for i, _ in rows}


def test_large_group_whose_copies_only_resemble_the_original(spark):
    """Made-up texts: an original and 1,500 copies, each with four scattered words of its own."""
    rng = random.Random(9)
    base = [f"w{rng.randrange(10**6)}" for _ in range(200)]
    rows = [(0, " ".join(base))]
    for i in range(1, 1501):
        words = list(base)
        for k in range(4):
            words[rng.randrange(10 + 45 * k, 45 + 45 * k)] = f"own{i}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = jaccard_join.count_links(docs, jaccard_join.near_duplicates(docs)).collect()
    assert {r.class_id for r in found} == {0}
    assert {r.doc_id: r.n_links for r in found}[0] == 1500


def test_each_pair_is_compared_once(docs, monkeypatch):
    plans, write = [], jaccard_join.write_table

    def noted(spark, df, job):
        if job == "similar_pairs":
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return write(spark, df, job)

    monkeypatch.setattr(jaccard_join, "write_table", noted)
    jaccard_join.near_duplicates(docs)
    assert plans and {p.count("ArrowEvalPython") for p in plans} == {1}


def test_runs_travel_in_few_bytes():
    """Hashes don't compress; all else about a run takes less than their size."""
    rng = np.random.default_rng(3)
    texts = [rng.integers(97, 123, 5000, dtype=np.uint8) for _ in range(40)]
    runs = np.concatenate([suffix_dedup.anchored_runs(t, 10**12 + i, 100)[0] for i, t in enumerate(texts)])
    packed = suffix_dedup.packed_runs(runs[rng.permutation(len(runs))])
    assert (suffix_dedup.unpacked_runs(packed) == runs).all()
    assert len(zlib.compress(packed, 1)) < 17 * len(runs) < 0.7 * runs.nbytes


def test_repeated_passages(spark, docs, rows, empty):
    found = {r.doc_id: r for r in suffix_dedup.remove_repeats(docs).collect()}
    seen = set()
    for i, t, *_ in sorted(rows):
        data = (t or "").encode()
        gone = np.zeros(len(data) + 1, dtype=bool)
        for at in range(len(data) - 99):
            window = data[at: at + 100]
            gone[at: at + 100] |= window in seen
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = int((gone[:-1] & ~np.append(False, gone[:-2])).sum()) if len(data) else 0
        assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans, bytes(found[i].kept)) == (len(data), len(data) - len(kept), spans, kept)
    assert suffix_dedup.remove_repeats(empty).count() == 0
    twice = spark.createDataFrame([(None, "x" * 300), (1, "ab" * 80), (1, "ab" * 80)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in suffix_dedup.remove_repeats(twice).collect()) == [(0, 0), (1, 158), (1, 158)]


def test_packing(docs, rows, empty, vocabulary):
    tokenizer, capacity = Tokenizer.from_file(vocabulary), 256
    pieces = packing.pack_documents(docs, vocabulary, capacity).collect()
    for i, t, *_ in rows:
        ids = np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [0], dtype="<u4")
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.piece)
        assert [p.start for p in own] == [0, *np.cumsum([p.length for p in own])[:-1]] and sum(p.length for p in own) == len(ids)
        assert all(p.length == capacity for p in own[1:])
        assert all(zlib.crc32(ids[p.start: p.start + p.length].tobytes()) == p.ids_crc32 for p in own)
    sequences = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert sequences.get(p.sequence_id, 0) == p.offset
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= capacity
    assert len(sequences) <= -(-sum(sequences.values()) // capacity) + 2
    assert packing.pack_documents(empty, vocabulary).count() == 0


def test_best_two_fit_replaces_the_smallest():
    # 60 + 30 leaves 10; two documents of 20 fit the gap of 40 exactly.
    assert packing.best_two_fit({60: 1, 30: 1, 20: 2}, 100) == [(1, [60, 20, 20]), (1, [30])]
    assert packing.best_two_fit({}, 100) == []


def test_token_files(docs, rows, empty, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    files = token_files.write_token_files(docs, vocabulary, end_id=2)
    found = {r.doc_id: r for r in token_files.read_token_files(files).collect()}
    start, everything = 0, []
    for i, t, *_ in sorted(rows):
        ids = np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], dtype="<u4")
        assert tuple(found[i]) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
        everything += ids.tolist()
    for f in files.collect():
        file = token_files.open_token_file(f.uri)
        for at in range(0, file.n_tokens, 97):
            assert file.token(at) == everything[f.start + at]
            assert file.tokens(at, at + 5).tolist() == everything[f.start + at: f.start + min(at + 5, file.n_tokens)]
    assert token_files.read_token_files(token_files.write_token_files(empty, vocabulary, end_id=2)).count() == 0


def test_token_file_of_large_ids():
    ids = np.array([0, 255, 256, 65535, 65536, 2**32 - 1] * 200, dtype="<u4")
    data = token_files.encode_file([7, None], [1000, 200], ids)
    file = token_files.TokenFile(lambda at, n: data[at: at + n])
    assert file.doc_ids() == [7, None] and file.tokens(0, 1200).tolist() == ids.tolist() == [file.token(i) for i in range(1200)]


def test_mixture(docs, rows, empty):
    mix = mixing.mix_sources(docs, weights=(3, 1, 2), share=1.5, shards=4)
    placed = {r.id: r for r in mix.place(mix.sizes).collect()}
    sizes = {i: len((t or "").split()) for i, t, *_ in rows}
    assert {i: r.size for i, r in placed.items()} == sizes
    by_source = {}
    for i, _, source, _ in rows:
        by_source.setdefault(source, []).append(i)
    assert sum(placed[ids[0]].target for ids in by_source.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for ids in by_source.values():
        taken = sum(sizes[i] * len(placed[i].shards) for i in ids)
        assert abs(taken - placed[ids[0]].target) <= 0.05 * placed[ids[0]].target + min(sizes[i] for i in ids if sizes[i])
        assert all(len(placed[i].shards) <= 2 for i in ids)
    drawn = mix.draw(docs)
    assert drawn.columns == docs.columns and drawn.count() == sum(len(r.shards) for r in placed.values())
    none = mixing.mix_sources(empty, weights=(1,), share=1.5)
    assert none.draw(empty).count() == 0


def test_mixture_with_one_very_long_document(spark):
    """Made-up texts: in each of four sources, 400 of 30 words and one that is longer than the target."""
    rows = [(1000 * s + i, "word " * (30 if i else 10_000), f"s{s}") for s in range(4) for i in range(401)]
    mix = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1,), share=0.4)
    taken = {}
    for r in mix.place(mix.sizes).collect():
        taken[r.source] = taken.get(r.source, 0) + r.size * len(r.shards)
    assert all(8800 - 30 < words <= 8800 for words in taken.values())


def test_source_targets_and_quotas():
    assert mixing.source_targets([100, 100, 10], [3, 1, 2], 1.5, 2) == [200, 95, 20]
    quotas = mixing.split_quotas(np.array([10, 0, 7]), 5, np.random.default_rng(1))
    assert quotas.sum(axis=0).tolist() == [10, 0, 7] and set(quotas.sum(axis=1)) <= {3, 4}


def test_top_k(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.normal(0, 0.2, (300, 12)))]
    vectors += [(300 + i, vectors[5][1]) for i in range(20)] + [(400, None), (401, []), (402, [float("nan")] * 12), (403, [None] * 12), (404, [0.0] * 12), (405, [1.0, 2.0]), (None, [0.1] * 12)]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    got = {}
    for r in topk_search.top_k(df, df.vec_id % 5 == 0, k=4).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    sound = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors if i is not None and v and all(x is not None and np.isfinite(x) for x in v)}
    for q, v in sound.items():
        if q % 5 == 0:
            scores = sorted((-int(v @ w), i) for i, w in sound.items() if i != q and len(w) == len(v))[:4]
            assert got.get(q, []) == [(i, -s) for s, i in scores]
    assert topk_search.top_k(df.limit(0), df.vec_id % 5 == 0, k=4).count() == 0


def test_top_k_over_many_blocks(spark, monkeypatch):
    """Blocks meet where they are read: none is shuffled, and one length doesn't bring all to one task."""
    monkeypatch.setattr(topk_search, "INDEX_SIZE", 8 * 40)
    monkeypatch.setattr(topk_search, "QUERY_SIZE", 8 * 10)
    v = np.random.default_rng(4).normal(0, 0.2, (400, 8))
    df = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<double>")
    found = topk_search.top_k(df, df.vec_id % 4 == 0, k=3)
    plan = found._jdf.queryExecution().executedPlan().toString()
    search = plan[plan.index("MapInPandas"):]
    assert "CartesianProduct" in search and "Exchange" not in search.split("== Initial Plan ==")[0]
    whole = np.floor(256 * v).astype(int)
    scores = whole @ whole.T
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found.collect()}
    assert len(got) == 300
    for q in range(0, 400, 4):
        best = sorted((-int(scores[q, i]), i) for i in range(400) if i != q)[:3]
        assert [got[q, n + 1] for n in range(3)] == [(i, -s) for s, i in best]
