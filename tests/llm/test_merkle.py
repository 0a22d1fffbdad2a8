"""Merkle proofs against a tree built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from strataflow.llm import merkle

SCHEMA = "doc_id long, lang string, text string, pos int, tree string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The root of a list of digests, and each one's siblings on the way there."""
    at, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place // 8 * 8: place // 8 * 8 + 8]
            proofs[i] += run[: place % 8] + run[place % 8 + 1:]
            at[i] = place // 8
        nodes = [digest("".join(nodes[k: k + 8])) for k in range(0, len(nodes), 8)]
    return nodes[0], proofs


def expected(rows):
    trees = {}
    for doc_id, lang, text in rows:
        trees.setdefault(lang, []).append((doc_id is not None, doc_id or 0, leaf(doc_id, lang, text)))
    langs = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    done = {x: climb([d for *_, d in sorted(trees[x])]) for x in langs}
    root, above = climb([done[x][0] for x in langs])
    return sorted((d, done[x][0], root, digest("".join(proof + above[i])))
                  for i, x in enumerate(langs) for (*_, d), proof in zip(sorted(trees[x]), done[x][1]))


@pytest.mark.parametrize("counts", [{None: 9, "": 8, "en": 600, "é": 1, "zh": 65}, {f"l{i:02d}": i for i in range(1, 12)}])
def test_proofs_match_a_plain_tree(spark, counts):
    """Made-up rows, with a NULL id, a repeated row, NULL and empty texts."""
    rows = [(i * 7 % 1000 + 1, lang, [None, "", "naïve", "Text"][i % 4]) for lang, n in counts.items() for i in range(n)]
    rows += [(None, "en", "no id"), rows[0], rows[0]]
    df = spark.createDataFrame([(*r, 0, "x") for r in rows], SCHEMA).repartition(5)
    proofs = merkle.add_proofs(df.select("doc_id", "pos", "tree", "lang", merkle.record_digest(F.col("doc_id"), F.col("lang"), F.col("text")).alias("leaf")), "leaf", "lang", ["doc_id"])
    received = proofs.withColumn("received", F.when(F.col("lang") == "en", F.sha2("leaf", 256)).otherwise(F.col("leaf")))
    found = merkle.verify(received, "received").withColumn("proof", F.sha2(merkle.siblings(F.col("path")), 256)).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.proof) for r in found) == expected(rows)
    assert all(r.verified == (r.folded_root == r.root) == (r.lang != "en") for r in found)


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert merkle.add_proofs(empty.withColumn("leaf", F.sha2("text", 256)), "leaf", "lang", ["doc_id"]).count() == 0
