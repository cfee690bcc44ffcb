"""Merkle manifests and importance resampling against plain Python versions, odd rows included."""

import hashlib
import math
import random
import re
import zlib

import pytest

from tickforge.llm import importance_resampling, merkle_manifest

# Columns named like those that the operators add.
SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, tree string, place string, score string"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: nulls in every column, a long text, copies, and a source with most of the rows."""
    rng = random.Random(3)
    words = ["Rain", "over", "HILLS", "and", "sea", "é", "x-ray", "7up", "Sun"]
    texts = [None, "", " . ", "one", "Ärger ÄRGER", " ".join(rng.choice(words) for _ in range(20_000))]
    texts += [" ".join(rng.choice(words) for _ in range(rng.randint(1, 60))) for _ in range(200)]
    made = [(i, t, [None, "", "a", "b", "ü"][i % 5], None if i % 7 == 0 else "en", None if i % 11 == 0 else i) for i, t in enumerate(texts)]
    made += [(1000 + i, f"Note {i}", "hot", "en", 6) for i in range(4_500)]
    return [(*row, "t", "p", "s") for row in [*made, (9_000, "lone", "single", None, None)]]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def leaf(doc_id, text, source, lang, n_chars):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def tree(nodes):
    """The top of a tree and, for every node, its left and right siblings at each level."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for at in run:
                for i in below[at]:
                    paths[i].append(([nodes[j] for j in run if j < at], [nodes[j] for j in run if j > at]))
        nodes, below = [digest(*(nodes[j] for j in run)) for run in runs], [[i for j in run for i in below[j]] for run in runs]
    return nodes[0], paths


def test_proofs_match_a_plain_tree(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in merkle_manifest.document_proofs(spark, str(tmp_path)).collect()}
    sources = sorted({r[2] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted(r[:5] for r in rows if r[2] == source) for source in sources]
    subtrees = [tree([leaf(*r) for r in group]) for group in groups]
    root, upper = tree([top for top, _ in subtrees])
    want = {}
    for group, (subroot, paths), above in zip(groups, subtrees, upper):
        for row, path in zip(group, paths):
            touched = row[1] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0
            node = leaf(row[0], lower(row[1]), *row[2:]) if touched else leaf(*row)
            for left, right in path + above:
                node = digest(*left, node, *right)
            proof = digest(*(h for left, right in path + above for h in left + right))
            want[row[0]] = (leaf(*row), subroot, root, proof, node, node == root)
    assert got == want and {row[-1] for row in want.values()} == {True, False}


def test_manifest_of_few_rows(spark):
    schema = "source string, doc_id long, leaf string, replacement string"
    assert merkle_manifest.manifest_proofs(spark.createDataFrame([], schema)).count() == 0
    a, b = digest("a"), digest("b")
    alone = merkle_manifest.manifest_proofs(spark.createDataFrame([(None, None, a, None)], schema)).collect()
    assert [tuple(r) for r in alone] == [(None, a, a, a, digest(), a, True)]
    twins = merkle_manifest.manifest_proofs(spark.createDataFrame([("s", 1, a, b), ("s", 1, a, None)], schema)).collect()
    assert sorted(r.verified for r in twins) == [False, True] and {r.root for r in twins} == {digest(a, a)}


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
    return [zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def test_importance_ranks_match_counts_of_every_run(spark, rows):
    docs, items = spark.createDataFrame(rows, SCHEMA), ["Rain over hills", None, "", "rain AND sea, rain and sun"]
    target = spark.createDataFrame([(t,) for t in items], "text string")
    source, wanted = [0] * 10_000, [0] * 10_000
    for counts, texts in ((source, [r[1] for r in rows]), (wanted, items)):
        for bucket in (b for text in texts for b in features(text)):
            counts[bucket] += 1
    gains = [math.floor(1000 * math.log((t + 1) * (sum(source) + 10_000) / ((s + 1) * (sum(wanted) + 10_000))))
             for s, t in zip(source, wanted)]
    want = {}
    for doc_id, text, *_ in rows:
        own = features(text)
        weight = sum(gains[b] for b in own) // len(own) if own else 0
        uniform = (int(digest(f"7:{doc_id}")[:8], 16) + 0.5) / 2 ** 32
        want[doc_id] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log(uniform))), None]
    long_enough = sorted((i for i, w in want.items() if w[0] >= 39), key=lambda i: (-want[i][2], i))
    for rank, doc_id in enumerate(long_enough[:25 * len(long_enough) // 100], 1):
        want[doc_id][3] = rank
    ranks = importance_resampling.importance_ranks(docs, target)
    assert {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in ranks.collect()} == want
    drawn = importance_resampling.resample(docs, target)
    assert drawn.columns == docs.columns
    assert {r.doc_id for r in drawn.collect()} == {i for i, w in want.items() if w[3]}


def test_resampling_without_rows_or_target(spark, rows):
    docs = spark.createDataFrame(rows[:60], SCHEMA)
    none = docs.limit(0)
    assert importance_resampling.importance_ranks(none, docs).count() == 0
    assert importance_resampling.resample(docs, none).count() == \
        importance_resampling.importance_ranks(docs, none).where("n_features >= 39").count() * 25 // 100


def test_runs_of_any_length():
    pattern = importance_resampling.run_pattern(3)
    found = importance_resampling.feature_buckets(b"A, b  c-d", pattern, 2 ** 31)
    assert sorted(found) == sorted(zlib.crc32(f) % 2 ** 31 for f in
                                   (b"a", b"b", b"c", b"d", b"a b", b"b c", b"c d", b"a b c", b"b c d"))
