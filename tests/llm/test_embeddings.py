"""Near-duplicate vectors against a comparison of all pairs."""

import math

import numpy as np

from tickforge.llm import embedding_dedup

SCHEMA = "vec_id long, embedding array<double>, label int, ball string, vector string"


def all_pairs(rows):
    """Links and smallest reachable id of every usable vector."""
    usable = [(i, v) for i, v in rows if v and len(v) == 12 and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    ids = np.array([i for i, _ in usable])
    x = np.array([v for _, v in usable], dtype=float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = [np.flatnonzero(row) for row in x @ x.T >= 0.95]
    least, before = ids.copy(), None
    while before is None or (least != before).any():
        before, least = least, np.array([least[own].min() for own in near])
    return {int(i): (len(own) - 1, int(c)) for i, own, c in zip(ids, near, least)}


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(8)
    spread = [rng.normal(size=12) for _ in range(4_000)]

    def group(n, noise):
        center = rng.normal(size=12)
        center /= np.linalg.norm(center)
        return [(center + noise * rng.normal(size=12)) * rng.uniform(0.5, 2) for _ in range(n)]
    # A tight crowd, two whose members are only partly linked, and exact copies.
    vectors = [v.tolist() for v in [*spread, *group(600, 0.01), *group(150, 0.07), *group(60, 0.09)]]
    vectors += [vectors[3]] * 40
    odd = [None, [], [0.0] * 12, [math.nan] * 12, [math.inf] + [1.0] * 11, [None] + [1.0] * 11, [1.0] * 5]
    rows = list(enumerate([*odd, *vectors]))
    table = spark.createDataFrame([(i, v, 0, "b", "v") for i, v in rows], SCHEMA)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_dedup.near_vectors(table).collect()}
    want = {i: (0, i) for i, _ in rows} | all_pairs(rows)
    assert set(got) == set(want)
    assert all(kept == (component == i) for i, (_, component, kept) in got.items())
    # No link is made up, and nearly none is missed.
    assert all(got[i][0] <= n for i, (n, _) in want.items())
    assert sum(n for n, _, _ in got.values()) >= 0.99 * sum(n for n, _ in want.values())
    assert np.mean([got[i][1] == c for i, (_, c) in want.items()]) > 0.99


def test_tables_without_usable_vectors(spark):
    table = spark.createDataFrame([(1, None, 0, "", ""), (2, [0.0], 0, "", "")], SCHEMA)
    assert embedding_dedup.near_vectors(table.limit(0)).count() == 0
    assert sorted(map(tuple, embedding_dedup.near_vectors(table).collect())) == [(1, 0, 1, True), (2, 0, 2, True)]
    twins = table.limit(0).union(spark.createDataFrame([(7, [1.0, 2.0], 0, "", ""), (7, [1.0, 2.0], 1, "", "")], SCHEMA))
    assert [tuple(r) for r in embedding_dedup.near_vectors(twins).collect()] == [(7, 1, 7, True)] * 2
