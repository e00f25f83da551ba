"""Nearest neighbours, held against brute force. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np

from langpulse.llm.nearest_neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, point int, score string"


def rows_of(vectors, first=0):
    return [(i, v if v is None else [None if x is None else float(x) for x in v], 1, "x") for i, v in enumerate(vectors, first)]


def brute_force(vectors: np.ndarray, query: int, k: int) -> list[tuple[float, int]]:
    distance = np.sqrt(np.square(vectors - vectors[query]).sum(1))
    order = np.lexsort([np.arange(len(vectors)), distance])
    return [(distance[i], int(i)) for i in order if i != query][:k]


def test_recall_with_large_groups_of_copies(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(20, 24))[rng.integers(0, 20, 4000)] + rng.normal(size=(4000, 24))
    vectors[rng.permutation(4000)[:1300]] = vectors[7]
    vectors = vectors.astype(np.float32).astype(float)
    docs = spark.createDataFrame(rows_of(vectors), SCHEMA)
    got = {}
    for r in nearest_neighbours(docs, docs.where("vec_id % 100 = 0")).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    hits = 0
    for query in range(0, 4000, 100):
        want, own = brute_force(vectors, query, 10), sorted(got[query])
        assert [rank for rank, _, _ in own] == list(range(1, 11))
        assert [(s, i) for _, i, s in own] == sorted((s, i) for _, i, s in own)
        assert np.allclose([s for _, _, s in own], [np.linalg.norm(vectors[i] - vectors[query]) for _, i, _ in own])
        hits += len({i for _, i in want} & {i for _, i, _ in own})
        if (vectors[query] == vectors[7]).all():
            assert [i for _, i, _ in own] == [i for _, i in want]
    assert hits >= 0.95 * 400


def test_odd_vectors_take_no_part(spark):
    odd = [None, [], [0, 0], [1, None], [float("nan"), 1], [float("inf"), 1], [1, 2, 3]]
    docs = spark.createDataFrame([*rows_of(odd), *rows_of([[1, 1], [1, 2], [1, 2], [5e8, 0]], 10), (None, [1.0, 1.0], 1, "x"), (10, [1.0, 1.0], 1, "x")], SCHEMA)
    got = nearest_neighbours(docs, docs).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in got] == [(10, 11), (10, 12), (10, 13), (11, 12), (11, 10), (11, 13),
                                                     (12, 11), (12, 10), (12, 13), (13, 10), (13, 11), (13, 12)]
    assert got[3].score == 0 and got[0].score == 1
    assert nearest_neighbours(docs.limit(0), docs).count() == 0
    assert nearest_neighbours(docs, docs.limit(0)).count() == 0
    assert nearest_neighbours(docs.where("vec_id = 11"), docs).count() == 0
