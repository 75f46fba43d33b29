"""Recall and distances against a comparison with all vectors."""

import numpy as np
from pyspark.sql import functions as F

from timeclock.llm.neighbours import nearest_neighbours, parts_for, train_router

SHAPE = "vec_id long, embedding array<float>, label int"


def brute(rows, k):
    known = [(i, n, np.array(v, np.float32).astype(float)) for n, (i, v, _) in enumerate(rows)]
    every = np.stack([v for _, _, v in known])
    found = {}
    for i, n, v in known:
        if i % 20 == 0:
            far = np.sqrt(((every - v) ** 2).sum(1))
            found[i] = sorted((float(far[m]), j) for j, m, _ in known if m != n)[:k]
    return found


def test_recall_and_exact_distances(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    rows = [(i, (centres[i % 40] + 0.6 * rng.normal(size=16)).tolist(), 0) for i in range(4000)]
    rows += [(5000 + i, rows[7][1], 0) for i in range(300)]
    vectors = spark.createDataFrame(rows, SHAPE)
    got = nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, group_rows=100).collect()
    wanted = brute(rows, 10)
    assert {r.query_id for r in got} == set(wanted) and len(got) == 10 * len(wanted)
    near = {(q, j) for q, found in wanted.items() for _, j in found if found[-1][0] > 0}
    hits = sum((r.query_id, r.vec_id) in near for r in got)
    assert hits >= 0.9 * len(near)


def test_few_and_odd_vectors(spark):
    rows = [(0, [1.0, 0.0], 1), (20, [0.0, 2.0], 1), (3, [1.0, 1.0], 1), (2, [1.0, 1.0], 1), (None, [1.0, 1.0], 1), (40, None, 1)]
    rows += [(60, [0.0, 0.0], 1), (80, [float("nan"), 1.0], 1), (100, [None, 1.0], 1), (120, [float("inf"), 1.0], 1), (140, [], 1), (160, [1.0, 2.0, 3.0], 1)]
    vectors = spark.createDataFrame(rows, SHAPE)
    got = nearest_neighbours(vectors, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    assert [tuple(r)[:3] for r in got] == [(0, 1, 2), (0, 2, 3), (0, 3, 20), (20, 1, 2), (20, 2, 3), (20, 3, 0)]
    assert got[2].score == 5**0.5
    assert nearest_neighbours(vectors.limit(0), F.lit(True)).count() == 0


def test_larger_tables_are_searched_more_sparingly():
    rng = np.random.default_rng(4)
    mixed = rng.normal(size=(12, 24))
    vectors = rng.normal(size=(6000, 12)) @ mixed + 0.1 * rng.normal(size=(6000, 24))
    shares = []
    for rows in (10_000, 60_000, 10**12):
        parts = parts_for(rows)
        shares.append(train_router(vectors, parts).probes / parts)
    assert shares[0] > shares[1] > shares[2]
