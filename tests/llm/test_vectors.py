"""Near-duplicate vectors and hard negatives against comparisons of all with all. Vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from larkspur.llm import hard_negatives, vector_neighbours

SCHEMA = "vec_id long, embedding array<double>, label int, node long, tile string"  # two names the operators use
NAN, INF = float("nan"), float("inf")


def frame(spark, rows):
    return spark.createDataFrame([(i, v, l, 0, "x") for i, v, l in rows], SCHEMA).repartition(3)


def fits(vector):
    return bool(vector) and all(x is not None and np.isfinite(x) for x in vector)


def groups(rows, threshold):
    """Per row: its id, links and the smallest id it is connected with."""
    n, usable = len(rows), [k for k, (_, v, l) in enumerate(rows) if l is not None and fits(v) and any(v)]
    linked = {k: set() for k in range(n)}
    for a in usable:
        for b in usable:
            u, v = (np.array(rows[k][1]) / max(map(abs, rows[k][1])) for k in (a, b))
            if a < b and rows[a][2] == rows[b][2] and len(u) == len(v):
                if u @ v / np.linalg.norm(u) / np.linalg.norm(v) >= threshold:
                    linked[a].add(b)
                    linked[b].add(a)
    out = []
    for k in range(n):
        reached, todo = {k}, [k]
        while todo:
            new = linked[todo.pop()] - reached
            reached |= new
            todo += new
        ids = [rows[j][0] for j in reached if rows[j][0] is not None]
        out.append((rows[k][0], len(linked[k]), min(ids, default=None)))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(5)
    rows, at = [], rng.standard_normal(16)
    for k in range(120):  # each near the one before
        at = at + rng.standard_normal(16) * 0.25
        rows.append((k * 7 % 1000, at.tolist(), k % 2))
    for k in range(100):  # one group, larger than a list
        rows.append((1000 + k, (np.eye(16)[0] + rng.standard_normal(16) * 0.05).tolist(), 1))
    rows += [(2000 + k, rng.standard_normal(16).tolist(), k % 3) for k in range(200)]
    rows += [(3000 + k, [2.0] * 16, 2) for k in range(20)]
    rows += [(4000, [1.0, 1.0], 2), (4001, [3.0, 3.0], 2), (4001, [3.0, 3.0], 2), (4002, None, 2), (4003, [], 2),
             (4004, [0.0] * 16, 2), (4005, [NAN] * 16, 2), (4006, [INF] + [0.0] * 15, 2), (4007, [None] + [1.0] * 15, 2),
             (4008, [2.0] * 16, None), (4009, [1e300] * 16, 2), (None, [5.0] * 16, 2)]
    return rows


def test_groups_of_near_vectors_are_whole(spark, vectors):
    got = vector_neighbours.similar_vectors(frame(spark, vectors), 0.93).collect()
    assert sorted(((r.vec_id, r.n_links, r.component_id) for r in got), key=str) == groups(vectors, 0.93)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_vectors_without_rows_or_links(spark):
    assert vector_neighbours.similar_vectors(frame(spark, []), 0.93).count() == 0
    alone = [(1, None, 1), (2, [1.0, 0.0], 1), (3, [0.0, 1.0], 1)]
    got = vector_neighbours.similar_vectors(frame(spark, alone), 0.93).collect()
    assert sorted(map(tuple, got)) == [(1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True)]


def negatives(rows, step):
    rows = [(i, [int(x * 256 // 1) for x in v], l) for i, v, l in rows if i is not None and l is not None and fits(v)]
    out = []
    for i, q, label in rows:
        if i % step:
            continue
        by_score = sorted((-sum(a * b for a, b in zip(q, v)), j, l) for j, v, l in rows if len(v) == len(q))
        for s, j, _ in [r for r in by_score if r[2] == label and r[1] != i][:5]:
            hard = [r for r in by_score if r[2] != label and 80 * -s <= 100 * -r[0] <= 100 * -s][:5]
            out += [(i, j, k + 1, r[1], -s, -r[0]) for k, r in enumerate(hard)]
    return sorted(out)


def test_hard_negatives_equal_a_full_search(spark, vectors):
    rng = np.random.default_rng(6)
    rows = {i: (i, v, l) for i, v, l in vectors}  # one row per id
    rows |= {5000 + k: (5000 + k, (np.eye(16)[0] + rng.standard_normal(16) * 0.1).tolist(), k % 3) for k in range(90)}
    rows |= {6000 + k: (6000 + k, [0.25, -0.5] * 8, k % 2) for k in range(40)}  # ties
    rows[4009] = (4009, [3e6] * 16, 2)  # products beyond what a double holds exactly
    rows = list(rows.values())
    got = hard_negatives.hard_negatives(frame(spark, rows), F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, got.collect())) == negatives(rows, 20)


def test_hard_negatives_without_partners(spark):
    assert hard_negatives.hard_negatives(frame(spark, []), F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(frame(spark, [(1, [1.0], 1), (2, [1.0], 2)]), F.lit(True)).count() == 0
