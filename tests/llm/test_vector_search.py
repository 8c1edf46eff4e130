"""The nearest vectors against a comparison of all pairs."""

from __future__ import annotations

import math
import random

from shopstream.llm.vector_search import nearest


def all_pairs(rows: dict[int, list[float]], k: int, every: int) -> list[tuple]:
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows.items()}
    out = []
    for q in whole:
        if q % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def found(df, **options) -> list[tuple]:
    return sorted(map(tuple, nearest(df, lambda i: i % 7 == 0, **options).collect()))


def test_same_neighbours_as_all_pairs(spark):
    draw = random.Random(3)
    rows = {i: [draw.gauss(0, 1) for _ in range(6)] for i in range(150)}
    rows |= {i: rows[i - 100] for i in range(150, 190)}  # copies, which tie
    rows |= {i: [-abs(x) for x in rows[i - 190]] for i in range(190, 200)}
    df = spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<float>").repartition(3)
    rows = {r.vec_id: r.embedding for r in df.collect()}
    for parts in (1, 2, 3):
        assert found(df, k=4, parts=parts, vectors_per_block=40, queries_per_block=10) == all_pairs(rows, 4, 7)
    assert found(df, k=300) == all_pairs(rows, 300, 7)


def test_scores_past_the_exact_range_of_doubles(spark):
    rows = {i: [float(2**20 + i), 3.0 * i] for i in range(20)}
    df = spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<double>")
    assert found(df, k=3) == all_pairs(rows, 3, 7)


def test_odd_vectors(spark):
    rows = [
        (0, [1.0, 2.0], "x"), (0, [1.0, 2.0], "x"), (1, [1.0], "x"), (2, None, "x"), (3, [float("nan"), 1.0], "x"), (4, [float("inf"), 1.0], "x"),
        (5, [None, 1.0], "x"), (7, [], "x"), (None, [9.0, 9.0], "x"), (8, [0.5, 0.5, 4.0], "x"),
    ]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    one = 256 * 256
    assert found(df) == [(0, 1, 8, one * 3 // 2), (0, 2, 1, one), (0, 3, 7, 0), (7, 1, 0, 0), (7, 2, 1, 0), (7, 3, 8, 0)]
    assert found(df.limit(0)) == [] and found(df.where("vec_id = 0")) == []


def test_queries_are_not_broadcast_to_all_blocks(spark):
    df = spark.createDataFrame([(i, [float(i % 5), 1.0]) for i in range(60)], "vec_id long, embedding array<double>")
    best = nearest(df, lambda i: i % 7 == 0, vectors_per_block=10)
    best.collect()
    plan = best._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("SortMergeJoin [block") == 2
