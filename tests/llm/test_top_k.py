"""Exact search against a full sort."""

import math

import numpy as np
from pyspark.sql import functions as F

from marquee.llm.top_k import top_k


def directly(vectors, k):
    width = max(len(v or ()) for _, v in vectors)
    good = {i: [math.floor(1024 * x) for x in v] + [0] * (width - len(v)) for i, v in vectors
            if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in good:
        if q % 5 == 0:
            scores = sorted((-sum(a * b for a, b in zip(good[q], v)), i) for i, v in good.items() if i != q)
            out |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)}
    return out


def test_equals_the_full_sort(spark):
    dice = np.random.default_rng(3)
    centres = dice.normal(size=(6, 8))
    vectors = [(i, (centres[i % 6] * (1 + i % 3) + dice.normal(size=8) * 0.05).astype(np.float32).tolist()) for i in range(500)]
    vectors += [(i, vectors[7][1]) for i in range(500, 700)]  # one vector many times: ties
    vectors += [(700, None), (705, [1.0, None] * 4), (710, [math.nan] * 8), (715, [math.inf] * 8), (720, [0.0] * 8), (725, [1.0, 2.0])]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<float>").selectExpr("*", "1 AS id", "2 AS cell")
    expected = directly(vectors, 4)
    for cells, group, block in ((16, 1000, 10000), (3, 10, 50)):
        found = top_k(frame, F.col("vec_id") % 5 == 0, 4, cells=cells, group_size=group, block_size=block)
        assert {tuple(r) for r in found.collect()} == expected
    assert top_k(frame.where("vec_id = 5"), F.lit(True)).collect() == []


def test_empty_table(spark):
    assert top_k(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).collect() == []
