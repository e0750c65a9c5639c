"""Nearest neighbours compared with a search over all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from lotledger.llm.vectors import Search, nearest_neighbours


def brute_force(ids, vectors, asked, k):
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    result = {}
    for i in np.flatnonzero(asked):
        scores = units @ units[i]
        order = np.lexsort((ids, -scores.round(12)))
        result[int(ids[i])] = [int(ids[j]) for j in order if j != i][:k]
    return result


def found(df):
    result = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        result.setdefault(r.query_id, []).append(r.vec_id)
        assert r.rank == len(result[r.query_id])
    return result


def test_recall_on_the_tables(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet")
    rows = table.select("vec_id", "embedding").toArrow()
    ids, vectors = rows["vec_id"].to_numpy(), np.array(rows["embedding"].to_pylist(), np.float64)
    expected = brute_force(ids, vectors, ids % 50 == 0, 5)
    near = found(nearest_neighbours(table, F.col("vec_id") % 50 == 0, 5))
    assert near.keys() == expected.keys()
    assert all(len(n) == 5 for n in near.values())
    assert np.mean([len({*near[q]} & {*expected[q]}) / 5 for q in expected]) >= 0.9


def test_odd_vectors_ties_and_small_tables(spark):
    schema = "vec_id bigint, embedding array<float>, list int"
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [inf, 1.0], [1.0, 2.0, 3.0]]
    same = [(i, [1.0, 1.0], 0) for i in range(20, 60)]
    rows = [(100 + i, v, 0) for i, v in enumerate(odd)] + same + [(1, [2.0, 2.0], 1), (2, [1.0, 0.0], 1)]
    table = spark.createDataFrame(rows, schema)
    near = found(nearest_neighbours(table, F.lit(True), 5, how=Search(part=7)))
    assert near.keys() == {1, 2, *range(20, 60)}
    assert near[2] == [1, 20, 21, 22, 23]
    assert near[30] == [1, 20, 21, 22, 23]
    assert near[20] == [1, 21, 22, 23, 24]
    assert found(nearest_neighbours(table.where("vec_id < 3"), F.lit(True), 5)) == {1: [2], 2: [1]}
    assert nearest_neighbours(table.limit(0), F.lit(True), 5).collect() == []
