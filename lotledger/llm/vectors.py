"""Nearest neighbours by cosine, scanning only part of most vectors.

Vectors are scaled to length one, turned by one random rotation and put into
lists around centres learned on a bounded sample. A query probes the lists
nearest to it. In a list, vectors are stored in blocks of columns; after each
block the distance so far estimates the whole one, and a vector is given up as
soon as a test says that it can hardly be among the nearest found. Survivors
are measured on the original vectors in double precision.

Long lists are split, so equal vectors in any number share no single task; a
query visits each part. A query's probes go on until its lists hold enough
candidates, so it gets all the neighbours asked for if the table has them.

Vectors that are null, zero, hold null or non-finite components, or are not
as long as most, take no part. Ties go to the smaller id.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.sources.workspace import shared_root


@dataclass(frozen=True)
class Search:
    """How an index is built and searched."""

    #: Lists for n vectors: the square root of n, up to this many.
    most_lists: int = 4096
    #: Vectors that the centres are learned on, at most, and rounds of doing so.
    sample: int = 20_000
    rounds: int = 8
    #: The part of all lists that a query probes.
    probed: float = 0.6
    #: Most vectors scanned by one task for one group of queries.
    part: int = 5_000
    #: Columns seen between two tests, and how sure a test must be.
    columns: int = 16
    caution: float = 3.0
    seed: int = 7


@dataclass(frozen=True)
class Index:
    """The centres of the lists and the rotation."""

    centres: np.ndarray
    rotation: np.ndarray

    def nearest(self, vectors: np.ndarray, n: int) -> np.ndarray:
        """The n nearest lists of each vector, nearest first."""
        return np.argsort(-(unit(vectors) @ self.centres.T), axis=1, kind="stable")[:, :n]


def unit(vectors: np.ndarray) -> np.ndarray:
    """Double precision, each row of length one; scaled first, so that no square is too large or too small."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: something other than zero in it, and no null or infinite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def learn_index(vectors: DataFrame, count: int, how: Search) -> Index:
    """Centres by k-means on a sample drawn by a hash of the ids."""
    drawn = vectors.orderBy(F.xxhash64("id"), "id").limit(how.sample).select("vector").toArrow()
    sample, rng = unit(_matrix(drawn["vector"])), np.random.default_rng(how.seed)
    lists = max(1, min(how.most_lists, math.isqrt(count), len(sample)))
    centres = sample[rng.choice(len(sample), lists, replace=False)]
    for _ in range(how.rounds):
        nearest = np.argmax(sample @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.where(length > 0, length, 1), centres)
    rotation = np.linalg.qr(rng.standard_normal((sample.shape[1], sample.shape[1])))[0]
    return Index(centres, rotation)


def _with_lists(vectors: DataFrame, index: Index, n: int) -> DataFrame:
    """Add ``lists``, the n nearest ones."""

    @F.arrow_udf("array<int>")
    def assign(column: pa.Array) -> pa.Array:
        return pa.array(list(index.nearest(_matrix(column), n).astype(np.int32)), pa.list_(pa.int32()))

    return vectors.withColumn("lists", assign("vector"))


def scan(
    query: np.ndarray, blocks: list[np.ndarray], ids: np.ndarray, own: int, k: int, caution: float
) -> np.ndarray:
    """Rows that may be among the k nearest of a query, given columns of rotated unit vectors in blocks."""
    dimensions = sum(b.shape[0] for b in blocks)
    rows = np.flatnonzero(ids != own)
    first = rows[: 4 * k]
    whole = sum(((b[:, first] - q[:, None]) ** 2).sum(axis=0) for b, q in zip(blocks, _split(query, blocks), strict=True))
    worst = np.partition(whole, k - 1)[k - 1] if len(first) >= k else np.inf
    partial, seen = np.zeros(len(rows)), 0
    for block, part in zip(blocks, _split(query, blocks), strict=True):
        partial = partial + ((block[:, rows] - part[:, None]) ** 2).sum(axis=0)
        seen += len(part)
        slack = 1 + caution / math.sqrt(seen) if seen < dimensions else 1
        keep = partial * dimensions / seen <= worst * slack**2 + 1e-9
        rows, partial = rows[keep], partial[keep]
    if len(rows) > k:
        rows = rows[partial <= np.partition(partial, k - 1)[k - 1] + 1e-9]
    return rows


def _split(query: np.ndarray, blocks: list[np.ndarray]) -> list[np.ndarray]:
    return np.split(query, np.cumsum([b.shape[0] for b in blocks])[:-1])


def nearest_neighbours(
    vectors: DataFrame,
    queries: Column,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    how: Search | None = None,
) -> DataFrame:
    """The ``k`` nearest other rows of each row for which ``queries`` holds.

    Returns ``query_id``, ``rank`` from 1, the neighbour's id under its own
    name, and ``score``, the cosine.
    """
    how = how or Search()
    shared_root(vectors.sparkSession)
    rows = vectors.select(
        F.col(id_column).alias("id"), F.col(vector_column).alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks")
    ).where(F.col("id").isNotNull() & usable(F.col("vector")))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    result = f"query_id bigint, rank int, `{id_column}` bigint, score double"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], result)
    rows = rows.where(F.size("vector") == sizes["size"])
    index = learn_index(rows, sizes["count"], how)
    lists = len(index.centres)
    placed = _with_lists(rows, index, 1).select("id", "vector", F.col("lists")[0].alias("list")).checkpoint()
    held = np.zeros(lists, np.int64)
    for row in placed.groupBy("list").count().collect():  # a row per list, at most how.most_lists
        held[row["list"]] = row["count"]
    parts = np.maximum(1, -(-held // how.part)).tolist()
    probes = max(1, math.ceil(how.probed * lists))

    @F.arrow_udf("array<int>")
    def enough(column: pa.Array) -> pa.Array:
        nearest = index.nearest(_matrix(column), lists)
        reached = np.argmax(np.cumsum(held[nearest], axis=1) > min(4 * k, held.sum() - 1), axis=1) + 1
        return pa.array([n[: max(probes, r)].astype(np.int32) for n, r in zip(nearest, reached)], pa.list_(pa.int32()))

    parts_of = F.array(*map(F.lit, parts))
    asked = (
        rows.where("asks")
        .select("id", "vector", F.explode(enough("vector")).alias("list"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.get(parts_of, F.col("list")) - 1)))
    )
    stored = placed.withColumn("part", F.pmod(F.xxhash64("id"), F.get(parts_of, F.col("list"))).cast("int"))

    def search(asking: pa.Table, here: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        if len(asking) and len(here):
            ids, exact = here["id"].to_numpy(), unit(_matrix(here["vector"]))
            turned = np.ascontiguousarray((exact @ index.rotation).T)
            blocks = [turned[i : i + how.columns] for i in range(0, len(turned), how.columns)]
            wanted = unit(_matrix(asking["vector"]))
            for own, query, rotated in zip(asking["id"].to_pylist(), wanted, wanted @ index.rotation, strict=True):
                near = scan(rotated, blocks, ids, own, k, how.caution)
                scores = (exact[near] * query).sum(axis=1)
                best = np.lexsort((ids[near], -scores))[:k]
                found += zip([own] * len(best), ids[near][best].tolist(), scores[best].tolist(), strict=True)
        columns = zip(*found, strict=True) if found else ([], [], [])
        return pa.table(dict(zip(("query_id", "id", "score"), map(pa.array, columns, (pa.int64(), pa.int64(), pa.float64())))))

    found = (
        asked.groupBy("list", "part")
        .cogroup(stored.groupBy("list", "part"))
        .applyInArrow(search, "query_id bigint, id bigint, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")  # at most k rows from each part probed
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_column), "score")
    )
