"""Exact search for the vectors with the largest inner products.

Vectors are turned into whole numbers, ``floor(scale * x)``, so scores are exact.  Queries are dealt
into blocks and candidates into slices; one task compares one block with one slice and returns the best
few of each query, so the memory of a task doesn't grow with the table and nothing passes the driver.

Within a task, the best candidates so far set a threshold for each query.  Further ones are first compared
by segments: with the means ``m`` and standard deviations ``s`` of segments of length ``n``, the inner
product of two vectors is at most the sum of ``n * (m * m' + s * s')``.  This is tried with one segment,
then with finer ones, down to pairs of components; only pairs of a query and a candidate that may still
beat the query's threshold are multiplied out.  Long vectors come first, as they raise the thresholds most.

Vectors that are null, or hold null or non-finite components, take part on neither side; shorter vectors
count as padded with zeros.  Rows with the id of a query are not its candidates, and several rows with one
query id count as one query (the smallest vector).  Repeated candidate rows are ranked each on its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsloom.sources.tables import load

#: Numbers of segments that bounds are taken from, coarse to fine; segments of two components follow.
RESOLUTIONS = (1, 4, 16)
_STEP = 512


def _whole_numbers(vectors: pa.ListArray, scale: float, width: int) -> np.ndarray:
    ends = vectors.offsets.to_numpy()
    flat = np.floor(scale * vectors.values.to_numpy(zero_copy_only=False).astype(np.float64))
    sizes = np.diff(ends)
    if (sizes == width).all():
        return flat[ends[0]:ends[-1]].reshape(-1, width)
    out = np.zeros((len(sizes), width))
    for row, (a, n) in enumerate(zip(ends, np.minimum(sizes, width))):
        out[row, :n] = flat[a:a + n]
    return out


def _summaries(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations such that the product of two summaries bounds the inner product."""
    width = vectors.shape[1]
    padded = np.pad(vectors, ((0, 0), (0, -width % segments))).reshape(len(vectors), segments, -1)
    return np.concatenate([padded.mean(2), padded.std(2)], axis=1) * np.sqrt(padded.shape[2])


class QueryBlock:
    """Queries with their best scores so far; ``multiplied`` counts the pairs whose product was computed."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k, self.multiplied = ids, vectors, k, 0
        width = vectors.shape[1]
        levels = sorted({n for n in (*RESOLUTIONS, width // 2) if 0 < n <= width // 2})
        self.summaries = {n: _summaries(vectors, n) for n in levels}
        self.query = np.empty(0, np.int64)
        self.vec, self.score = self.query, np.empty(0)
        self.least = np.full(len(ids), -np.inf)

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare all queries with more candidates."""
        order = np.argsort(-np.square(vectors).sum(axis=1), kind="stable")
        for low in range(0, len(order), _STEP):
            part = order[low:low + _STEP]
            self._add(ids[part], vectors[part])

    def _add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        alive = ids[None, :] != self.ids[:, None]
        if np.isfinite(self.least.astype(float)).any():
            for segments, own in self.summaries.items():
                bound = own @ _summaries(vectors, segments).T
                alive &= bound + 1e-9 * (1 + np.abs(bound)) >= self.least[:, None]
                if not alive.any():
                    return
        query, at = np.nonzero(alive)
        self.multiplied += len(query)
        score = self._products(vectors, query, at)
        good = score >= self.least[query]
        query = np.concatenate([self.query, query[good]])
        score = np.concatenate([self.score, score[good]])
        vec = np.concatenate([self.vec, ids[at[good]]])
        order = np.lexsort((vec, -score, query))
        query, vec, score = query[order], vec[order], score[order]
        nth = np.arange(len(query)) - np.searchsorted(query, query)
        best = nth < self.k
        self.query, self.vec, self.score = query[best], vec[best], score[best]
        full = nth == self.k - 1
        if score.dtype == object:
            self.least = self.least.astype(object)
        self.least[query[full]] = score[full]

    def _products(self, vectors: np.ndarray, query: np.ndarray, at: np.ndarray, step: int = 1 << 15) -> np.ndarray:
        most = np.abs(self.vectors).max(initial=0) * np.abs(vectors).max(initial=0) * vectors.shape[1]
        if most >= 2 ** 53:  # beyond what a double holds exactly
            whole = [[[int(x) for x in v] for v in side] for side in (self.vectors, vectors)]
            return np.array([sum(a * b for a, b in zip(whole[0][q], whole[1][v])) for q, v in zip(query, at)], dtype=object)
        parts = [np.einsum("ij,ij->i", self.vectors[query[a:a + step]], vectors[at[a:a + step]])
                 for a in range(0, len(query), step)]
        return np.concatenate([np.empty(0), *parts])


def _compare(k: int, scale: float):
    """The best candidates of one slice for each query of one block."""
    def best(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not queries.num_rows or not candidates.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3, names)
        sides = [pa.concat_arrays(t.column("vector").chunks) for t in (queries, candidates)]
        width = max(1, int(np.diff(sides[0].offsets.to_numpy()).max()))
        own, others = (_whole_numbers(s, scale, width) for s in sides)
        block = QueryBlock(queries.column("id").to_numpy(), own, k)
        block.search(candidates.column("id").to_numpy(), others)
        return pa.table([pa.array(block.ids[block.query]), pa.array(block.vec),
                         pa.array([int(x) for x in block.score], pa.int64())], names)

    return best


def top_products(vectors: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding",
                 scale: float = 256.0, block_rows: int = 4096, slice_rows: int = 8192) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products of each query, ties to the smaller id.

    A task compares about ``block_rows`` queries with about ``slice_rows`` candidates.
    """
    def usable(rows: DataFrame) -> DataFrame:
        bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return (rows.where(F.col(vector).isNotNull() & F.col(key).isNotNull() & ~bad)
                .select(F.col(key).cast("bigint").alias("id"), F.col(vector).alias("vector")))

    asked = usable(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    blocks = 1 + usable(queries).count() // block_rows
    slices = 1 + vectors.count() // slice_rows
    # More than k copies of a row can't all be ranked, so a row repeated very often doesn't fill a slice.
    copies = F.explode(F.sequence(F.lit(1), F.least("n", F.lit(k)).cast("int")))
    others = usable(vectors).groupBy("id", "vector").agg(F.count(F.lit(1)).alias("n")).select("id", "vector", copies.alias("copy"))
    number = lambda n, *by: F.pmod(F.xxhash64(*by), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    found = (asked.select("id", "vector", number(blocks, "id").alias("block"), every(slices).alias("slice"))
             .groupBy("block", "slice")
             .cogroup(others.select("id", "vector", number(slices, "id", "vector").alias("slice"), every(blocks).alias("block"))
                      .groupBy("block", "slice"))
             .applyInArrow(_compare(k, scale), "query_id bigint, vec_id bigint, score bigint"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, root: str, every: int = 50, k: int = 5) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding by id, over all embeddings."""
    vectors = load(spark, root, "embeddings")
    return top_products(vectors, vectors.where(F.col("vec_id") % every == 0), k)
