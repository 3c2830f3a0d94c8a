"""Shuffling rows into shards with a keyed permutation.

Every row gets a number from 0 to the row count, and a Feistel network permutes the numbers.  The
network works on a square number of values; a number that lands past the row count is permuted
again until it lands below it (cycle walking), which keeps the whole a permutation.  The shuffled
place ``p`` means shard ``p % shards``, slot ``p // shards``, so shards differ by one row at most,
and the place of any row, or the row at any place, can be computed without the data.

The numbering follows the rows' own values, not files or partitions, so the result is the same on any
cluster.  Rows that agree in all columns are interchangeable.  Null or empty texts are rows like others.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsloom.llm.words import mix
from newsloom.sources.tables import load


class Permutation:
    """A keyed permutation of the numbers from 0 to ``n``."""

    def __init__(self, n: int, seed: int = 0, rounds: int = 6):
        self.n = n
        self.side = max(1, math.isqrt(max(0, n - 1)) + 1)
        self.keys = mix(np.arange(1, rounds + 1, dtype=np.uint64) + np.uint64(seed) * np.uint64(1_000_003))

    def _round(self, half: np.ndarray, key: np.uint64) -> np.ndarray:
        return (mix(half.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + key) % np.uint64(self.side)).astype(np.int64)

    def _forward(self, x: np.ndarray) -> np.ndarray:
        left, right = np.divmod(x, self.side)
        for key in self.keys:
            left, right = right, (left + self._round(right, key)) % self.side
        return left * self.side + right

    def _backward(self, x: np.ndarray) -> np.ndarray:
        left, right = np.divmod(x, self.side)
        for key in self.keys[::-1]:
            left, right = (right - self._round(left, key)) % self.side, left
        return left * self.side + right

    def _walk(self, step, x: np.ndarray) -> np.ndarray:
        x = step(np.asarray(x, np.int64))
        while len(far := np.flatnonzero(x >= self.n)):
            x[far] = step(x[far])
        return x

    def place(self, row: np.ndarray) -> np.ndarray:
        """Shuffled places of row numbers."""
        return self._walk(self._forward, row)

    def row(self, place: np.ndarray) -> np.ndarray:
        """Row numbers at shuffled places."""
        return self._walk(self._backward, place)


def with_row_numbers(rows: DataFrame, by: list[F.Column], buckets: int = 4096) -> DataFrame:
    """Add ``row_number``, from 0 without gaps, which depends on the values of ``by`` alone.

    Rows are dealt into ``buckets`` by a hash of these values and numbered within each; the counts
    of the buckets (a table of fixed size) shift the numbers.
    """
    dealt = rows.withColumn("__bucket", F.pmod(F.xxhash64(*by), F.lit(buckets)))
    counts = dealt.groupBy("__bucket").agg(F.count(F.lit(1)).alias("n"))
    shifts = counts.select("__bucket", (F.sum("n").over(Window.orderBy("__bucket")) - F.col("n")).alias("__shift"))
    place = F.row_number().over(Window.partitionBy("__bucket").orderBy(*by)) - 1
    return (dealt.withColumn("__place", place).join(F.broadcast(shifts), "__bucket")
            .withColumn("row_number", F.col("__shift") + F.col("__place"))
            .drop("__bucket", "__place", "__shift"))


def assign_shards(rows: DataFrame, by: list[F.Column], shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot``; columns of these names (and ``row_number``) in ``rows`` give way."""
    permutation = Permutation(rows.count(), seed)

    @F.pandas_udf("bigint")
    def place(row: pd.Series) -> pd.Series:
        return pd.Series(permutation.place(row.to_numpy()))

    placed = with_row_numbers(rows, by).withColumn("__at", place("row_number")).drop("row_number")
    return (placed.withColumn("shard", (F.col("__at") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("__at") / shards).cast("bigint")).drop("__at"))


def document_shards(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """Shard and slot of every document after a reproducible shuffle, with its size in bytes and checksum."""
    text = F.coalesce("text", F.lit(""))
    rows = load(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = assign_shards(rows, [F.col("doc_id"), F.col("text_crc32"), F.col("size")], shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
