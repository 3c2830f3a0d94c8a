"""Similar articles from the click log: articles are similar when the same readers click them.

A reader with ``k`` articles connects ``k * (k - 1) / 2`` pairs, and a crawler can have all articles, so pairs are never
written or shuffled.  The articles of a site are cut into blocks instead.  The task of a block gets the article lists of
the block's readers, adds up the common readers of one article with all others at a time, and returns what is asked for.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.session import scratch_dir

G = "tenant_id"

#: Articles of a site that are compared with all others in one task.
BLOCK = 8192
#: Articles of one reader in a row.
LIST = 1 << 14

#: From an article's readers, and for other articles their numbers, readers and readers in common: the ones to return.
Choice = Callable[[int, int, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def reader_articles(clicks: DataFrame) -> DataFrame:
    """Every article once for each known reader: ``tenant_id, user_id, article_id``."""
    return clicks.where(F.col("user_id") != "0").select(G, "user_id", "article_id").distinct()


def _compare(choose: Choice):
    """The chosen partners of every article of a block."""
    def compare(rows: pa.Table) -> pa.Table:
        own, others = (rows.column(c).combine_chunks() for c in ("own", "others"))
        listed = others.flatten()
        numbers, at = np.unique(listed.field("number").to_numpy(), return_inverse=True)
        readers = np.zeros(len(numbers), np.int64)
        readers[at] = listed.field("readers").to_numpy()
        ends = np.concatenate([[0], np.cumsum(others.value_lengths().to_numpy())])
        article = np.searchsorted(numbers, own.flatten().to_numpy())
        row = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy())
        order = np.argsort(article, kind="stable")
        article, row = article[order], row[order]
        found: list[tuple[np.ndarray, ...]] = []
        cuts = [0, *(np.flatnonzero(np.diff(article)) + 1).tolist(), len(article)]
        for a, b in zip(cuts, cuts[1:]):
            x = int(article[a])
            common = np.bincount(np.concatenate([at[ends[r]:ends[r + 1]] for r in row[a:b]]), minlength=len(numbers))
            common[x] = 0
            near = np.flatnonzero(common)
            near = near[choose(int(numbers[x]), int(readers[x]), numbers[near], readers[near], common[near])]
            found.append((np.full(len(near), numbers[x]), np.arange(1, len(near) + 1, dtype=np.int32), numbers[near],
                          common[near].astype(np.int64), common[near] / (readers[x] + readers[near] - common[near])))
        return pa.table([np.concatenate(column) for column in zip(*found)], ["x", "rank", "y", "common_readers", "similarity"])

    return compare


def _partners(read: DataFrame, choose: Choice, block: int) -> DataFrame:
    """``tenant_id, x_id, rank, y_id, common_readers, similarity`` of each article's chosen partners, in their order."""
    spark, path = read.sparkSession, scratch_dir(read.sparkSession, "article-numbers")
    # Numbers follow the order of the ids.
    (read.groupBy(G, "article_id").agg(F.count(F.lit(1)).alias("readers")).orderBy(G, "article_id")
     .withColumn("number", F.monotonically_increasing_id()).write.parquet(path))
    articles = spark.read.parquet(path)
    blocks = articles.groupBy(G).agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
    placed = articles.join(F.broadcast(blocks), G).withColumn("block", F.pmod(F.xxhash64("number"), "blocks"))
    # A hash deals the articles of a reader into lists, so no row grows with what one reader clicks.
    sizes = read.groupBy(G, "user_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    marked = (read.join(placed, [G, "article_id"]).select(G, "user_id", "number", "readers", "block").join(sizes, [G, "user_id"])
              .withColumn("part", F.pmod(F.xxhash64("number", F.lit(1)), F.ceil(F.col("n") / LIST))))
    own = marked.groupBy(G, "user_id", "block").agg(F.collect_list("number").alias("own"))
    others = marked.groupBy(G, "user_id", "part").agg(F.collect_list(F.struct("number", "readers")).alias("others"))
    found = (own.join(others, [G, "user_id"]).select(G, "block", "own", "others").groupBy(G, "block")
             .applyInArrow(_compare(choose), "x bigint, rank int, y bigint, common_readers bigint, similarity double"))
    of = lambda side: articles.select(G, F.col("number").alias(side), F.col("article_id").alias(f"{side}_id"))
    return (found.join(of("x"), "x").join(of("y").drop(G), "y")
            .select(G, "x_id", "rank", "y_id", "common_readers", "similarity"))


def common_readers(read: DataFrame, block: int = BLOCK) -> DataFrame:
    """``tenant_id, a, b, common_readers`` for all pairs ``a < b`` of articles with a reader in common."""
    later = lambda number, own, numbers, readers, common: np.flatnonzero(numbers > number)
    return _partners(read, later, block).select(G, F.col("x_id").alias("a"), F.col("y_id").alias("b"), "common_readers")


def similar_by_readers(clicks: DataFrame, k: int = 20, block: int = BLOCK) -> DataFrame:
    """The ``k`` most similar articles of each article.

    Columns: ``tenant_id, article_id, rank, similar_id, common_readers, similarity``.  Similarity is the share of the
    readers of either article who read both.  Ties go to the smaller id.  Shares are compared as doubles:
    two different fractions of numbers below 2 ** 26 are never equal as doubles, and for a given pair of
    equal fractions division rounds the same way, so ties are those of the exact fractions.
    """
    def best(number: int, own: int, numbers: np.ndarray, readers: np.ndarray, common: np.ndarray) -> np.ndarray:
        share = common / (own + readers - common)
        kept = np.arange(len(share))
        if len(share) > k:
            kept = np.flatnonzero(share >= np.partition(share, -k)[-k])
        return kept[np.lexsort((numbers[kept], -share[kept]))[:k]]

    return (_partners(reader_articles(clicks), best, block)
            .select(G, F.col("x_id").alias("article_id"), "rank", F.col("y_id").alias("similar_id"), "common_readers", "similarity"))
