"""Taste candidates: unread articles similar to what a reader has read.

The largest intermediate result of the system is history × similar lists.  Both sides are unique
per key before the join (one history row per reader and article, one latest list per article),
and the bag is exploded only after the join.  A popular article makes the history side skewed on
its key; adaptive execution splits such partitions, since the list side has one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["tenant_id", "user_id"]


def latest_lists(summary: DataFrame) -> DataFrame:
    """``tenant_id, article_id, similar_ids, updated_at`` of each article's latest version."""
    return summary.select("tenant_id", "article_id", "similar_ids", "updated_at")


def similar_candidates(history: DataFrame, lists: DataFrame) -> DataFrame:
    """Every similar article of every history article, repeats kept: ``tenant_id, user_id, article_id``."""
    read = history.select(*KEY, F.col("article_id").alias("_read"))
    similar = lists.select("tenant_id", F.col("article_id").alias("_read"), "similar_ids")
    return (read.join(similar, ["tenant_id", "_read"], "inner")
            .select(*KEY, F.explode("similar_ids").alias("article_id")))


def exclude_read(candidates: DataFrame, history: DataFrame) -> DataFrame:
    """Candidates the reader has not read; the whole history bars, feed row or not."""
    return candidates.join(history.select(*KEY, "article_id"), KEY + ["article_id"], "left_anti")


def attach_dates(candidates: DataFrame, active: DataFrame) -> DataFrame:
    """Candidates that are active articles, with their (possibly NULL) creation date."""
    return candidates.join(active.select("tenant_id", "article_id", "created_at"),
                           ["tenant_id", "article_id"], "inner") \
        .select(*KEY, "article_id", "created_at")


def dated_candidates(history: DataFrame, lists: DataFrame, active: DataFrame) -> DataFrame:
    """Unread, active candidates with dates, as one plan.

    Equal as a bag to ``attach_dates(exclude_read(similar_candidates(...)))``; the active-article
    filter runs first because it removes most of the bag before the anti-join shuffles it.
    """
    read = history.select(*KEY, F.col("article_id").alias("_read"))
    dated_lists = (lists.select("tenant_id", F.col("article_id").alias("_read"),
                                F.explode("similar_ids").alias("article_id"))
                   .join(active.select("tenant_id", "article_id", "created_at"),
                         ["tenant_id", "article_id"], "inner"))
    candidates = read.join(dated_lists, ["tenant_id", "_read"], "inner").select(
        *KEY, "article_id", "created_at")
    return exclude_read(candidates, history)


def distinct_dated_candidates(history: DataFrame, lists: DataFrame, active: DataFrame) -> DataFrame:
    """Distinct unread active candidates per reader with their dates.

    For ranking only distinct candidates matter, so the bag is reduced to one row per (reader,
    article) with a partial aggregate before the anti-join shuffles it.
    """
    read = history.select(*KEY, F.col("article_id").alias("_read"))
    dated_lists = (lists.select("tenant_id", F.col("article_id").alias("_read"),
                                F.explode("similar_ids").alias("article_id"))
                   .join(active.select("tenant_id", "article_id", "created_at"),
                         ["tenant_id", "article_id"], "inner"))
    candidates = (read.join(dated_lists, ["tenant_id", "_read"], "inner")
                  .groupBy(*KEY, "article_id").agg(F.max("created_at").alias("created_at")))
    return exclude_read(candidates, history)
