"""Freshness ranking, trending backfill and blending of reader lists.

Lists are built once per reader from long-form rows after every filter has run: candidates are
first reduced to distinct ``(reader, article)`` rows (a partial aggregate), so a reader's list
costs at most one row per distinct article, whatever the fan-out before it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.lists import backfill, newest_first_key, or_empty, sorted_article_list
from newsloom.functions.time import days_before

KEY = ["tenant_id", "user_id"]


def candidate_lists(dated: DataFrame) -> DataFrame:
    """All of a reader's dated candidates, repeats kept, newest first, unknown last, then id.

    Repeats are counted per (reader, article) before the shuffle and restored in the final
    array, so a candidate reached many times costs one shuffled row.
    """
    counted = dated.groupBy(*KEY, "article_id").agg(F.max("created_at").alias("created_at"),
                                                   F.count(F.lit(1)).alias("n"))
    key = F.struct(newest_first_key(F.col("created_at"), F.col("article_id")).alias("k"), F.col("n"))
    ordered = F.array_sort(F.collect_list(key))
    items = F.flatten(F.transform(ordered, lambda x: F.array_repeat(x["k"]["article_id"], x["n"].cast("int"))))
    return counted.groupBy(*KEY).agg(items.alias("items"))


def recency_rank(dated: DataFrame, as_of: datetime | str, days: float = 2) -> DataFrame:
    """Per reader: distinct candidates newer than ``as_of - days`` or undated, newest first.

    Every reader of ``dated`` gets a row; one whose candidates are all stale gets an empty list.
    """
    cutoff = F.lit(days_before(as_of, days))
    distinct = dated.groupBy(*KEY, "article_id").agg(F.max("created_at").alias("created_at"))
    is_fresh = (F.col("created_at") > cutoff) | F.col("created_at").isNull()
    key = F.when(is_fresh, newest_first_key(F.col("created_at"), F.col("article_id")))
    return distinct.groupBy(*KEY).agg(sorted_article_list(key).alias("items"))


def with_trending(lists: DataFrame, trending: DataFrame, min_items: int = 20) -> DataFrame:
    """Lists shorter than ``min_items`` get the tenant's whole trending list appended.

    ``trending(tenant_id, trending)`` holds at most ``k`` ids per site, so it is broadcast.
    """
    joined = lists.join(F.broadcast(trending), "tenant_id", "left")
    return joined.select(*KEY, backfill(F.col("items"), F.col("trending"), min_items).alias("items"))


def blend(lists: DataFrame, collaborative: DataFrame | None, trending: DataFrame,
          min_items: int = 12) -> DataFrame:
    """Collaborative list, then the reader's list, then trending, for every reader of ``lists``.

    Repeats are removed (first kept) only when the concatenation is shorter than ``min_items``.
    Readers with only a collaborative list get nothing.
    """
    if collaborative is not None:
        with_collab = lists.join(collaborative.select(*KEY, F.col("items").alias("_collab")), KEY, "left")
    else:
        with_collab = lists.withColumn("_collab", F.lit(None).cast("array<string>"))
    joined = with_collab.join(F.broadcast(trending), "tenant_id", "left")
    combined = F.concat(or_empty(F.col("_collab")), or_empty(F.col("items")), or_empty(F.col("trending")))
    blended = F.when(F.size(combined) < min_items, F.array_distinct(combined)).otherwise(combined)
    return joined.select(*KEY, blended.alias("items"))


def rerank_lists(lists: DataFrame, active: DataFrame, as_of: datetime | str, days: float = 2) -> DataFrame:
    """Re-rank stored lists by freshness, keeping only active articles.

    A reader keeps a row when at least one of its elements is active; stale-only lists become
    empty.  Used to finish collaborative and blended lists.
    """
    elements = lists.select(*KEY, F.explode("items").alias("article_id"))
    dated = elements.join(active.select("tenant_id", "article_id", "created_at"),
                          ["tenant_id", "article_id"], "inner")
    return recency_rank(dated, as_of, days)
