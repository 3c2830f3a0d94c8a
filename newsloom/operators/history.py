"""Reading histories.

A reader's history is kept in long form (one row per reader and article with its rank) until it
is stored.  Only readers active in the window are touched; the stored records of everyone else
are never read past a semi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsloom.functions.text import comma_items
from newsloom.sources.stored import stored_history_lists

KEY = ["tenant_id", "user_id"]


def clickstreams(clicks: DataFrame) -> DataFrame:
    """All of a reader's clicked articles, repeats kept, by folder hour then article id.

    Repeats of one article in one hour are counted map-side first, so the shuffle and the sort
    carry one row per distinct (reader, hour, article), however often a crawler repeats a click;
    the repeats are restored only in the final array.
    """
    runs = clicks.groupBy(*KEY, "ts", "article_id").agg(F.count(F.lit(1)).alias("n"))
    ordered = F.array_sort(F.collect_list(F.struct("ts", "article_id", "n")))
    expanded = F.flatten(F.transform(ordered, lambda x: F.array_repeat(x["article_id"], x["n"].cast("int"))))
    return runs.groupBy(*KEY).agg(expanded.alias("items"))


def active_readers(clicks: DataFrame) -> DataFrame:
    return clicks.select(*KEY).distinct()


def merged_history(clicks: DataFrame, history: DataFrame, max_items: int | None = None) -> DataFrame:
    """New window clicks first, then stored items not yet listed; nothing else is dropped.

    Returns ``tenant_id, user_id, rank, article_id, last_ts`` for readers with a window click.
    The new part is ordered by the latest click hour descending, ties by article id; the stored
    part keeps stored order, first occurrence only.  ``max_items`` optionally keeps the first
    ranks only.
    """
    new = (clicks.groupBy("tenant_id", "user_id", "article_id").agg(F.max("ts").alias("last_ts"))
           .select(*KEY, "article_id", "last_ts", F.lit(0).alias("_part"),
                   F.lit(None).cast("int").alias("_pos")))
    stored = (stored_history_lists(active_readers(clicks), history)
              .select(*KEY, F.posexplode("items").alias("_pos", "article_id"))
              .join(new.select(*KEY, "article_id"), KEY + ["article_id"], "left_anti")
              .groupBy(*KEY, "article_id").agg(F.min("_pos").alias("_pos"))
              .select(*KEY, "article_id", F.lit(None).cast("timestamp").alias("last_ts"),
                      F.lit(1).alias("_part"), "_pos"))
    order = Window.partitionBy(*KEY).orderBy("_part", F.col("last_ts").desc(), "_pos", "article_id")
    ranked = new.unionByName(stored).withColumn("rank", F.row_number().over(order).cast("int"))
    if max_items is not None:
        ranked = ranked.where(F.col("rank") <= max_items)
    return ranked.select(*KEY, "rank", "article_id", "last_ts")


def history_records(merged: DataFrame, as_of, source: str = "history") -> DataFrame:
    """Merged histories as stored records: ids joined by commas in rank order.

    ``as_of`` (a run time or a timestamp column) stamps ``updated_at``.
    """
    ordered = F.array_sort(F.collect_list(F.struct("rank", "article_id")))
    return (merged.groupBy(*KEY)
            .agg(F.array_join(F.transform(ordered, lambda x: x["article_id"]), ",").alias("history"))
            .select(*KEY, "history", (as_of if isinstance(as_of, Column) else F.lit(as_of)).alias("updated_at"),
                    F.lit(source).alias("source")))


def clicked_articles(clicks: DataFrame) -> DataFrame:
    """``tenant_id, user_id, articles``: each reader's distinct clicked articles, latest click hour first, ties by id."""
    latest = clicks.groupBy(*KEY, "article_id").agg(F.max("ts").alias("last_ts"))
    ordered = F.array_sort(F.collect_list(F.struct((-F.unix_micros("last_ts")).alias("age"), "article_id")))
    return latest.groupBy(*KEY).agg(F.transform(ordered, lambda x: x["article_id"]).alias("articles"))


def with_clicked(history: Column, articles: Column) -> Column:
    """A stored history after new clicks: the clicked articles, then the stored items not among them, each once."""
    return F.array_join(F.concat(articles, F.array_except(comma_items(history), articles)), ",")


def history_update(clicks: DataFrame, stored: DataFrame, as_of, source: str = "history") -> DataFrame:
    """New history records of the readers with clicks, straight from the stored records.

    Same result as ``history_records(merged_history(clicks, stored), as_of)`` with fewer shuffles:
    the clicks are reduced to one sorted array per reader and joined once with the stored record;
    ``array_except`` keeps the stored items not yet listed, in stored order, each once.
    ``stored`` must hold one record per reader (collapse copies once, when seeding a store).
    """
    joined = clicked_articles(clicks).join(stored.select(*KEY, "history"), KEY, "left")
    stamp = as_of if isinstance(as_of, Column) else F.lit(as_of)
    return joined.select(*KEY, with_clicked(F.col("history"), F.col("articles")).alias("history"),
                         stamp.alias("updated_at"), F.lit(source).alias("source"))
