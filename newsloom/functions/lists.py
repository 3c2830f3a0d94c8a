"""Ordered id lists.

Jobs keep candidates in long form (one row per user and article) and only build arrays at the
end, so every filter runs before any list is collected.  An ordered list is built by collecting
``struct(sort keys..., article_id)`` and sorting the array, which gives a total order that does
not depend on the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def newest_first_key(created_at: Column, article_id: Column) -> Column:
    """Sort key for "newest first, unknown dates last, ties by article id ascending"."""
    return F.struct(created_at.isNull().alias("unknown"),
                    (-F.unix_micros(created_at)).alias("age"),
                    article_id.alias("article_id"))


def sorted_article_list(keys: Column) -> Column:
    """Aggregate: the ``article_id`` field of the collected keys, in ascending key order.

    NULL keys are skipped, so a group whose rows all have NULL keys gives an empty array.
    """
    return F.transform(F.array_sort(F.collect_list(keys)), lambda k: k["article_id"])


def empty_ids() -> Column:
    return F.array().cast("array<string>")


def or_empty(items: Column) -> Column:
    return F.coalesce(items, empty_ids())


def append_distinct(items: Column, extra: Column) -> Column:
    """``items`` followed by ``extra`` with repeats removed, first occurrence kept."""
    return F.array_distinct(F.concat(or_empty(items), or_empty(extra)))


def backfill(items: Column, extra: Column, min_items: int) -> Column:
    """Lists shorter than ``min_items`` get ``extra`` appended, then lose repeats; others stay."""
    return F.when(F.size(or_empty(items)) < min_items, append_distinct(items, extra)).otherwise(items)
