"""Stored per-reader lists: reading histories and collaborative list files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.lists import or_empty
from newsloom.functions.text import comma_items


def collaborative_lists(files: DataFrame) -> DataFrame:
    """One list per reader file: the reader id is the last ``/`` segment of the file key.

    The body is split on commas with ``null`` and empty pieces dropped; order and repeats are
    kept and an empty file gives an empty list.
    """
    return files.select("tenant_id", F.element_at(F.split("file_key", "/"), -1).alias("user_id"),
                        comma_items(F.col("body")).alias("items"))


def list_items(lists: DataFrame) -> DataFrame:
    """One row per list element with its 1-based position."""
    return lists.select("tenant_id", "user_id", F.posexplode("items").alias("pos", "article_id")) \
        .withColumn("pos", (F.col("pos") + 1).cast("int"))


def stored_history_lists(readers: DataFrame, history: DataFrame) -> DataFrame:
    """The stored history of each reader as a list; readers without a record get an empty list.

    ``readers(tenant_id, user_id)`` must be distinct.  Copies of a record are identical, so one
    per key is kept; only records of the given readers are read past the join.
    """
    records = (history.select("tenant_id", "user_id", "history")
               .join(readers, ["tenant_id", "user_id"], "left_semi")
               .dropDuplicates(["tenant_id", "user_id"]))
    return (readers.join(records, ["tenant_id", "user_id"], "left")
            .select("tenant_id", "user_id", or_empty(comma_items(F.col("history"))).alias("items")))
