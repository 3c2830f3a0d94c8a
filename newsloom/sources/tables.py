"""Loading the input tables of a data folder.

A data folder holds one Parquet dataset per table (``<root>/<name>.parquet``).  Loading is lazy:
Catalyst prunes the columns a job does not use and pushes its filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("click_lines", "feed_lines", "article_docs", "user_history", "collab_lists",
          "recent_clicks", "widget_requests")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))
