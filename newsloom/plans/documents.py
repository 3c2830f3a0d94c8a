"""Click documents and search-index documents, and the approximate click statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.operators import approx
from newsloom.operators import documents as docs
from newsloom.plans.inputs import classified_lines_sql, clicks_sql, window_clicks
from newsloom.session import scratch_dir
from newsloom.sinks.bulk import read_bulk_files, write_bulk_files
from newsloom.sources.clicks import CLICK_DOCUMENT_KEYS
from newsloom.sources.tables import load

def click_file_documents(spark: SparkSession, root: str) -> DataFrame:
    """One JSON document of all its clicks per click-log file."""
    return docs.file_documents(load(spark, root, "click_lines"))


def click_index_bulk_load(spark: SparkSession, root: str, daily: bool = False, out: str | None = None) -> DataFrame:
    """The click index as bulk files, read back: every document with its index and id.

    A rerun gives the same ids, so loading the files again replaces each document by itself.
    """
    folder = out or scratch_dir(spark, "index")
    write_bulk_files(docs.index_documents(load(spark, root, "click_lines"), daily), folder)
    return read_bulk_files(spark, folder)


def click_index_documents(spark: SparkSession, root: str, daily: bool = False, out: str | None = None) -> DataFrame:
    """Index documents of every click line with their log file, from the bulk files of ``click_index_bulk_load``."""
    return click_index_bulk_load(spark, root, daily, out).select("index", docs.file_key_of(F.col("id")).alias("file_key"), "document")


def approx_article_reach(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct readers per article over the whole log."""
    return approx.article_reach(window_clicks(spark, root, None, None))


def approx_daily_readers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct readers per tenant and UTC day."""
    return approx.daily_readers(approx.hourly_reader_sketches(window_clicks(spark, root, None, None)))


def approx_top_articles(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The most clicked articles per tenant over the whole log."""
    return approx.top_articles(window_clicks(spark, root, None, None), k)


# Reference SQL --------------------------------------------------------------------------------

_KEYS = list(CLICK_DOCUMENT_KEYS)


def _object_sql() -> str:
    """The JSON text of a line's object, keys of present fields only, in key order."""
    parts = ", ".join(
        f"""CASE WHEN _fields[{i + 1}] IS NOT NULL THEN '"{k}":' || to_json(_fields[{i + 1}]) END"""
        for i, k in enumerate(_KEYS))
    return f"'{{' || concat_ws(',', {parts}) || '}}'"


_ORDER = ", ".join(f"_fields[{i + 1}] NULLS FIRST" for i in range(len(_KEYS)))

CLICK_FILE_DOCUMENTS_SQL = f"""
SELECT file_key,
       '{{"clicks":[' || coalesce(string_agg({_object_sql()}, ',' ORDER BY {_ORDER})
                                  FILTER (WHERE NOT _blank), '') || ']}}' AS document
FROM ({classified_lines_sql()}) AS c GROUP BY file_key"""

CLICK_INDEX_DOCUMENTS_SQL = f"""
SELECT 'clicks' AS index, file_key, {_object_sql()} AS document
FROM ({classified_lines_sql()}) AS c WHERE NOT _blank"""

CLICK_INDEX_BULK_LOAD_SQL = f"""
SELECT 'clicks' AS index,
       file_key || '#' || row_number() OVER (PARTITION BY file_key ORDER BY {_ORDER}) AS id, {_object_sql()} AS document
FROM ({classified_lines_sql()}) AS c WHERE NOT _blank"""

APPROX_TOP_ARTICLES_SQL = f"""
SELECT tenant_id, CAST(rank AS INTEGER) AS rank, article_id, clicks FROM (
  SELECT tenant_id, article_id, CAST(count(*) AS DOUBLE) AS clicks,
         row_number() OVER (PARTITION BY tenant_id ORDER BY count(*) DESC, article_id) AS rank
  FROM ({clicks_sql(hours=None)}) AS c GROUP BY tenant_id, article_id) AS r
WHERE rank <= 20"""
