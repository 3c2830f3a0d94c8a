"""Jobs whose result is a stored table, read back after the write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.time import as_utc, days_before
from newsloom.operators import popularity as pop
from newsloom.plans.clicklog import NUMERIC_ARTICLE_CLICKS_SQL
from newsloom.plans.inputs import (DEFAULT_AS_OF, feed_summary, merged_history_sql, sql_time, trending_from,
                                   trending_sql, window_clicks)
from newsloom.plans.lists import COLLABORATIVE_LISTS_SQL
from newsloom.session import scratch_dir
from newsloom.sinks import exports
from newsloom.sinks.histories import HistoryTable
from newsloom.sinks.store import VersionedTable, replace_groups
from newsloom.sources import clicks as click_log
from newsloom.sources.stored import collaborative_lists
from newsloom.sources.tables import load

HISTORY_KEY = ["tenant_id", "user_id"]


def history_table(spark: SparkSession, path: str) -> HistoryTable:
    return HistoryTable(spark, path)


def upsert_history(clicks: DataFrame, table: HistoryTable, seed: DataFrame, as_of, note: str | None = None) -> str:
    """Merge the window clicks into the stored histories and commit.

    An empty table first takes over the histories of ``seed``.
    """
    if table.latest_version() is None:
        table.write(seed.dropDuplicates(HISTORY_KEY), note="stored history")
    return table.add_clicks(clicks, as_utc(as_of), note)


def history_upsert(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, hours: int = 4,
                   store: str | None = None) -> DataFrame:
    """The history table after storing the merged history of every active reader."""
    table = history_table(spark, store or scratch_dir(spark, "history"))
    upsert_history(window_clicks(spark, root, as_of, hours), table, load(spark, root, "user_history"), as_of)
    return table.read()


def store_trending(trend: DataFrame, table: VersionedTable, as_of, note: str | None = None) -> str:
    """Replace the stored rows of every tenant that has a list in this run."""
    stamped = trend.withColumn("updated_at", F.lit(as_utc(as_of)))
    return table.write(replace_groups(table.read(seed=stamped.limit(0)), stamped, ["tenant_id"]), note=note)


def trending_store(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, hours: int = 4, days: float = 5,
                   k: int = 20, store: str | None = None) -> DataFrame:
    """The trending table after storing this run's lists."""
    table = VersionedTable(spark, store or scratch_dir(spark, "trending"))
    trend = trending_from(window_clicks(spark, root, as_of, hours), feed_summary(spark, root), as_of, days, k)
    store_trending(trend, table, as_of)
    return table.read()


def recommendation_text_export(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                               export_root: str | None = None) -> DataFrame:
    """Export the stored collaborative lists as text lines and read this run's lines back."""
    folder = exports.recommendation_text_export(collaborative_lists(load(spark, root, "collab_lists")),
                                                export_root or scratch_dir(spark, "exports"), as_of)
    return exports.read_recommendation_lines(spark, folder)


def _count_inputs(spark: SparkSession, root: str, as_of, hours: int):
    clicks = window_clicks(spark, root, as_of, hours)
    return click_log.numeric_article_clicks(clicks)


def count_snapshot(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, hours: int = 6,
                   store: str | None = None) -> DataFrame:
    """Click counts saved as a new snapshot version and published; the latest read back."""
    snapshots = store or scratch_dir(spark, "count-snapshots")
    good, _ = _count_inputs(spark, root, as_of, hours)
    exports.write_count_snapshot(pop.article_counts(good), snapshots)
    return exports.read_latest_counts(spark, snapshots)


def count_file_read(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, hours: int = 6,
                    store: str | None = None) -> DataFrame:
    """The files of the latest published count snapshot, whole."""
    snapshots = store or scratch_dir(spark, "count-snapshots")
    good, _ = _count_inputs(spark, root, as_of, hours)
    exports.write_count_snapshot(pop.article_counts(good), snapshots)
    return exports.read_count_files(spark, snapshots)


def _pairs(good: DataFrame) -> DataFrame:
    return good.select("tenant_id", F.col("user_id").alias("user"), F.col("article_id").alias("article"))


def warehouse_pairs_export(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, hours: int = 6,
                           url: str | None = None, table: str = "click_pairs",
                           properties: dict | None = None, store: str | None = None) -> DataFrame:
    """Replace the warehouse pair table with this window's (reader, article) clicks.

    With a JDBC ``url`` the relational table ``table`` is overwritten; without one the pairs
    replace a file-based table under ``store``.
    """
    good, _ = _count_inputs(spark, root, as_of, hours)
    if url:
        return exports.warehouse_export(_pairs(good), url, table, properties)
    return exports.file_warehouse_export(_pairs(good), store or scratch_dir(spark, "warehouse"))


def click_count_export(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, hours: int = 6,
                       url: str | None = None, table: str = "click_pairs", properties: dict | None = None,
                       store: str | None = None) -> DataFrame:
    """Counts per canonical article id: snapshot published, warehouse replaced, rejects kept."""
    store = store or scratch_dir(spark, "count-export")
    good, bad = _count_inputs(spark, root, as_of, hours)
    good = good.persist()
    VersionedTable(spark, f"{store}/rejects").write(bad, note="non-integer article ids")
    exports.write_count_snapshot(pop.article_counts(good), f"{store}/snapshots")
    if url:
        exports.warehouse_export(_pairs(good), url, table, properties)
    else:
        exports.file_warehouse_export(_pairs(good), f"{store}/warehouse")
    return exports.read_latest_counts(spark, f"{store}/snapshots").drop("version")


def purge_recent(recent: DataFrame, as_of, days: float = 2) -> DataFrame:
    """Rows updated at or after ``as_of - days``; a row exactly on the cutoff stays."""
    return recent.where(F.col("updated") >= F.lit(days_before(as_of, days)))


def recent_click_retention(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: float = 2,
                           appended: DataFrame | None = None, store: str | None = None) -> DataFrame:
    """The recent-click table after the daily purge, written as a new version."""
    table = VersionedTable(spark, store or scratch_dir(spark, "recent-clicks"))
    current = table.read(seed=load(spark, root, "recent_clicks"))
    if appended is not None:
        current = current.unionByName(appended)
    table.write(purge_recent(current, as_of, days))
    return table.read()


def recent_click_volume(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: float = 2) -> DataFrame:
    """Rows of the recent-click table per tenant, and how many the daily purge would keep.

    One pass with a conditional count; the size check that goes with the purge.
    """
    cutoff = F.lit(days_before(as_of, days))
    return (load(spark, root, "recent_clicks").groupBy("tenant_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("updated") >= cutoff, F.lit(1))).alias("kept")))


# Reference SQL --------------------------------------------------------------------------------


def _history_upsert_sql(merged_sql: str, updated_at: str) -> str:
    return f"""
WITH merged AS ({merged_sql}),
records AS (
  SELECT tenant_id, user_id, string_agg(article_id, ',' ORDER BY rank) AS history,
         {updated_at} AS updated_at, 'history' AS source
  FROM merged GROUP BY tenant_id, user_id),
base AS (SELECT DISTINCT tenant_id, user_id, history, updated_at, source FROM user_history)
SELECT * FROM base b
WHERE NOT EXISTS (SELECT 1 FROM records r WHERE r.tenant_id = b.tenant_id AND r.user_id = b.user_id)
UNION ALL
SELECT tenant_id, user_id, history, updated_at, source FROM records"""


HISTORY_UPSERT_SQL = _history_upsert_sql(merged_history_sql(), sql_time(DEFAULT_AS_OF))

TRENDING_STORE_SQL = f"SELECT *, {sql_time(DEFAULT_AS_OF)} AS updated_at FROM ({trending_sql()}) AS t"

RECOMMENDATION_TEXT_EXPORT_SQL = f"""
SELECT tenant_id, '(' || user_id || ',' || array_to_string(items, ',') || ')' AS line
FROM ({COLLABORATIVE_LISTS_SQL}) AS l"""

WAREHOUSE_PAIRS_EXPORT_SQL = f"""
SELECT tenant_id, user_id AS "user", article_id AS article FROM ({NUMERIC_ARTICLE_CLICKS_SQL}) AS n"""

CLICK_COUNT_EXPORT_SQL = f"""
SELECT tenant_id, article_id, count(*) AS clicks FROM ({NUMERIC_ARTICLE_CLICKS_SQL}) AS n GROUP BY ALL"""

RECENT_CLICK_RETENTION_SQL = f"""
SELECT * FROM recent_clicks WHERE updated >= {sql_time(DEFAULT_AS_OF)} - INTERVAL 2 DAY"""

RECENT_CLICK_VOLUME_SQL = f"""
SELECT tenant_id, count(*) AS rows,
       count(*) FILTER (WHERE updated >= {sql_time(DEFAULT_AS_OF)} - INTERVAL 2 DAY) AS kept
FROM recent_clicks GROUP BY tenant_id"""
