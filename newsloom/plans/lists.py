"""Stored reader lists: scans, lookups, blending and the hybrid run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.lists import or_empty
from newsloom.functions.time import as_utc
from newsloom.operators import popularity as pop
from newsloom.operators import ranking
from newsloom.plans.inputs import (DEFAULT_AS_OF, FEED_DATES_SQL, TasteInputs, active_dates, active_dates_sql,
                                   backfilled_sql, collaborative, feed_summary, ordered_distinct_sql,
                                   ranked_lists_sql, sql_time, trending_ids_sql, window_clicks)
from newsloom.plans.taste import run_taste
from newsloom.session import scratch_dir
from newsloom.sinks.store import VersionedTable, upsert
from newsloom.sources.stored import list_items

KEY = ["tenant_id", "user_id"]


def collaborative_list_scan(spark: SparkSession, root: str) -> DataFrame:
    """One list per reader file of collaborative recommendations."""
    return collaborative(spark, root)


def stored_list_items(spark: SparkSession, root: str) -> DataFrame:
    """One row per element of each stored collaborative list, with its position."""
    return list_items(collaborative(spark, root))


def lookup_lists(readers: DataFrame, lists: DataFrame) -> DataFrame:
    """Each reader's stored list, empty when it has none; readers without a row are not added."""
    return (readers.select(*KEY).join(lists.select(*KEY, "items"), KEY, "left")
            .select(*KEY, or_empty(F.col("items")).alias("items")))


def collaborative_lookup(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, hours: int = 3) -> DataFrame:
    """The collaborative list of every taste reader (readers with a ranked list)."""
    ranked = TasteInputs.load(spark, root, as_of, hours).ranked()
    return lookup_lists(ranked, collaborative(spark, root))


def blended_lists(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, hours: int = 3,
                  min_items: int = 12) -> DataFrame:
    """Collaborative, then taste, then trending, for every taste reader."""
    inputs = TasteInputs.load(spark, root, as_of, hours)
    return ranking.blend(inputs.ranked(), collaborative(spark, root), pop.trending_lists(inputs.trending()),
                         min_items)


def rerank_stored_lists(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, hours: int = 4,
                        days: float = 2) -> DataFrame:
    """Stored lists re-ranked by freshness, restricted to recently clicked feed articles."""
    active = active_dates(window_clicks(spark, root, as_of, hours), feed_summary(spark, root))
    return ranking.rerank_lists(collaborative(spark, root), active, as_of, days)


def hybrid_recommendations(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, hours: int = 3,
                           use_collaborative: bool = True, min_blend: int = 12, min_items: int = 20,
                           store: str | None = None) -> DataFrame:
    """A taste run followed by a blend with collaborative lists and trending, finished again.

    Everything the taste run stores is stored; the final lists are upserted into the keyed
    recommendations table with source ``hybrid``.
    """
    as_of = as_utc(as_of)
    store = store or scratch_dir(spark, "hybrid-store")
    inputs = TasteInputs.load(spark, root, as_of, hours, persist=True)
    run = run_taste(inputs, store)
    trend = pop.trending_lists(run["trending"])
    collab = collaborative(spark, root) if use_collaborative else None
    blended = ranking.blend(run["ranked"], collab, trend, min_blend)
    finished = ranking.rerank_lists(blended, inputs.active, as_of)
    lists = ranking.with_trending(finished, trend, min_items).persist()
    records = lists.withColumn("updated_at", F.lit(as_of)).withColumn("source", F.lit("hybrid"))
    table = VersionedTable(spark, f"{store}/recommendations")
    table.write(upsert(table.read(seed=records.limit(0)), records, KEY))
    inputs.release()
    run["lists"].unpersist()
    run["trending"].unpersist()
    run["merged"].unpersist()
    return lists


# Reference SQL --------------------------------------------------------------------------------

COLLABORATIVE_LISTS_SQL = r"""
SELECT tenant_id, string_split(file_key, '/')[-1] AS user_id,
       list_filter(string_split(body, ','), lambda x: x <> '' AND x <> 'null') AS items
FROM collab_lists"""

COLLABORATIVE_LIST_SCAN_SQL = COLLABORATIVE_LISTS_SQL

STORED_LIST_ITEMS_SQL = f"""
SELECT tenant_id, user_id, CAST(generate_subscripts(items, 1) AS INTEGER) AS pos, unnest(items) AS article_id
FROM ({COLLABORATIVE_LISTS_SQL}) AS l"""


def _lookup_sql(readers_sql: str) -> str:
    return f"""
SELECT r.tenant_id, r.user_id, coalesce(c.items, []::VARCHAR[]) AS items
FROM ({readers_sql}) AS r LEFT JOIN ({COLLABORATIVE_LISTS_SQL}) AS c
  ON c.tenant_id = r.tenant_id AND c.user_id = r.user_id"""


COLLABORATIVE_LOOKUP_SQL = _lookup_sql(ranked_lists_sql(hours=3))


def _blend_sql(lists_sql: str, collab_sql: str | None, trending_sql: str, min_items: int = 12) -> str:
    collab = "coalesce(c.items, []::VARCHAR[])" if collab_sql else "[]::VARCHAR[]"
    combined = f"list_concat(list_concat({collab}, l.items), coalesce(t.trending, []::VARCHAR[]))"
    join_collab = (f"LEFT JOIN ({collab_sql}) AS c ON c.tenant_id = l.tenant_id AND c.user_id = l.user_id"
                   if collab_sql else "")
    return f"""
SELECT tenant_id, user_id,
       CASE WHEN len(combined) < {min_items} THEN {ordered_distinct_sql('combined')} ELSE combined END AS items
FROM (SELECT l.tenant_id, l.user_id, {combined} AS combined
      FROM ({lists_sql}) AS l {join_collab}
      LEFT JOIN ({trending_sql}) AS t ON t.tenant_id = l.tenant_id) AS b"""


BLENDED_LISTS_SQL = _blend_sql(ranked_lists_sql(hours=3), COLLABORATIVE_LISTS_SQL, trending_ids_sql(hours=3))


def rerank_sql(lists_sql: str, active_sql: str, as_of=DEFAULT_AS_OF, days: int = 2) -> str:
    return f"""
SELECT tenant_id, user_id,
       coalesce(list(article_id ORDER BY created_at DESC NULLS LAST, article_id)
                FILTER (WHERE created_at > {sql_time(as_of)} - INTERVAL {days} DAY OR created_at IS NULL),
                []::VARCHAR[]) AS items
FROM (SELECT DISTINCT e.tenant_id, e.user_id, e.article_id, a.created_at
      FROM (SELECT tenant_id, user_id, unnest(items) AS article_id FROM ({lists_sql}) AS l) AS e
      JOIN ({active_sql}) AS a ON a.tenant_id = e.tenant_id AND a.article_id = e.article_id) AS d
GROUP BY tenant_id, user_id"""


RERANK_STORED_LISTS_SQL = rerank_sql(COLLABORATIVE_LISTS_SQL, active_dates_sql(hours=4))

HYBRID_RECOMMENDATIONS_SQL = backfilled_sql(
    rerank_sql(BLENDED_LISTS_SQL, active_dates_sql(hours=3)), trending_ids_sql(hours=3))
