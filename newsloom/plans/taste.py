"""The taste run: trending, merged histories and backfilled taste recommendations.

``taste_recommendations`` is the flagship job.  One run covers every tenant in the data: all keys
carry ``tenant_id``, so sites never mix.  The raw scans run once: the classified window lines and
the one-row-per-article feed summary are persisted and feed every output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.operators import history as hist
from newsloom.operators import popularity as pop
from newsloom.operators import ranking, taste
from newsloom.plans.inputs import (DEFAULT_AS_OF, LATEST_LISTS_SQL, TasteInputs, backfilled_sql, clicks_sql,
                                   dated_candidates_sql, feed_summary, merged_history_sql, ranked_lists_sql,
                                   trending_ids_sql, window_clicks)
from newsloom.session import scratch_dir
from newsloom.sinks.store import ChangeTable, VersionedTable, replace_groups, upsert
from newsloom.sources.stored import stored_history_lists
from newsloom.sources.tables import load


def stored_history_lookup(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, hours: int = 4) -> DataFrame:
    """The stored history list of every reader active in the window (empty when none)."""
    readers = hist.active_readers(window_clicks(spark, root, as_of, hours))
    return stored_history_lists(readers, load(spark, root, "user_history"))


def merged_history(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, hours: int = 4,
                   max_items: int | None = None) -> DataFrame:
    """Window clicks first, then stored items not yet listed, one row per rank."""
    return hist.merged_history(window_clicks(spark, root, as_of, hours), load(spark, root, "user_history"),
                               max_items)


def similar_candidates(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, hours: int = 4) -> DataFrame:
    """Every similar article of every history article, as a bag."""
    return taste.similar_candidates(merged_history(spark, root, as_of, hours),
                                    taste.latest_lists(feed_summary(spark, root)))


def unread_candidates(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, hours: int = 4) -> DataFrame:
    """Candidates minus everything the reader has read."""
    merged = merged_history(spark, root, as_of, hours)
    candidates = taste.similar_candidates(merged, taste.latest_lists(feed_summary(spark, root)))
    return taste.exclude_read(candidates, merged)


def dated_candidates(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, hours: int = 4) -> DataFrame:
    """Unread candidates that are active articles, with their dates."""
    return TasteInputs.load(spark, root, as_of, hours).dated_candidates


def candidate_lists(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, hours: int = 4) -> DataFrame:
    """Each reader's dated candidates as one ordered list, repeats kept."""
    return ranking.candidate_lists(dated_candidates(spark, root, as_of, hours))


def recency_ranked_lists(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, hours: int = 4,
                         days: float = 2) -> DataFrame:
    """Per reader, distinct fresh candidates, newest first."""
    return TasteInputs.load(spark, root, as_of, hours).ranked(days)


def trending_backfill(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, hours: int = 4,
                      min_items: int = 20) -> DataFrame:
    """Recency-ranked lists with the tenant's trending list appended when short."""
    inputs = TasteInputs.load(spark, root, as_of, hours)
    return ranking.with_trending(inputs.ranked(), pop.trending_lists(inputs.trending()), min_items)


def run_taste(inputs: TasteInputs, store: str, min_items: int = 20, source: str = "taste") -> dict[str, DataFrame]:
    """One taste run over every tenant of its inputs, writing its outputs to the tables under ``store``.

    Writes, each as a new committed version: the rejected click lines and feed objects, the
    trending table (each tenant with a list is replaced whole), the history table (active
    readers' records replaced, starting from the stored ``user_history`` table) and the
    recommendations table (each reader's backfilled list, stamped with run time and source).
    Returns the run's outputs as DataFrames; ``lists`` is persisted.
    """
    spark, as_of = inputs.spark, inputs.as_of
    VersionedTable(spark, f"{store}/rejects/click_lines").write(inputs.click_rejects, note="taste")
    VersionedTable(spark, f"{store}/rejects/feed_objects").write(inputs.feed_rejects, note="taste")

    trend = inputs.trending().withColumn("updated_at", F.lit(as_of)).persist()
    trending_table = VersionedTable(spark, f"{store}/trending")
    trending_table.write(replace_groups(trending_table.read(seed=trend.limit(0)), trend, ["tenant_id"]))

    histories = ChangeTable(spark, f"{store}/history", hist.KEY)
    if histories.latest_version() is None:
        histories.write(inputs.history_table.dropDuplicates(hist.KEY), note="stored history")
    current = histories.read(only=hist.active_readers(inputs.clicks))
    merged = hist.merged_history(inputs.clicks, current).persist()
    histories.write(hist.history_update(inputs.clicks, current, as_of), note="taste")

    dated = taste.distinct_dated_candidates(merged, taste.latest_lists(inputs.summary), inputs.active)
    ranked = ranking.recency_rank(dated, as_of)
    lists = ranking.with_trending(ranked, pop.trending_lists(trend), min_items).persist()
    records = lists.withColumn("updated_at", F.lit(as_of)).withColumn("source", F.lit(source))
    recommendations = VersionedTable(spark, f"{store}/recommendations")
    recommendations.write(upsert(recommendations.read(seed=records.limit(0)), records, ["tenant_id", "user_id"]))
    return {"lists": lists, "ranked": ranked, "trending": trend, "merged": merged}


def taste_lists(inputs: TasteInputs, store: str) -> DataFrame:
    """The backfilled lists of one taste run; everything else that the run kept is released."""
    run = run_taste(inputs, store)
    inputs.release()
    run["trending"].unpersist()
    run["merged"].unpersist()
    return run["lists"]


def taste_recommendations(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, hours: int = 4,
                          store: str | None = None) -> DataFrame:
    """Flagship run: backfilled taste recommendations of every active reader, all tenants.

    ``store`` is the folder of the keyed tables; a new folder under the checkpoint root when not
    given.
    """
    return taste_lists(TasteInputs.load(spark, root, as_of, hours, persist=True), store or scratch_dir(spark, "taste-store"))


# Reference SQL --------------------------------------------------------------------------------

STORED_HISTORY_LOOKUP_SQL = f"""
SELECT r.tenant_id, r.user_id,
       list_filter(string_split(coalesce(h.history, ''), ','), lambda x: x <> '' AND x <> 'null') AS items
FROM (SELECT DISTINCT tenant_id, user_id FROM ({clicks_sql()}) AS c) AS r
LEFT JOIN (SELECT DISTINCT tenant_id, user_id, history FROM user_history) AS h
  ON h.tenant_id = r.tenant_id AND h.user_id = r.user_id"""

MERGED_HISTORY_SQL = merged_history_sql()

SIMILAR_CANDIDATES_SQL = f"""
SELECT m.tenant_id, m.user_id, unnest(l.similar_ids) AS article_id
FROM ({merged_history_sql()}) AS m JOIN ({LATEST_LISTS_SQL}) AS l
  ON l.tenant_id = m.tenant_id AND l.article_id = m.article_id"""

UNREAD_CANDIDATES_SQL = f"""
WITH merged AS ({merged_history_sql()})
SELECT * FROM ({SIMILAR_CANDIDATES_SQL}) AS c WHERE NOT EXISTS (
  SELECT 1 FROM merged m WHERE m.tenant_id = c.tenant_id AND m.user_id = c.user_id AND m.article_id = c.article_id)"""

DATED_CANDIDATES_SQL = dated_candidates_sql()

CANDIDATE_LISTS_SQL = f"""
SELECT tenant_id, user_id, list(article_id ORDER BY created_at DESC NULLS LAST, article_id) AS items
FROM ({dated_candidates_sql()}) AS d GROUP BY ALL"""

RECENCY_RANKED_LISTS_SQL = ranked_lists_sql()
TRENDING_BACKFILL_SQL = backfilled_sql(ranked_lists_sql(), trending_ids_sql())
TASTE_RECOMMENDATIONS_SQL = TRENDING_BACKFILL_SQL
