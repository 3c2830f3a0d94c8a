"""Jobs over the similarity feed, and the article dates and counts built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsloom.operators import popularity as pop
from newsloom.operators import taste
from newsloom.plans.inputs import (DEFAULT_AS_OF, FEED_DATES_SQL, FEED_PARSED_SQL, FEED_VERSIONS_SQL,
                                   LATEST_LISTS_SQL, active_dates, active_dates_sql, dated_counts_sql,
                                   feed_summary, sql_time, trending_from, trending_sql, window_clicks)
from newsloom.sources import feed
from newsloom.sources.tables import load


def feed_objects(spark: SparkSession, root: str) -> DataFrame:
    """Typed feed versions of every readable object."""
    versions, _ = feed.parse_feed(load(spark, root, "feed_lines"))
    return versions


def feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Feed objects that do not parse or lack an article id, as written."""
    _, rejects = feed.parse_feed(load(spark, root, "feed_lines"))
    return rejects


def concatenated_json_split(spark: SparkSession, root: str) -> DataFrame:
    """One record per strict JSON object of the feed files, with all its keys."""
    return feed.strict_json_objects(load(spark, root, "feed_lines"))


def latest_similar_lists(spark: SparkSession, root: str) -> DataFrame:
    """Each article's latest similar list."""
    return taste.latest_lists(feed_summary(spark, root))


def article_feed_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each feed article's greatest known creation date."""
    return pop.article_dates(feed_summary(spark, root))


def active_article_dates(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, hours: int = 4) -> DataFrame:
    """Dates of articles clicked in the window and present in the feed."""
    return active_dates(window_clicks(spark, root, as_of, hours), feed_summary(spark, root))


def dated_article_counts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, hours: int = 4) -> DataFrame:
    """Window click counts of the dated active articles."""
    clicks = window_clicks(spark, root, as_of, hours)
    return pop.dated_counts(pop.article_counts(clicks), pop.article_dates(feed_summary(spark, root)))


def fresh_candidates(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, hours: int = 4,
                     days: float = 2) -> DataFrame:
    """Active articles newer than the cutoff or of unknown date."""
    return pop.fresh(active_article_dates(spark, root, as_of, hours), as_of, days)


def trending_articles(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, hours: int = 4,
                      days: float = 5, k: int = 20) -> DataFrame:
    """Each tenant's top ``k`` recent articles by window clicks."""
    return trending_from(window_clicks(spark, root, as_of, hours), feed_summary(spark, root), as_of, days, k)


# Reference SQL --------------------------------------------------------------------------------

FEED_OBJECTS_SQL = FEED_VERSIONS_SQL

FEED_REJECTS_SQL = f"""
SELECT tenant_id, file_key, object_text FROM ({FEED_PARSED_SQL}) AS p
WHERE coalesce(json_extract_string(_j, '$.article'), '') = ''"""

CONCATENATED_JSON_SPLIT_SQL = r"""
SELECT tenant_id, file_key, object_text AS object
FROM (SELECT tenant_id, file_key, unnest(regexp_extract_all(line, '\{[^}]*\}')) AS object_text
      FROM feed_lines) AS o
WHERE json_valid(object_text)"""

LATEST_SIMILAR_LISTS_SQL = LATEST_LISTS_SQL
ARTICLE_FEED_DATES_SQL = FEED_DATES_SQL
ACTIVE_ARTICLE_DATES_SQL = active_dates_sql()
DATED_ARTICLE_COUNTS_SQL = dated_counts_sql()
FRESH_CANDIDATES_SQL = f"""
SELECT * FROM ({active_dates_sql()}) AS a
WHERE created_at > {sql_time(DEFAULT_AS_OF)} - INTERVAL 2 DAY OR created_at IS NULL"""
TRENDING_ARTICLES_SQL = trending_sql()
