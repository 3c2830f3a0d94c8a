"""Shared inputs of the jobs, built from a data folder.

Each helper returns a lazy DataFrame; jobs that write several outputs persist the few inputs they
reuse (window clicks, the feed summary) so the raw scans run once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from newsloom.functions.time import as_utc, hour_window
from newsloom.operators import history as hist
from newsloom.operators import popularity as pop
from newsloom.operators import ranking, taste
from newsloom.sources import clicks as click_log
from newsloom.sources import feed
from newsloom.sources.stored import collaborative_lists
from newsloom.sources.tables import load

# Default run time of the jobs when the caller gives none.
DEFAULT_AS_OF = as_utc("2025-03-09T23:30:00")


def window_clicks(spark: SparkSession, root: str, as_of: datetime | str | None, hours: int | None) -> DataFrame:
    clicks, _ = click_log.click_pairs(load(spark, root, "click_lines"), as_of, hours)
    return clicks


def feed_summary(spark: SparkSession, root: str) -> DataFrame:
    versions, _ = feed.parse_feed(load(spark, root, "feed_lines"))
    return feed.feed_summary(versions)


def active_dates(clicks: DataFrame, summary: DataFrame) -> DataFrame:
    return pop.active_article_dates(clicks, pop.article_dates(summary))


def trending_from(clicks: DataFrame, summary: DataFrame, as_of, days: float = 5, k: int = 20) -> DataFrame:
    dated = pop.dated_counts(pop.article_counts(clicks), pop.article_dates(summary))
    return pop.trending(dated, as_of, days, k)


def collaborative(spark: SparkSession, root: str) -> DataFrame:
    return collaborative_lists(load(spark, root, "collab_lists"))


class TasteInputs:
    """The intermediate results of one taste run, built lazily and shared between outputs.

    ``lines`` are the click lines of the run's window, ``feed_lines`` the whole feed and ``history_table`` the stored
    histories.  With ``persist``, for runs with several outputs, the few inputs that these share are kept: the
    window's clicks in their compact four-column form (never the raw lines), the one-row-per-article feed summary and the
    merged histories.  Persisted data lost with an executor is recomputed from the scans.  ``release`` drops them.
    """

    def __init__(self, lines: DataFrame, feed_lines: DataFrame, history_table: DataFrame, as_of=DEFAULT_AS_OF,
                 persist: bool = False):
        self.spark, self.as_of, self.persist = lines.sparkSession, as_utc(as_of), persist
        classified = click_log.classify_lines(lines)
        versions, feed_rejects = feed.parse_feed(feed_lines)
        self.clicks = self._keep(click_log.clicks_from(classified))
        self.click_rejects = click_log.rejects_from(classified)
        self.feed_rejects = feed_rejects
        self.summary = self._keep(feed.feed_summary(versions))
        self.history_table = history_table
        self._merged = None
        self._kept = [df for df in (self.clicks, self.summary) if persist]

    @classmethod
    def load(cls, spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, hours: int = 4, persist: bool = False) -> TasteInputs:
        """The inputs of a data folder, with the same window of ``hours`` for every tenant."""
        lines = click_log.window_lines(load(spark, root, "click_lines"), as_utc(as_of), hours)
        return cls(lines, load(spark, root, "feed_lines"), load(spark, root, "user_history"), as_of, persist)

    def _keep(self, df: DataFrame) -> DataFrame:
        return df.persist() if self.persist else df

    def release(self) -> None:
        for df in self._kept:
            df.unpersist()

    @property
    def active(self) -> DataFrame:
        return active_dates(self.clicks, self.summary)

    def trending(self, days: float = 5, k: int = 20) -> DataFrame:
        return trending_from(self.clicks, self.summary, self.as_of, days, k)

    @property
    def merged(self) -> DataFrame:
        if self._merged is None:
            self._merged = self._keep(hist.merged_history(self.clicks, self.history_table))
            if self.persist:
                self._kept.append(self._merged)
        return self._merged

    @property
    def dated_candidates(self) -> DataFrame:
        return taste.dated_candidates(self.merged, taste.latest_lists(self.summary), self.active)

    def ranked(self, days: float = 2) -> DataFrame:
        distinct = taste.distinct_dated_candidates(self.merged, taste.latest_lists(self.summary), self.active)
        return ranking.recency_rank(distinct, self.as_of, days)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the shared inputs.  Queries compose these fragments into CTEs; the
# tests run each composed statement over the same tables, registered as views under their names,
# and compare it with the Spark job.


def sql_time(value) -> str:
    """A DuckDB UTC timestamp literal."""
    return f"TIMESTAMPTZ '{as_utc(value).strftime('%Y-%m-%d %H:%M:%S')}+00'"


def sql_window(as_of=DEFAULT_AS_OF, hours: int | None = 4, column: str = "hour") -> str:
    if hours is None:
        return "TRUE"
    start, end = hour_window(as_of, hours)
    return f"{column} >= {sql_time(start)} AND {column} <= {sql_time(end)}"


def classified_lines_sql(where: str = "TRUE") -> str:
    """Lines with fields, ids and reject reason, as ``classify_lines`` computes them."""
    return rf"""
SELECT tenant_id, hour, file_key, line, _blank, _fields,
       translate(_fields[2], '"\', '') AS _article,
       translate(_fields[3], '"\', '') AS _user,
       CASE WHEN _blank THEN 'blank'
            WHEN len(_fields) < 3 THEN 'short'
            WHEN translate(_fields[2], '"\', '') = '' OR translate(_fields[3], '"\', '') = '' THEN 'missing_id'
       END AS reason
FROM (
  SELECT tenant_id, hour, file_key, line,
         regexp_full_match(_t, '[ \t\n\r\f\x0B]*') AS _blank,
         list_transform(regexp_extract_all(_t || ',', '("[^"]*"|[^,]*),', 1),
                        lambda f: CASE WHEN regexp_full_match(f, '"[^"]*"') THEN substr(f, 2, length(f) - 2)
                                       ELSE f END) AS _fields
  FROM (SELECT tenant_id, hour, file_key, line,
               CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS _t
        FROM click_lines WHERE {where}) AS trimmed
) AS split"""


def clicks_sql(as_of=DEFAULT_AS_OF, hours: int | None = 4) -> str:
    """Window click pairs ``tenant_id, user_id, article_id, ts``."""
    return f"""
SELECT tenant_id, _user AS user_id, _article AS article_id, hour AS ts
FROM ({classified_lines_sql(sql_window(as_of, hours))}) AS classified WHERE reason IS NULL"""


def epoch_millis_sql(text: str) -> str:
    return (f"CASE WHEN regexp_full_match({text}, '[0-9]{{1,15}}') AND CAST({text} AS BIGINT) <> 0 "
            f"THEN TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_milliseconds(CAST({text} AS BIGINT)) END")


FEED_PARSED_SQL = r"""
SELECT tenant_id, file_key, object_text,
       CASE WHEN json_valid(_j) THEN _j END AS _j
FROM (
  SELECT tenant_id, file_key, object_text,
         regexp_replace(regexp_replace(object_text, '([\s{\[,:])u([''"])', '\1\2', 'g'),
                        '''([^'']*)''', '"\1"', 'g') AS _j
  FROM (SELECT tenant_id, file_key, unnest(regexp_extract_all(line, '\{[^}]*\}')) AS object_text
        FROM feed_lines) AS objects
) AS converted"""

FEED_VERSIONS_SQL = f"""
SELECT tenant_id, json_extract_string(_j, '$.article') AS article_id,
       list_filter(string_split(coalesce(json_extract_string(_j, '$.similarArticles'), ''), ','),
                   lambda x: x <> '') AS similar_ids,
       {epoch_millis_sql("json_extract_string(_j, '$.createdDate')")} AS created_at,
       {epoch_millis_sql("json_extract_string(_j, '$.updatedDate')")} AS updated_at
FROM ({FEED_PARSED_SQL}) AS parsed
WHERE coalesce(json_extract_string(_j, '$.article'), '') <> ''"""

FEED_DATES_SQL = f"""
SELECT tenant_id, article_id, max(created_at) AS created_at
FROM ({FEED_VERSIONS_SQL}) AS versions GROUP BY tenant_id, article_id"""

LATEST_LISTS_SQL = f"""
SELECT tenant_id, article_id, similar_ids, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY tenant_id, article_id
                               ORDER BY updated_at DESC NULLS LAST, similar_ids DESC) AS _rn
  FROM ({FEED_VERSIONS_SQL}) AS versions) AS ranked
WHERE _rn = 1"""


def active_dates_sql(as_of=DEFAULT_AS_OF, hours: int = 4) -> str:
    return f"""
SELECT d.tenant_id, d.article_id, d.created_at FROM ({FEED_DATES_SQL}) AS d
WHERE EXISTS (SELECT 1 FROM ({clicks_sql(as_of, hours)}) AS c
              WHERE c.tenant_id = d.tenant_id AND c.article_id = d.article_id)"""


def dated_counts_sql(as_of=DEFAULT_AS_OF, hours: int = 4) -> str:
    return f"""
SELECT d.tenant_id, d.article_id, d.created_at, c.clicks
FROM ({FEED_DATES_SQL}) AS d
JOIN (SELECT tenant_id, article_id, count(*) AS clicks FROM ({clicks_sql(as_of, hours)}) AS w
      GROUP BY tenant_id, article_id) AS c
  ON c.tenant_id = d.tenant_id AND c.article_id = d.article_id"""


def trending_sql(as_of=DEFAULT_AS_OF, hours: int = 4, days: int = 5, k: int = 20) -> str:
    return f"""
SELECT tenant_id, CAST(rank AS INTEGER) AS rank, article_id, clicks, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY tenant_id
                               ORDER BY clicks DESC, created_at DESC, article_id) AS rank
  FROM ({dated_counts_sql(as_of, hours)}) AS dated
  WHERE created_at > {sql_time(as_of)} - INTERVAL {days} DAY) AS ranked
WHERE rank <= {k}"""


def ordered_distinct_sql(items: str) -> str:
    """Order-preserving distinct of a DuckDB list expression."""
    return f"list_filter({items}, lambda x, i: list_position({items}, x) = i)"


def merged_history_sql(as_of=DEFAULT_AS_OF, hours: int = 4) -> str:
    """``tenant_id, user_id, rank, article_id, last_ts`` as ``merged_history`` computes them."""
    return f"""
WITH clicks AS ({clicks_sql(as_of, hours)}),
new AS (SELECT tenant_id, user_id, article_id, max(ts) AS last_ts FROM clicks GROUP BY ALL),
readers AS (SELECT DISTINCT tenant_id, user_id FROM clicks),
stored AS (
  SELECT r.tenant_id, r.user_id,
         list_filter(string_split(coalesce(h.history, ''), ','), lambda x: x <> '' AND x <> 'null') AS items
  FROM readers r LEFT JOIN (SELECT DISTINCT tenant_id, user_id, history FROM user_history) h
    ON h.tenant_id = r.tenant_id AND h.user_id = r.user_id),
stored_items AS (
  SELECT tenant_id, user_id, unnest(items) AS article_id, generate_subscripts(items, 1) AS pos FROM stored),
stored_only AS (
  SELECT tenant_id, user_id, article_id, min(pos) AS pos FROM stored_items s
  WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.tenant_id = s.tenant_id AND n.user_id = s.user_id
                                        AND n.article_id = s.article_id)
  GROUP BY ALL)
SELECT tenant_id, user_id,
       CAST(row_number() OVER (PARTITION BY tenant_id, user_id
                               ORDER BY part, last_ts DESC, pos, article_id) AS INTEGER) AS rank,
       article_id, last_ts
FROM (SELECT tenant_id, user_id, article_id, last_ts, 0 AS part, NULL::BIGINT AS pos FROM new
      UNION ALL
      SELECT tenant_id, user_id, article_id, NULL::TIMESTAMPTZ, 1, pos FROM stored_only) AS parts"""


def dated_candidates_sql(as_of=DEFAULT_AS_OF, hours: int = 4) -> str:
    return f"""
WITH merged AS ({merged_history_sql(as_of, hours)}),
lists AS ({LATEST_LISTS_SQL}),
candidates AS (
  SELECT m.tenant_id, m.user_id, unnest(l.similar_ids) AS article_id
  FROM merged m JOIN lists l ON l.tenant_id = m.tenant_id AND l.article_id = m.article_id),
unread AS (
  SELECT * FROM candidates c WHERE NOT EXISTS (
    SELECT 1 FROM merged m WHERE m.tenant_id = c.tenant_id AND m.user_id = c.user_id
                             AND m.article_id = c.article_id))
SELECT u.tenant_id, u.user_id, u.article_id, a.created_at
FROM unread u JOIN ({active_dates_sql(as_of, hours)}) AS a
  ON a.tenant_id = u.tenant_id AND a.article_id = u.article_id"""


def ranked_lists_sql(as_of=DEFAULT_AS_OF, hours: int = 4, days: int = 2) -> str:
    return f"""
SELECT tenant_id, user_id,
       coalesce(list(article_id ORDER BY created_at DESC NULLS LAST, article_id)
                FILTER (WHERE created_at > {sql_time(as_of)} - INTERVAL {days} DAY OR created_at IS NULL),
                []::VARCHAR[]) AS items
FROM (SELECT DISTINCT tenant_id, user_id, article_id, created_at
      FROM ({dated_candidates_sql(as_of, hours)}) AS dated) AS d
GROUP BY tenant_id, user_id"""


def trending_ids_sql(as_of=DEFAULT_AS_OF, hours: int = 4) -> str:
    return f"""
SELECT tenant_id, list(article_id ORDER BY rank) AS trending
FROM ({trending_sql(as_of, hours)}) AS t GROUP BY tenant_id"""


def backfilled_sql(lists_sql: str, trending_ids: str, min_items: int = 20) -> str:
    concat = "list_concat(l.items, coalesce(t.trending, []::VARCHAR[]))"
    return f"""
SELECT l.tenant_id, l.user_id,
       CASE WHEN len(l.items) < {min_items} THEN {ordered_distinct_sql(concat)} ELSE l.items END AS items
FROM ({lists_sql}) AS l LEFT JOIN ({trending_ids}) AS t ON t.tenant_id = l.tenant_id"""
