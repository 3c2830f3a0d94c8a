"""Replays over the whole click span: trending at every scheduled run, and the history job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.time import as_utc, run_times
from newsloom.operators import popularity as pop
from newsloom.plans.inputs import FEED_DATES_SQL, clicks_sql, feed_summary, merged_history_sql, sql_time, window_clicks
from newsloom.plans.stores import history_table, upsert_history
from newsloom.session import scratch_dir
from newsloom.sources.clicks import click_pairs
from newsloom.sources.tables import load

TRENDING_FIRST_RUN, TRENDING_LAST_RUN = "2025-03-03T03:00:00", "2025-03-10T00:00:00"
HISTORY_FIRST_RUN, HISTORY_LAST_RUN = "2025-03-03T02:00:00", "2025-03-09T23:00:00"


def trending_history_replay(spark: SparkSession, root: str, first=TRENDING_FIRST_RUN, last=TRENDING_LAST_RUN,
                            every_hours: int = 3, hours: int = 4, days: float = 5, k: int = 20) -> DataFrame:
    """The trending list of every scheduled run, as one job.

    Runs are independent, so instead of one job per run every hourly count is assigned to the
    (one or two) runs whose window covers it; one aggregation and one ranking per (tenant, run)
    then give every run's list.
    """
    hourly = (window_clicks(spark, root, None, None)
              .groupBy("tenant_id", "ts", "article_id").agg(F.count(F.lit(1)).alias("clicks")))
    per_run = (hourly.select("tenant_id", "article_id", "clicks",
                             F.explode(pop.runs_covering("ts", first, last, every_hours, hours)).alias("run_at"))
               .groupBy("tenant_id", "run_at", "article_id").agg(F.sum("clicks").alias("clicks")))
    dates = pop.article_dates(feed_summary(spark, root))
    dated = per_run.join(dates, ["tenant_id", "article_id"], "inner")
    return pop.trending_per_run(dated, days, k)


def history_state_replay(spark: SparkSession, root: str, first=HISTORY_FIRST_RUN, last=HISTORY_LAST_RUN,
                         every_hours: int = 3, hours: int = 3, store: str | None = None) -> DataFrame:
    """Run the history job at every scheduled run, carrying the stored table between runs.

    Each run reads only its own hour window and commits what its readers clicked, tagged with its run
    time.  A replay resumes after the last committed run found in ``store``, so stopping after
    any run and starting again gives the same final table.
    """
    table = history_table(spark, store or scratch_dir(spark, "history-replay"))
    seed, lines = load(spark, root, "user_history"), load(spark, root, "click_lines")
    done = {c["note"] for c in table.commits()}
    for as_of in run_times(first, last, every_hours):
        tag = as_utc(as_of).isoformat()
        if tag in done:
            continue
        clicks, _ = click_pairs(lines, as_of, hours)
        upsert_history(clicks, table, seed, as_of, note=tag)
    return table.read()


# Reference SQL --------------------------------------------------------------------------------

TRENDING_HISTORY_REPLAY_SQL = f"""
WITH runs AS (
  SELECT unnest(generate_series({sql_time(TRENDING_FIRST_RUN)}, {sql_time(TRENDING_LAST_RUN)},
                                INTERVAL 3 HOUR)) AS run_at),
clicks AS ({clicks_sql(hours=None)}),
counts AS (
  SELECT c.tenant_id, r.run_at, c.article_id, count(*) AS clicks
  FROM clicks c JOIN runs r ON c.ts >= r.run_at - INTERVAL 3 HOUR AND c.ts <= r.run_at
  GROUP BY ALL),
dated AS (
  SELECT c.*, d.created_at FROM counts c JOIN ({FEED_DATES_SQL}) AS d
    ON d.tenant_id = c.tenant_id AND d.article_id = c.article_id
  WHERE d.created_at > c.run_at - INTERVAL 5 DAY)
SELECT tenant_id, run_at, CAST(rank AS INTEGER) AS rank, article_id, clicks, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY tenant_id, run_at ORDER BY clicks DESC, created_at DESC, article_id)
         AS rank FROM dated) AS ranked
WHERE rank <= 20"""

# The replay in one pass: each reader's history orders its articles by their latest click hour,
# and its record is stamped with the run whose window holds that hour.
HISTORY_STATE_REPLAY_SQL = f"""
WITH merged AS ({merged_history_sql(hours=None)}),
last_click AS (
  SELECT tenant_id, user_id, max(last_ts) AS last_ts FROM merged GROUP BY ALL),
records AS (
  SELECT m.tenant_id, m.user_id, string_agg(m.article_id, ',' ORDER BY m.rank) AS history,
         {sql_time(HISTORY_FIRST_RUN)} + to_hours(CAST(3 * ceil(
             (epoch(l.last_ts) - epoch({sql_time(HISTORY_FIRST_RUN)})) / 10800.0) AS BIGINT)) AS updated_at,
         'history' AS source
  FROM merged m JOIN last_click l ON l.tenant_id = m.tenant_id AND l.user_id = m.user_id
  GROUP BY m.tenant_id, m.user_id, l.last_ts),
base AS (SELECT DISTINCT tenant_id, user_id, history, updated_at, source FROM user_history)
SELECT * FROM base b
WHERE NOT EXISTS (SELECT 1 FROM records r WHERE r.tenant_id = b.tenant_id AND r.user_id = b.user_id)
UNION ALL
SELECT tenant_id, user_id, history, updated_at, source FROM records"""
