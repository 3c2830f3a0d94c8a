"""How readers move through a site: visits, and what they open of what widgets show them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsloom.operators import delivery
from newsloom.operators.sessions import sessions, timed_clicks
from newsloom.plans.inputs import FEED_VERSIONS_SQL, classified_lines_sql
from newsloom.sources import feed
from newsloom.sources.tables import load


def reader_sessions(spark: SparkSession, root: str, minutes: int = 30) -> DataFrame:
    """Each reader's visits, with length, clicks, articles, and the articles they began and ended with."""
    return sessions(timed_clicks(load(spark, root, "click_lines")), minutes)


def list_periods(versions: DataFrame) -> DataFrame:
    """``tenant_id, article_id, similar_ids, since, until``: when each list of an article was its latest one.

    A version without a time is the oldest; of several with the same time the greatest list counts.
    """
    latest = versions.groupBy("tenant_id", "article_id", F.col("updated_at").alias("since")).agg(F.max("similar_ids").alias("similar_ids"))
    order = Window.partitionBy("tenant_id", "article_id").orderBy(F.col("since").asc_nulls_first())
    return latest.withColumn("until", F.lead("since").over(order))


def widget_click_through(spark: SparkSession, root: str, minutes: int = 30) -> DataFrame:
    """How often readers open the similar articles of a widget within ``minutes``, by place in the list.

    Each request is answered with the list as it stood at that time.  An article's first place in a list counts.
    """
    requests = (delivery.resolve_readers(load(spark, root, "widget_requests").where("context = 'similar'"))
                .where("user_id is not null").select("request_id", "tenant_id", "article_id", "user_id", "requested_at"))
    versions, _ = feed.parse_feed(load(spark, root, "feed_lines"))
    current = (F.col("since").isNull() | (F.col("since") <= F.col("requested_at"))) & (
        F.col("until").isNull() | (F.col("requested_at") < F.col("until")))
    places = F.transform(F.array_distinct("similar_ids"), lambda x: F.struct(
        x.alias("similar_id"), F.array_position("similar_ids", x).cast("int").alias("position")))
    shown = (requests.join(list_periods(versions), ["tenant_id", "article_id"]).where(current)
             .select("tenant_id", "user_id", "requested_at", F.inline(places)))
    clicks = (timed_clicks(load(spark, root, "click_lines"))
              .select("tenant_id", delivery.cut_reader_id(F.col("user_id")).alias("user_id"), F.col("article_id").alias("similar_id"), "at").distinct())
    s, c = shown.alias("s"), clicks.alias("c")
    same = [F.col(f"s.{k}") == F.col(f"c.{k}") for k in ("tenant_id", "user_id", "similar_id")]
    soon = (F.col("c.at") > F.col("s.requested_at")) & (F.col("c.at") <= F.col("s.requested_at") + F.expr(f"interval {minutes} minutes"))
    count = lambda rows, name: rows.groupBy("tenant_id", "position").agg(F.count(F.lit(1)).alias(name))
    opened = count(s.join(c, [*same, soon], "left_semi"), "opened")
    return (count(shown, "shown").join(opened, ["tenant_id", "position"], "left")
            .withColumn("opened", F.coalesce("opened", F.lit(0).cast("bigint")))
            .withColumn("open_rate", F.col("opened") / F.col("shown")))


# Reference SQL --------------------------------------------------------------------------------

TIMED_CLICKS_SQL = f"""
SELECT * FROM (
  SELECT tenant_id, _user AS user_id, _article AS article_id,
         CASE WHEN regexp_full_match(_fields[1], '[0-9]{{13}}') THEN make_timestamptz(CAST(_fields[1] AS BIGINT) * 1000)
              WHEN regexp_full_match(_fields[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z')
              THEN TRY_CAST(_fields[1] AS TIMESTAMPTZ) END AS clicked
  FROM ({classified_lines_sql()}) AS l WHERE reason IS NULL AND _user <> '0') AS t
WHERE clicked IS NOT NULL"""

READER_SESSIONS_SQL = f"""
WITH marked AS (
  SELECT *, coalesce(clicked - lag(clicked) OVER (PARTITION BY tenant_id, user_id ORDER BY clicked) > INTERVAL 30 MINUTE, true) AS begins
  FROM ({TIMED_CLICKS_SQL}) AS c),
numbered AS (
  SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY tenant_id, user_id ORDER BY clicked) AS visit FROM marked)
SELECT tenant_id, user_id, min(clicked) AS started_at, max(clicked) AS ended_at, count(*) AS clicks, count(DISTINCT article_id) AS articles,
       first(article_id ORDER BY clicked, article_id) AS entry_article_id, first(article_id ORDER BY clicked DESC, article_id) AS exit_article_id
FROM numbered GROUP BY tenant_id, user_id, visit"""


def _cut_id_sql(text: str) -> str:
    value = f"(CASE WHEN ltrim({text}, '0') = '' THEN '0' ELSE ltrim({text}, '0') END)"
    return (f"CASE WHEN regexp_full_match({text}, '[0-9]+') AND (length({value}) > 10 OR (length({value}) = 10 AND {value} > '2147483647')) "
            f"THEN left({text}, 9) ELSE {text} END")


def widget_click_through_sql(readers_sql: str) -> str:
    """``readers_sql`` resolves the readers of requests: ``request_id, user_id``."""
    return f"""
WITH lists AS (
  SELECT * FROM (
    SELECT r.request_id, r.tenant_id, u.user_id, r.requested_at, v.similar_ids,
           row_number() OVER (PARTITION BY r.request_id ORDER BY v.updated_at DESC NULLS LAST, v.similar_ids DESC) AS nth
    FROM widget_requests r JOIN ({readers_sql}) AS u ON u.request_id = r.request_id
    JOIN ({FEED_VERSIONS_SQL}) AS v ON v.tenant_id = r.tenant_id AND v.article_id = r.article_id
     AND (v.updated_at IS NULL OR v.updated_at <= r.requested_at)
    WHERE r.context = 'similar' AND u.user_id IS NOT NULL) AS x WHERE nth = 1),
shown AS (
  SELECT request_id, tenant_id, user_id, requested_at, article_id, min(position) AS position FROM (
    SELECT *, unnest(similar_ids) AS article_id, generate_subscripts(similar_ids, 1) AS position FROM lists) AS p GROUP BY ALL),
clicks AS (SELECT DISTINCT tenant_id, {_cut_id_sql('user_id')} AS user_id, article_id, clicked FROM ({TIMED_CLICKS_SQL}) AS c),
marked AS (
  SELECT s.*, EXISTS (SELECT 1 FROM clicks c WHERE c.tenant_id = s.tenant_id AND c.user_id = s.user_id AND c.article_id = s.article_id
                      AND c.clicked > s.requested_at AND c.clicked <= s.requested_at + INTERVAL 30 MINUTE) AS is_open
  FROM shown s)
SELECT tenant_id, CAST(position AS INTEGER) AS position, count(*) AS shown, count(*) FILTER (WHERE is_open) AS opened,
       count(*) FILTER (WHERE is_open) / count(*) AS open_rate
FROM marked GROUP BY tenant_id, position"""
