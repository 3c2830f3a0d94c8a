"""Jobs over the click log alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.operators import history as hist
from newsloom.operators import popularity as pop
from newsloom.plans.inputs import DEFAULT_AS_OF, classified_lines_sql, clicks_sql, sql_window, window_clicks
from newsloom.sources import clicks as click_log
from newsloom.sources.tables import load


def hour_window_lines(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, hours: int = 4) -> DataFrame:
    """Raw log lines of the hour folders in the lookback window, unparsed."""
    return click_log.window_lines(load(spark, root, "click_lines"), as_of, hours).select(*click_log.LINE_COLUMNS)


def parsed_click_log(spark: SparkSession, root: str) -> DataFrame:
    """Every non-blank log line as the twelve named fields, with the folder's tenant and hour."""
    parsed = click_log.parsed_log(load(spark, root, "click_lines"))
    return parsed.select("tenant_id", "hour", *click_log.CLICK_LOG_FIELDS)


def click_pairs(spark: SparkSession, root: str, as_of=None, hours: int | None = None) -> DataFrame:
    """(tenant, reader, article, hour) clicks of all lines carrying both ids."""
    return window_clicks(spark, root, as_of, hours)


def click_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Lines that yield no click, each with its reason."""
    _, rejects = click_log.click_pairs(load(spark, root, "click_lines"))
    return rejects


def hourly_click_volume(spark: SparkSession, root: str) -> DataFrame:
    """Rows and clicks per tenant and hour folder."""
    classified = click_log.classify_lines(load(spark, root, "click_lines"))
    return pop.hourly_volume(classified.withColumn("is_click", F.col("reason").isNull()))


def article_click_counts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, hours: int = 4) -> DataFrame:
    """Clicks per article in the window."""
    return pop.article_counts(window_clicks(spark, root, as_of, hours))


def user_clickstreams(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, hours: int = 4) -> DataFrame:
    """Each reader's window clicks in click order."""
    return hist.clickstreams(window_clicks(spark, root, as_of, hours))


def numeric_article_clicks(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, hours: int = 6) -> DataFrame:
    """Window clicks with canonical integer article ids (non-integer ids are rejected)."""
    good, _ = click_log.numeric_article_clicks(window_clicks(spark, root, as_of, hours))
    return good


def unit_ratings(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, hours: int = 14) -> DataFrame:
    """Unit ratings of window clicks with positive 32-bit ids."""
    return click_log.unit_ratings(window_clicks(spark, root, as_of, hours))


# Reference SQL --------------------------------------------------------------------------------

_FIELD_NAMES = click_log.CLICK_LOG_FIELDS

HOUR_WINDOW_LINES_SQL = f"SELECT tenant_id, hour, file_key, line FROM click_lines WHERE {sql_window()}"

PARSED_CLICK_LOG_SQL = f"""
SELECT tenant_id, hour, {", ".join(f"_fields[{i + 1}] AS {name}" for i, name in enumerate(_FIELD_NAMES))}
FROM ({classified_lines_sql()}) AS c WHERE NOT _blank"""

CLICK_PAIRS_SQL = clicks_sql(hours=None)

CLICK_LINE_REJECTS_SQL = f"""
SELECT tenant_id, hour, file_key, line, reason FROM ({classified_lines_sql()}) AS c WHERE reason IS NOT NULL"""

HOURLY_CLICK_VOLUME_SQL = f"""
SELECT tenant_id, hour, count(*) AS rows, count(*) FILTER (WHERE reason IS NULL) AS clicks
FROM ({classified_lines_sql()}) AS c GROUP BY tenant_id, hour"""

ARTICLE_CLICK_COUNTS_SQL = f"""
SELECT tenant_id, article_id, count(*) AS clicks FROM ({clicks_sql()}) AS c GROUP BY ALL"""

USER_CLICKSTREAMS_SQL = f"""
SELECT tenant_id, user_id, list(article_id ORDER BY ts, article_id) AS items
FROM ({clicks_sql()}) AS c GROUP BY ALL"""


def canonical_integer_sql(text: str, limit: int = 9223372036854775807) -> str:
    stripped = f"(CASE WHEN ltrim({text}, '0') = '' THEN '0' ELSE ltrim({text}, '0') END)"
    n = len(str(limit))
    return (f"CASE WHEN regexp_full_match({text}, '[0-9]+') AND (length({stripped}) < {n} OR "
            f"(length({stripped}) = {n} AND {stripped} <= '{limit}')) THEN {stripped} END")


NUMERIC_ARTICLE_CLICKS_SQL = f"""
SELECT tenant_id, user_id, {canonical_integer_sql('article_id')} AS article_id, ts
FROM ({clicks_sql(hours=6)}) AS c WHERE {canonical_integer_sql('article_id')} IS NOT NULL"""

UNIT_RATINGS_SQL = f"""
SELECT tenant_id, CAST({canonical_integer_sql('user_id', 2147483647)} AS INTEGER) AS "user",
       CAST({canonical_integer_sql('article_id', 2147483647)} AS INTEGER) AS item, CAST(1.0 AS FLOAT) AS rating
FROM ({clicks_sql(hours=14)}) AS c
WHERE {canonical_integer_sql('user_id', 2147483647)} IS NOT NULL
  AND {canonical_integer_sql('article_id', 2147483647)} IS NOT NULL
  AND CAST({canonical_integer_sql('user_id', 2147483647)} AS INTEGER) > 0"""
