"""Small input tables built by the tests (all rows are invented)."""

from __future__ import annotations

from datetime import datetime, timezone

LINE_SCHEMA = "tenant_id string, hour timestamp, file_key string, line string"
FEED_SCHEMA = "tenant_id string, file_key string, line string"
HISTORY_SCHEMA = "tenant_id string, user_id string, history string, updated_at timestamp, source string"
COLLAB_SCHEMA = "file_key string, tenant_id string, body string"


def utc(*parts) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def millis(value: datetime) -> int:
    return int(value.timestamp() * 1000)


def click_rows(clicks, tenant="site"):
    """(datetime, user, article) → click_lines rows in hourly folders, three-field lines."""
    rows = []
    for ts, user, article in clicks:
        hour = ts.replace(minute=0, second=0, microsecond=0)
        key = f"{tenant}/{hour:%Y/%m/%d/%H}/clicks-0.csv"
        rows.append((tenant, hour, key, f"{millis(ts)},{article},{user}"))
    return rows


def feed_line(article, similar, created=None, updated=None) -> str:
    parts = [f'"article":"{article}"', f'"similarArticles":"{similar}"']
    parts.append(f'"createdDate":{millis(created) if created else 0}')
    if updated is not None:
        parts.append(f'"updatedDate":{updated}')
    return "{" + ",".join(parts) + "}"


def write_tables(spark, root, lines=(), feed=(), history=(), collab=()):
    spark.createDataFrame(list(lines), LINE_SCHEMA).write.parquet(f"{root}/click_lines.parquet")
    spark.createDataFrame(list(feed), FEED_SCHEMA).write.parquet(f"{root}/feed_lines.parquet")
    spark.createDataFrame(list(history), HISTORY_SCHEMA).write.parquet(f"{root}/user_history.parquet")
    spark.createDataFrame(list(collab), COLLAB_SCHEMA).write.parquet(f"{root}/collab_lists.parquet")
    return root
