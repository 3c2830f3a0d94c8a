"""Visits of readers, from clicks with a time of their own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsloom.sources import clicks as click_log

KEY = ["tenant_id", "user_id"]


def click_time(visited: Column) -> Column:
    """Thirteen digits are epoch milliseconds; a valid ``yyyy-MM-ddTHH:mm:ssZ`` is UTC; anything else is NULL."""
    iso = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
    return (F.when(visited.rlike(r"\A[0-9]{13}\z"), F.timestamp_millis(visited.try_cast("bigint")))
            .when(visited.rlike(iso), F.try_to_timestamp(visited, F.lit("yyyy-MM-dd'T'HH:mm:ssX"))))


def timed_clicks(lines: DataFrame) -> DataFrame:
    """``tenant_id, user_id, article_id, at``: clicks of known readers whose line gives a time."""
    clicks = click_log.classify_lines(lines).where(F.col("reason").isNull() & (F.col("_user") != "0"))
    return (clicks.select("tenant_id", F.col("_user").alias("user_id"), F.col("_article").alias("article_id"),
                          click_time(click_log.field_at(F.col("_raw"), 0)).alias("at")).where(F.col("at").isNotNull()))


def sessions(clicks: DataFrame, minutes: int = 30) -> DataFrame:
    """One row per visit; a new one begins after more than ``minutes`` without a click.

    Time is cut into slots of that length.  All clicks of a reader in one slot belong to one visit, so visits are found
    from the first and last click of each slot, a few rows a day however many clicks a reader has, and no reader's
    clicks ever gather in one task.
    """
    gap = minutes * 60_000_000
    micros = F.unix_micros("at")
    counted = (clicks.groupBy(*KEY, micros.alias("at"), "article_id").agg(F.count(F.lit(1)).alias("n"))
               .withColumn("slot", F.floor(F.col("at") / gap)))
    slots = counted.groupBy(*KEY, "slot").agg(F.min("at").alias("low"), F.max("at").alias("high"))
    order = Window.partitionBy(*KEY).orderBy("slot")
    begins = F.coalesce(F.col("low") - F.lag("high").over(order) > gap, F.lit(True))
    started = slots.withColumn("own", F.when(begins, F.col("low"))).select(
        *KEY, "slot", F.last("own", ignorenulls=True).over(order).alias("started"))
    # Articles are added up first, so that a visit has a row for each.
    articles = (counted.join(started, [*KEY, "slot"]).groupBy(*KEY, "started", "article_id")
                .agg(F.sum("n").alias("n"), F.min("at").alias("first"), F.max("at").alias("last")))
    entry = F.min(F.struct("first", "article_id"))
    leave = F.min(F.struct((-F.col("last")).alias("last"), F.col("article_id")))
    return (articles.groupBy(*KEY, "started")
            .agg(F.max("last").alias("ended"), F.sum("n").alias("clicks"), F.count(F.lit(1)).alias("articles"),
                 entry.alias("entry"), leave.alias("leave"))
            .select(*KEY, F.timestamp_micros("started").alias("started_at"), F.timestamp_micros("ended").alias("ended_at"),
                    "clicks", "articles", F.col("entry.article_id").alias("entry_article_id"),
                    F.col("leave.article_id").alias("exit_article_id")))
