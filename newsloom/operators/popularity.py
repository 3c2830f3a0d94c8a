"""Click counts, article dates and trending lists.

Every aggregate here is keyed by ``(tenant_id, article_id)`` and computed with partial
aggregation, so a hot article costs one partial row per map task, not one shuffled row per click.
Rankings are per tenant and use ``row_number() <= k``, which Spark plans as a partial
``WindowGroupLimit`` before the shuffle: only ``k`` rows per tenant and task cross the network,
however skewed the tenants are.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsloom.functions.time import as_utc, days_before


def article_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per article; repeat clicks by one reader all count."""
    return clicks.groupBy("tenant_id", "article_id").agg(F.count(F.lit(1)).alias("clicks"))


def article_dates(summary: DataFrame) -> DataFrame:
    """One creation date per feed article (the greatest known one), from the feed summary."""
    return summary.select("tenant_id", "article_id", "created_at")


def active_article_dates(clicks: DataFrame, dates: DataFrame) -> DataFrame:
    """Dates of the articles that were clicked in the window and have a feed row."""
    clicked = clicks.select("tenant_id", "article_id").distinct()  # combined before the shuffle
    return dates.join(clicked, ["tenant_id", "article_id"], "left_semi")


def dated_counts(counts: DataFrame, dates: DataFrame) -> DataFrame:
    """Click counts of the dated active articles: ``tenant_id, article_id, created_at, clicks``.

    Both inputs are already reduced to one row per article, so the join is between two small,
    unique-keyed sides.
    """
    return dates.join(counts, ["tenant_id", "article_id"], "inner") \
        .select("tenant_id", "article_id", "created_at", "clicks")


def fresh(dated: DataFrame, as_of: datetime | str, days: float = 2) -> DataFrame:
    """Rows dated strictly after ``as_of - days``, or of unknown date."""
    cutoff = F.lit(days_before(as_of, days))
    return dated.where((F.col("created_at") > cutoff) | F.col("created_at").isNull())


def trending_order():
    """Clicks descending, then created_at descending, then article_id ascending."""
    return F.col("clicks").desc(), F.col("created_at").desc(), F.col("article_id").asc()


def trending(dated: DataFrame, as_of: datetime | str, days: float = 5, k: int = 20,
             by: tuple[str, ...] = ("tenant_id",)) -> DataFrame:
    """Top ``k`` known-date articles newer than ``as_of - days`` by clicks, per ``by`` group.

    Unknown dates and a date exactly on the cutoff are excluded.  Order: clicks descending,
    then created_at descending, then article_id ascending.
    """
    cutoff = F.lit(days_before(as_of, days))
    window = Window.partitionBy(*by).orderBy(*trending_order())
    return (dated.where(F.col("created_at") > cutoff)
            .withColumn("rank", F.row_number().over(window))
            .where(F.col("rank") <= k)
            .select(*by, F.col("rank").cast("int").alias("rank"), "article_id", "clicks", "created_at"))


def trending_lists(trend: DataFrame) -> DataFrame:
    """Each tenant's trending ids as one array in rank order: ``tenant_id, trending``.

    At most ``k`` ids per tenant, so the result is bounded by ``k`` times the number of sites and
    is safe to broadcast.
    """
    return (trend.groupBy("tenant_id")
            .agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "article_id"))),
                             lambda x: x["article_id"]).alias("trending")))


def hourly_volume(lines: DataFrame, clicks_flag: str = "is_click") -> DataFrame:
    """Rows and clicks per tenant and hour folder, from classified lines."""
    return (lines.groupBy("tenant_id", "hour")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col(clicks_flag), F.lit(1))).alias("clicks")))


def runs_covering(hour_col: str, first, last, every_hours: int, hours: int) -> Column:
    """Scheduled run times whose ``hours``-long window contains the folder hour.

    Runs are at ``first + n * every_hours`` up to ``last``; a run at ``r`` reads the folders from
    ``r - (hours - 1) h`` to ``r`` (runs are on the hour).  The result is a small array per row,
    so replays become an equi-keyed aggregation instead of one job per run.
    """
    first, last = as_utc(first), as_utc(last)
    step = every_hours * 3600
    origin = int(first.timestamp())
    offset = F.unix_seconds(F.col(hour_col)) - F.lit(origin)
    first_cover = F.lit(origin) + F.ceil(offset / F.lit(step)).cast("bigint") * F.lit(step)
    last_cover = F.unix_seconds(F.col(hour_col)) + F.lit((hours - 1) * 3600)
    start = F.greatest(first_cover, F.lit(origin))
    stop = F.least(last_cover, F.lit(int(last.timestamp())))
    seconds = F.when(start <= stop, F.sequence(start, stop, F.lit(step).cast("bigint")))
    return F.transform(F.coalesce(seconds, F.array().cast("array<bigint>")), lambda s: F.timestamp_seconds(s))


def trending_per_run(dated_runs: DataFrame, days: float = 5, k: int = 20) -> DataFrame:
    """Trending per tenant and run, each run with its own cutoff ``run_at - days``."""
    cutoff = F.col("run_at") - F.make_dt_interval(F.lit(int(days)), F.lit(0), F.lit(0), F.lit(0))
    window = Window.partitionBy("tenant_id", "run_at").orderBy(*trending_order())
    return (dated_runs.where(F.col("created_at") > cutoff)
            .withColumn("rank", F.row_number().over(window))
            .where(F.col("rank") <= k)
            .select("tenant_id", "run_at", F.col("rank").cast("int").alias("rank"), "article_id", "clicks",
                    "created_at"))
