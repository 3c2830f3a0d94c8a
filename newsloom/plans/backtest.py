"""How often readers clicked what the recommendation lists of past runs offered them.

All runs are computed in one job.  Every intermediate table carries ``run_at``, and only data known at that time
enters it: clicks of folder hours up to the run, and stored histories that were already written.  Clicks are reduced to
one row per reader, article and hour first, and taste lists are only made for readers whose next clicks can be compared
with them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.text import comma_items
from newsloom.operators import popularity as pop
from newsloom.plans.inputs import collaborative, feed_summary, window_clicks
from newsloom.session import scratch_dir
from newsloom.sources.tables import load

FIRST_RUN, LAST_RUN = "2025-03-03T03:00:00", "2025-03-09T21:00:00"
RUN = ["tenant_id", "run_at"]
READER = [*RUN, "user_id"]


@dataclass(frozen=True)
class Schedule:
    """Runs from ``first`` to ``last``, each with a lookback of ``hours`` and outcomes in the ``horizon`` hours after it."""

    first: str = FIRST_RUN
    last: str = LAST_RUN
    every_hours: int = 3
    hours: int = 4
    horizon: int = 3

    def windows(self, hourly: DataFrame) -> DataFrame:
        """The rows of every run's window, with its ``run_at``."""
        runs = pop.runs_covering("ts", self.first, self.last, self.every_hours, self.hours)
        return hourly.select("*", F.explode(runs).alias("run_at"))

    def outcomes(self, hourly: DataFrame) -> DataFrame:
        """Distinct ``tenant_id, run_at, user_id, article_id`` clicked in the hours after each run."""
        shifted = hourly.withColumn("ts", F.col("ts") - F.expr(f"interval {self.horizon} hours"))
        runs = pop.runs_covering("ts", self.first, self.last, self.every_hours, self.horizon)
        return shifted.select("tenant_id", "user_id", "article_id", F.explode(runs).alias("run_at")).select(*READER, "article_id").distinct()


def hourly_clicks(clicks: DataFrame) -> DataFrame:
    """``tenant_id, user_id, article_id, ts, n``: one row per reader, article and folder hour."""
    return clicks.groupBy("tenant_id", "user_id", "article_id", "ts").agg(F.count(F.lit(1)).alias("n"))


def known_histories(hourly: DataFrame, stored: DataFrame, readers: DataFrame) -> DataFrame:
    """``tenant_id, user_id, article_id, since``: what each of ``readers(tenant_id, user_id)`` read, and the time it is known from.

    Clicks are known from their hour on, items of a stored history from when it was written.
    """
    clicked = hourly.select("tenant_id", "user_id", "article_id", F.col("ts").alias("since"))
    items = stored.select("tenant_id", "user_id", F.explode(comma_items(F.col("history"))).alias("article_id"), F.col("updated_at").alias("since"))
    return (clicked.unionByName(items).join(readers, ["tenant_id", "user_id"], "left_semi")
            .groupBy("tenant_id", "user_id", "article_id").agg(F.min("since").alias("since")))


def taste_items(histories: DataFrame, asked: DataFrame, summary: DataFrame, counts: DataFrame, trending: DataFrame, days: int = 2,
                min_items: int = 20) -> DataFrame:
    """``tenant_id, run_at, user_id, article_id``: what the taste list of each run offers each reader, in no order.

    ``asked(tenant_id, run_at, user_id)`` names the readers of each run and ``counts(tenant_id, run_at, article_id)`` the
    articles clicked in its window.  A reader without candidates has no list; one with fewer than ``min_items`` fresh ones
    is offered the trending articles as well.

    Candidates are found once for each reader, with the span of time in which they are known and unread, and only then
    dealt to runs.
    """
    reader, article = ["tenant_id", "user_id"], ["tenant_id", "article_id"]
    active = (counts.groupBy(*article).agg(F.collect_set("run_at").alias("active"))
              .join(summary.select(*article, "created_at"), article))
    similar = (summary.select("tenant_id", F.col("article_id").alias("read"), F.explode(F.array_distinct("similar_ids")).alias("article_id"))
               .join(active.select(*article), article, "left_semi"))
    named = histories.withColumnRenamed("article_id", "read").join(similar, ["tenant_id", "read"]).select(*reader, "article_id", "since")
    # One row per reader and article: named since when, and read since when.
    found = (named.withColumn("read_since", F.lit(None).cast("timestamp"))
             .unionByName(histories.select(*reader, "article_id", F.lit(None).cast("timestamp").alias("since"), F.col("since").alias("read_since")))
             .groupBy(*reader, "article_id").agg(F.min("since").alias("since"), F.min("read_since").alias("read_since"))
             .where("since is not null and (read_since is null or since < read_since)"))
    runs = asked.groupBy(*reader).agg(F.collect_set("run_at").alias("asked"))
    unread = lambda run: (run >= F.col("since")) & (F.col("read_since").isNull() | (run < F.col("read_since")))
    candidates = (found.join(active, article).join(runs, reader)
                  .select(*reader, "article_id", "created_at", F.explode(F.filter(F.array_intersect("active", "asked"), unread)).alias("run_at")))
    fresh = F.col("created_at").isNull() | (F.col("created_at") > F.col("run_at") - F.expr(f"interval {days} days"))
    lists = candidates.groupBy(*READER).agg(F.collect_list(F.when(fresh, F.col("article_id"))).alias("own"))
    offered = trending.groupBy(*RUN).agg(F.collect_list("article_id").alias("top"))
    short = (F.size("own") < min_items) & F.col("top").isNotNull()
    return (lists.join(offered, RUN, "left")
            .select(*READER, F.explode(F.when(short, F.array_union("own", "top")).otherwise(F.col("own"))).alias("article_id")))


def hit_rates(source: str, readers: DataFrame, hits: DataFrame) -> DataFrame:
    """Figures of one source: ``readers`` have a list, ``hits`` are the outcomes that are on their reader's list."""
    hit = hits.groupBy(*READER).agg(F.count(F.lit(1)).alias("hits")).groupBy(*RUN).agg(
        F.count(F.lit(1)).alias("hit_readers"), F.sum("hits").alias("hits"))
    zero = lambda name: F.coalesce(name, F.lit(0).cast("bigint")).alias(name)
    return (readers.groupBy(*RUN).agg(F.count(F.lit(1)).alias("readers")).join(hit, RUN, "left")
            .select(*RUN, F.lit(source).alias("source"), "readers", zero("hit_readers"), zero("hits"))
            .withColumn("hit_rate", F.col("hit_readers") / F.col("readers")))


def recommendation_backtest(spark: SparkSession, root: str, schedule: Schedule = Schedule()) -> DataFrame:
    """Readers, hits and hit rates of trending, taste and collaborative lists for every run and tenant.

    Trending lists are offered to every reader, the other lists to their own reader.
    """
    path = scratch_dir(spark, "backtest")
    hourly_clicks(window_clicks(spark, root, None, None)).write.parquet(f"{path}/clicks")
    feed_summary(spark, root).write.parquet(f"{path}/feed")
    hourly, summary = spark.read.parquet(f"{path}/clicks"), spark.read.parquet(f"{path}/feed")
    windows = schedule.windows(hourly)
    counts = windows.groupBy(*RUN, "article_id").agg(F.sum("n").alias("clicks"))
    pop.trending_per_run(counts.join(pop.article_dates(summary), ["tenant_id", "article_id"])).write.parquet(f"{path}/trending")
    schedule.outcomes(hourly).write.parquet(f"{path}/outcomes")
    trending, outcomes = spark.read.parquet(f"{path}/trending"), spark.read.parquet(f"{path}/outcomes")
    readers = outcomes.select(*READER).distinct()

    asked = windows.select(*READER).distinct().join(readers, READER, "left_semi")
    histories = known_histories(hourly, load(spark, root, "user_history"), asked.select("tenant_id", "user_id").distinct())
    taste_items(histories, asked, summary, counts, trending).write.parquet(f"{path}/taste")
    taste = spark.read.parquet(f"{path}/taste")
    stored = collaborative(spark, root).select("tenant_id", "user_id", F.explode("items").alias("article_id"))
    among = lambda rows, keys: rows.join(trending, keys, "left_semi")
    return (hit_rates("trending", among(readers, RUN), among(outcomes, [*RUN, "article_id"]))
            .unionByName(hit_rates("taste", readers.join(taste, READER, "left_semi"),
                                   outcomes.join(taste, [*READER, "article_id"], "left_semi")))
            .unionByName(hit_rates("collaborative", readers.join(stored, ["tenant_id", "user_id"], "left_semi"),
                                   outcomes.join(stored, ["tenant_id", "user_id", "article_id"], "left_semi"))))
