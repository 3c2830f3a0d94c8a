"""The recent-click table through scheduled appends and purges, with purged rows gone from storage.

Rows lie in ``<store>/rows/run=<run>/slot=<time>``: what one run appended, split by write time into slots so
long that a cutoff never falls inside one.  A purge therefore never rewrites a row that stays; it empties
whole slots.  A run goes through steps that can each be repeated:

1. write the new rows that are not expired yet, replacing whatever a stopped attempt of the same run left;
2. commit the run's figures to the log;
3. empty the expired slots.

A job that starts again skips the runs in the log, after it has emptied what the last of them left behind.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from math import gcd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newsloom.functions.time import as_utc, run_times
from newsloom.plans.inputs import sql_time
from newsloom.session import scratch_dir
from newsloom.sinks.store import VersionedTable
from newsloom.sources.tables import load

FIRST_RUN, LAST_RUN = "2025-03-04T00:00:00", "2025-03-10T00:00:00"
LOG_SCHEMA = "tenant_id string, run_at timestamp, appended bigint, deleted bigint, kept bigint"


class RecentClickStore:
    """The stored table and its log.  One writer at a time is assumed."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, first: datetime, every_hours: int, days: float):
        self.spark, self.path, self.first, self.days = spark, path.rstrip("/"), first, days
        self.every = timedelta(hours=every_hours)
        self.slot = gcd(int(self.every.total_seconds()), int(timedelta(days=days).total_seconds()))
        self.schema = schema
        self.log = VersionedTable(spark, f"{self.path}/log")

    def slot_of(self, updated: F.Column) -> F.Column:
        """Seconds from the first run to the start of a row's slot."""
        offset = F.unix_micros(updated) - int(self.first.timestamp()) * 1_000_000
        return (F.floor(offset / F.lit(self.slot * 1_000_000)) * self.slot).cast("bigint")

    def rows(self) -> DataFrame:
        """All stored rows, with the ``run`` that appended them and their ``slot``."""
        empty = self.spark.createDataFrame([], self.schema).withColumns({"run": F.lit(""), "slot": F.lit(0).cast("bigint")})
        return self.spark.read.schema(empty.schema).parquet(f"{self.path}/rows") if self.log.commits() else empty

    def read(self) -> DataFrame:
        return self.rows().select(*self.schema.names)

    def run(self, source: DataFrame, run_at: datetime) -> None:
        """Append the rows written since the run before, and delete those older than the cutoff."""
        tag = run_at.strftime("%Y%m%dT%H%M%S")
        if any(c["note"] == tag for c in self.log.commits()):
            self.empty_slots(run_at)
            return
        cutoff = run_at - timedelta(days=self.days)
        new = source.where(F.col("updated") <= F.lit(run_at))
        if run_at > self.first:
            new = new.where(F.col("updated") > F.lit(run_at - self.every))
        expired = F.coalesce(F.col("updated") < F.lit(cutoff), F.lit(False))
        (new.where(~expired).withColumn("slot", self.slot_of(F.col("updated")))
         .write.mode("overwrite").partitionBy("slot").parquet(f"{self.path}/rows/run={tag}"))

        before = self.log.read(seed=self.spark.createDataFrame([], LOG_SCHEMA))
        count = lambda name, own: F.sum(F.when(own, F.col("n")).otherwise(0)).alias(name)
        known = before.select("tenant_id", F.lit("known").alias("part"), F.lit(0).cast("bigint").alias("n")).distinct()
        stored = (self.rows().where(F.col("run") != tag)
                  .groupBy("tenant_id", F.when(F.col("slot") < self._seconds(cutoff), "old").otherwise("stored").alias("part"))
                  .agg(F.count(F.lit(1)).alias("n")))
        added = new.groupBy("tenant_id", F.when(expired, "late").otherwise("new").alias("part")).agg(F.count(F.lit(1)).alias("n"))
        figures = (known.unionByName(stored).unionByName(added).groupBy("tenant_id").agg(
            count("appended", F.col("part").isin("new", "late")), count("deleted", F.col("part").isin("old", "late")),
            count("kept", F.col("part").isin("new", "stored"))))
        self.log.write(before.unionByName(figures.withColumn("run_at", F.lit(run_at))), note=tag)
        self.empty_slots(run_at)

    def _seconds(self, time: datetime) -> int:
        return int((time - self.first).total_seconds())

    def empty_slots(self, run_at: datetime) -> None:
        """Replace every slot before the run's cutoff by one without rows."""
        gone = self.rows().where(F.col("slot") < self._seconds(run_at - timedelta(days=self.days)))
        nothing = self.spark.createDataFrame([], self.schema)
        for r in gone.select("run", "slot").distinct().collect():
            nothing.write.mode("overwrite").parquet(f"{self.path}/rows/run={r.run}/slot={r.slot}")


def daily_click_purge(spark: SparkSession, root: str, first=FIRST_RUN, last=LAST_RUN, every_hours: int = 24,
                      days: float = 2, store: str | None = None) -> DataFrame:
    """Log of a week of runs that append new recent clicks and purge those older than ``days``.

    One row for each run and tenant: ``appended``, ``deleted`` and ``kept`` rows.  With the ``store`` of an earlier
    call the job goes on after the last finished run.
    """
    source = load(spark, root, "recent_clicks")
    table = RecentClickStore(spark, store or scratch_dir(spark, "recent-clicks"), source.schema, as_utc(first), every_hours, days)
    for run_at in run_times(first, last, every_hours):
        table.run(source, run_at)
    return table.log.read().select("tenant_id", "run_at", "appended", "deleted", "kept")


DAILY_CLICK_PURGE_SQL = f"""
WITH runs AS (SELECT unnest(generate_series({sql_time(FIRST_RUN)}, {sql_time(LAST_RUN)}, INTERVAL 1 DAY)) AS run_at),
figures AS (
  SELECT c.tenant_id, r.run_at,
         count(*) FILTER (WHERE updated > r.run_at - INTERVAL 1 DAY OR r.run_at = {sql_time(FIRST_RUN)}) AS appended,
         count(*) FILTER (WHERE updated < r.run_at - INTERVAL 2 DAY) AS expired,
         count(*) FILTER (WHERE updated >= r.run_at - INTERVAL 2 DAY) AS kept
  FROM recent_clicks c JOIN runs r ON c.updated <= r.run_at GROUP BY ALL)
SELECT tenant_id, run_at, appended,
       expired - coalesce(lag(expired) OVER (PARTITION BY tenant_id ORDER BY run_at), 0) AS deleted, kept
FROM figures"""
