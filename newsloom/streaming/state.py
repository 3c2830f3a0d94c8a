"""Streaming jobs that keep keyed state in versioned tables.

Each micro-batch is applied with ``foreachBatch`` and committed as one new table version tagged
with the query's id and the batch number.  A batch that is already committed is skipped, so a batch
replayed after a failure changes nothing, and the query's checkpoint makes a restarted query continue
after the last batch it planned.  A new checkpoint is a new query: its batches are applied, also on an
existing table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.text import is_decimal_digits
from newsloom.functions.time import as_utc, in_hour_window
from newsloom.operators import history as hist
from newsloom.operators import popularity as pop
from newsloom.plans.stores import HISTORY_KEY
from newsloom.sinks.store import ChangeTable, PartitionedTable, VersionedTable, upsert
from newsloom.sources import clicks as click_log
from newsloom.streaming.sources import run_until_done

COUNT_KEY = ["tenant_id", "hour", "article_id"]
CLICK_KEY = ["tenant_id", "user_id", "article_id"]


def _batch_tags(spark: SparkSession, checkpoint: str) -> Callable[[int], str]:
    """Names of batches: the id of the query that owns the checkpoint, and the batch number."""
    @cache
    def query() -> str:
        return spark.read.json(f"{checkpoint}/metadata").first()["id"]

    return lambda batch_id: f"{query()} batch {batch_id}"


def _committed(table: VersionedTable, tag: str) -> bool:
    return any(c["note"] == tag for c in table.commits())


def _clicks(lines: DataFrame) -> DataFrame:
    return click_log.clicks_from(click_log.classify_lines(lines))


def _consume(batch: DataFrame) -> None:
    """Run a batch without using its rows: a stream with state must finish every batch, also one stored before."""
    batch.write.format("noop").mode("overwrite").save()


def fold_counts(batch: DataFrame, table: PartitionedTable, tag: str, drop: Sequence[str] = ()) -> None:
    """Replace the hour partitions a batch touches with their updated running totals, and drop others."""
    current = table.read(seed=batch.limit(0))
    touched = current.join(batch.select("hour").distinct(), "hour", "left_semi").select(*current.columns)
    table.write(upsert(touched, batch, COUNT_KEY), note=tag, drop=drop)


def stream_hourly_counts(lines: DataFrame, store: str, checkpoint: str) -> None:
    """Running click counts per tenant, folder hour and article, late files included.

    The streaming aggregation keeps the totals in checkpointed state (no watermark: a file may
    arrive long after its hour); each batch's changed totals replace their rows in the table,
    which is partitioned by hour so a batch rewrites only the hours it touched.
    """
    counts = (_clicks(lines).groupBy("tenant_id", F.col("ts").alias("hour"), "article_id")
              .agg(F.count(F.lit(1)).alias("clicks")))

    tag_of = _batch_tags(lines.sparkSession, checkpoint)

    def apply(batch: DataFrame, batch_id: int) -> None:
        table = PartitionedTable(batch.sparkSession, store, "hour")
        if _committed(table, tag_of(batch_id)):
            _consume(batch)
        else:
            fold_counts(batch, table, tag_of(batch_id))

    run_until_done(counts.writeStream.outputMode("update").foreachBatch(apply), checkpoint)


def _newest_hour(table: PartitionedTable):
    parts = table.partitions()
    return as_utc(max(parts)) if parts else None


def stream_history(lines: DataFrame, stored: DataFrame, store: str, checkpoint: str) -> None:
    """Keep reader histories current while log files arrive in any order.

    State: ``<store>/clicks`` holds each reader's latest click hour per article.  A batch folds
    its clicks in with ``max``, which is order-independent and idempotent, then rebuilds the
    history of the readers it touched from that state and the originally stored history, and
    stores their records in ``<store>/history``.  Both tables store changes, so a batch writes only
    the clicks and readers it touched; the first batch commits the whole stored history once.
    """
    spark = lines.sparkSession
    seed, tag_of = stored.dropDuplicates(HISTORY_KEY), _batch_tags(lines.sparkSession, checkpoint)

    def apply(batch: DataFrame, batch_id: int) -> None:
        tag = tag_of(batch_id)
        clicks, histories = (ChangeTable(spark, f"{store}/{x}", key) for x, key in (("clicks", CLICK_KEY), ("history", HISTORY_KEY)))
        if _committed(histories, tag):
            return
        new = _clicks(batch).groupBy(*CLICK_KEY).agg(F.max("ts").alias("ts")).persist()
        if not _committed(clicks, tag):
            known = clicks.read(seed=new.limit(0), only=new.select(*CLICK_KEY))
            clicks.write(known.unionByName(new).groupBy(*CLICK_KEY).agg(F.max("ts").alias("ts")), note=tag)
        if histories.latest_version() is None:
            histories.write(seed, note="stored history")
        touched = new.select(*HISTORY_KEY).distinct()
        histories.write(hist.history_update(clicks.read(only=touched), seed, F.current_timestamp()), note=tag)
        new.unpersist()

    run_until_done(lines.writeStream.foreachBatch(apply), checkpoint)


def read_history(spark: SparkSession, store: str) -> DataFrame:
    """The streamed history table."""
    return ChangeTable(spark, f"{store}/history", HISTORY_KEY).read()


RECENT_COLUMNS = ("tenant_id", "user_id", "article_id", "category", "added", "hour")


def recent_rows(lines: DataFrame) -> DataFrame:
    """Recent-click rows of click lines: category cut to 50 characters, ``None`` when empty."""
    classified = click_log.classify_lines(lines).where(F.col("reason").isNull())
    category = click_log.field_at(F.col("_raw"), 8)
    visited = click_log.field_at(F.col("_raw"), 0)
    return classified.select(
        "tenant_id", F.col("_user").alias("user_id"), F.col("_article").alias("article_id"),
        F.when(F.coalesce(category, F.lit("")) == "", F.lit("None")).otherwise(F.substring(category, 1, 50))
        .alias("category"),
        F.coalesce(F.when(is_decimal_digits(visited), visited.try_cast("bigint")), F.lit(0).cast("bigint"))
        .alias("added"),
        "hour")


def stream_recent_clicks(lines: DataFrame, store: str, checkpoint: str, days: float = 2) -> None:
    """Append arriving clicks and keep rows at or after the greatest hour seen minus ``days``.

    The table is partitioned by folder hour: a batch rewrites only the hours it adds rows to,
    and the purge drops whole expired hours from the table's manifest (the cutoff is a whole
    number of hours before an hour, so it never splits a partition).
    """
    spark, tag_of = lines.sparkSession, _batch_tags(lines.sparkSession, checkpoint)

    def apply(batch: DataFrame, batch_id: int) -> None:
        table = PartitionedTable(spark, store, "hour")
        if _committed(table, tag_of(batch_id)):
            return
        rows = recent_rows(batch)
        hours = [datetime.fromtimestamp(r[0], UTC)
                 for r in rows.select(F.unix_seconds("hour")).distinct().collect()]
        seen = hours + ([_newest_hour(table)] if table.partitions() else [])
        if not seen:
            return
        cutoff = max(seen) - timedelta(days=days)
        current = table.read(seed=rows.limit(0))
        touched = current.join(rows.select("hour").distinct(), "hour", "left_semi").select(*RECENT_COLUMNS)
        kept = touched.unionByName(rows).where(F.col("hour") >= F.lit(cutoff))
        expired = [p for p in table.partitions() if as_utc(p) < cutoff]
        table.write(kept, note=tag_of(batch_id), drop=expired)

    run_until_done(lines.writeStream.foreachBatch(apply), checkpoint)


def stream_trending(lines: DataFrame, dates: DataFrame, store: str, checkpoint: str, hours: int = 4,
                    days: float = 5, k: int = 20) -> None:
    """Refresh each tenant's trending list after every batch, over the newest folder hour seen.

    Counts per folder hour are kept as in ``stream_hourly_counts``; after a batch the list is
    recomputed for ``as_of`` = the end of the newest hour seen and replaces all stored rows, so a site whose
    clicks or articles are too old has no list any more.  Counts of hours that had left the window before the batch are dropped.
    ``dates`` is the feed's article dates, read whole as a static table.
    """
    spark, tag_of = lines.sparkSession, _batch_tags(lines.sparkSession, checkpoint)
    counts = (_clicks(lines).groupBy("tenant_id", F.col("ts").alias("hour"), "article_id")
              .agg(F.count(F.lit(1)).alias("clicks")))

    def apply(batch: DataFrame, batch_id: int) -> None:
        count_table = PartitionedTable(spark, f"{store}/counts", "hour")
        trending_table = VersionedTable(spark, f"{store}/trending")
        if _committed(trending_table, tag_of(batch_id)):
            _consume(batch)
            return
        if not _committed(count_table, tag_of(batch_id)):
            newest = _newest_hour(count_table)
            gone = [p for p in count_table.partitions() if as_utc(p) <= newest - timedelta(hours=hours)]
            fold_counts(batch, count_table, tag_of(batch_id), gone)
        else:
            _consume(batch)
        newest = _newest_hour(count_table)
        if newest is None:
            return
        totals = count_table.read()
        as_of = newest + timedelta(minutes=59, seconds=59)
        window = totals.where(in_hour_window("hour", as_of, hours)) \
            .groupBy("tenant_id", "article_id").agg(F.sum("clicks").alias("clicks"))
        trend = pop.trending(pop.dated_counts(window, dates), as_of, days, k)
        trending_table.write(trend.withColumn("updated_at", F.lit(as_of)), note=tag_of(batch_id))

    run_until_done(counts.writeStream.outputMode("update").foreachBatch(apply), checkpoint)
