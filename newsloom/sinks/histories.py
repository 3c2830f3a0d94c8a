"""The stored histories of readers, kept as whole records and the clicks that came after them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.operators.history import KEY, clicked_articles, with_clicked
from newsloom.sinks.store import ChangeTable

RECORD = ["history", "updated_at", "source"]
STORED = "tenant_id string, user_id string, history string, updated_at timestamp, source string, articles array<string>"


class HistoryTable(ChangeTable):
    """A table of histories to which a run adds only what readers clicked in its window.

    A stored row is a whole record, or a list of clicked ``articles`` to be put in front of the reader's record.
    Readers of the table see whole records.  So a run neither reads nor rewrites the histories, however long
    they are; after ``most`` runs the next write stores whole records once.
    """

    def __init__(self, spark: SparkSession, path: str, most: int = 24):
        super().__init__(spark, path, KEY, most)

    def _stored(self, version: str | None = None) -> DataFrame:
        rows = self.spark.read.schema(STORED).parquet(*map(self.version_path, self._parts(version)))
        return rows.withColumn("_version", F.regexp_extract("_metadata.file_path", r"/data/([^/]+)/", 1))

    def _whole(self, rows: DataFrame) -> DataFrame:
        """One record for each reader, from all its rows."""
        steps = F.array_sort(F.collect_list(F.struct("_version", "history", "articles")))
        history = F.aggregate(steps, F.lit(None).cast("string"), lambda text, step: F.when(
            step["articles"].isNull(), step["history"]).otherwise(with_clicked(text, step["articles"])))
        last = F.max_by(F.struct("updated_at", "source"), "_version")
        return (rows.groupBy(*KEY).agg(history.alias("history"), last.alias("_last"))
                .select(*KEY, "history", "_last.updated_at", "_last.source"))

    def read(self, version: str | None = None, seed: DataFrame | None = None, only: DataFrame | None = None) -> DataFrame:
        if not (parts := self._parts(version)):
            return super().read(version, seed, only)
        rows = self._stored(version)
        if only is not None:
            rows = rows.join(only, only.columns, "left_semi")
        return self._whole(rows) if len(parts) > 1 else rows.select(*KEY, *RECORD)

    def write(self, changes: DataFrame, note: str | None = None) -> str:
        """Store whole records, one for each reader, and commit."""
        return self._add(changes.select(*KEY, *RECORD, F.lit(None).cast("array<string>").alias("articles")), note)

    def add_clicks(self, clicks: DataFrame, as_of, note: str | None = None, source: str = "history") -> str:
        """Put the clicked articles in front of their readers' histories, and commit."""
        return self._add(clicked_articles(clicks).select(
            *KEY, F.lit(None).cast("string").alias("history"), F.lit(as_of).alias("updated_at"),
            F.lit(source).alias("source"), "articles"), note)

    def _add(self, rows: DataFrame, note: str | None) -> str:
        if len(self._parts()) <= self.most:
            return self._commit(rows, self._parts(), note)
        whole = self._whole(self._stored().unionByName(rows.withColumn("_version", F.lit("newest"))))
        return self._commit(whole, [], note)
