"""Streaming click documents and search-index documents, exactly once across restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.operators import documents as docs
from newsloom.sinks.bulk import read_bulk_files, write_bulk_files
from newsloom.streaming.sources import run_until_done


def stream_click_documents(lines: DataFrame, out: str, checkpoint: str) -> None:
    """One JSON document per arriving log file, written per micro-batch.

    Every file lies whole in one batch (the file source never splits a landed file), so each
    batch's documents are complete.  A batch writes to ``<out>/batch=<id>`` in overwrite mode:
    a batch replayed after a failure replaces its own earlier output instead of adding to it.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        docs.file_documents(batch).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    run_until_done(lines.writeStream.foreachBatch(write_batch), checkpoint)


def read_click_documents(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).select("file_key", "document")


def stream_search_index(lines: DataFrame, out: str, checkpoint: str, daily: bool = False,
                        prefix: str | None = None) -> None:
    """Bulk files with one index document per arriving log line, in a folder per batch and index.

    A document's id follows from its log file, which lies whole in one batch, so ids don't depend on the order of
    arrival.  A replayed batch replaces its own files.
    """
    if prefix:
        lines = lines.where(F.col("file_key").startswith(prefix))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_bulk_files(docs.index_documents(batch, daily), f"{out}/batch={batch_id}", mode="overwrite")

    run_until_done(lines.writeStream.foreachBatch(write_batch), checkpoint)


def read_search_index(spark: SparkSession, out: str) -> DataFrame:
    """``index, file_key, document`` of all batches."""
    return read_bulk_files(spark, out).select("index", docs.file_key_of(F.col("id")).alias("file_key"), "document")
