"""Exports: recommendation text lines, count snapshots, warehouse tables and index documents."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from newsloom.functions.lists import or_empty
from newsloom.functions.time import as_utc
from newsloom.sinks.store import VersionedTable

COUNT_SCHEMA = StructType([
    StructField("tenant_id", StringType(), True),
    StructField("article_id", StringType(), True),
    StructField("clicks", LongType(), True),
])


def run_folder_name(as_of: datetime | str) -> str:
    """Folder name of a run: its UTC time, sortable (``20250309T233000Z``)."""
    return as_utc(as_of).strftime("%Y%m%dT%H%M%SZ")


def recommendation_lines(lists: DataFrame) -> DataFrame:
    """``(user,a,b,c)`` text lines; an empty list gives ``(user,)``."""
    line = F.concat(F.lit("("), F.col("user_id"), F.lit(","), F.array_join(or_empty(F.col("items")), ","), F.lit(")"))
    return lists.select("tenant_id", line.alias("value"))


def recommendation_text_export(lists: DataFrame, root: str, as_of: datetime | str) -> str:
    """Write one text folder per tenant under a new run folder; an existing run is never replaced.

    Layout: ``<root>/<run time>/tenant_id=<tenant>/part-*.txt``.  Returns the run folder.
    """
    folder = f"{root.rstrip('/')}/{run_folder_name(as_of)}"
    recommendation_lines(lists).write.mode("errorifexists").partitionBy("tenant_id").text(folder)
    return folder


def read_recommendation_lines(spark: SparkSession, folder: str) -> DataFrame:
    lines = spark.read.schema("value string, tenant_id string").text(folder)
    return lines.select("tenant_id", F.col("value").alias("line"))


def count_snapshots(spark: SparkSession, root: str) -> VersionedTable:
    """The count snapshot table: comma-separated text versions with a header, published by commit."""
    return VersionedTable(spark, root, fmt="csv", schema=COUNT_SCHEMA)


def write_count_snapshot(counts: DataFrame, root: str) -> str:
    """Save ``counts`` as a new snapshot version, then publish it as the latest."""
    table = count_snapshots(counts.sparkSession, root)
    return table.write(counts.select("tenant_id", "article_id", "clicks"), note="counts")


def read_latest_counts(spark: SparkSession, root: str) -> DataFrame:
    table = count_snapshots(spark, root)
    version = table.latest_version()
    return table.read(version).withColumn("version", F.lit(version))


def read_count_files(spark: SparkSession, root: str) -> DataFrame:
    """The published snapshot's files whole, as ``path, content`` pairs, unparsed."""
    table = count_snapshots(spark, root)
    files = spark.read.text(table.version_path(table.latest_version()), wholetext=True)
    return files.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"))


def warehouse_export(pairs: DataFrame, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Replace a relational table over JDBC with ``pairs`` and return the table read back."""
    properties = properties or {}
    pairs.write.jdbc(url, table, mode="overwrite", properties=properties)
    return pairs.sparkSession.read.jdbc(url, table, properties=properties)


def file_warehouse_export(pairs: DataFrame, root: str) -> DataFrame:
    """Replace the contents of a file-based warehouse table (a new committed version)."""
    table = VersionedTable(pairs.sparkSession, root)
    table.write(pairs, note="warehouse")
    return table.read()
