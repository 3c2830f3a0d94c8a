"""Scans of the raw files themselves, for deployments that keep the original layout.

Click logs are text files under ``<root>/<tenant>/yyyy/MM/dd/HH/``; list files are one file per
reader whose name is the reader id.  Both scans yield the same columns as the tables the other
jobs read, so every job runs unchanged on either source.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.time import hour_window
from newsloom.streaming.sources import FILE_KEY_PATTERN, LINE_SCHEMA


def window_hour_folders(as_of: datetime | str, hours: int) -> list[str]:
    """``yyyy/MM/dd/HH`` of every hour folder in the lookback window, oldest first."""
    start, end = hour_window(as_of, hours)
    folders, current = [], start
    while current <= end:
        folders.append(current.strftime("%Y/%m/%d/%H"))
        current += timedelta(hours=1)
    return folders


def _exists(spark: SparkSession, pattern: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    matches = fs.globStatus(path)
    return matches is not None and len(matches) > 0


def _text_lines(spark: SparkSession, patterns: list[str]) -> DataFrame | None:
    """Lines of the files in folders that match any pattern, ended by line feeds only; None if there are no such folders."""
    found = [p for p in patterns if _exists(spark, p)]
    return spark.read.option("lineSep", "\n").text(found) if found else None


def raw_click_lines(spark: SparkSession, root: str, as_of: datetime | str | None = None,
                    hours: int | Mapping[str, int] | None = None) -> DataFrame:
    """Log lines of the hour folders in the window (every folder when no window is given).

    ``hours`` can name the tenants to read, each with a window of its own; the folders of other tenants and hours
    are never listed.  Hours without a folder are skipped, and a window with no folder at all gives an empty result.
    """
    root = root.rstrip("/")
    windows = hours if isinstance(hours, Mapping) else {"*": hours}
    folders = {tenant: "*/*/*/*" if as_of is None else "{" + ",".join(window_hour_folders(as_of, n)) + "}"
               for tenant, n in windows.items()}
    lines = _text_lines(spark, [f"{root}/{tenant}/{names}" for tenant, names in folders.items()])
    if lines is None:
        return spark.createDataFrame([], LINE_SCHEMA)
    key = F.regexp_extract(F.col("_metadata.file_path"), FILE_KEY_PATTERN, 1)
    hour = F.to_timestamp(F.regexp_extract(key, r"^[^/]+/([0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2})/", 1),
                          "yyyy/MM/dd/HH")
    return lines.select(F.split(key, "/")[0].alias("tenant_id"), hour.alias("hour"), key.alias("file_key"),
                        F.col("value").alias("line"))


def raw_feed_lines(spark: SparkSession, root: str, tenants: Iterable[str]) -> DataFrame:
    """Feed lines of the given tenants, from their files ``<tenant>/similar/yyyy/MM/dd/<name>``."""
    lines = _text_lines(spark, [f"{root.rstrip('/')}/{tenant}/similar/*/*/*" for tenant in tenants])
    if lines is None:
        return spark.createDataFrame([], "tenant_id string, file_key string, line string")
    key = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+/similar/[^/]+/[^/]+/[^/]+/[^/]+)$", 1)
    return lines.select(F.split(key, "/")[0].alias("tenant_id"), key.alias("file_key"), F.col("value").alias("line"))


def raw_list_files(spark: SparkSession, folder: str, tenant_id: str) -> DataFrame:
    """One row per list file, read whole: ``file_key, tenant_id, body``.

    File scans skip zero-byte files, yet an empty file is a reader with an empty list; the file
    index's listing (the names Spark lists for any scan) supplies those readers with an empty
    body.
    """
    files = spark.read.text(folder, wholetext=True)
    names = spark.createDataFrame([(p.rsplit("/", 1)[-1],) for p in files.inputFiles()], "name string")
    bodies = files.select(F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("name"),
                          F.regexp_replace("value", r"\n$", "").alias("body"))
    joined = names.join(bodies, "name", "left")
    return joined.select(F.concat(F.lit(f"{tenant_id}/collaborative/"), F.col("name")).alias("file_key"),
                         F.lit(tenant_id).alias("tenant_id"), F.coalesce("body", F.lit("")).alias("body"))
