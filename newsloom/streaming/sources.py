"""Click-log files as a stream.

Two layouts are read.  ``click_file_stream`` reads landed files that hold click-log lines as
rows (``tenant_id, hour, file_key, line``; every log file lies whole in one landed file), for
instance Parquet written by a collector.  ``raw_log_stream`` reads the log files themselves,
text files under ``<tenant>/yyyy/MM/dd/HH/``; tenant, hour and file key come from the path.
The file source records every processed file in the checkpoint, so a restarted query only
reads files it has not seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

LINE_SCHEMA = StructType([
    StructField("tenant_id", StringType(), True),
    StructField("hour", TimestampType(), True),
    StructField("file_key", StringType(), True),
    StructField("line", StringType(), True),
])

# The object key of a log file: tenant, hour folder and file name.
FILE_KEY_PATTERN = r"([^/]+/[0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2}/[^/]+)$"


def click_file_stream(spark: SparkSession, source: str, fmt: str = "parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LINE_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source)


def raw_log_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(root)
    key = F.regexp_extract(F.col("_metadata.file_path"), FILE_KEY_PATTERN, 1)
    hour = F.to_timestamp(F.regexp_extract(key, r"^[^/]+/([0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2})/", 1),
                          "yyyy/MM/dd/HH")
    return lines.select(F.split(key, "/")[0].alias("tenant_id"), hour.alias("hour"), key.alias("file_key"),
                        F.col("value").alias("line"))


def run_until_done(writer, checkpoint: str):
    """Start ``writer`` with an available-now trigger, wait for it and surface any failure."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
