"""Search-index files that a bulk loader takes as they are.

Every document has two lines: an action line with its index and id, then the document alone.  Ids are made from
the log file and the document's place in it, so loading a file twice leaves each document once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How every action line begins.  A line end before it separates documents; none stands inside a JSON text.
ACTION = '{"index":'


def bulk_lines(documents: DataFrame) -> DataFrame:
    """``index, value``: both lines of each of the ``documents(index, id, document)``."""
    action = F.to_json(F.struct(F.struct(F.col("index").alias("_index"), F.col("id").alias("_id")).alias("index")))
    return documents.select("index", F.concat(action, F.lit("\n"), F.col("document")).alias("value"))


def write_bulk_files(documents: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    """Write the documents as text files in one folder per index."""
    bulk_lines(documents).write.mode(mode).partitionBy("index").text(folder)


def read_bulk_files(spark: SparkSession, folder: str) -> DataFrame:
    """``index, id, document`` of all files below ``folder``."""
    records = spark.read.option("lineSep", "\n" + ACTION).text(folder).select(F.split("value", "\n").alias("lines"))
    # All but a file's first action line have lost their beginning to the separator.
    rest = F.regexp_replace(F.col("lines")[0], r'^\{"index":', "")
    action = F.from_json(F.concat(F.lit(ACTION), rest), "index struct<_index: string, _id: string>")
    return records.select(action.alias("a"), F.col("lines")[1].alias("document")).select(
        F.col("a.index._index").alias("index"), F.col("a.index._id").alias("id"), "document")
