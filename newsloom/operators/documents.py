"""JSON documents of click-log lines: one per file, or one per line for a search index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsloom.sources.clicks import CLICK_DOCUMENT_KEYS, field_at, split_lines


def click_object(raw: Column) -> Column:
    """The named string fields of a line; keys past the line's last field are absent (NULL)."""
    return F.struct(*[field_at(raw, i).alias(key) for i, key in enumerate(CLICK_DOCUMENT_KEYS)])


def _objects(lines: DataFrame) -> DataFrame:
    return split_lines(lines).select("tenant_id", "hour", "file_key", "_blank",
                                     click_object(F.col("_raw")).alias("click"))


def file_documents(lines: DataFrame) -> DataFrame:
    """One ``{"clicks": [...]}`` document per file key, clicks sorted by their values.

    Blank lines add nothing (a file of only blank lines gives an empty list); absent keys sort
    first and are left out of the JSON.  A document holds a whole file, so files are expected to
    be hourly log chunks; very large files belong in ``index_documents``.
    """
    objects = _objects(lines)
    clicks = F.array_sort(F.collect_list(F.when(~F.col("_blank"), F.col("click"))))
    return (objects.groupBy("file_key").agg(clicks.alias("clicks"))
            .select("file_key", F.to_json(F.struct("clicks")).alias("document")))


def index_name(hour: Column, daily: bool) -> Column:
    if daily:
        return F.concat(F.lit("clicks-"), F.date_format(hour, "yyyy.MM.dd"))
    return F.lit("clicks")


def index_documents(lines: DataFrame, daily: bool = False) -> DataFrame:
    """``index, id, document`` for every non-blank line, repeats kept.

    The id is the file key, ``#`` and the place of the click in the file's document, from 1.
    """
    objects = _objects(lines).where(~F.col("_blank"))
    place = F.row_number().over(Window.partitionBy("file_key").orderBy("click"))
    return objects.select(index_name(F.col("hour"), daily).alias("index"),
                          F.concat("file_key", F.lit("#"), place.cast("string")).alias("id"), F.to_json("click").alias("document"))


def file_key_of(document_id: Column) -> Column:
    """The log file of a document id."""
    return F.regexp_replace(document_id, "#[0-9]+$", "")
