"""The similar-articles feed.

A feed line holds one or more flat objects, either back-to-back JSON or a bracketed list of
Python-repr objects.  Each substring from a ``{`` to the next ``}`` is one object; text between
objects is ignored.  Python-repr objects become JSON by dropping the ``u`` string prefix (only a
``u`` directly before an opening quote, so ids that contain the letter stay intact); the JSON
reader accepts single-quoted strings.  Objects that do not parse or have no article id are kept
aside as rejects, so nothing is silently lost.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from newsloom.functions.time import epoch_millis_text

OBJECT_PATTERN = r"\{[^}]*\}"

# A whole quoted string with the prefix ``u`` it may have; an id that ends in ``u`` lies inside its quotes.
REPR_PREFIX_PATTERN = r"""u?("[^"\\]*+(?:\\.[^"\\]*+)*+"|'[^'\\]*+(?:\\.[^'\\]*+)*+')"""

# Declared feed object schema; every value is read as text and typed afterwards.
FEED_OBJECT_SCHEMA = StructType([
    StructField("article", StringType(), True),
    StructField("similarArticles", StringType(), True),
    StructField("createdDate", StringType(), True),
    StructField("updatedDate", StringType(), True),
])


def object_texts(lines: DataFrame) -> DataFrame:
    """One row per ``{...}`` substring of a line: ``tenant_id, file_key, object_text``."""
    return lines.select("tenant_id", "file_key",
                        F.explode(F.regexp_extract_all("line", F.lit(OBJECT_PATTERN), 0)).alias("object_text"))


def _typed(objects: DataFrame) -> DataFrame:
    json_text = F.regexp_replace("object_text", REPR_PREFIX_PATTERN, "$1")
    return objects.withColumn("_o", F.from_json(json_text, FEED_OBJECT_SCHEMA))


def parse_feed(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(versions, rejects) of the feed lines.

    ``versions(tenant_id, article_id, similar_ids, created_at, updated_at)``: one row per object
    occurrence with a non-empty article.  ``similar_ids`` keeps order and repeats, dropping empty
    pieces; dates are epoch milliseconds, NULL when 0, missing or not a number.
    ``rejects(tenant_id, file_key, object_text)``: every other object, exactly as written.
    """
    typed = _typed(object_texts(lines))
    has_article = F.coalesce(F.col("_o.article") != "", F.lit(False))
    similar = F.filter(F.split(F.coalesce(F.col("_o.similarArticles"), F.lit("")), ","), lambda x: x != "")
    versions = typed.where(has_article).select(
        "tenant_id",
        F.col("_o.article").alias("article_id"),
        similar.alias("similar_ids"),
        epoch_millis_text(F.col("_o.createdDate")).alias("created_at"),
        epoch_millis_text(F.col("_o.updatedDate")).alias("updated_at"),
    )
    rejects = typed.where(~has_article).select("tenant_id", "file_key", "object_text")
    return versions, rejects


def feed_summary(versions: DataFrame) -> DataFrame:
    """Per article, in one aggregation: its greatest known creation date and its latest list.

    The latest version has the greatest ``updated_at`` (NULL oldest); ties go to the greater
    ``similar_ids`` array, compared element by element.  ``max`` of a struct gives exactly that
    order and is computed with partial aggregation before the shuffle.
    """
    latest = F.max(F.struct(F.col("updated_at"), F.col("similar_ids")))
    return (versions.groupBy("tenant_id", "article_id")
            .agg(F.max("created_at").alias("created_at"), latest.alias("_latest"))
            .select("tenant_id", "article_id", "created_at",
                    F.col("_latest.similar_ids").alias("similar_ids"),
                    F.col("_latest.updated_at").alias("updated_at")))


def similarity_lines(similar: DataFrame, updated_at: datetime) -> DataFrame:
    """Ranked lists ``tenant_id, article_id, rank, similar_id`` as feed lines, one object each.

    Creation dates are unknown (0).  The feed has no way to write an id with a comma or a closing brace, so articles
    with such ids get no line and are left out of the lists of others.
    """
    odd = r"[,}]"
    ids = F.transform(F.array_sort(F.collect_list(F.struct("rank", "similar_id"))), lambda x: x["similar_id"])
    lists = (similar.where(~F.col("article_id").rlike(odd) & ~F.col("similar_id").rlike(odd))
             .groupBy("tenant_id", "article_id").agg(F.array_join(ids, ",").alias("similar")))
    line = F.to_json(F.struct(F.col("article_id").alias("article"), F.col("similar").alias("similarArticles"),
                              F.lit(0).alias("createdDate"), F.lit(int(updated_at.timestamp() * 1000)).alias("updatedDate")))
    key = F.concat("tenant_id", F.lit(updated_at.strftime("/similar/%Y/%m/%d/feed-clicks.json")))
    return lists.select("tenant_id", key.alias("file_key"), line.alias("line"))


def strict_json_objects(lines: DataFrame) -> DataFrame:
    """Back-to-back JSON objects split into one record each, keeping whatever keys they have.

    An object counts when it parses as strict JSON (double quotes only); Python-repr objects,
    junk and truncated objects are skipped.  Objects never span lines, so each line is split on
    its own and the result does not depend on line order.
    """
    objects = object_texts(lines)
    strict = F.try_parse_json("object_text")
    return objects.where(strict.isNotNull()).select("tenant_id", "file_key", F.col("object_text").alias("object"))
