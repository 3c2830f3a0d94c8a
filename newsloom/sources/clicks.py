"""The hourly click log.

A log line has twelve comma-separated fields.  A field wholly enclosed in double quotes is one
field even when it holds commas, and loses its enclosing quotes.  The folder hour and the tenant
of the folder are authoritative; the log's own ``visitedDate`` and ``tenantId`` are kept as text
only.

Splitting is one regular-expression pass over each line (JVM-side, inside whole-stage codegen):
``("[^"]*"|[^,]*),`` applied to the line plus a closing comma yields each field followed by its
delimiter, preferring the quoted form when it is followed by a comma.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from newsloom.functions.text import canonical_integer, drop_final_cr, is_blank, strip_id_noise
from newsloom.functions.time import in_hour_window

# The twelve fields of a log line, in file order.
CLICK_LOG_FIELDS = ("visited_date", "article_id", "user_id", "device", "city", "state", "country",
                    "added_on", "category", "device_type", "reserved", "tenant_field")

# The names the same fields carry in JSON documents and index records, in file order.
CLICK_DOCUMENT_KEYS = ("visitedDate", "articleId", "userId", "device", "city", "state", "country",
                       "addedOn", "category", "deviceType", "reserved", "tenantId")

CLICK_LOG_SCHEMA = StructType([StructField(name, StringType(), True) for name in CLICK_LOG_FIELDS])

FIELD_PATTERN = r'("[^"]*"|[^,]*),'

LINE_COLUMNS = ("tenant_id", "hour", "file_key", "line")


def window_lines(lines: DataFrame, as_of: datetime | str | None = None, hours: int | None = None) -> DataFrame:
    """Rows whose folder hour lies in the lookback window; all rows when no window is given."""
    if as_of is None:
        return lines
    return lines.where(in_hour_window("hour", as_of, hours))


def raw_fields(line: Column) -> Column:
    """The fields of a (carriage-return free) line, still with their enclosing quotes.

    A line without a double quote is a plain comma split (the common case, no regular
    expression); only lines holding quotes need the quote-aware pattern.
    """
    quoted = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(FIELD_PATTERN), 1)
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ",", -1))


def unquote(field: Column) -> Column:
    """A field wholly enclosed in double quotes loses them; any other field stays as it is."""
    return F.when(field.rlike(r'^"[^"]*"$'), field.substr(F.lit(2), F.length(field) - 2)).otherwise(field)


def field_at(raw: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a raw field array; NULL past the end of the line."""
    return unquote(F.get(raw, index))


def field_struct(raw: Column) -> Column:
    """The declared twelve-field schema from a raw field array; missing trailing fields are NULL."""
    return F.struct(*[field_at(raw, i).alias(name) for i, name in enumerate(CLICK_LOG_FIELDS)])


def split_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``_blank`` and its raw field array ``_raw``, each computed once.

    The split comes out of a one-row generator, which later filters cannot be pushed through,
    so selecting clicks or rejects never inlines the regular expression into the filter.
    """
    text = drop_final_cr(F.col("line"))
    split = F.struct(is_blank(text).alias("_blank"), raw_fields(text).alias("_raw"))
    return lines.select(*LINE_COLUMNS, F.inline(F.array(split)))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its raw fields, ids and, when it yields no click, the reason why.

    Reasons, first that applies: ``blank`` (empty or white space after one final carriage
    return), ``short`` (fewer than three fields), ``missing_id`` (article or user id empty after
    quote and backslash removal).
    """
    parsed = split_lines(lines)
    article = strip_id_noise(field_at(F.col("_raw"), 1))
    user = strip_id_noise(field_at(F.col("_raw"), 2))
    reason = (F.when(F.col("_blank"), F.lit("blank"))
              .when(F.size("_raw") < 3, F.lit("short"))
              .when((article == "") | (user == ""), F.lit("missing_id")))
    return parsed.select(*LINE_COLUMNS, "_blank", "_raw", article.alias("_article"),
                         user.alias("_user"), reason.alias("reason"))


def parsed_log(lines: DataFrame) -> DataFrame:
    """Non-blank lines as the twelve named string fields, with tenant, hour and file key."""
    return (split_lines(lines).where(~F.col("_blank"))
            .select("tenant_id", "hour", "file_key", field_struct(F.col("_raw")).alias("f"))
            .select("tenant_id", "hour", "file_key", "f.*"))


def clicks_from(classified: DataFrame) -> DataFrame:
    return (classified.where(F.col("reason").isNull())
            .select("tenant_id", F.col("_user").alias("user_id"), F.col("_article").alias("article_id"),
                    F.col("hour").alias("ts")))


def rejects_from(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(*LINE_COLUMNS, "reason")


def click_pairs(lines: DataFrame, as_of=None, hours=None) -> tuple[DataFrame, DataFrame]:
    """(clicks, rejects) of the lines in the window.

    ``clicks(tenant_id, user_id, article_id, ts)`` has one row per line carrying both ids, with
    the folder hour as ``ts``; every other line is in ``rejects`` with its reason, so each input
    row lands in exactly one of the two.
    """
    classified = classify_lines(window_lines(lines, as_of, hours))
    return clicks_from(classified), rejects_from(classified)


def numeric_article_clicks(clicks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clicks with canonical integer article ids, clicks whose article id is not an integer)."""
    canonical = canonical_integer(F.col("article_id"))
    marked = clicks.withColumn("_canonical", canonical)
    good = marked.where(F.col("_canonical").isNotNull()).select(
        "tenant_id", "user_id", F.col("_canonical").alias("article_id"), "ts")
    bad = marked.where(F.col("_canonical").isNull()).drop("_canonical")
    return good, bad


def unit_ratings(clicks: DataFrame) -> DataFrame:
    """One rating of 1.0 per click whose ids are positive 32-bit integers (user above 0)."""
    user = canonical_integer(F.col("user_id"), 2147483647).cast("int")
    item = canonical_integer(F.col("article_id"), 2147483647).cast("int")
    return (clicks.select("tenant_id", user.alias("user"), item.alias("item"))
            .where(F.col("user").isNotNull() & F.col("item").isNotNull() & (F.col("user") > 0))
            .withColumn("rating", F.lit(1.0).cast("float")))
