"""What readers do on a site, from the click log alone: similar articles and audience figures."""

from __future__ import annotations

from functools import reduce
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsloom.functions.time import as_utc
from newsloom.operators.similarity import similar_by_readers
from newsloom.plans.inputs import DEFAULT_AS_OF, classified_lines_sql, clicks_sql, window_clicks
from newsloom.session import scratch_dir
from newsloom.sources import clicks as click_log
from newsloom.sources.feed import similarity_lines
from newsloom.sources.tables import load, table_path

#: Columns of the audience figures, with their places in a log line.
DIMENSIONS = {"country": 6, "category": 8, "device_type": 9}
MISSING = "None"


def click_similarity_feed(spark: SparkSession, root: str, k: int = 20, as_of=DEFAULT_AS_OF,
                          store: str | None = None) -> DataFrame:
    """The ``k`` most similar articles of each article, for sites without a feed of their own.

    The lists are also written as the ``feed_lines`` table of the folder ``store``, so every job that
    reads a feed can run on them; ``as_of`` stamps them.
    """
    store = store or scratch_dir(spark, "click-similarity")
    similar_by_readers(window_clicks(spark, root, None, None), k).write.parquet(f"{store}/similar_articles")
    similar = spark.read.parquet(f"{store}/similar_articles")
    similarity_lines(similar, as_utc(as_of)).write.parquet(table_path(store, "feed_lines"))
    return similar


def audience_cube(spark: SparkSession, root: str) -> DataFrame:
    """Clicks and distinct readers by day, country, category and device type, with all subtotals.

    A missing value is ``None`` as text; a column that is summed over is NULL.  Distinct readers are exact: in every
    grouping, one row of each reader and group counts as a reader.
    """
    classified = click_log.classify_lines(load(spark, root, "click_lines")).where(F.col("reason").isNull())
    value = lambda at: F.coalesce(F.nullif(click_log.field_at(F.col("_raw"), at), F.lit("")), F.lit(MISSING))
    by = ["day", *DIMENSIONS]
    clicks = (classified.select("tenant_id", F.col("_user").alias("user_id"), F.to_date("hour").alias("day"),
                                *(value(at).alias(name) for name, at in DIMENSIONS.items()))
              .groupBy("tenant_id", "user_id", *by).agg(F.count(F.lit(1)).alias("clicks"))
              .repartition("tenant_id", "user_id"))  # one shuffle for all orders
    return (reduce(DataFrame.unionByName, (_in_order(clicks, by, order, lengths) for order, lengths in _orders(by)))
            .groupBy("tenant_id", *by).agg(F.sum("clicks").alias("clicks"), F.sum("readers").alias("readers")))


def _orders(names: list[str]) -> list[tuple[tuple[str, ...], list[int]]]:
    """A few orders of ``names``, with lengths, so that every subset is the beginning of one order, once."""
    served, orders = set(), []
    for least in range(len(names) + 1, 0, -1):  # those that begin with many new subsets come first
        for order in permutations(names):
            new = [n for n in range(len(names) + 1) if frozenset(order[:n]) not in served]
            if len(new) >= least:
                served.update(frozenset(order[:n]) for n in new)
                orders.append((order, new))
    return orders


def _in_order(clicks: DataFrame, by: list[str], order: tuple[str, ...], lengths: list[int]) -> DataFrame:
    """``tenant_id, *by, clicks, readers`` for the groupings by the first columns of ``order``, not yet added up.

    With a reader's rows sorted in this order, a row is the reader's first in its group if it differs from the row before
    in the columns of the grouping.  So a task sorts its rows once and never holds a copy for each grouping.
    """
    before = F.lag(F.struct(*order)).over(Window.partitionBy("tenant_id", "user_id").orderBy(*order))
    groups = []
    for n in lengths:
        same = F.col("_before").isNotNull()
        for name in order[:n]:
            same &= F.col(f"_before.{name}").eqNullSafe(F.col(name))
        groups.append(F.struct(*(F.when(F.lit(name in order[:n]), F.col(name)).alias(name) for name in by),
                               F.when(same, 0).otherwise(1).cast("bigint").alias("readers")))
    return clicks.withColumn("_before", before).select("tenant_id", "clicks", F.inline(F.array(*groups)))


# Reference SQL --------------------------------------------------------------------------------

CLICK_SIMILARITY_FEED_SQL = f"""
WITH read AS (SELECT DISTINCT tenant_id, user_id, article_id FROM ({clicks_sql(hours=None)}) AS c WHERE user_id <> '0'),
readers AS (SELECT tenant_id, article_id, count(*) AS n FROM read GROUP BY ALL),
common AS (
  SELECT x.tenant_id, x.article_id, y.article_id AS similar_id, count(*) AS common_readers
  FROM read x JOIN read y ON x.tenant_id = y.tenant_id AND x.user_id = y.user_id AND x.article_id <> y.article_id
  GROUP BY ALL),
scored AS (
  SELECT c.*, c.common_readers / (a.n + b.n - c.common_readers) AS similarity
  FROM common c JOIN readers a ON a.tenant_id = c.tenant_id AND a.article_id = c.article_id
  JOIN readers b ON b.tenant_id = c.tenant_id AND b.article_id = c.similar_id)
SELECT tenant_id, article_id, CAST(rank AS INTEGER) AS rank, similar_id, common_readers, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY tenant_id, article_id ORDER BY similarity DESC, similar_id) AS rank
  FROM scored) AS r
WHERE rank <= 20"""

AUDIENCE_CUBE_SQL = f"""
SELECT tenant_id, day, country, category, device_type, count(*) AS clicks, count(DISTINCT user_id) AS readers
FROM (SELECT tenant_id, _user AS user_id, CAST(hour AS DATE) AS day,
             {", ".join(f"coalesce(nullif(_fields[{at + 1}], ''), '{MISSING}') AS {name}" for name, at in DIMENSIONS.items())}
      FROM ({classified_lines_sql()}) AS l WHERE reason IS NULL) AS c
GROUP BY tenant_id, CUBE (day, country, category, device_type)"""
