"""Approximate statistics of the click log.

Distinct readers are estimated with mergeable HLL sketches (``hll_sketch_agg``): each partial
aggregate holds a few kilobytes per group whatever the number of readers, and sketches of hours
roll up into days with ``hll_union_agg`` instead of a second pass over the clicks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# log2 of the sketch sizes: relative standard errors of about 1.2% (reach) and 0.8% (daily).
REACH_LG_K = 13
DAILY_LG_K = 14


def article_reach(clicks: DataFrame, lg_k: int = REACH_LG_K) -> DataFrame:
    """Estimated distinct readers per article: ``tenant_id, article_id, reach``."""
    return (clicks.groupBy("tenant_id", "article_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("reach")))


def hourly_reader_sketches(clicks: DataFrame, lg_k: int = DAILY_LG_K) -> DataFrame:
    return clicks.groupBy("tenant_id", "ts").agg(F.hll_sketch_agg("user_id", lg_k).alias("sketch"))


def daily_readers(sketches: DataFrame) -> DataFrame:
    """Hourly sketches merged into estimated distinct readers per tenant and UTC day."""
    return (sketches.groupBy("tenant_id", F.to_date("ts").alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("readers")))


def top_articles(clicks: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most clicked articles per tenant: ``tenant_id, rank, article_id, clicks``.

    Counting is exact: the aggregate is keyed by article and combined map-side, so its size is
    the number of distinct articles, not of clicks; a sketch would save nothing at that size.
    """
    counts = clicks.groupBy("tenant_id", "article_id").agg(F.count(F.lit(1)).cast("double").alias("clicks"))
    order = Window.partitionBy("tenant_id").orderBy(F.col("clicks").desc(), F.col("article_id").asc())
    return (counts.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
            .select("tenant_id", "rank", "article_id", "clicks"))
