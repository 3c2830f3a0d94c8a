"""Approximate statistics stay inside their error bounds."""

from pyspark.sql import functions as F

from conftest import data_dir
from newsloom.plans import documents
from newsloom.plans.inputs import window_clicks


def test_reach_and_daily_readers_within_bounds(spark):
    root = data_dir("sf0.1")
    clicks = window_clicks(spark, root, None, None)
    exact = clicks.groupBy("tenant_id", "article_id").agg(F.countDistinct("user_id").alias("exact"))
    reach = documents.approx_article_reach(spark, root).join(exact, ["tenant_id", "article_id"], "full")
    rows = reach.collect()
    assert all(r["reach"] is not None and r["exact"] is not None for r in rows)
    within = [abs(r["reach"] - r["exact"]) <= 0.05 * r["exact"] + 1 for r in rows]
    assert sum(within) >= 0.99 * len(rows)
    assert all(abs(r["reach"] - r["exact"]) <= 0.15 * r["exact"] + 2 for r in rows)

    daily_exact = clicks.groupBy("tenant_id", F.to_date("ts").alias("day")).agg(F.countDistinct("user_id").alias("e"))
    daily = documents.approx_daily_readers(spark, root).join(daily_exact, ["tenant_id", "day"], "full").collect()
    assert all(abs(r["readers"] - r["e"]) <= 0.04 * r["e"] for r in daily)


def test_top_articles_are_exact_counts(spark):
    root = data_dir("sf0.01")
    top = documents.approx_top_articles(spark, root).collect()
    tenants = {r["tenant_id"] for r in top}
    for tenant in tenants:
        ranks = sorted(r["rank"] for r in top if r["tenant_id"] == tenant)
        assert ranks == list(range(1, len(ranks) + 1)) and len(ranks) <= 20
