"""Factor models: laws of the ranked lists and recovery of planted reader groups (invented ratings)."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

SCHEMA = "tenant_id string, user int, item int, rating float"


@pytest.fixture(scope="module")
def planted(spark):
    """Two reader groups with disjoint article sets; each reader misses some of its group's articles."""
    rng = random.Random(11)
    rows = []
    for tenant in ("t1", "t2"):
        for user in range(1, 41):
            items = range(100, 110) if user <= 20 else range(200, 210)
            for item in rng.sample(list(items), 7):
                rows.extend([(tenant, user, item, 1.0)] * rng.randint(1, 3))
    return spark.createDataFrame(rows, SCHEMA)


def test_unit_ratings_drop_unusable_ids(spark):
    from newsloom.sources.clicks import unit_ratings

    clicks = spark.createDataFrame(
        [("t", "0", "5"), ("t", "7", "n5yc0mb"), ("t", "2147483648", "5"), ("t", "007", "0010"), ("t", "8", "5")],
        "tenant_id string, user_id string, article_id string").withColumn("ts", F.current_timestamp())
    assert sorted(tuple(r) for r in unit_ratings(clicks).collect()) == [("t", 7, 10, 1.0), ("t", 8, 5, 1.0)]
