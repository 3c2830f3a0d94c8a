"""Similar articles from clicks, and the feed written from them."""

from collections import Counter
from fractions import Fraction

import numpy as np

from builders import click_rows, utc, write_tables
from newsloom.operators import similarity
from newsloom.operators.similarity import common_readers, reader_articles, similar_by_readers
from newsloom.plans import audience, feeds


def made_up_clicks(spark):
    """Invented readers; one of them, a crawler, reads everything twice, and reader 0 is unknown."""
    rng = np.random.default_rng(3)
    rows = {("site", str(u), str(a)) for u in range(1, 30) for a in rng.integers(0, 40, rng.integers(1, 8))}
    rows |= {("site", "crawler", str(a)) for a in range(40)} | {("site", "0", str(a)) for a in range(40)} | {("other", "1", "5"), ("other", "1", "6")}
    rows = sorted(rows) + [r for r in sorted(rows) if r[1] == "crawler"]
    return rows, spark.createDataFrame(rows, "tenant_id string, user_id string, article_id string")


def test_similar_articles_match_brute_force(spark):
    rows, clicks = made_up_clicks(spark)
    readers = {}
    for tenant, user, article in rows:
        if user != "0":
            readers.setdefault((tenant, article), set()).add(user)
    want = set()
    for (tenant, a), own in readers.items():
        near = [(-Fraction(len(own & r), len(own | r)), b, len(own & r)) for (t, b), r in readers.items() if t == tenant and b != a and own & r]
        want |= {(tenant, a, i + 1, b, n, float(-s)) for i, (s, b, n) in enumerate(sorted(near)[:20])}
    for block in (3, 256):  # the crawler's articles in many blocks, and in one
        got = similar_by_readers(clicks, block=block).collect()
        assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_each_pair_of_articles_is_met_once_for_a_reader(spark):
    _, clicks = made_up_clicks(spark)
    only = reader_articles(clicks.where("user_id = 'crawler'"))
    pairs = Counter({(r.a, r.b): r.common_readers for r in common_readers(only, block=7).collect()})
    assert len(pairs) == 40 * 39 // 2 and set(pairs.values()) == {1}


def test_written_feed_is_readable(spark, workdir):
    ts = utc(2025, 3, 9, 20, 5)
    root = write_tables(spark, f"{workdir}/in", click_rows([(ts, u, a) for u in "12" for a in ("7", "8", 'x{y}')] + [(ts, "3", "7"), (ts, "3", "9")]))
    similar = audience.click_similarity_feed(spark, root, store=f"{workdir}/out")
    assert similar.count() == 8
    lists = {r.article_id: r.similar_ids for r in feeds.latest_similar_lists(spark, f"{workdir}/out").collect()}
    assert lists == {"7": ["8", "9"], "8": ["7"], "9": ["7"]}
    assert feeds.feed_rejects(spark, f"{workdir}/out").count() == 0


def test_pairs_of_articles_are_not_made_into_rows(spark):
    _, clicks = made_up_clicks(spark)
    plan = similar_by_readers(clicks)._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and "explode" not in plan


def test_long_lists_of_a_reader_are_split(spark, monkeypatch):
    _, clicks = made_up_clicks(spark)
    whole = sorted(similar_by_readers(clicks).collect())
    monkeypatch.setattr(similarity, "LIST", 4)
    assert sorted(similar_by_readers(clicks, block=5).collect()) == whole


def test_cube_counts_readers_without_a_row_for_each_grouping(spark, workdir):
    """Invented visits; a reader comes back on other days and devices, and some values are missing."""
    rng = np.random.default_rng(5)
    pick = lambda *values: str(rng.choice(values))
    rows = [(pick("a", "b"), utc(2025, 3, int(rng.integers(3, 6)), 7), pick("1", "2", "3", "0"), pick("GB", "", "FR"), pick("art", "city"), pick("tv", "pc"))
            for _ in range(120)]
    lines = [(t, hour, f"{t}/k", f"1,9,{user},os,town,state,{country},1,{category},{device},,") for t, hour, user, country, category, device in rows]
    root = write_tables(spark, f"{workdir}/cube", lines)
    want = {}
    for t, hour, user, *rest in rows:
        values = (hour.date(), *(x or "None" for x in rest))
        for chosen in range(16):
            group = (t, *(v if chosen >> i & 1 else None for i, v in enumerate(values)))
            want.setdefault(group, []).append(user)
    cube = audience.audience_cube(spark, root)
    assert {tuple(r) for r in cube.collect()} == {(*k, len(v), len(set(v))) for k, v in want.items()}
    orders = audience._orders(["day", *audience.DIMENSIONS])
    assert len(orders) == 6 and sum(len(lengths) for _, lengths in orders) == 16
    assert "Expand" not in cube._jdf.queryExecution().optimizedPlan().toString()
