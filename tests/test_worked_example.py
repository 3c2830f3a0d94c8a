"""Ten clicks across New Year and a small feed, followed through every stage of the taste run.

All rows are invented for the test.
"""

import pytest

from builders import click_rows, feed_line, utc, write_tables
from newsloom.plans import clicklog, feeds, graph, taste

AS_OF = utc(2016, 1, 1, 1, 30)

CLICKS = [
    (utc(2015, 12, 31, 21, 59), 10, 3),
    (utc(2015, 12, 31, 22, 0), 10, 1),
    (utc(2015, 12, 31, 23, 10), 10, 2),
    (utc(2015, 12, 31, 23, 20), 20, 1),
    (utc(2016, 1, 1, 0, 5), 20, 1),
    (utc(2016, 1, 1, 0, 10), 30, 3),
    (utc(2016, 1, 1, 0, 20), 30, 4),
    (utc(2016, 1, 1, 0, 30), 30, 5),
    (utc(2016, 1, 1, 1, 0), 30, 2),
    (utc(2016, 1, 1, 1, 10), 40, 9),
]

FEED = [
    feed_line(1, "6", utc(2015, 12, 31), 1000),
    feed_line(1, "2,3,4,5", utc(2015, 12, 31), 2000),
    feed_line(2, "1,3,6", utc(2015, 12, 31, 12), 1000),
    feed_line(3, "1", utc(2015, 12, 31, 18), 1000),
    feed_line(4, "1", utc(2015, 12, 30, 1, 30), 1000),
    feed_line(5, "1", None, 1000),
    feed_line(6, "2", utc(2016, 1, 1), 1000),
    feed_line(7, "8", utc(2015, 12, 1), 1000),
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("example"))
    return write_tables(spark, folder, lines=click_rows(CLICKS),
                        feed=[("site", f"site/similar/feed-{i}.json", line) for i, line in enumerate(FEED)])


def lists_of(df):
    return {r["user_id"]: list(r["items"]) for r in df.collect()}


def test_counts(spark, root):
    counts = {r["article_id"]: r["clicks"] for r in clicklog.article_click_counts(spark, root, AS_OF, 4).collect()}
    assert counts == {"1": 3, "2": 2, "3": 1, "4": 1, "5": 1, "9": 1}


def test_active_articles(spark, root):
    active = {r["article_id"] for r in feeds.active_article_dates(spark, root, AS_OF, 4).collect()}
    assert active == {"1", "2", "3", "4", "5"}


def test_trending(spark, root):
    trend = feeds.trending_articles(spark, root, AS_OF, 4).orderBy("rank").collect()
    assert [r["article_id"] for r in trend] == ["1", "2", "3", "4"]
    assert [r["rank"] for r in trend] == [1, 2, 3, 4]


def test_history_orders_by_folder_hour(spark, root):
    merged = taste.merged_history(spark, root, AS_OF, 4).collect()
    by_user = {}
    for r in sorted(merged, key=lambda r: r["rank"]):
        by_user.setdefault(r["user_id"], []).append(r["article_id"])
    assert by_user == {"10": ["2", "1"], "20": ["1"], "30": ["2", "3", "4", "5"], "40": ["9"]}


def test_unread_candidates(spark, root):
    bags = {}
    for r in taste.unread_candidates(spark, root, AS_OF, 4).collect():
        bags.setdefault(r["user_id"], []).append(r["article_id"])
    assert {u: sorted(b) for u, b in bags.items()} == {
        "10": ["3", "3", "4", "5", "6"], "20": ["2", "3", "4", "5"], "30": ["1", "1", "1", "1", "6"]}


def test_ranked_and_backfilled(spark, root):
    assert lists_of(taste.recency_ranked_lists(spark, root, AS_OF, 4)) == {
        "10": ["3", "5"], "20": ["3", "2", "5"], "30": ["1"]}
    assert lists_of(taste.taste_recommendations(spark, root, AS_OF, 4)) == {
        "10": ["3", "5", "1", "2", "4"], "20": ["3", "2", "5", "1", "4"], "30": ["1", "2", "3", "4"]}


def test_graph(spark, root):
    assert graph.similarity_edges(spark, root).count() == 11
    components = {r["article_id"]: r["component"] for r in graph.article_components(spark, root).collect()}
    assert components == {"1": "1", "2": "1", "3": "1", "4": "1", "5": "1", "6": "1", "7": "7", "8": "7"}
