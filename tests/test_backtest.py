"""Past runs replayed in one job, compared with separate runs on the data known at each time."""

from datetime import timedelta

import numpy as np
import pytest

from builders import click_rows, feed_line, utc, write_tables
from newsloom.plans.backtest import Schedule, recommendation_backtest, taste_items
from newsloom.plans.feeds import trending_articles
from newsloom.plans.taste import taste_recommendations

RUNS = [utc(2025, 3, 5, h) for h in (3, 6, 9)]
SCHEDULE = Schedule(first="2025-03-05T03:00:00", last="2025-03-05T09:00:00")


@pytest.fixture(scope="module")
def tables():
    """Invented clicks of two sites over a day, a feed with old, new and undated articles, and stored lists."""
    rng = np.random.default_rng(8)
    start, articles = utc(2025, 3, 4, 20), [str(100 + i) for i in range(40)]
    clicks = [(t, start + timedelta(minutes=int(rng.integers(0, 17 * 60))), f"r{rng.integers(0, 12)}", str(rng.choice(articles)))
              for t in ("a", "b") for _ in range(150)]
    created = lambda i: None if i % 7 == 0 else start - timedelta(hours=int(6 * (i % 20)))
    feed = [(t, "k", feed_line(a, ",".join(rng.choice(articles, 4)), created(i), 5)) for t in ("a", "b") for i, a in enumerate(articles[:36])]
    history = [(t, f"r{i}", ",".join(rng.choice(articles, 3)), start + timedelta(hours=2 * i), "history") for t in ("a", "b") for i in range(10)]
    collab = [(f"a/collaborative/r{i}", "a", ",".join(rng.choice(articles, 15)) if i else "") for i in range(6)]
    return clicks, feed, history, collab


def lines(clicks):
    return [row for tenant in ("a", "b") for row in click_rows([c[1:] for c in clicks if c[0] == tenant], tenant)]


def reference(spark, folder, clicks, feed, history, collab):
    """The production jobs on tables cut off at every run, and outcomes counted in plain Python."""
    rows = set()
    hour = lambda ts: ts.replace(minute=0)
    for run in RUNS:
        past = [c for c in clicks if hour(c[1]) <= run]
        known = {(t, u): h.split(",") for t, u, h, at, _ in history if at <= run}
        read = {(t, u): [c[3] for c in past if c[:1] + c[2:3] == (t, u)] + known.get((t, u), []) for t, _, u, _ in past}
        stored = [(t, u, ",".join(items), run, "x") for (t, u), items in read.items()]
        root = write_tables(spark, f"{folder}/{run:%H}", lines(past), feed, stored, collab)
        lists = {"taste": {(r.tenant_id, r.user_id): set(r["items"]) for r in taste_recommendations(spark, root, run).collect()},
                 "collaborative": {(t, k.rsplit("/")[-1]): set(filter(None, b.split(","))) for k, t, b in collab}}
        top = {}
        for r in trending_articles(spark, root, run).collect():
            top.setdefault(r.tenant_id, set()).add(r.article_id)
        next_ = {(t, u, a) for t, ts, u, a in clicks if run < hour(ts) <= run + timedelta(hours=3)}
        lists["trending"] = {(t, u): top.get(t, set()) for t, u, _ in next_}
        for source, own in lists.items():
            for tenant in ("a", "b"):
                readers = {u for t, u, _ in next_ if t == tenant and own.get((t, u))}
                hits = {(u, a) for t, u, a in next_ if t == tenant and a in own.get((t, u), ())}
                if readers:
                    hit = len({u for u, _ in hits})
                    rows.add((tenant, run, source, len(readers), hit, len(hits), hit / len(readers)))
    return rows


def test_backtest_matches_separate_runs(spark, workdir, tables):
    got = recommendation_backtest(spark, write_tables(spark, f"{workdir}/all", lines(tables[0]), *tables[1:]), SCHEDULE)
    assert got.columns == ["tenant_id", "run_at", "source", "readers", "hit_readers", "hits", "hit_rate"]
    utc_row = lambda r: (r[0], r[1].astimezone(RUNS[0].tzinfo), *r[2:])
    rows = list(map(utc_row, got.collect()))
    want = reference(spark, workdir, *tables)
    assert set(rows) == want and len(rows) == len(want)
    assert any(r[2] == "taste" and r[5] for r in rows)


def test_candidates_are_found_once_for_all_runs(spark):
    """Invented clicks: one reader, asked in every run, whose only similar article is read between two of them."""
    at = lambda rows, columns: spark.createDataFrame(rows, columns)
    histories = at([("a", "r", "1", RUNS[0]), ("a", "r", "2", RUNS[2])], "tenant_id string, user_id string, article_id string, since timestamp")
    asked = at([("a", run, "r") for run in RUNS], "tenant_id string, run_at timestamp, user_id string")
    summary = at([("a", "1", None, ["2"]), ("a", "2", None, [])], "tenant_id string, article_id string, created_at timestamp, similar_ids array<string>")
    counts = at([("a", run, "2") for run in RUNS], "tenant_id string, run_at timestamp, article_id string")
    got = taste_items(histories, asked, summary, counts, counts.limit(0)).collect()
    assert [(r.run_at.astimezone(RUNS[0].tzinfo), r.article_id) for r in sorted(got)] == [(run, "2") for run in RUNS[:2]]
