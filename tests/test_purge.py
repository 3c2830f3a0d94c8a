"""Appends and purges of the recent-click table, also when the job is stopped at any point."""

import os
from datetime import datetime, timezone

import duckdb
import pytest

from newsloom.plans.purge import RecentClickStore, daily_click_purge
from newsloom.sinks.store import VersionedTable

SCHEMA = "tenant_id string, user_id string, updated timestamp"


def table(spark, root):
    """Invented rows: one exactly on a cutoff, one older than every cutoff, a repeated one, one after the last run."""
    day = lambda d, h=0, s=0: datetime(2025, 3, d, h, 0, s, tzinfo=timezone.utc)
    rows = [("a", "edge", day(3)), ("a", "old", day(1, 5)), ("a", "x", day(3, 1)), ("a", "x", day(3, 1)), ("b", "y", day(4, 0, 1)),
            ("a", "late", day(10, 1)), ("b", "z", day(9, 23))]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/recent_clicks.parquet")
    return root


def stored_users(store):
    """Every reader named in any file below the table, whatever its name."""
    files = [os.path.join(d, f) for d, _, names in os.walk(f"{store}/rows") for f in names if f.endswith(".parquet")]
    return sorted(r[0] for f in files for r in duckdb.sql(f"SELECT user_id FROM read_parquet('{f}', hive_partitioning=false)").fetchall())


def test_purged_rows_leave_storage(spark, workdir):
    root, store = table(spark, f"{workdir}/in"), f"{workdir}/store"
    run = lambda last: sorted(tuple(r)[:1] + (r.run_at.day,) + tuple(r)[2:] for r in daily_click_purge(spark, root, last=last, store=store).collect())
    assert run("2025-03-04T00:00:00") == [("a", 4, 4, 1, 3)] and stored_users(store) == ["edge", "x", "x"]
    assert run("2025-03-05T00:00:00")[-2:] == [("a", 5, 0, 0, 3), ("b", 5, 1, 0, 1)]
    assert "edge" in stored_users(store)  # exactly on the cutoff
    log = run("2025-03-10T00:00:00")
    assert stored_users(store) == ["z"] and ("a", 6, 0, 3, 0) in log and ("b", 10, 1, 0, 1) in log
    assert run("2025-03-10T00:00:00") == log and stored_users(store) == ["z"]


@pytest.mark.parametrize("step", ["rows", "log", "files"])
def test_stopped_runs_are_finished(spark, workdir, monkeypatch, step):
    """The job dies after each step of the third run and starts again."""
    root = table(spark, f"{workdir}/in")
    want = sorted(map(tuple, daily_click_purge(spark, root, store=f"{workdir}/whole").collect()))
    store, calls = f"{workdir}/stopped", []

    def dies_at_third(real):
        def call(*args, **kwargs):
            calls.append(1)
            if len(calls) == 3:
                raise KeyboardInterrupt
            return real(*args, **kwargs)
        return call

    with monkeypatch.context() as patch:
        if step == "rows":  # before the log is written
            patch.setattr(VersionedTable, "write", dies_at_third(VersionedTable.write))
        elif step == "log":  # after it, before slots are emptied
            patch.setattr(RecentClickStore, "empty_slots", dies_at_third(RecentClickStore.empty_slots))
        else:  # before anything of the run is stored
            patch.setattr(RecentClickStore, "slot_of", dies_at_third(RecentClickStore.slot_of))
        with pytest.raises(KeyboardInterrupt):
            daily_click_purge(spark, root, store=store)
    assert sorted(map(tuple, daily_click_purge(spark, root, store=store).collect())) == want
    assert stored_users(store) == ["z"]
