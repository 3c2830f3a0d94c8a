"""Versioned keyed tables: commit order, uncommitted versions, upserts and errors."""

import pytest

from builders import utc
from newsloom.sinks import exports
from newsloom.sinks.histories import HistoryTable
from newsloom.sinks.store import ChangeTable, MissingTableError, VersionedTable, replace_groups, upsert

SCHEMA = "tenant_id string, user_id string, history string"


def test_versions_commit_and_read_latest(spark, workdir):
    table = VersionedTable(spark, f"{workdir}/t")
    with pytest.raises(MissingTableError):
        table.read()
    v1 = table.write(spark.createDataFrame([("a", "1", "x")], SCHEMA))
    v2 = table.write(spark.createDataFrame([("a", "1", "y")], SCHEMA))
    assert v2 > v1
    fresh = VersionedTable(spark, f"{workdir}/t")
    assert [c["version"] for c in fresh.commits()] == [v1, v2]
    assert fresh.read().first()["history"] == "y"
    assert fresh.read(v1).first()["history"] == "x"


def test_uncommitted_version_is_never_read(spark, workdir):
    table = VersionedTable(spark, f"{workdir}/t")
    table.write(spark.createDataFrame([("a", "1", "x")], SCHEMA))
    spark.createDataFrame([("a", "1", "partial")], SCHEMA).write.parquet(f"{workdir}/t/data/9999999999-crashed")
    assert VersionedTable(spark, f"{workdir}/t").read().first()["history"] == "x"


def test_unreadable_version_raises(spark, workdir):
    table = VersionedTable(spark, f"{workdir}/t")
    version = table.write(spark.createDataFrame([("a", "1", "x")], SCHEMA))
    spark.createDataFrame([("not parquet",)], "value string").write.mode("overwrite").text(
        table.version_path(version))
    with pytest.raises(Exception):
        VersionedTable(spark, f"{workdir}/t").read().collect()


def test_upsert_keeps_other_keys_and_is_idempotent(spark):
    current = spark.createDataFrame([("a", "1", "x"), ("a", "2", "y"), ("b", "1", "z")], SCHEMA)
    updates = spark.createDataFrame([("a", "1", "new"), ("a", "3", "added")], SCHEMA)
    once = upsert(current, updates, ["tenant_id", "user_id"])
    twice = upsert(once, updates, ["tenant_id", "user_id"])
    want = {("a", "1", "new"), ("a", "2", "y"), ("b", "1", "z"), ("a", "3", "added")}
    assert {tuple(r) for r in once.collect()} == want
    assert sorted(tuple(r) for r in twice.collect()) == sorted(want)


def test_replace_groups(spark):
    current = spark.createDataFrame([("a", "1", "x"), ("a", "2", "y"), ("b", "1", "z")], SCHEMA)
    updates = spark.createDataFrame([("a", "9", "n")], SCHEMA)
    got = {tuple(r) for r in replace_groups(current, updates, ["tenant_id"]).collect()}
    assert got == {("a", "9", "n"), ("b", "1", "z")}


def test_partitioned_versions_share_untouched_partitions(spark, workdir):
    from newsloom.sinks.store import PartitionedTable

    schema = "part string, key string, value int"
    table = PartitionedTable(spark, f"{workdir}/p", "part")
    first = table.write(spark.createDataFrame([("a", "k1", 1), ("b", "k1", 2), ("b", "k2", 3)], schema))
    second = table.write(spark.createDataFrame([("b", "k1", 20), ("c", "k1", 4)], schema))
    assert table.manifest() == {"a": first, "b": second, "c": second}
    assert sorted(tuple(r) for r in table.read().collect()) == [("a", "k1", 1), ("b", "k1", 20), ("c", "k1", 4)]
    table.write(spark.createDataFrame([], schema), drop=["a"])
    fresh = PartitionedTable(spark, f"{workdir}/p", "part")
    assert sorted(tuple(r) for r in fresh.read().collect()) == [("b", "k1", 20), ("c", "k1", 4)]
    assert sorted(tuple(r) for r in fresh.read(first).collect()) == [("a", "k1", 1), ("b", "k1", 2), ("b", "k2", 3)]


def test_change_table_stores_changed_records_only(spark, workdir):
    table = ChangeTable(spark, f"{workdir}/c", ["tenant_id", "user_id"], most=2)
    first = table.write(spark.createDataFrame([("a", "1", "x"), ("a", "2", "y")], SCHEMA))
    second = table.write(spark.createDataFrame([("a", "1", None), ("b", "1", "z")], SCHEMA))
    assert spark.read.parquet(table.version_path(second)).count() == 2
    want = {("a", "1", None), ("a", "2", "y"), ("b", "1", "z")}
    assert {tuple(r) for r in table.read().collect()} == want
    only = spark.createDataFrame([("a",)], "tenant_id string")
    assert {tuple(r) for r in table.read(only=only).collect()} == {r for r in want if r[0] == "a"}
    for value in "pq":
        last = table.write(spark.createDataFrame([("b", "1", value)], SCHEMA))
    fresh = ChangeTable(spark, f"{workdir}/c", ["tenant_id", "user_id"])
    assert {tuple(r) for r in fresh.read().collect()} == {("a", "1", None), ("a", "2", "y"), ("b", "1", "q")}
    assert fresh.read(first).count() == 2 and spark.read.parquet(fresh.version_path(last)).count() == 3


def test_count_snapshots(spark, workdir):
    """An unpublished snapshot is never the latest one, and earlier ones stay readable."""
    counts = lambda n: spark.createDataFrame([("a", "5", n)], "tenant_id string, article_id string, clicks long").coalesce(1)
    first, second = (exports.write_count_snapshot(counts(n), workdir) for n in (1, 2))
    counts(3).write.option("header", "true").csv(f"{workdir}/data/9999999999-crashed")
    assert [tuple(r) for r in exports.read_latest_counts(spark, workdir).collect()] == [("a", "5", 2, second)]
    assert exports.count_snapshots(spark, workdir).read(first).first()["clicks"] == 1
    files = exports.read_count_files(spark, workdir).collect()
    assert [r.content.split() for r in files] == [["tenant_id,article_id,clicks", "a,5,2"]] and second in files[0].path


def test_history_table_stores_clicks_and_returns_whole_records(spark, workdir):
    """Runs store clicked articles only; a table that stores whole records more often gives the same histories."""
    record = "tenant_id string, user_id string, history string, updated_at timestamp, source string"
    click = "tenant_id string, user_id string, article_id string, ts timestamp"
    seed = spark.createDataFrame([("a", "1", "5,6,5,,null,7", utc(2025, 3, 1), "old"), ("a", "2", "8,8", utc(2025, 3, 1), "old")], record)
    runs = [[("1", "6", 1), ("1", "9", 1), ("3", "4", 0)], [("1", "7", 5), ("3", "x,y", 4), ("3", "null", 4)], [("3", "x", 8), ("3", "2", 9)]]
    want = {("1", "7,6,9,5", 5, "history"), ("2", "8,8", 0, "old"), ("3", "2,x,y,4", 9, "history")}
    for most in (1, 24):
        table = HistoryTable(spark, f"{workdir}/{most}", most)
        table.write(seed)
        for i, rows in enumerate(runs):
            clicks = spark.createDataFrame([("a", user, article, utc(2025, 3, 2, hour)) for user, article, hour in rows], click)
            version = table.add_clicks(clicks, utc(2025, 3, 2, max(r[2] for r in rows)))
            if most == 24:
                added = spark.read.parquet(table.version_path(version))
                assert added.where("history is not null").count() == 0 and added.count() == len({r[0] for r in rows})
        got = HistoryTable(spark, f"{workdir}/{most}").read()
        assert {(r.user_id, r.history, r.updated_at.hour if r.source == "history" else 0, r.source) for r in got.collect()} == want
        assert got.columns == seed.columns
        only = spark.createDataFrame([("a", "3")], "tenant_id string, user_id string")
        assert [r.history for r in table.read(only=only).collect()] == ["2,x,y,4"]
