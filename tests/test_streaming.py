"""Streaming jobs on small invented log files, including restarts from the checkpoint."""

import json
import os

import pytest
from pyspark.sql import functions as F

from newsloom.operators import documents as docs
from newsloom.sinks.store import PartitionedTable, VersionedTable
from newsloom.streaming.documents import (read_click_documents, read_search_index, stream_click_documents,
                                          stream_search_index)
from newsloom.streaming.sources import raw_log_stream
from newsloom.streaming.state import read_history, stream_history, stream_hourly_counts, stream_recent_clicks, stream_trending

# Invented log files: tenant/yyyy/MM/dd/HH/name -> lines.
FILES = {
    "site/2025/03/09/22/clicks-a.csv": ["1741557600000,101,7,phone", '"1","102","8"', "", "1,103"],
    "site/2025/03/09/23/clicks-b.csv": ["1741561200000,101,9,tablet,x,y,z,0,sport", "1741561200000,101,9"],
}
LATE = {"site/2025/03/07/01/clicks-c.csv": ["1741309200000,104,7"]}


def land(folder, files):
    for key, lines in files.items():
        path = os.path.join(folder, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as handle:
            handle.write("\n".join(lines) + "\n")


def test_raw_files_give_tenant_hour_and_key(spark, workdir):
    land(f"{workdir}/in", FILES)
    stream = raw_log_stream(spark, f"{workdir}/in")
    stream_click_documents(stream, f"{workdir}/out", f"{workdir}/ck")
    got = {r["file_key"]: json.loads(r["document"]) for r in read_click_documents(spark, f"{workdir}/out").collect()}
    assert set(got) == set(FILES)
    first = got["site/2025/03/09/22/clicks-a.csv"]["clicks"]
    assert first == [{"visitedDate": "1", "articleId": "102", "userId": "8"},
                     {"visitedDate": "1", "articleId": "103"},
                     {"visitedDate": "1741557600000", "articleId": "101", "userId": "7", "device": "phone"}]


def test_restarts_neither_lose_nor_repeat(spark, workdir):
    land(f"{workdir}/in", FILES)
    for _ in range(2):
        stream_search_index(raw_log_stream(spark, f"{workdir}/in", 1), f"{workdir}/out", f"{workdir}/ck")
    land(f"{workdir}/in", LATE)
    stream_search_index(raw_log_stream(spark, f"{workdir}/in", 1), f"{workdir}/out", f"{workdir}/ck")
    assert read_search_index(spark, f"{workdir}/out").count() == 6


def test_streamed_index_equals_one_batch(spark, workdir):
    """Ids don't depend on the order of arrival, and each document is a line of its own after its action line."""
    from newsloom.sinks.bulk import read_bulk_files, write_bulk_files
    from newsloom.sources.raw import raw_click_lines

    for part in (LATE, FILES):
        land(f"{workdir}/in", part)
        stream_search_index(raw_log_stream(spark, f"{workdir}/in", 1), f"{workdir}/out", f"{workdir}/ck", daily=True)
    write_bulk_files(docs.index_documents(raw_click_lines(spark, f"{workdir}/in"), daily=True), f"{workdir}/batch")
    streamed, batch = ({tuple(r) for r in read_bulk_files(spark, f"{workdir}/{x}").collect()} for x in ("out", "batch"))
    assert streamed == batch and len(batch) == 6 and len({r[1] for r in batch}) == 6
    lines = [x.value for x in spark.read.text(f"{workdir}/batch/index=clicks-2025.03.07").collect()]
    assert list(map(json.loads, lines)) == [
        {"index": {"_index": "clicks-2025.03.07", "_id": "site/2025/03/07/01/clicks-c.csv#1"}},
        {"visitedDate": "1741309200000", "articleId": "104", "userId": "7"}]


def test_trending_drops_sites_without_a_list(spark, workdir):
    """A site that only has clicks before the window of the newest hour keeps no rows, and old counts go."""
    dates = spark.createDataFrame([(t, a) for t in ("site", "old") for a in ("101", "104")], "tenant_id string, article_id string") \
        .withColumn("created_at", F.to_timestamp(F.lit("2025-03-08 00:00:00")))
    run = lambda: stream_trending(raw_log_stream(spark, f"{workdir}/in"), dates, f"{workdir}/store", f"{workdir}/ck")
    read = lambda: {(r.tenant_id, r.article_id, r.clicks) for r in VersionedTable(spark, f"{workdir}/store/trending").read().collect()}
    land(f"{workdir}/in", {"old/2025/03/09/10/clicks-z.csv": ["1,104,7"]})
    run()
    assert read() == {("old", "104", 1)}
    land(f"{workdir}/in", FILES)
    run()
    assert read() == {("site", "101", 3)}
    land(f"{workdir}/in", {"site/2025/03/09/23/clicks-y.csv": ["1,101,5"]})
    run()
    assert read() == {("site", "101", 4)}
    assert PartitionedTable(spark, f"{workdir}/store/counts", "hour").partitions() == ["2025-03-09 22:00:00", "2025-03-09 23:00:00"]


def test_running_counts_include_late_files(spark, workdir):
    land(f"{workdir}/in", FILES)
    stream_hourly_counts(raw_log_stream(spark, f"{workdir}/in", 1), f"{workdir}/counts", f"{workdir}/ck")
    land(f"{workdir}/in", LATE)
    stream_hourly_counts(raw_log_stream(spark, f"{workdir}/in", 1), f"{workdir}/counts", f"{workdir}/ck")
    got = {(r["hour"].day, r["hour"].hour, r["article_id"]): r["clicks"]
           for r in PartitionedTable(spark, f"{workdir}/counts", "hour").read().collect()}
    assert got == {(9, 22, "101"): 1, (9, 22, "102"): 1, (9, 23, "101"): 2, (7, 1, "104"): 1}


def test_recent_clicks_keep_two_days(spark, workdir):
    land(f"{workdir}/in", FILES)
    land(f"{workdir}/in", LATE)
    stream_recent_clicks(raw_log_stream(spark, f"{workdir}/in"), f"{workdir}/recent", f"{workdir}/ck")
    rows = PartitionedTable(spark, f"{workdir}/recent", "hour").read()
    assert rows.count() == 4
    assert rows.where(F.col("category") == "sport").count() == 1
    assert rows.where(F.col("category") == "None").count() == 3


def test_index_names_by_day(spark):
    lines = spark.createDataFrame([("s", None, "k", "1,2,3")], "tenant_id string, hour timestamp, file_key string, line string")
    lines = lines.withColumn("hour", F.to_timestamp(F.lit("2025-03-09 22:00:00")))
    assert docs.index_documents(lines, daily=True).first()["index"] == "clicks-2025.03.09"


def test_batch_scan_of_raw_hour_folders(spark, workdir):
    from newsloom.sources.clicks import click_pairs
    from newsloom.sources.raw import raw_click_lines

    land(f"{workdir}/in", FILES)
    land(f"{workdir}/in", LATE)
    window = raw_click_lines(spark, f"{workdir}/in", "2025-03-09T23:30:00", 4)
    assert window.count() == 6
    clicks, rejects = click_pairs(window)
    assert clicks.count() == 4 and rejects.count() == 2
    assert raw_click_lines(spark, f"{workdir}/in").count() == 7
    assert raw_click_lines(spark, f"{workdir}/in", "2025-03-01T00:00:00", 4).count() == 0


def test_raw_list_files(spark, workdir):
    from newsloom.sources.raw import raw_list_files
    from newsloom.sources.stored import collaborative_lists

    os.makedirs(f"{workdir}/lists")
    with open(f"{workdir}/lists/123", "w") as handle:
        handle.write("101,null,102")
    open(f"{workdir}/lists/456", "w").close()
    lists = collaborative_lists(raw_list_files(spark, f"{workdir}/lists", "site"))
    assert {r["user_id"]: list(r["items"]) for r in lists.collect()} == {"123": ["101", "102"], "456": []}


STORED = "tenant_id string, user_id string, history string, updated_at timestamp, source string"


@pytest.mark.parametrize("name", ["counts", "recent", "history"])
def test_replayed_batches_change_nothing(spark, workdir, name):
    """The job dies after a batch is stored and before the stream notes it as done; then it gets a new checkpoint."""
    stored = spark.createDataFrame([("site", "7", "55,101", None, "history")], STORED)
    table = lambda: PartitionedTable(spark, f"{workdir}/{name}", "hour").read()
    run, read = {
        "counts": (stream_hourly_counts, table),
        "recent": (stream_recent_clicks, table),
        "history": (lambda lines, store, ck: stream_history(lines, stored, store, ck),
                    lambda: read_history(spark, f"{workdir}/{name}").drop("updated_at")),
    }[name]
    rows = lambda: sorted(map(str, read().collect()))
    land(f"{workdir}/in", FILES)
    run(raw_log_stream(spark, f"{workdir}/in"), f"{workdir}/{name}", f"{workdir}/ck")
    before = rows()
    for file in ("0", ".0.crc"):
        os.remove(f"{workdir}/ck/commits/{file}")
    run(raw_log_stream(spark, f"{workdir}/in"), f"{workdir}/{name}", f"{workdir}/ck")
    assert rows() == before
    land(f"{workdir}/more", {"site/2025/03/09/21/clicks-d.csv": ["1741554000000,105,7"]})
    run(raw_log_stream(spark, f"{workdir}/more"), f"{workdir}/{name}", f"{workdir}/new-ck")
    assert "105" in str(rows()) and len(rows()) == len(before) + (name != "history")
