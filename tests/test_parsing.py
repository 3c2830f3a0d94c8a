"""Scans of odd click lines, feed objects, documents, cookies and list files (invented rows)."""

from datetime import datetime

from pyspark.sql import functions as F

from builders import LINE_SCHEMA, utc
from newsloom.functions.text import canonical_integer, url_decode_link, url_decode_text
from newsloom.sources import clicks as click_log
from newsloom.sources import feed
from newsloom.sources.stored import collaborative_lists

HOUR = utc(2025, 3, 9, 22)


def _lines(spark, *texts):
    return spark.createDataFrame([("site", HOUR, "site/f.csv", t) for t in texts], LINE_SCHEMA)


def test_click_lines_split_into_clicks_and_rejects(spark):
    lines = _lines(spark, "1,101,7,phone", '"1","102","7"', "1,103", "", "   ", "\r", ",,,,", "null",
                   '1,"10,4",8', "1,007,9\r", '﻿#partial', '1,"",5', '1,\\",5')
    clicks, rejects = click_log.click_pairs(lines)
    got = sorted((r["article_id"], r["user_id"]) for r in clicks.collect())
    assert got == [("007", "9"), ("10,4", "8"), ("101", "7"), ("102", "7")]
    reasons = sorted((r["line"], r["reason"]) for r in rejects.collect())
    assert reasons == sorted([("1,103", "short"), ("", "blank"), ("   ", "blank"), ("\r", "blank"),
                              (",,,,", "missing_id"), ("null", "short"), ("﻿#partial", "short"),
                              ('1,"",5', "missing_id"), ('1,\\",5', "missing_id")])
    assert clicks.count() + rejects.count() == lines.count()


def test_parsed_fields_keep_values_verbatim(spark):
    row = click_log.parsed_log(_lines(spark, ' 1,"Rivermouth, East",x,,' + ",".join("abcdefghijk"))).first()
    assert row["visited_date"] == " 1"
    assert row["article_id"] == "Rivermouth, East"
    assert row["device"] == ""
    assert row["tenant_field"] == "h"
    short = click_log.parsed_log(_lines(spark, "1,2")).first()
    assert short["user_id"] is None and short["tenant_field"] is None


def test_window_crosses_new_year(spark):
    rows = [("site", utc(2015, 12, 31, h), "k", "1,2,3") for h in (21, 22, 23)] + \
           [("site", utc(2016, 1, 1, h), "k", "1,2,3") for h in (0, 1, 2)]
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    kept = click_log.window_lines(lines, utc(2016, 1, 1, 1, 30), 4).collect()
    assert sorted(r["hour"].hour for r in kept) == [0, 1, 22, 23]


def test_feed_objects_repr_and_rejects(spark):
    rows = [
        ("t", "f1", "[{u'article': u'n5u', u'similarArticles': u'a,,b,a', u'createdDate': 1451520000000, "
                    "u'updatedDate': u'1451606400000'}, {u'similarArticles': u'x'}]"),
        ("t", "f2", 'junk{"article":"102","similarArticles":"","createdDate":"0"}zz{"article":"103"}{bad'),
        ("t", "f3", '{"article":"","similarArticles":"1"}{not json}'),
    ]
    lines = spark.createDataFrame(rows, "tenant_id string, file_key string, line string")
    versions, rejects = feed.parse_feed(lines)
    got = {r["article_id"]: r for r in versions.collect()}
    assert set(got) == {"n5u", "102", "103"}
    assert list(got["n5u"]["similar_ids"]) == ["a", "b", "a"]
    assert got["n5u"]["created_at"] == datetime(2015, 12, 31)
    assert got["n5u"]["updated_at"] == datetime(2016, 1, 1)
    assert got["102"]["created_at"] is None and list(got["102"]["similar_ids"]) == []
    assert got["103"]["updated_at"] is None
    assert sorted(r["object_text"] for r in rejects.collect()) == sorted(
        ["{u'similarArticles': u'x'}", '{"article":"","similarArticles":"1"}', "{not json}"])


def test_latest_version_rules(spark):
    rows = [("t", "f", '{"article":"a","similarArticles":"1","updatedDate":5}'),
            ("t", "f", '{"article":"a","similarArticles":"2","updatedDate":5}'),
            ("t", "f", '{"article":"a","similarArticles":"9"}'),
            ("t", "f", '{"article":"b","similarArticles":"1,2"}'),
            ("t", "f", '{"article":"b","similarArticles":"1"}')]
    versions, _ = feed.parse_feed(spark.createDataFrame(rows, "tenant_id string, file_key string, line string"))
    latest = {r["article_id"]: list(r["similar_ids"]) for r in feed.feed_summary(versions).collect()}
    assert latest == {"a": ["2"], "b": ["1", "2"]}


def test_strict_json_split(spark):
    rows = [("t", "f", """{"a":1}{'b': 2}junk{"c":{"d":1}{"e":"x"}{"trunc":""")]
    objects = feed.strict_json_objects(spark.createDataFrame(rows, "tenant_id string, file_key string, line string"))
    assert sorted(r["object"] for r in objects.collect()) == ['{"a":1}', '{"e":"x"}']


def test_url_decoding(spark):
    df = spark.createDataFrame([("a+b%20c",), ("%zz",), ("https%3A%2F%2Fx.example%2Fa%3Fq%3D1+2",), (None,)], "s string")
    got = df.select(url_decode_text(F.col("s")), url_decode_link(F.col("s"))).collect()
    assert [tuple(r) for r in got] == [("a b c", "a+b c"), (None, None),
                                       ("https://x.example/a?q=1 2", "https://x.example/a?q=1+2"), (None, None)]


def test_canonical_integers(spark):
    df = spark.createDataFrame([(v,) for v in ["0010000238", "000", "12a", "", "9223372036854775807",
                                               "9223372036854775808", "-5"]], "v string")
    got = [r[0] for r in df.select(canonical_integer(F.col("v"))).collect()]
    assert got == ["10000238", "0", None, None, "9223372036854775807", None, None]


def test_collaborative_list_files(spark):
    rows = [("t/collaborative/123", "t", "101,null,102,,101,"), ("t/collaborative/9", "t", "")]
    lists = collaborative_lists(spark.createDataFrame(rows, "file_key string, tenant_id string, body string"))
    assert {r["user_id"]: list(r["items"]) for r in lists.collect()} == {"123": ["101", "102", "101"], "9": []}
