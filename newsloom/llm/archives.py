"""Web pages in WARC files with a two-level capture index.

``write_archives`` writes one record for each page; pages with the same long payload are stored once,
and the others become revisit records that refer to it.  ``build_index`` reads the archives and sorts
the captures by URL key, the host reversed (``org,example,www)/path``), into compressed blocks.  A
small directory holds the first key of every block.  ``read_captures`` finds the block of a key by
binary search in the directory, the capture by binary search in the block, and then cuts the record's
byte range out of its archive.

The number of directory entries is bounded: blocks grow with the number of captures.  Keys longer than
200 characters end in a checksum, so the size of the directory is bounded as well.  Null payloads are
empty; null URLs are stored as an empty target.  Rows with the same id and URL have a record each.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from hashlib import sha1
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.session import scratch_dir
from newsloom.sources.tables import load

HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = "key string, archive string, low bigint, size bigint"
BLOCK = "block bigint, first string, n int, lines binary"


def url_key(url: str | None, page: object) -> str:
    """Sort key of a capture: reversed host, path and query, then the page's id."""
    try:
        parts = urlsplit((url or "").strip())
        host, port = (parts.hostname or ""), (f":{parts.port}" if parts.port else "")
    except ValueError:  # not a URL: keep it as it is
        parts, host, port = None, "", ""
    key = f"{','.join(reversed(host.split('.')))}{port}){parts.path}?{parts.query}" if parts else f"){url}"
    key = "".join(c if c > " " else "%20" for c in key)
    if len(key) > 200:
        key = key[:160] + sha1(key.encode("utf-8", "replace")).hexdigest()
    return f"{key} {'' if page is None else page}"


def _small(table: DataFrame, rows: int, most: int = 500_000) -> DataFrame:
    return F.broadcast(table) if rows <= most else table


def write_archives(pages: DataFrame, path: str, captured: str = "2025-01-01T00:00:00Z", least: int = 1000,
                   records: int = 2000) -> None:
    """Write ``pages`` (``page_id, url, html``) as WARC files of at most ``records`` records below ``path``.

    Of pages with equal payloads of ``least`` bytes or more, the one with the greatest id is stored.
    """
    spark = pages.sparkSession
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"),
                        html.alias("html"), F.sha1(html.cast("binary")).alias("digest"),
                        F.octet_length(html).alias("bytes"))
    shared = scratch_dir(spark, "shared-payloads")
    (rows.where(F.col("bytes") >= least).groupBy("digest")
     .agg(F.max("page_id").alias("stored"), F.count(F.lit(1)).alias("n"))
     .where("n > 1 and stored is not null").select("digest", "stored").write.parquet(shared))
    stored = spark.read.parquet(shared)
    rows = rows.join(_small(stored, stored.count()), "digest", "left")
    revisit = F.col("stored").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("stored"))
    urn = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), urn(F.col("page_id")), F.lit(f"\r\nWARC-Date: {captured}\r\nWARC-Target-URI: "),
        F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20"), F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit("\r\nPayload-Length: "), F.col("bytes").cast("string"),
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {PROFILE}\r\nWARC-Refers-To: "), urn(F.col("stored"))))
        .otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.when(revisit, 0).otherwise(F.col("bytes")) + len(HTTP)).cast("string"),
        F.lit("\r\n\r\n" + HTTP), F.when(revisit, "").otherwise(F.col("html")), F.lit("\r\n"))
    # The line separator is the last of the two line ends that close a record.
    rows.select(record.alias("value")).write.option("lineSep", "\r\n").option("maxRecordsPerFile", records).text(path)


def parse_record(data: bytes | memoryview, low: int = 0) -> tuple[dict[str, str], int, int]:
    """Headers of the record that begins at ``low``, and where its block begins and ends."""
    stop = data.find(b"\r\n\r\n", low)
    headers = dict(line.split(": ", 1) for line in data[low:stop].decode("utf-8", "replace").split("\r\n")[1:])
    return headers, stop + 4, stop + 4 + int(headers["Content-Length"])


def _page(urn: str | None) -> int | None:
    page = (urn or "")[10:-1]
    return int(page) if page else None


def _archives(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select(
        F.element_at(F.split("path", "/"), -1).alias("archive"), "content")


def build_index(spark: SparkSession, archives: str, path: str, entries: int = 100_000, lines: int = 3000) -> DataFrame:
    """Write the capture index of all archives to ``path``: sorted blocks of ``lines`` captures or more."""
    def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("archive").to_pylist(), batch.column("content")):
                data, low, rows = content.as_buffer().to_pybytes(), 0, []
                while low < len(data):
                    headers, _, end = parse_record(data, low)
                    rows.append((url_key(headers["WARC-Target-URI"], _page(headers["WARC-Record-ID"])), low, end - low))
                    low = end + 4
                keys, lows, sizes = zip(*rows) if rows else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.string()), pa.array([name] * len(rows), pa.string()), pa.array(lows, pa.int64()),
                     pa.array(sizes, pa.int64())], ["key", "archive", "low", "size"])

    found = scratch_dir(spark, "captures")
    _archives(spark, archives).mapInArrow(captures, CAPTURE).write.parquet(found)
    rows = spark.read.schema(CAPTURE).parquet(found)
    per_block = max(lines, -(-rows.count() // entries))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, n, held = TaskContext.get().partitionId(), 0, []

        def block() -> pa.RecordBatch:
            data = zlib.compress("\n".join(f"{k}\t{a}\t{low}\t{size}" for k, a, low, size in held[:per_block]).encode())
            return pa.RecordBatch.from_arrays(
                [pa.array([part << 32 | n]), pa.array([held[0][0]]), pa.array([len(held[:per_block])], pa.int32()),
                 pa.array([data])], ["block", "first", "n", "lines"])

        for batch in batches:
            held += zip(*(c.to_pylist() for c in batch.columns))
            while len(held) >= per_block:
                yield block()
                held, n = held[per_block:], n + 1
        if held:
            yield block()

    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", "archive", "low")
    ordered.mapInArrow(pack, BLOCK).write.parquet(path)
    return spark.read.schema(BLOCK).parquet(path)


def find_captures(index: DataFrame, wanted: DataFrame) -> DataFrame:
    """Archive, start and size of all captures of the pages ``wanted`` (``page_id, url``)."""
    spark = index.sparkSession
    directory = sorted((r.first, r.block) for r in index.select("first", "block").collect())
    shared = spark.sparkContext.broadcast(([x for x, _ in directory], [x for _, x in directory]))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts, numbers = shared.value
        for batch in batches:
            keys, blocks = [], []
            for url, page in zip(*(c.to_pylist() for c in batch.columns)):
                key = url_key(url, page)
                for i in range(max(0, bisect_left(firsts, key) - 1), bisect_right(firsts, key)):
                    keys.append(key)
                    blocks.append(numbers[i])
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(blocks, pa.int64())], ["key", "block"])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lines = [x.split("\t") for x in zlib.decompress(row["lines"]).decode().split("\n")]
                keys, found = [x[0] for x in lines], []
                for key in row["keys"]:
                    found += lines[bisect_left(keys, key):bisect_right(keys, key)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.string()),
                     pa.array([int(x[2]) for x in found], pa.int64()), pa.array([int(x[3]) for x in found], pa.int64())],
                    ["key", "archive", "low", "size"])

    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "%20").alias("url")
    asked = (wanted.select(url, F.col("page_id").cast("bigint")).mapInArrow(locate, "key string, block bigint")
             .groupBy("block").agg(F.collect_set("key").alias("keys")))
    return index.select("block", "lines").join(asked, "block").select("keys", "lines").mapInArrow(look_up, CAPTURE)


def read_captures(spark: SparkSession, archives: str, captures: DataFrame) -> DataFrame:
    """The records at the given places: ``page_id, payload_bytes, payload_digest, record_type, refers_to, payload``.

    ``payload`` is null for revisits; length and digest are always those of the full payload.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, ranges in zip(batch.column("content"), batch.column("ranges").to_pylist()):
                data = memoryview(content.as_buffer())
                yield _records([bytes(data[r["low"]:r["low"] + r["size"]]) for r in ranges])

    out = ("page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, "
           "payload string")
    path = scratch_dir(spark, "ranges")
    (captures.groupBy("archive").agg(F.collect_list(F.struct("low", "size")).alias("ranges"), F.count(F.lit(1)).alias("n"))
     .write.parquet(path))
    ranges = spark.read.parquet(path)
    ranges = _small(ranges, ranges.agg(F.sum("n")).first()[0] or 0).drop("n")
    return _archives(spark, archives).join(ranges, "archive").select("content", "ranges").mapInArrow(cut, out)


def _records(raw: list[bytes]) -> pa.RecordBatch:
    rows = []
    for data in raw:
        headers, low, _ = parse_record(data)
        revisit = headers["WARC-Type"] == "revisit"
        payload = None if revisit else data[data.index(b"\r\n\r\n", low) + 4:]
        digest = headers["WARC-Payload-Digest"][5:]
        if payload is not None and sha1(payload).hexdigest() != digest:
            raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
        rows.append((_page(headers["WARC-Record-ID"]), int(headers["Payload-Length"]), digest, headers["WARC-Type"],
                     _page(headers.get("WARC-Refers-To")), payload))
    columns = list(zip(*rows)) if rows else [()] * 6
    types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, types)],
        ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, index the archives, and read every page's record back through the index."""
    pages, archives = load(spark, root, "pages"), scratch_dir(spark, "warc")
    write_archives(pages, archives)
    index = build_index(spark, archives, scratch_dir(spark, "capture-index"))
    return read_captures(spark, archives, find_captures(index, pages)).drop("payload")
