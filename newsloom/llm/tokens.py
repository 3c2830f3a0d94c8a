"""Token ids of documents in Parquet files that can be read in parts.

``write_tokens`` encodes whole texts with a tokenizer file and writes one row for each document, in
ascending order of its id: ``doc_id``, the ``part`` of the order it lies in, the number of ids before it
in that part, its own number of ids, and the ids as a list column.  The ids are dictionary-encoded
(two bytes each for a vocabulary of 50,000), the ascending numbers delta-encoded.  Row groups
and pages are small, and page indexes are written, so readers fetch the pages of the documents they
ask for and skip the ids when they only need lengths.

A null or empty text has the end id alone.  Rows with a null id come first; repeated rows each keep theirs.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsloom.llm.encoding import BLANK, MARK, PieceEncoder, WordTable, inner_bytes, latin_letters, load_tokenizer
from newsloom.llm.words import slices, text_bytes
from newsloom.session import scratch_dir
from newsloom.sources.tables import load

TOKENS = "doc_id bigint, part int, before bigint, n_tokens bigint, tokens array<int>"
PARQUET = {
    "parquet.writer.version": "v2",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(64 << 10),
    "parquet.page.row.count.limit": "1000",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#tokens.list.element": "true",
}


class TextEncoder:
    """Encodes texts piece by piece with a byte-level BPE tokenizer and remembers the pieces it has met.

    Texts are cut where such a tokenizer always splits them: before white space that follows something
    visible, between a letter and a mark or digit, and after a single line end.
    """

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.table = WordTable(PieceEncoder(self.tokenizer, " ?[A-Za-zÀ-ÖØ-öø-ÿ]+", "Ġ"))
        self.inside = inner_bytes(self.tokenizer)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each has."""
        data, ends = text_bytes(texts)
        if not len(data):
            return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
        letter, mark, blank = latin_letters(data), MARK[data], BLANK[data]
        visible = letter | mark
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = ((visible[:-1] & blank[1:]) | (letter[:-1] & mark[1:])) & ~self.inside[data[1:]]
        cut[2:-1] |= visible[:-2] & (data[1:-1] == 10) & visible[2:]
        cut[ends] = True
        starts = np.flatnonzero(cut)
        ids, sizes = self.table.words(data, starts[:-1], starts[1:])
        before = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        return ids, np.diff(before[np.searchsorted(starts, ends)])


_encoders: dict[str, TextEncoder] = {}


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Encode ``text`` with the tokenizer file ``tokenizer``, write the ids to ``path``, and return the stored rows."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        if tokenizer not in _encoders:
            _encoders[tokenizer] = TextEncoder(tokenizer)
        encoder, part, before = _encoders[tokenizer], TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in slices(batch, "text"):
                ids, sizes = encoder.encode(rows.column("text"))
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                ends = np.concatenate([[0], np.cumsum(sizes + 1)])
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("key"), pa.array(np.full(len(sizes), part, np.int32)), pa.array(before + ends[:-1]),
                     pa.array(np.diff(ends)), ids], ["doc_id", "part", "before", "n_tokens", "tokens"])
                before += int(ends[-1])

    ordered = (docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
               .repartitionByRange("key").sortWithinPartitions("key", F.xxhash64("text")))
    ordered.mapInArrow(encode, TOKENS).write.options(**PARQUET).parquet(path)
    return docs.sparkSession.read.schema(TOKENS).parquet(path)


def with_starts(stored: DataFrame) -> DataFrame:
    """Add ``start``, the number of ids in all documents before; reads lengths only, never ids."""
    totals = stored.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    shifts = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("shift"))
    return stored.join(F.broadcast(shifts), "part").withColumn("start", F.col("shift") + F.col("before")).drop("shift")


def read_tokens(spark: SparkSession, path: str, low: int, high: int) -> DataFrame:
    """Documents with ids from ``low`` to ``high``; only their pages are read."""
    return spark.read.schema(TOKENS).parquet(path).where(F.col("doc_id").between(low, high))


def token_checksums(stored: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and ``ids_crc32``, the checksum of each document's ids as 32-bit little-endian integers."""
    from pyspark.sql import types as T

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            ids, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(sums, pa.int64())],
                                             [*keep, "ids_crc32"])

    out = T.StructType([*(stored.schema[c] for c in keep), T.StructField("ids_crc32", T.LongType())])
    return stored.select(*keep, "tokens").mapInArrow(check, out)


def document_tokens(spark: SparkSession, root: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Where each document's token ids stand in the encoded corpus, how many there are, and their checksum.

    The tokenizer defaults to ``byte_bpe_50k.json`` in the folder named by TOKENIZER_DIR.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    stored = write_tokens(load(spark, root, "documents"), scratch_dir(spark, "tokens"), tokenizer, end_id)
    return token_checksums(with_starts(stored), ["doc_id", "start", "n_tokens"])
