"""Test passages in training documents, found through a positional inverted index.

``build_index`` stores the postings of every word: one row for each few megabytes of documents,
with the distinct words in order and, for each, its places.  ``find_passages`` looks test phrases up
in it.  It begins with the places of each phrase's rarest word and keeps those at which the next
rarest word stands at its own distance, and so on, so common words are only looked up where rare ones
agree.  The index is split by documents, so a phrase is found inside one row and nothing is shuffled but
the matches.

Null or empty texts have no words and match nothing.  Repeated rows are matched each on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm.words import Words, read_words, slices
from newsloom.session import scratch_dir
from newsloom.sources.tables import load

INDEX = ("segment string, keys array<bigint>, n_words array<int>, terms binary, ends binary, places binary")
_PLACE = np.uint64(32)
#: Up to so many keys of texts are sent to every task.
_SENT_KEYS = 500_000


def build_index(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the postings of all words of ``docs`` to ``path`` and return the stored index.

    ``key`` names a whole-number column that is carried along; it need not be unique.
    """
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, n = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in slices(batch, "text"):
                words = read_words(part.column("text"))
                order = np.argsort(words.hashes, kind="stable")
                ordered = words.hashes[order]
                last = np.flatnonzero(np.append(ordered[1:] != ordered[:-1], True)) if len(ordered) else order
                yield pa.RecordBatch.from_pydict({
                    "segment": [f"{task}-{n}"],
                    "keys": pa.array([part.column("key").to_pylist()], pa.list_(pa.int64())),
                    "n_words": pa.array([words.counts()], pa.list_(pa.int32())),
                    "terms": [ordered[last].tobytes()],
                    "ends": [(last + 1).astype(np.uint32).tobytes()],
                    "places": [order.astype(np.uint32).tobytes()]})
                n += 1

    (docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
     .mapInArrow(segments, INDEX).write.parquet(path))
    return docs.sparkSession.read.schema(INDEX).parquet(path)


class Phrases:
    """Phrases of up to ``width`` words, cut from test items: every run of ``width`` words of an item.

    Each distinct phrase is kept once, with the items that hold it, so a passage shared by many items is
    searched for once.
    """

    def __init__(self, items: list[tuple[str, np.ndarray]], width: int):
        self.items = [name for name, _ in items]
        rows, lengths, owner = [], [], []
        for i, (_, hashes) in enumerate(items):
            size = min(width, len(hashes))
            runs = np.zeros((len(hashes) - size + 1, width), np.uint64)
            runs[:, :size] = np.lib.stride_tricks.sliding_window_view(hashes, size)
            rows.append(runs)
            lengths.append(np.full(len(runs), size))
            owner.append(np.full(len(runs), i))
        words, lengths, owner = map(np.concatenate, (rows, lengths, owner))
        whole = np.column_stack([words, lengths.astype(np.uint64)])
        _, once, number = np.unique(whole.view(np.dtype((np.void, whole.shape[1] * 8)))[:, 0],
                                    return_index=True, return_inverse=True)
        self.words, self.lengths = words[once], lengths[once]
        held = np.unique((number.astype(np.int64) << 32) | owner)
        self.owner = held & 0xFFFFFFFF
        self.first = np.searchsorted(held, np.arange(len(once) + 1) << 32)

    def holders(self, phrases: np.ndarray) -> list[str]:
        """The items that hold any of the phrases."""
        parts = [self.owner[self.first[p]:self.first[p + 1]] for p in np.unique(phrases)]
        return [self.items[i] for i in np.unique(np.concatenate(parts))]

    def search(self, terms: np.ndarray, ends: np.ndarray, places: np.ndarray, first: np.ndarray,
               slack: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Phrase numbers and start places, every match once.  See ``find_passages`` for ``slack``."""
        asked, slot = np.unique(self.words, return_inverse=True)
        slot = slot.reshape(self.words.shape)
        at = np.minimum(np.searchsorted(terms, asked), len(terms) - 1)
        found = terms[at] == asked
        begin = np.where(at > 0, ends[at - 1], 0)
        count = np.where(found, ends[at] - begin, 0)
        used = np.arange(self.words.shape[1]) < self.lengths[:, None]
        rarity = np.where(used, count[slot], np.iinfo(np.int64).max)
        alive = np.flatnonzero(rarity.min(axis=1) > 0)
        order = np.argsort(rarity[alive], axis=1, kind="stable")
        # The lists of all words asked for, as one sorted array of (word, place).
        lists = [places[b:b + c] for b, c in zip(begin, count)]
        postings = np.concatenate([(np.uint64(i) << _PLACE) | x.astype(np.uint64) for i, x in enumerate(lists)])
        offset = np.cumsum(count) - count
        rarest = slot[alive, order[:, 0]]
        n = count[rarest]
        row = np.repeat(np.arange(len(alive)), n)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        place = (postings[np.repeat(offset[rarest], n) + nth] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        start = place - order[row, 0]
        text = np.searchsorted(first, place, "right") - 1
        length = self.lengths[alive[row]]
        keep = (start >= first[text] - slack) & (start + length <= first[text + 1] + slack)
        row, start, text = row[keep], start[keep], text[keep]
        for step in range(1, self.words.shape[1]):
            if not len(row):
                break
            column = order[row, step]
            wanted = start + column
            low = np.maximum(wanted - slack, first[text])
            high = np.minimum(wanted + slack, first[text + 1] - 1)
            word = slot[alive[row], column].astype(np.uint64) << _PLACE
            near = np.searchsorted(postings, word | low.astype(np.uint64))
            hit = (near < len(postings)) & (low <= high)
            hit &= postings[np.minimum(near, len(postings) - 1)] <= (word | np.maximum(high, 0).astype(np.uint64))
            keep = hit | (step >= self.lengths[alive[row]])
            row, start, text = row[keep], start[keep], text[keep]
        return alive[row], start


def _item_blocks(items: DataFrame, key: str, text: str, most: int) -> Iterator[list[tuple[str, np.ndarray]]]:
    """Test items as word hashes, in blocks of about ``most`` words; the items are read one partition at a time."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = read_words(part.column("text"))
                runs = [words.hashes[a:b].tobytes() for a, b in zip(words.first, words.first[1:])]
                yield pa.RecordBatch.from_arrays([part.column("item"), pa.array(runs, pa.binary())], ["item", "words"])

    rows = (items.select(F.coalesce(F.col(key).cast("string"), F.lit("")).alias("item"), F.col(text).alias("text"))
            .mapInArrow(hashed, "item string, words binary").where(F.length("words") > 0))
    block, size = [], 0
    for row in rows.toLocalIterator():
        block.append((row.item, np.frombuffer(bytes(row.words), np.uint64)))
        size += len(block[-1][1])
        if size >= most:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_passages(index: DataFrame, items: DataFrame, item_key: str = "item_id", item_text: str = "text",
                  width: int = 10, slack: int = 0, block_words: int = 1_000_000) -> DataFrame:
    """Documents that hold a run of ``width`` consecutive words of a test item.

    Returns ``segment, row`` (the document's place in the index), ``item_ids`` and ``spans``, the
    matched word ranges (``low``, and ``high`` past the end).  A shorter item is one run.  With
    ``slack`` above 0, a run also matches where each word stands within that many words of its place,
    counted from the rarest one.  Items are searched for in blocks of ``block_words``; each block is
    sent to every task once, so its size is bounded whatever the number of items.  A document can have
    one row for each block.
    """
    spark = index.sparkSession
    out = "segment string, row int, item_ids array<string>, spans array<struct<low: int, high: int>>"
    found = []
    for block in _item_blocks(items, item_key, item_text, block_words):
        shared = spark.sparkContext.broadcast(Phrases(block, width))

        def matches(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            phrases = shared.value
            for batch in batches:
                for part in batch.to_pylist():
                    if part["terms"]:
                        yield from _segment_matches(phrases, part, slack)

        found.append(index.mapInArrow(matches, out))
    if not found:
        return spark.createDataFrame([], out)
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def _segment_matches(phrases: Phrases, part: dict, slack: int) -> Iterator[pa.RecordBatch]:
    first = np.concatenate([[0], np.cumsum(part["n_words"])])
    phrase, start = phrases.search(np.frombuffer(part["terms"], np.uint64),
                                   np.frombuffer(part["ends"], np.uint32).astype(np.int64),
                                   np.frombuffer(part["places"], np.uint32), first, slack)
    if not len(phrase):
        return
    text = np.searchsorted(first, np.maximum(start, 0), "right") - 1
    order = np.lexsort((start, text))
    phrase, start, text = phrase[order], start[order], text[order]
    cuts = np.flatnonzero(np.diff(text)) + 1
    rows, items, spans = [], [], []
    for a, b in zip(np.append(0, cuts), np.append(cuts, len(text))):
        low = np.maximum(start[a:b] - first[text[a]], 0)
        high = np.minimum(start[a:b] + phrases.lengths[phrase[a:b]], first[text[a] + 1]) - first[text[a]]
        reach = np.maximum.accumulate(high)
        new = np.append(True, low[1:] > reach[:-1])
        rows.append(text[a])
        items.append(phrases.holders(phrase[a:b]))
        spans.append([{"low": int(x), "high": int(y)}
                      for x, y in zip(low[new], reach[np.append(np.flatnonzero(new)[1:] - 1, b - a - 1)])])
    span = pa.list_(pa.struct([("low", pa.int32()), ("high", pa.int32())]))
    yield pa.RecordBatch.from_arrays(
        [pa.array([part["segment"]] * len(rows)), pa.array(rows, pa.int32()),
         pa.array(items, pa.list_(pa.string())), pa.array(spans, span)],
        ["segment", "row", "item_ids", "spans"])


def _covered(spans: F.Column) -> F.Column:
    """Number of words inside any of the ranges."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach"))
    return F.aggregate(
        F.array_sort(spans), start,
        lambda seen, s: F.struct((seen.n + F.greatest(s.high - F.greatest(s.low, seen.reach), F.lit(0))).alias("n"),
                                 F.greatest(seen.reach, s.high).alias("reach")),
        lambda seen: seen.n.cast("bigint"))


def contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                  width: int = 10) -> DataFrame:
    """One row for each document: ``key, n_words, n_hit, item_ids`` (sorted as strings).

    A word is hit if it lies in any run of ``width`` test words.  The index is written below the
    session's checkpoint folder.
    """
    index = build_index(docs, scratch_dir(docs.sparkSession, "postings"), key, text)
    found = (find_passages(index, items, width=width).groupBy("segment", "row")
             .agg(_covered(F.flatten(F.collect_list("spans"))).alias("n_hit"),
                  F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids")))
    rows = index.select("segment", F.posexplode(F.arrays_zip("keys", "n_words")).alias("row", "doc"))
    return (rows.join(found, ["segment", "row"], "left")
            .select(F.col("doc.keys").alias(key), F.col("doc.n_words").cast("bigint").alias("n_words"),
                    F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))


def without_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", width: int = 10) -> DataFrame:
    """The documents that hold no run of ``width`` words of a test item, with all their columns.

    Whether a document goes depends on its text alone, so equal texts share their fate.  The keys of texts with a
    hit are stored first; unless there are very many, the documents are then read where they lie, without a shuffle.
    """
    marked, path = docs.withColumn("__text_key", F.xxhash64(text)), scratch_dir(docs.sparkSession, "hit-texts")
    (contamination(marked.select("__text_key", text), items, "__text_key", text, width)
     .where("n_hit > 0").select("__text_key").distinct().write.parquet(path))
    hit = docs.sparkSession.read.parquet(path)
    if hit.count() <= _SENT_KEYS:
        hit = F.broadcast(hit)
    return marked.join(hit, "__text_key", "left_anti").select(*docs.columns)


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats ten or more consecutive words of a benchmark item, and of which."""
    found = contamination(load(spark, root, "documents"), load(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
