"""Frequent phrases of each language whose words stand together more often than apart.

Texts are cut by prefix-free parsing: a chunk begins wherever a few words in a row have a hash that ends in
zeros, and runs on over the words that begin the next one.  Cuts follow the content, so copies and shared
passages give the same chunks, and a dictionary of distinct chunks with their frequencies stands for all
texts.  Phrases are counted inside distinct chunks only, weighted by frequency.  A phrase belongs to the chunk
in which it begins before the overlap, so each is counted once.

Phrases are counted by length.  One of ``n`` words can only be frequent if its first and its last ``n - 1`` words
are, so others are left out before anything is shuffled.  A bit table of fixed size holds hashes of the
frequent ones; where it errs, a phrase too many is counted, never one too few.

Null and empty texts have no words; documents without a language share the language ``und``.  Repeated rows count
as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsloom.llm.words import Words, mix, read_words, slices, text_bytes
from newsloom.session import scratch_dir
from newsloom.sources.tables import load

#: Marks that end a piece of text; no phrase reaches over them.
ENDS = np.isin(np.arange(256), [*b".,;:!?\n\v\f\r"])
INSIDE = ~ENDS & ~np.isin(np.arange(256), [*b" \t"])
_CAPITAL = np.arange(256) + 32 * ((np.arange(256) >= 65) & (np.arange(256) <= 90))
_GRAMS = "lang string, phrase string, n bigint"
_BITS = 26
_PART = 2 << 20


def _next_word(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word each."""
    return mix(hashes * np.uint64(0x9E3779B97F4A7C15) + words)


def _phrase_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of the ``width`` words from every word on; the last ones have none."""
    total = words[:max(0, len(words) - width + 1)]
    for i in range(1, width):
        total = _next_word(total, words[i:i + len(total)])
    return total


def _chunks(column: pa.Array, overlap: int, bits: int) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Number of the text, whether it is the text's last one, and words of every chunk.

    Words are separated by one blank, or by a line end between pieces of text.
    """
    words = read_words(column, INSIDE)
    count, first = len(words.hashes), words.first
    if not count:
        return np.empty(0, np.int64), np.empty(0, bool), []
    data, _ = text_bytes(column)
    sizes = words.stops - words.starts
    stops = np.cumsum(sizes + 1) - 1
    gap = np.zeros(int(stops[-1]) + 1, bool)
    gap[stops] = True
    clean = np.empty(len(gap), np.uint8)
    clean[~gap] = _CAPITAL[data[INSIDE[data]]]
    piece = np.searchsorted(np.flatnonzero(ENDS[data]), words.starts)
    clean[stops] = np.where(np.append(piece[1:] != piece[:-1], True), 10, 32)

    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    window = _phrase_hashes(words.hashes, overlap)
    hit = np.flatnonzero(window & np.uint64((1 << bits) - 1) == 0)
    hit = hit[hit + overlap <= first[text[hit] + 1]]
    begin = np.union1d(first[:-1][np.diff(first) > 0], hit)
    last = np.append(text[begin[1:]] != text[begin[:-1]], True)
    end = np.where(last, first[text[begin] + 1], np.append(begin[1:], 0) + overlap)
    raw, low, high = clean.tobytes(), stops[begin] - sizes[begin], stops[end - 1]
    return text[begin], last, [raw[a:b] for a, b in zip(low.tolist(), high.tolist())]


def chunk_dictionary(docs: DataFrame, path: str, text: str = "text", lang: str = "lang", overlap: int = 3,
                     bits: int = 5) -> DataFrame:
    """Write distinct chunks to ``path`` and return them: ``lang, last, chunk, n``.

    A chunk has about ``2 ** bits`` words and ends with the ``overlap`` words that begin the next one.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", _PART):
                owner, last, found = _chunks(part.column("text"), overlap, bits)
                yield pa.RecordBatch.from_arrays(
                    [part.column("lang").take(pa.array(owner)), pa.array(last), pa.array(found, pa.string())],
                    ["lang", "last", "chunk"])

    (docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
     .mapInArrow(parse, "lang string, last boolean, chunk string")
     .groupBy("lang", "last", "chunk").agg(F.count(F.lit(1)).alias("n")).write.parquet(path))
    return docs.sparkSession.read.parquet(path)


def _languages(column: pa.Array) -> np.ndarray:
    """A hash for the language of every row."""
    code, names = pd.factorize(column.to_pandas())
    return read_words(pa.array(names, pa.string()), np.ones(256, bool)).hashes[code] if len(names) else np.empty(0, np.uint64)


def _read(column: pa.Array) -> Words:
    return read_words(column, ~np.isin(np.arange(256), [10, 32]))


def _hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes >> np.uint64(64 - _BITS)
    return (bits[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def _bit_table(phrases: DataFrame, width: int) -> np.ndarray:
    """One bit for every possible end of a hash, set for those of the given phrases of ``width`` words."""
    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                words = _read(batch.column("phrase"))
                at = mix(_phrase_hashes(words.hashes, width)[words.first[:-1]] + _languages(batch.column("lang"))) \
                    >> np.uint64(64 - _BITS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((at >> np.uint64(6)).astype(np.int64)),
                     pa.array((np.uint64(1) << (at & np.uint64(63))).view(np.int64))], ["slot", "bits"])

    table = np.zeros(1 << (_BITS - 6), np.uint64)
    found = (phrases.select("lang", "phrase").mapInArrow(bits, "slot bigint, bits bigint")
             .groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow())
    table[found.column("slot").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return table


def _count(dictionary: DataFrame, width: int, overlap: int, frequent: np.ndarray | None) -> DataFrame:
    """``lang, phrase, n`` of all phrases of ``width`` words whose shorter parts are in the table ``frequent``.

    With ``width`` 1, a row with a null phrase has the number of all words of the language.
    """
    shared = dictionary.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "chunk", _PART):
                words = _read(part.column("chunk"))
                data, _ = text_bytes(part.column("chunk"))
                chunk = np.repeat(np.arange(part.num_rows), words.counts())
                own = np.arange(len(chunk)) < (words.first[1:] - np.where(part.column("last"), 0, overlap))[chunk]
                # The last word of each piece of text, and so how many words are left from every word on.
                closing = np.append(data, 10)[words.stops] == 10
                closing[words.first[1:] - 1] = True
                left = np.flatnonzero(closing)
                left = left[np.searchsorted(left, np.arange(len(chunk)))] - np.arange(len(chunk)) + 1
                at = np.flatnonzero(own & (left >= width))
                lang = _languages(part.column("lang"))[chunk]
                if width > 1:
                    shorter = _phrase_hashes(words.hashes, width - 1)
                    at = at[_hold(shared.value, mix(shorter[at] + lang[at]))]
                    at = at[_hold(shared.value, mix(shorter[at + 1] + lang[at]))]
                code, different = pd.factorize(mix(_phrase_hashes(words.hashes, width)[at] + lang[at]))
                weight = part.column("n").to_numpy()[chunk[at]]
                total = np.zeros(len(different), np.int64)
                np.add.at(total, code, weight)
                one = np.empty(len(different), np.int64)
                one[code] = at
                raw = data.tobytes()
                text = [raw[a:b] for a, b in zip(words.starts[one].tolist(), words.stops[one + width - 1].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("lang").take(pa.array(chunk[one])), pa.array(text, pa.string()), pa.array(total)],
                    ["lang", "phrase", "n"])
                if width == 1:
                    code, names = pd.factorize(part.column("lang").take(pa.array(chunk[at])).to_pandas())
                    total = np.zeros(len(names), np.int64)
                    np.add.at(total, code, weight)
                    yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.nulls(len(names), pa.string()),
                                                      pa.array(total)], ["lang", "phrase", "n"])

    return dictionary.mapInArrow(count, _GRAMS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, longest: int = 4) -> DataFrame:
    """``width, lang, phrase, n`` of all phrases of up to ``longest`` words that occur ``least`` times in a language.

    A row with a null phrase has the number of all words of a language.
    """
    spark, overlap = docs.sparkSession, longest - 1
    dictionary = chunk_dictionary(docs, scratch_dir(spark, "chunks"), text, lang, overlap)
    path, frequent = scratch_dir(spark, "phrases"), None
    for width in range(1, longest + 1):
        own = f"{path}/width={width}"
        _count(dictionary, width, overlap, frequent).where((F.col("n") >= least) | F.col("phrase").isNull()).write.parquet(own)
        if width < longest:
            frequent = _bit_table(spark.read.schema(_GRAMS).parquet(own).where("phrase is not null"), width)
    return spark.read.schema(f"{_GRAMS}, width int").parquet(path)


def _parts(words: Column, width: Column, low: int) -> Column:
    """All shorter phrases of ``low`` words or more within a phrase."""
    sizes = F.sequence(F.lit(low), width - 1)
    return F.flatten(F.transform(sizes, lambda n: F.transform(
        F.sequence(F.lit(1), width - n + 1), lambda at: F.array_join(F.slice(words, at, n), " "))))


def collocations(phrases: DataFrame, most: int = 2000, covered: tuple[int, int] = (4, 5)) -> DataFrame:
    """The ``most`` best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``phrases`` is the result of ``frequent_phrases``.  A phrase is cut in two where its parts explain it best:
    the score is two million times its frequency ``a``, divided by the sum of those of its parts, ``l`` and ``r``.  Phrases
    are left out if a longer one holds them and is at least ``covered`` (four fifths) as frequent.
    """
    known = phrases.where("phrase is not null")
    words = F.split("phrase", " ")
    candidates = known.where("width > 1").select("lang", "phrase", "width", F.col("n").alias("a"), words.alias("words"))
    cut = F.transform(F.sequence(F.lit(1), F.col("width") - 1), lambda k: F.struct(
        k.alias("k"), F.array_join(F.slice("words", F.lit(1), k), " ").alias("left"),
        F.array_join(F.slice("words", k + 1, F.col("width") - k), " ").alias("right")))
    count_of = lambda name, n: known.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    # Decimals hold the products exactly, also beyond 64 bits.
    score = F.expr("cast(2000000 * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + cast(r as decimal(20, 0))) as bigint)")
    scored = (candidates.select("lang", "phrase", "a", F.inline(cut))
              .join(count_of("left", "l"), ["lang", "left"]).join(count_of("right", "r"), ["lang", "right"])
              .withColumn("score", score).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inner = (candidates.where("width > 2").select("lang", F.explode(_parts(F.col("words"), F.col("width"), 2)).alias("phrase"), "a")
             .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = (scored.join(inner, ["lang", "phrase"], "left")
            .where(F.coalesce(F.col("longer") * covered[1] < F.col("a") * covered[0], F.lit(True))))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    total = phrases.where("phrase is null").select("lang", "n")
    return (kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).join(total, "lang")
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words in the documents of each language."""
    return collocations(frequent_phrases(load(spark, root, "documents")))
