"""Spelling variants: words one edit apart, grouped under the most frequent spelling.

Every word is a vector of letter counts.  Putting a letter in or taking one out changes the squared
distance of two vectors by one, replacing a letter by two at most.  So near words are found with matrix products:
the squared distances of a whole block of words to another one come out of their Gram matrix, and pairs at
most two apart are kept and compared letter by letter.

Only blocks that can hold near words meet.  Letters are dealt into a few classes of about equal frequency, and
a block holds the words with the same number of letters of each class.  One edit moves these numbers by one
step, which leads to a block of the same or the next length.  Large blocks are split, and each pair of
parts is compared in a step of its own, so neither a task's memory nor its work grows with a hot block.

Null and empty texts have no words.  Repeated rows count as often as they occur.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm.words import text_bytes
from newsloom.session import scratch_dir
from newsloom.sources.tables import load

#: Letters that words are made of.
RUN = r"[A-Za-zÀ-ÿ]+"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_COLUMNS = 32


def text_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, run``: every run of letters of every text, with A-Z as small letters."""
    return docs.select(F.col(key).alias("key"), F.explode(F.regexp_extract_all(text, F.lit(RUN), 0)).alias("run")) \
        .withColumn("run", F.translate("run", _CAPITALS, _SMALL))


def with_slips(runs: DataFrame, one_in: int = 97) -> DataFrame:
    """Take a letter out of one run in ``one_in``, chosen by a checksum of the key and the run."""
    check = F.crc32(F.concat(F.coalesce(F.col("key").cast("string"), F.lit("")), F.lit(":"), F.col("run")).cast("binary"))
    at = (F.col("check") % F.length("run")).cast("int")
    short = F.concat(F.substring(F.col("run"), F.lit(1), at), F.substring(F.col("run"), at + 2, F.length("run")))
    return (runs.withColumn("check", check)
            .select("key", F.when(F.col("check") % one_in == 0, short).otherwise(F.col("run")).alias("run")))


def word_counts(runs: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """``word, n`` of all words with enough letters that occur often enough."""
    return (runs.where(F.length("run") >= shortest).groupBy(F.col("run").alias("word"))
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least))


def letter_classes(words: DataFrame, classes: int = 6) -> list[str]:
    """Letters dealt into classes of about equal weight, the most frequent ones first."""
    letters = (words.select(F.explode(F.split("word", "")).alias("letter")).where("letter != ''")
               .groupBy("letter").count().collect())
    dealt, weight = [""] * classes, [0] * classes
    for r in sorted(letters, key=lambda r: (-r["count"], r.letter)):
        least = weight.index(min(weight))
        dealt[least] += r.letter
        weight[least] += r["count"]
    return dealt


def _steps(classes: int) -> list[list[int]]:
    """How one edit changes the numbers of letters by class; of two opposite changes only one is listed."""
    one = np.eye(classes, dtype=int)
    return ([[0] * classes] + [one[i].tolist() for i in range(classes)]
            + [(one[i] - one[j]).tolist() for i in range(classes) for j in range(i)])


def _blocks(words: DataFrame, classes: list[str], part: int) -> DataFrame:
    """Every word with the blocks that it is compared in: once as an owner, else as a visitor (``owner`` false).

    A word visits the blocks from which one edit leads to its own.  A block of more than ``part`` words is
    split; ``i`` and ``j`` name the parts of owners and visitors that meet.
    """
    length = F.length("word")
    weights = [1 << 6 * i for i in range(len(classes))]  # sixty letters of one class or more only make blocks larger
    number = sum((length - F.length(F.translate("word", c, ""))).cast("bigint") * w for c, w in zip(classes, weights) if c)
    path = scratch_dir(words.sparkSession, "word-blocks")  # computed once, not for every visit
    words.select("word", number.alias("block") if any(classes) else F.lit(0).cast("bigint").alias("block")).write.parquet(path)
    owners = words.sparkSession.read.parquet(path)
    sizes = owners.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / part).cast("int").alias("parts"))
    steps = [(sum(n * w for n, w in zip(step, weights)), any(step)) for step in _steps(len(classes))]
    visits = F.array(*[F.struct((F.col("block") - s).alias("block"), F.lit(both).alias("both")) for s, both in steps])
    visitors = owners.select("word", F.inline(visits))
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return (owners.withColumn("both", F.lit(False)).join(sizes, "block").withColumn("i", own).withColumn("j", every)
            .withColumn("owner", F.lit(True))
            .unionByName(visitors.join(sizes, "block").withColumn("j", own).withColumn("i", every)
                         .withColumn("owner", F.lit(False)))
            .select("block", "i", "j", "owner", "both", "word"))


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points below 256 of all words, as rows padded with zeros, and the words' lengths."""
    data, ends = text_bytes(words)
    lead = data == 0xC3
    codes = data + (np.append(False, lead[:-1]) * 64).astype(np.uint8)
    ends = ends - np.append(0, np.cumsum(lead))[ends]
    codes, sizes = codes[~lead], np.diff(ends)
    rows = np.zeros((len(sizes), int(sizes.max(initial=0))), np.uint8)
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = codes
    return rows, sizes


def _counts(rows: np.ndarray) -> np.ndarray:
    """Letter counts: a column for each of a-z; other letters share the rest, which never moves an edit further away."""
    column = np.where(rows >= 224, 26 + rows % 6, np.where(rows >= 192, 26 + rows % 5, (rows - 97) % 26))
    at = np.arange(len(rows))[:, None] * _COLUMNS + column
    return np.bincount(at[rows > 0], minlength=len(rows) * _COLUMNS).reshape(len(rows), _COLUMNS).astype(np.float32)


def _one_edit(a: np.ndarray, n: np.ndarray, b: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Whether the words ``a`` and ``b`` (rows of letters, lengths) differ by exactly one edit."""
    width = max(a.shape[1], b.shape[1]) + 1
    a, b = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))
    differ = a != b
    first = np.where(differ.any(1), differ.argmax(1), width)
    near = (n == m) & (differ.sum(1) == 1)
    for short, long, grown in ((a, b, m - n == 1), (b, a, n - m == 1)):
        after = np.arange(width - 1) >= first[:, None]
        near |= grown & ~((short[:, :-1] != long[:, 1:]) & after).any(1)
    return near


def near_pairs(own: pa.Array, others: pa.Array, step: int = 2048) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``own`` and ``others`` of all pairs of words that are exactly one edit apart."""
    (a, n), (b, m) = _letters(own), _letters(others)
    x, y = _counts(a), _counts(b)
    xx, yy = (x * x).sum(1), (y * y).sum(1)
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for low in range(0, len(b), step):
        squared = xx[:, None] + yy[None, low:low + step] - 2 * (x @ y[low:low + step].T)
        i, j = np.nonzero(squared < 2.5)
        for at in range(0, len(i), 1 << 18):
            p, q = i[at:at + (1 << 18)], j[at:at + (1 << 18)] + low
            near = _one_edit(a[p], n[p], b[q], m[q])
            found.append((p[near], q[near]))
    left, right = zip(*found)
    return np.concatenate(left), np.concatenate(right)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs of owners and visitors; rows come sorted by block, parts and owner (visitors last)."""
    own, at = None, None
    pending: list[pa.Array] = []

    def pairs(visitors: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        nonlocal own, pending
        if pending:
            own, pending = pa.concat_arrays(pending), []
        words = visitors.column("word")
        i, j = near_pairs(own, words)
        both = visitors.column("both").to_numpy(zero_copy_only=False)[j]
        left, right = own.take(pa.array(i)), words.take(pa.array(j))
        mask = pa.array(both)
        yield pa.RecordBatch.from_arrays(
            [pa.concat_arrays([left, right.filter(mask)]), pa.concat_arrays([right, left.filter(mask)])], ["word", "near"])

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("block", "i", "j", "owner")])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
        for low, high in zip(np.append(0, cuts).tolist(), np.append(cuts, batch.num_rows).tolist()):
            part, group = batch.slice(low, high - low), tuple(keys[:3, low])
            if keys[3, low]:
                if group != at:
                    own, at, pending = None, group, []
                pending.append(part.column("word"))
            elif group == at:
                yield from pairs(part)


def near_words(words: DataFrame, classes: int = 6, part: int = 4096) -> DataFrame:
    """``word, near``: all pairs of different words that are one inserted, deleted or replaced letter apart, both ways.

    ``words`` has a column ``word`` without repeats, made of the letters of ``RUN`` after A-Z became small letters.
    """
    placed = _blocks(words, letter_classes(words, classes), part)
    # Blocks without an owner have no size and are gone already.
    return (placed.repartition("block", "i", "j").sortWithinPartitions("block", "i", "j", F.desc("owner"))
            .mapInArrow(_compare, "word string, near string"))


def spelling_forms(counts: DataFrame, ratio: int = 2) -> DataFrame:
    """``word, n, n_near, form, form_n, root`` for every word of ``counts`` (``word, n``).

    ``form`` is the most frequent near word (ties: the smallest) if it is ``ratio`` times as frequent, and
    ``root`` is where following forms ends.  Each form is at least ``ratio`` times as frequent as the word before,
    so their number, and with it the number of rounds, is known from the largest count.
    """
    spark = counts.sparkSession
    near = near_words(counts.select("word"))
    other = counts.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    top = near.join(other, "near").groupBy("word", "near_n").agg(F.min("near").alias("near"), F.count(F.lit(1)).alias("k"))
    best = top.groupBy("word").agg(F.max_by("near", "near_n").alias("near"), F.max("near_n").alias("near_n"),
                                   F.sum("k").alias("n_near"))
    enough = F.col("near_n") >= ratio * F.col("n")
    path = scratch_dir(spark, "spelling-forms")
    (counts.join(best, "word", "left")
     .select("word", "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
             F.when(enough, F.col("near")).alias("form"), F.when(enough, F.col("near_n")).alias("form_n"))
     .write.parquet(path))
    forms = spark.read.parquet(path)
    most = forms.agg(F.max("n")).first()[0] or 1
    steps = math.log(most, ratio) + 1
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(2, steps)))):  # every round doubles the steps taken
        path = scratch_dir(spark, "spelling-roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        (roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")).write.parquet(path))
        roots = spark.read.parquet(path)
    return forms.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def document_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Words of all documents, some with a letter taken out, under their usual spelling."""
    counts, path = word_counts(with_slips(text_runs(load(spark, root, "documents")))), scratch_dir(spark, "word-counts")
    counts.write.parquet(path)
    return spelling_forms(spark.read.parquet(path)).select("word", "form", "root", "n", "n_near", "form_n")
