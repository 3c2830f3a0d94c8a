"""Documents that share most of their word n-grams, linked by a prefix-tree join.

Two documents link when the Jaccard similarity of their n-gram sets reaches a threshold.  The steps:

1. Equal sets are joined into one.  The n-grams of every set are dealt into parts by their hashes, a few more parts than
   two similar sets can differ in, so some parts of similar sets are equal (how many follows from their sizes).
2. Sets with an equal part, leaving out the smallest parts, form a cluster; all possible links lie inside clusters.
   Parts hold several n-grams, so sets that only share a phrase or common words hardly ever meet.
3. The sets of a cluster are stored in a prefix tree, commonest n-gram first, so near copies share long
   paths.  Each set walks down the tree; the overlap with a path is counted once for all sets below it, and
   a branch is cut when what remains of the set or of the branch cannot bring the overlap to the threshold,
   or when all sets below are linked with it already.
4. Links are joined into components.

A cluster too large for one task is cut into blocks, and each pair of blocks is joined in a task of its own,
so no link is lost.  Documents shorter than an n-gram have their whole word sequence as one; documents without words
have an empty set and link with nothing.  Repeated rows are equal sets.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsloom.llm.words import VISIBLE, mix, read_words, slices, with_text_columns
from newsloom.session import scratch_dir
from newsloom.sources.tables import load

#: Rows that are sent to every task at most: of a few numbers each, and of a single number where the other side has texts.
_SENT, _SENT_KEYS = 100_000, 500_000


def _ngrams(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams of some texts, and where each text's begin."""
    words = read_words(column, VISIBLE)
    first, hashes = words.first, np.append(words.hashes, np.zeros(width, np.uint64))
    n = len(words.hashes)
    total = np.zeros(n, np.uint64)
    for j in range(width):
        total = (total + hashes[j:j + n]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    counts = np.diff(first)
    short = np.flatnonzero((counts > 0) & (counts < width))
    for i in short:  # the whole text is one n-gram
        h = np.full(1, counts[i], np.uint64)
        for at in range(first[i], first[i + 1]):
            h = mix(h + words.hashes[at:at + 1])
        total[first[i]] = h[0]
    whole = np.ones(n, bool)
    for back in range(1, width):
        at = first[1:] - back
        whole[at[at >= first[:-1]]] = False
    whole[first[short]] = True
    return mix(total[whole]), np.concatenate([[0], np.cumsum(whole)])[first]


@cache
def _size_classes(n: int, percent: int) -> list[tuple[int, int, int]]:
    """For each class of sizes that a set similar to one of ``n``, and no larger, can have: its least size, parts to make, parts to skip.

    A set of ``a`` n-grams and a larger similar one differ in ``a * (100 - percent) / percent`` n-grams at most.
    """
    found, low = [], 1
    while low <= n:
        high = max(low + 1, low * 13 // 10)
        differ = (high - 1) * (100 - percent) // percent
        if (high - 1) * 100 >= n * percent and differ:
            spare = max(1, differ // 2)
            found.append((low, differ + 1 + spare, spare))
        low = high
    return found


def _parts(own: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of parts of a set (sorted n-grams): any similar set has one of them as well.

    Similar sets have more equal parts than are skipped.  Parts are ordered by size and content, so of the parts that
    two sets have in common, neither skips the last.
    """
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(own))])
    found = []
    for low, parts, spare in _size_classes(len(own), percent):
        at = ((own >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        counts = np.bincount(at, minlength=parts)
        ends = np.cumsum(counts)
        content = total[ends] - total[ends - counts]
        kept = np.lexsort((content, counts))[spare:]
        found.append(mix(mix(content[kept] + np.uint64(low)) + kept.astype(np.uint64)))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _with_sets(docs: DataFrame, width: int, percent: int, keep: list[str]) -> DataFrame:
    """Size and key of every document's set, and hashes of its parts: any similar set has one of them as well."""
    def describe(column: pa.Array) -> list:
        grams, first = _ngrams(column, width)
        sizes, keys, parts = np.zeros(len(column), np.int64), np.zeros(len(column), np.int64), []
        for i, (a, b) in enumerate(zip(first, first[1:])):
            own = np.unique(grams[a:b])
            sizes[i] = n = len(own)
            if n:
                keys[i] = mix(np.array([mix(own).sum() + np.uint64(n)], np.uint64)).view(np.int64)[0]
            parts.append(_parts(own, percent).view(np.int64))
        ends = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
        return [sizes, keys, pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts)))]

    return with_text_columns(docs, describe, "n_ngrams bigint, set_key bigint, parts array<bigint>", keep)


class PrefixTree:
    """Sets as sequences, commonest element first, in lexicographic order: a node is a range of them."""

    def __init__(self, elements: np.ndarray, owner: np.ndarray, sizes: np.ndarray):
        distinct, at, counts = np.unique(elements, return_inverse=True, return_counts=True)
        rank = np.empty(len(distinct), np.int64)
        rank[np.argsort(-counts, kind="stable")] = np.arange(len(distinct))
        held = counts[at] > 1  # what only one set holds adds to no overlap
        order = np.sort((owner[held].astype(np.int64) << 32) | rank[at[held]])
        ends = np.searchsorted(order, np.arange(len(sizes) + 1) << 32)
        ranks = (order & 0xFFFFFFFF).astype(np.int32)
        sequences = [ranks[a:b] for a, b in zip(ends, ends[1:])]
        text = [s.astype(">i4").tobytes() for s in sequences]
        self.order = np.array(sorted(range(len(sizes)), key=text.__getitem__), np.int64)
        self.sequences = [sequences[i] for i in self.order]
        self.lengths = np.array([len(s) for s in self.sequences], np.int64)
        self.flat = np.append(np.concatenate(self.sequences), -1)
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.sizes = sizes[self.order]
        self.marked = np.zeros(len(distinct) + 1, bool)
        self.nodes: dict[tuple[int, int], tuple] = {}

    def _node(self, low: int, high: int, depth: int) -> tuple:
        """Where the node's own path ends, its children, and bounds for the sets below it."""
        found = self.nodes.get((low, high))
        if found is None:
            first, last = self.sequences[low], self.sequences[high - 1]
            n = min(len(first), len(last))
            differ = first[depth:n] != last[depth:n]
            end = depth + int(differ.argmax()) if differ.any() else n
            children = []
            if high - low > 1 and self.lengths[low:high].max() > end:
                over = self.lengths[low:high] > end
                step = np.where(over, self.flat[np.where(over, self.offsets[low:high] + end, -1)], -1)
                cuts = [low, *(np.flatnonzero(np.diff(step)) + low + 1).tolist(), high]
                children = list(zip(cuts, cuts[1:]))
            found = self.nodes[low, high] = (end, children, int(self.sizes[low:high].min()),
                                             int(self.lengths[low:high].max()) - end)
        return found

    def components(self, percent: int) -> np.ndarray:
        """For each set, the number of one set that it is linked with, directly or through others."""
        label = np.arange(len(self.sequences))
        for own, sequence in enumerate(self.sequences[:-1]):
            if (label[own + 1:] == label[own]).all():
                continue
            self.marked[sequence] = True
            size, stack = int(self.sizes[own]), [(0, len(label), 0, 0)]
            while stack:
                low, high, depth, overlap = stack.pop()
                if high <= own + 1 or (label[max(low, own + 1):high] == label[own]).all():
                    continue
                end, children, least, rest = self._node(low, high, depth)
                path = self.sequences[low][depth:end]
                overlap += int(self.marked[path].sum())
                left = len(sequence) - int(np.searchsorted(sequence, self.sequences[low][end - 1], "right")) if end else len(sequence)
                if (overlap + min(left, rest)) * (100 + percent) < percent * (size + least):
                    continue
                if children:
                    stack += [(a, b, end, overlap) for a, b in children]
                    continue
                low = max(low, own + 1)  # sets that agree in all shared elements
                near = overlap * (100 + percent) >= percent * (size + self.sizes[low:high])
                for other in np.unique(label[low:high][near]):
                    label[label == other] = label[own]
            self.marked[sequence] = False
        back = np.empty_like(label)
        back[self.order] = self.order[label]
        return back


def _link(width: int, percent: int):
    """Links within the clusters of one task: every set with one set of its component."""
    def join(rows: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray]] = []
        rows = rows.combine_chunks().sort_by("cluster")
        clusters = rows.column("cluster").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(clusters)) + 1).tolist(), len(clusters)]
        sets: list[np.ndarray] = []
        for batch in rows.select(["text"]).to_batches():
            for part in slices(batch, "text"):
                grams, first = _ngrams(part.column("text"), width)
                sets += [np.unique(grams[a:b]) for a, b in zip(first, first[1:])]
        keys = rows.column("set_key").to_numpy()
        for a, b in zip(cuts, cuts[1:]):
            sizes = np.array([len(s) for s in sets[a:b]])
            tree = PrefixTree(np.concatenate(sets[a:b]), np.repeat(np.arange(b - a), sizes), sizes)
            label = tree.components(percent)
            linked = label != np.arange(b - a)
            found.append((keys[a:b][linked], keys[a:b][label[linked]]))
        return pa.table({"src": np.concatenate([x for x, _ in found]), "dst": np.concatenate([y for _, y in found])})

    return join


def _components(edges: DataFrame) -> DataFrame:
    """``set_key, component`` for every set with a link; the component is the smallest key reachable by links.

    In each round every set joins its smallest neighbour, and links between joined sets become links between
    those.  Keys are hashes, so each round leaves about half the sets at most, however long the chains.
    """
    spark, path, n = edges.sparkSession, scratch_dir(edges.sparkSession, "components"), 0
    edges.where("src != dst").select("src", "dst").distinct().write.parquet(f"{path}/links-0")
    while not (links := spark.read.parquet(f"{path}/links-{n}")).isEmpty():
        ends = links.select(F.inline(F.array(F.struct(F.col("src").alias("set_key"), F.col("dst").alias("other")),
                                             F.struct(F.col("dst").alias("set_key"), F.col("src").alias("other")))))
        (ends.groupBy("set_key").agg(F.min("other").alias("low"))
         .select("set_key", F.least("set_key", "low").alias("component")).write.parquet(f"{path}/joined-{n}"))
        joined = _sent(spark.read.parquet(f"{path}/joined-{n}"))
        moved = lambda side: joined.select(F.col("set_key").alias(side), F.col("component").alias(f"new_{side}"))
        (links.join(moved("src"), "src").join(moved("dst"), "dst").where("new_src != new_dst")
         .select(F.least("new_src", "new_dst").alias("src"), F.greatest("new_src", "new_dst").alias("dst")).distinct()
         .write.parquet(f"{path}/links-{n + 1}"))
        n += 1
    if not n:
        return spark.createDataFrame([], "set_key bigint, component bigint")
    found = spark.read.parquet(f"{path}/joined-0")
    for i in range(1, n):
        later = spark.read.parquet(f"{path}/joined-{i}").select(F.col("set_key").alias("component"), F.col("component").alias("further"))
        found = found.join(_sent(later), "component", "left").select("set_key", F.coalesce("further", "component").alias("component"))
    return found


def _sent(table: DataFrame, most: int = _SENT) -> DataFrame:
    """A stored table of a few numbers a row, sent to every task if it has at most ``most`` rows."""
    return F.broadcast(table) if table.count() <= most else table


def _candidates(sets: DataFrame) -> DataFrame:
    """Pairs of sets that connect all sets which may be similar: all holders of a part with the first of them."""
    held = sets.select("set_key", F.explode("parts").alias("part")).repartition("part").dropDuplicates(["part", "set_key"])
    return (held.select(F.col("set_key").alias("src"), F.min("set_key").over(Window.partitionBy("part")).alias("dst"))
            .where("src != dst").distinct())


def similar_sets(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80,
                 block: int = 2_000_000) -> DataFrame:
    """``key, row_key, n_ngrams, group_key``: documents with equal ``group_key`` are linked, directly or through others.

    ``row_key`` is a hash of id and text.  ``percent`` is the least similarity; ``block`` is the number of n-grams joined
    in one task.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), F.xxhash64(key, text).alias("row_key"))
    path = scratch_dir(spark, "ngram-sets")
    _with_sets(rows, width, percent, ["id", "row_key"]).write.parquet(path)
    stored = spark.read.parquet(path)

    sets = (stored.where("n_ngrams > 0").groupBy("set_key")
            .agg(F.min("row_key").alias("row_key"), F.first("n_ngrams").alias("n")))
    near = _candidates(stored)

    members = scratch_dir(spark, "clusters")
    _components(near).join(sets, "set_key").write.parquet(members)
    members = spark.read.parquet(members)
    sizes = members.groupBy("component").agg(F.sum("n").alias("total"))
    tasks = 1 + (sizes.agg(F.sum("total")).first()[0] or 0) // block
    # Small clusters share a task; a large one has a task for each pair of its blocks.
    blocks = F.ceil(F.col("total") / block).cast("int")
    own = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    pair = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                       lambda other: F.xxhash64("component", F.least(own, other), F.greatest(own, other)))
    task = F.when(F.col("blocks") == 1, F.array(F.pmod(F.xxhash64("component"), F.lit(tasks)))).otherwise(pair)
    placed = scratch_dir(spark, "join-tasks")
    (members.join(sizes, "component").withColumn("blocks", blocks)
     .select("row_key", "set_key", F.col("component").alias("cluster"), task.alias("tasks")).write.parquet(placed))
    placed = spark.read.parquet(placed)
    texts = rows.select("row_key", "text").join(_sent(placed.select("row_key"), _SENT_KEYS), "row_key", "left_semi")
    joined = texts.join(_sent(placed), "row_key")
    links = (joined.select("set_key", "cluster", "text", F.explode("tasks").alias("task"))
             .groupBy("task").applyInArrow(_link(width, percent), "src bigint, dst bigint"))
    linked = scratch_dir(spark, "links")
    _components(links).write.parquet(linked)
    linked = _sent(spark.read.parquet(linked))
    group = F.when(F.col("n_ngrams") > 0, F.coalesce("component", "set_key"))
    return (stored.select("id", "row_key", "n_ngrams", "set_key").join(linked, "set_key", "left")
            .select(F.col("id").alias(key), "row_key", "n_ngrams", group.alias("group_key")))


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of linked ones (that with the smallest id), with the columns of ``docs``.

    Documents without words all stay.
    """
    spark = docs.sparkSession
    path, gone, twice = (scratch_dir(spark, x) for x in ("groups", "left-out", "repeated-rows"))
    similar_sets(docs, key, text, width, percent).where("group_key is not null").write.parquet(path)
    found = spark.read.parquet(path)
    best = (found.groupBy("group_key").agg(F.min(F.struct(F.col(key).isNull(), key, "row_key")).alias("best"),
                                           F.max("row_key").alias("high"), F.min("row_key").alias("low"))
            .where("low < high").select("group_key", F.col("best.row_key").alias("kept")))
    found.join(best, "group_key").where("row_key != kept").select("row_key").distinct().write.parquet(gone)
    gone = spark.read.parquet(gone)
    found.groupBy("row_key").count().where("count > 1").join(gone, "row_key", "left_anti").select("row_key").write.parquet(twice)
    twice = spark.read.parquet(twice)
    marked = docs.withColumn("__row_key", F.xxhash64(key, text))
    leave = lambda keys: _sent(keys.withColumnRenamed("row_key", "__row_key"), _SENT_KEYS)
    if twice.isEmpty():
        return marked.join(leave(gone), "__row_key", "left_anti").select(*docs.columns)
    once = marked.join(leave(twice), "__row_key", "left_semi").dropDuplicates(["__row_key"])
    return (marked.join(leave(gone.unionByName(twice)), "__row_key", "left_anti").unionByName(once)
            .select(*docs.columns))


def document_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by links of 90 % shared three-word sequences; a group is named by its smallest id."""
    path = scratch_dir(spark, "groups")
    similar_sets(load(spark, root, "documents"), width=3, percent=90).write.parquet(path)
    found = spark.read.parquet(path)
    names = found.where("group_key is not null").groupBy("group_key").agg(F.min("doc_id").alias("name"))
    return found.join(names, "group_key", "left").select(
        "doc_id", F.col("n_ngrams").alias("n_shingles"), F.coalesce("name", "doc_id").alias("component_id"))
