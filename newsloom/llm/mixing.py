"""Mixing document sources to target weights, by Pareto order sampling.

Sizes are counted in words.  Every source gets a target: its share by weight, at most ``most`` times
its own size; what is cut off goes to the other sources by weight.  All documents of a source then get
the whole copies that its target covers.  The words left are drawn without replacement with
unequal probabilities: each document gets an inclusion probability (longer texts a larger one;
those that reach 1 are certain), and documents are ranked by the odds of a random number divided by the
odds of inclusion.  The first ones are taken until the words are spent; the last place goes to the document
whose length best fits the words still missing.

The cut in the ranking is found by counting words in ever finer ranges of the rank, so no source, however
large, is sorted or gathered in one task.  Random numbers come from the row's own values: reruns agree,
and rows with equal id and text share their fate.  A null source is a source of its own, ordered last.  Null
or empty texts have size 0 and add nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsloom.session import scratch_dir
from newsloom.sources.tables import load

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = (5, 2, 1), share: float = 1.0,
                   most: float = 3.0) -> dict[str | None, float]:
    """Words each source should add; sources in code-point order take the weights in turn."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, target = share * sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in target]
        total = sum(weight[s] for s in free)
        full = [s for s in free if left * weight[s] / total > most * sizes[s]]
        if not full:
            return target | {s: left * weight[s] / total for s in free}
        for s in full:
            target[s] = most * sizes[s]
        left -= sum(target[s] for s in full)


def _inclusion(groups: dict[int, int], words: float) -> float:
    """The factor ``c`` at which probabilities ``min(1, c * favour)`` give ``words`` words on average."""
    groups, c = dict(groups), 0.0
    while groups:
        c = words / sum(f * n for f, n in groups.items())
        certain = [f for f in groups if c * f >= 1]
        if not certain:
            break
        words -= sum(groups.pop(f) for f in certain)
    return c


def _with_draw(docs: DataFrame, key: str, text: str, source: str, seed: int) -> DataFrame:
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key, text), 11)
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")
    return (docs.withColumn("__source", F.col(source)).withColumn("__size", size)
            .withColumn("__favour", F.length(F.col("__size").cast("string")))
            .withColumn("__random", (bits + F.lit(0.5)) / F.lit(2.0 ** 53)))


def _table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table with a row for each source; sent to all tasks only if it is small."""
    table = spark.createDataFrame(rows, schema)
    return F.broadcast(table) if len(rows) <= 20_000 else table


def _by_source(rows: DataFrame, table: DataFrame) -> DataFrame:
    return rows.join(table, rows["__source"].eqNullSafe(table["__s"])).drop("__s")


def _rank() -> F.Column:
    """Odds of the random number by odds of inclusion, as a number from 0 to 1; certain documents come first."""
    chance = F.least(F.col("__c") * F.col("__favour"), F.lit(1.0))
    drawn, odds = F.col("__random") * (1 - chance), (1 - F.col("__random")) * chance
    return F.when(drawn + odds > 0, drawn / (drawn + odds)).otherwise(F.lit(1.0))


def _plan(spark: SparkSession, drawn: DataFrame, weights, share, most, levels: int = 3, ranges: int = 1024) -> DataFrame:
    """One row for each source: whole copies, inclusion factor and where the ranking is cut."""
    groups: dict[str | None, dict[int, int]] = {}
    for r in drawn.groupBy("__source", "__favour").agg(F.sum("__size").alias("n")).collect():
        groups.setdefault(r["__source"], {})[r["__favour"]] = r.n
    sizes = {s: sum(g.values()) for s, g in groups.items()}
    targets = source_targets(sizes, weights, share, most) if groups else {}
    whole, left, factor = {}, {}, {}
    for s, n in sizes.items():
        whole[s] = math.floor(targets[s] / n) if n else 1
        left[s] = max(0.0, targets[s] - whole[s] * n)
        factor[s] = _inclusion({f: m for f, m in groups[s].items() if m}, left[s]) if left[s] else 0.0
    low, missing = dict.fromkeys(sizes, 0.0), dict(left)
    open_ = [s for s in sizes if left[s] > 0]
    for level in range(1, levels + 1):  # narrow down the range of ranks in which the words run out
        if not open_:
            break
        width = ranges ** -level
        state = _table(spark, [(s, factor[s], low[s], missing[s]) for s in open_],
                       "__s string, __c double, __low double, __missing double")
        at = F.floor((F.col("rank") - F.col("__low")) / F.lit(width))
        counted = (_by_source(drawn, state).withColumn("rank", _rank()).withColumn("at", at)
                   .where(F.col("at").between(0, ranges))
                   .groupBy("__source", "at", "__low", "__missing").agg(F.sum("__size").alias("n")))
        before = F.sum("n").over(Window.partitionBy("__source").orderBy("at")) - F.col("n")
        cut = (counted.withColumn("before", before).where("before <= __missing")
               .groupBy("__source").agg(F.max(F.struct("at", "before", F.col("__low").alias("low"), F.col("__missing").alias("missing"))).alias("x")))
        for r in cut.collect():
            low[r["__source"]] = r.x.low + r.x.at * width
            missing[r["__source"]] = r.x.missing - r.x.before
    last = {}
    if open_:  # the document that best fits the words still missing
        state = _table(spark, [(s, factor[s], low[s], missing[s]) for s in open_],
                       "__s string, __c double, __low double, __missing double")
        rest = _by_source(drawn, state).withColumn("rank", _rank()).where("rank >= __low and __size < 2 * __missing")
        misfit = F.struct(F.abs(F.col("__size") - F.col("__missing")), "__random")
        last = {r["__source"]: r.random for r in
                rest.groupBy("__source").agg(F.min_by("__random", misfit).alias("random")).collect()}
    return _table(spark, [(s, whole[s], factor[s], low[s], last.get(s, -1.0), sizes[s], float(targets[s])) for s in sizes],
                  "__s string, __whole int, __c double, __low double, __last double, __source_size bigint, __target double")


def _with_copies(drawn: DataFrame, plan: DataFrame) -> DataFrame:
    taken = ((F.col("__c") > 0) & (_rank() < F.col("__low"))) | (F.col("__random") == F.col("__last"))
    return _by_source(drawn, plan).withColumn("__copies", F.col("__whole") + taken.cast("int"))


def mix_sizes(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
              weights: tuple[float, ...] = (5, 2, 1), share: float = 1.0, most: float = 3.0,
              seed: int = 0) -> DataFrame:
    """How often the mix takes each document: ``key, size, source_size, target, copies, taken``.

    ``share`` is the size of the mix as a share of all words.
    """
    spark, path = docs.sparkSession, scratch_dir(docs.sparkSession, "draws")
    drawn = _with_draw(docs, key, text, source, seed)
    drawn.select(F.col(key).alias("__key"), "__source", "__size", "__favour", "__random").write.parquet(path)
    drawn = spark.read.parquet(path)
    return _with_copies(drawn, _plan(spark, drawn, weights, share, most)).select(
        F.col("__key").alias(key), F.col("__size").alias("size"), F.col("__source_size").alias("source_size"),
        F.col("__target").alias("target"), F.col("__copies").alias("copies"),
        (F.col("__copies") * F.col("__size")).alias("taken"))


def mix_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                  weights: tuple[float, ...] = (5, 2, 1), share: float = 1.0, most: float = 3.0,
                  seed: int = 0) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with the columns of ``docs``."""
    spark, path = docs.sparkSession, scratch_dir(docs.sparkSession, "draws")
    drawn = _with_draw(docs, key, text, source, seed)
    drawn.select("__source", "__size", "__favour", "__random").write.parquet(path)
    plan = _plan(spark, spark.read.parquet(path), weights, share, most)
    return (_with_copies(drawn, plan).where("__copies > 0")
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(*docs.columns))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """The words that a mix of all sources, weighted 5, 2, 1 in turn, takes from every document."""
    return mix_sizes(load(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")
