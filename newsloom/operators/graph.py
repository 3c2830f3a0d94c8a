"""The article similarity graph and its connected components.

Vertices are the real article ids (strings), so ids with equal hashes never merge and ids holding
``-`` stay whole.  Components are found with the alternating large-star / small-star rounds of
Kiveris et al. ("Connected Components in MapReduce and Beyond", SoCC 2014): each round is a
grouped ``min`` and a join, the number of rounds grows with the logarithm of the component size
rather than its diameter, and every round's edges are checkpointed to cut the lineage.  The loop
stops when the edges form stars (every edge points from a vertex to its component's smallest
vertex, which itself has no smaller neighbour), and raises when a round limit is reached first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.session import ensure_checkpoint_dir

G = "tenant_id"


class ConvergenceError(RuntimeError):
    """The component search hit its round limit before converging."""


def similarity_edges(lists: DataFrame, k: int = 3) -> DataFrame:
    """An edge from each article to each of the first ``k`` ids of its latest list."""
    return (lists.select(G, F.col("article_id").alias("src"),
                         F.posexplode(F.slice("similar_ids", 1, k)).alias("pos", "dst"))
            .select(G, "src", "dst", (F.col("pos") + 1).cast("int").alias("pos")))


def graph_vertices(lists: DataFrame, edges: DataFrame) -> DataFrame:
    """Every feed article plus every edge target, once."""
    return (lists.select(G, F.col("article_id").alias("id"))
            .unionByName(edges.select(G, F.col("dst").alias("id")))
            .distinct())


def _undirected(edges: DataFrame) -> DataFrame:
    """Every non-loop edge once, smaller end first: ``tenant_id, u, v``."""
    pairs = edges.where(F.col("src") != F.col("dst"))
    return pairs.select(G, F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    """Connect every larger neighbour of ``u`` to the smallest vertex of ``u``'s neighbourhood."""
    both = (e.select(G, F.col("u").alias("a"), F.col("v").alias("b"))
            .unionByName(e.select(G, F.col("v").alias("a"), F.col("u").alias("b"))))
    low = both.groupBy(G, "a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return (both.where(F.col("b") > F.col("a")).join(low, [G, "a"])
            .select(G, F.col("b").alias("u"), F.col("m").alias("v"))
            .where(F.col("u") != F.col("v")).distinct())


def _small_star(e: DataFrame) -> DataFrame:
    """Connect ``u`` and its smaller neighbours to the smallest of them."""
    oriented = e.select(G, F.greatest("u", "v").alias("a"), F.least("u", "v").alias("b"))
    low = oriented.groupBy(G, "a").agg(F.min("b").alias("m"))
    joined = oriented.join(low, [G, "a"])
    moved = joined.select(G, F.col("b").alias("u"), F.col("m").alias("v"))
    centre = joined.select(G, F.col("a").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(centre).where(F.col("u") != F.col("v")).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when the edges form stars around each component's smallest vertex.

    Orienting every edge from its larger to its smaller end, that means no parent is itself a
    child and no child has two parents.
    """
    oriented = e.select(G, F.greatest("u", "v").alias("child"), F.least("u", "v").alias("parent"))
    chained = oriented.join(oriented.select(G, F.col("child").alias("parent")), [G, "parent"], "left_semi")
    if chained.limit(1).count() > 0:
        return False
    shared = oriented.groupBy(G, "child").count().where(F.col("count") > 1)
    return shared.limit(1).count() == 0


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """``tenant_id, article_id, component``: component = smallest id of the connected component.

    Edge direction, self-loops and repeated edges do not matter.  Raises ``ConvergenceError`` if
    ``max_rounds`` rounds pass without converging.
    """
    spark = vertices.sparkSession
    ensure_checkpoint_dir(spark)
    e = _undirected(edges).checkpoint()
    for _ in range(max_rounds):
        e = _small_star(_large_star(e)).checkpoint()
        if _is_star_forest(e):
            break
    else:
        raise ConvergenceError(f"components did not converge within {max_rounds} rounds")
    parent = e.select(G, F.greatest("u", "v").alias("id"), F.least("u", "v").alias("component"))
    return (vertices.join(parent, [G, "id"], "left")
            .select(G, F.col("id").alias("article_id"), F.coalesce("component", "id").alias("component")))


def component_sizes(components: DataFrame) -> DataFrame:
    return components.groupBy(G, "component").agg(F.count(F.lit(1)).alias("size"))


def with_sizes(components: DataFrame) -> DataFrame:
    return components.join(component_sizes(components), [G, "component"]) \
        .select(G, "article_id", "component", "size")


def neighbourhoods(edges: DataFrame) -> DataFrame:
    """Each source article with the sorted distinct ids of itself and its edge targets."""
    return (edges.groupBy(G, "src")
            .agg(F.array_sort(F.array_union(F.array(F.first("src")), F.collect_set("dst"))).alias("members"))
            .select(G, F.col("src").alias("article_id"), "members"))
