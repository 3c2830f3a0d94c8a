"""Clusters of related articles from the first-three similarity graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsloom.operators import graph
from newsloom.plans.inputs import LATEST_LISTS_SQL, feed_summary
from newsloom.operators.taste import latest_lists


def _graph(spark: SparkSession, root: str, k: int = 3):
    lists = latest_lists(feed_summary(spark, root))
    edges = graph.similarity_edges(lists, k)
    return lists, edges


def similarity_edges(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Edges from each feed article to the first ``k`` ids of its latest list."""
    return _graph(spark, root, k)[1]


def article_components(spark: SparkSession, root: str, max_rounds: int = 64) -> DataFrame:
    """Each vertex with the smallest article id of its connected component."""
    lists, edges = _graph(spark, root)
    return graph.connected_components(graph.graph_vertices(lists, edges), edges, max_rounds)


def component_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Vertices per component; sort by size descending to read it."""
    return graph.component_sizes(article_components(spark, root))


def article_neighbourhoods(spark: SparkSession, root: str) -> DataFrame:
    """Each source article with itself and its edge targets, sorted."""
    return graph.neighbourhoods(_graph(spark, root)[1])


def article_clusters(spark: SparkSession, root: str, max_rounds: int = 64) -> DataFrame:
    """Every vertex with its component label and the component's size."""
    return graph.with_sizes(article_components(spark, root, max_rounds))


# Reference SQL --------------------------------------------------------------------------------

SIMILARITY_EDGES_SQL = f"""
SELECT tenant_id, src, dst, CAST(pos AS INTEGER) AS pos FROM (
  SELECT tenant_id, article_id AS src, unnest(similar_ids[1:3]) AS dst,
         generate_subscripts(similar_ids[1:3], 1) AS pos
  FROM ({LATEST_LISTS_SQL}) AS l) AS e"""

# Components by label propagation to a fixed point: a recursive union keeps (vertex, label)
# pairs reachable from each vertex; the component is the smallest label reached.
ARTICLE_COMPONENTS_SQL = f"""
WITH RECURSIVE edges AS ({SIMILARITY_EDGES_SQL}),
vertices AS (
  SELECT tenant_id, article_id AS id FROM ({LATEST_LISTS_SQL}) AS l
  UNION SELECT tenant_id, dst FROM edges),
links AS (
  SELECT tenant_id, src AS a, dst AS b FROM edges UNION SELECT tenant_id, dst, src FROM edges),
reach(tenant_id, id, label) AS (
  SELECT tenant_id, id, id FROM vertices
  UNION
  SELECT r.tenant_id, l.b, r.label FROM reach r JOIN links l ON l.tenant_id = r.tenant_id AND l.a = r.id)
SELECT tenant_id, id AS article_id, min(label) AS component FROM reach GROUP BY tenant_id, id"""

COMPONENT_SIZES_SQL = f"""
SELECT tenant_id, component, count(*) AS size FROM ({ARTICLE_COMPONENTS_SQL}) AS c GROUP BY ALL"""

ARTICLE_CLUSTERS_SQL = f"""
WITH c AS ({ARTICLE_COMPONENTS_SQL})
SELECT c.tenant_id, c.article_id, c.component, s.size
FROM c JOIN (SELECT tenant_id, component, count(*) AS size FROM c GROUP BY ALL) AS s
  ON s.tenant_id = c.tenant_id AND s.component = c.component"""

ARTICLE_NEIGHBOURHOODS_SQL = f"""
SELECT tenant_id, src AS article_id, list_sort(list_distinct(list_concat([src], list(dst)))) AS members
FROM ({SIMILARITY_EDGES_SQL}) AS e GROUP BY tenant_id, src"""
