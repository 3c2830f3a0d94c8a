"""newsloom: clickstream analytics and article recommendation for many news sites at once.

Every job is a function from DataFrames (or a folder of tables) to DataFrames, expressed with the
DataFrame API so that Catalyst can prune columns, push filters into the Parquet scans and choose
join strategies.  Sub-packages:

* ``sources``   – scans of the raw inputs: click-log lines, the similarity feed, article documents,
  stored lists.
* ``functions`` – column expressions shared by many jobs (time windows, list handling, decoding).
* ``operators`` – the relational building blocks: counts, trending, histories, candidates, ranking,
  collaborative filtering, the article graph, approximate statistics and request delivery.
* ``sinks``     – versioned keyed tables, snapshots, text and index exports, warehouse export.
* ``plans``     – end-to-end jobs that compose the operators (taste, hybrid, collaborative, counts,
  clusters, replays, delivery).
* ``streaming`` – Structured Streaming versions of the file-arrival jobs.
"""

__all__ = ["session"]
