"""Spark-native batch and streaming analytics over landed text, review and point lines.

The library is a set of plain functions over DataFrames:

* ``sparkwright.sources``   parse raw landed lines into typed documents, reviews and points;
* ``sparkwright.operators`` word statistics, user-normalized ratings, stratified sampling,
  silhouette scoring and k-means, each a composable DataFrame function;
* ``sparkwright.plans``     end-to-end jobs over a folder of landing tables;
* ``sparkwright.streaming`` the same jobs kept current while lines arrive as a stream.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
