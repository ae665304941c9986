"""fieldwork: batch model fitting and text analytics on Spark DataFrames.

The library reads raw delimited lines and XML page records, validates and
parses them (quarantining malformed input instead of failing), prepares and
standardises features, trains and evaluates decision trees and random forests,
clusters with k-means and Gaussian mixtures (including mixtures seeded from a
label column), and turns documents into term frequencies and TF-IDF weights.

Layout:

- ``sources``   readers and writers: line tables, XML page records, text sinks
- ``functions`` reusable column expressions (number checks, hash draws, vector math)
- ``operators`` table-level building blocks that take and return DataFrames
- ``plans``     end-to-end jobs and named queries of ``(spark, data_dir)``
- ``streaming`` Structured Streaming versions of the incremental jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
