"""skein: batch and streaming analytics jobs expressed as Spark DataFrame plans.

The library covers grouped statistics, word frequencies, popularity rankings,
item-to-item similarity, collaborative-filtering recommendations and graph
degree / breadth-first search, plus the readers, cleaners and streaming
maintainers that feed them.  Every operator takes DataFrames and column names
and returns a lazy DataFrame; the jobs in :mod:`skein.plans` wire operators to
tables stored as Parquet.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session"]
