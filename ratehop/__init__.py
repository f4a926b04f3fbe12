"""ratehop: batch and streaming analytics for movie ratings and follower graphs on Spark.

The library turns raw delimited text (rating files, a movie catalogue and follower
edge lists) into typed DataFrames, and answers questions about them with built-in
DataFrame and SQL operations:

* ``ratehop.sources``   – line tables, parsing rules for ratings, titles and edges, text sinks
* ``ratehop.functions`` – column expressions: field splitting, number rules, rounding, labels
* ``ratehop.operators`` – reusable DataFrame operators: aggregation, skew-aware joins,
  ranking, breadth-first search, sketches, validation, rating prediction
* ``ratehop.plans``     – the end-to-end jobs, each a function of ``(spark, tables_dir)``
* ``ratehop.streaming`` – incremental and Structured Streaming versions of the counting jobs
"""

__version__ = "0.1.0"
