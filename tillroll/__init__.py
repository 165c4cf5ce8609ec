"""tillroll: retail order analytics and data quality on Spark.

The library works over three tables of an online shop -- customers, a product
catalogue and orders (one order row per product) -- plus the raw CSV-text
batches that feed them.  It loads and merges those batches with constraint
checks, builds customer, product, daily and monthly summaries, answers
segmentation, ranking and growth questions, and validates, reconciles,
profiles and cleans the tables.

Layout:

* ``functions``  -- column expressions shared by every job (rounding, parsing,
  labels).
* ``sources``    -- reading and writing tables: parquet, CSV, JSON, JDBC, and
  versioned table writes that never leave a half-written table behind.
* ``operators``  -- DataFrame-to-DataFrame business logic.
* ``plans``      -- one function per named query, ``(spark, data_dir)`` to a
  DataFrame, composing operators over the stored tables.
* ``streaming``  -- Structured Streaming ingest of the order feed and a running
  daily revenue aggregate.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
