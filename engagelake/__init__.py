"""engagelake: clickstream ingestion and engagement analytics on Apache Spark.

The library turns raw tracker output of a study website (page-view events, entity
dumps and JSON line feeds) into typed relational tables, a day-partitioned Parquet
lake, visitor-by-category activity matrices, usage tiers and engagement reports.

Layout:

* ``functions``  column expressions (time text, visitor keys, JSON lines, names)
* ``sources``    declared schemas, readers and writers (dumps, lake, snapshots,
  relational stores, working folders)
* ``operators``  DataFrame -> DataFrame building blocks (visitor aggregates,
  profiling and outlier trimming, usage tiers, joins to the student register)
* ``plans``      end-to-end jobs and reports, each a function of
  ``(spark, data_dir)`` over the raw tables found in ``data_dir``
* ``streaming``  Structured Streaming ingest of the line feeds
"""

__version__ = "0.1.0"
