"""Retail and finance analytics on Spark.

Validated incremental loads with a reject log, a bronze / silver / gold lake
refresh, a finance star schema with type-2 dimensions and declarative data
tests, live point-of-sale metrics and anomaly flags, BI time-intelligence
measures and row-level access filters, all written as DataFrame and
Structured Streaming jobs.

Layout:

* ``sources``   - table scans, file readers, partitioned and JDBC sinks, layout rewrites
* ``functions`` - column expressions shared by the operators (parsing, keys, ratios)
* ``operators`` - DataFrame -> DataFrame building blocks
* ``streaming`` - Structured Streaming jobs over the event feed and the event table
* ``plans``     - the runnable jobs; each takes ``(spark, tables_dir)`` and returns a DataFrame
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
