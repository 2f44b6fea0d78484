"""Ad-log and recommendation analytics expressed as Spark DataFrame plans.

Sub-packages:

* ``sources``   – table readers with declared schemas, raw log line parsers, JDBC and delimited I/O.
* ``functions`` – column expressions (no Python UDFs) for cleaning and encoding fields.
* ``operators`` – reusable DataFrame -> DataFrame building blocks (dedupe, band join, k-core,
  dense ids, splits, hash sampling, metrics, blocked similarity search, graph loops).
* ``plans``     – the jobs themselves: each reads the tables it needs from a folder and returns a
  DataFrame; writers for their outputs live next to them.
* ``streaming`` – Structured Streaming versions of the hourly jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
