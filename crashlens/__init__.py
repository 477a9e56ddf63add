"""crashlens: batch and streaming crash-record analytics on Apache Spark.

The library reads crash tables (Parquet, CSV exports, JDBC databases or a
change feed), computes the crash reports and their companion analyses with
built-in Spark operators, and writes results back to files or databases.
Every function takes and returns Spark DataFrames, so the same code runs on
a laptop session or a large cluster.
"""

__all__ = ["schema"]
