"""Loading the crash tables stored as Parquet in one folder.

A folder holds one ``<name>.parquet`` per table. Readers only declare the
scan; Spark prunes columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schema import CRASH_COLUMNS, CSV_LINE_SCHEMA, FEED_COLUMNS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def crash_records(spark: SparkSession, folder: str) -> DataFrame:
    """The crash table: one row per reported crash, a bag without a key."""
    return read_table(spark, folder, "crash_records").select(*CRASH_COLUMNS)


def crash_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The change feed: one row per delivered change message."""
    return read_table(spark, folder, "crash_feed").select(*FEED_COLUMNS)


def crash_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw CSV export lines: one row per physical line of an export file."""
    return read_table(spark, folder, "crash_csv_lines").select(*CSV_LINE_SCHEMA.fieldNames())
