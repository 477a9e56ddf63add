"""Comparing two crash tables as bags of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import CRASH_FIELDS
from .exports import CSV_EXPORT_INGEST_SQL


def compare_sources(table: DataFrame, exports: DataFrame) -> DataFrame:
    """The distinct crash rows that two sources don't hold equally often.

    Returns the row with ``in_table`` and ``in_exports``, how often each source
    holds it. Null matches null; empty text counts as null, since CSV can't
    tell them apart. Both sources go into one aggregate, so a row that is
    repeated very often is summed up before it is shuffled.
    """

    def rows(source: DataFrame, in_table: int) -> DataFrame:
        columns = [
            F.nullif(F.col(name), F.lit("")).alias(name) if kind.typeName() == "string" else F.col(name)
            for name, kind in CRASH_FIELDS
        ]
        return source.select(*columns, F.lit(in_table).alias("_table"))

    counted = rows(table, 1).unionByName(rows(exports, 0)).groupBy(*[name for name, _ in CRASH_FIELDS]).agg(
        F.sum("_table").alias("in_table"), F.sum(1 - F.col("_table")).alias("in_exports")
    )
    return counted.where("in_table <> in_exports")


# The result for the views crash_records and crash_csv_lines, in DuckDB's SQL dialect.
# Tests run it as an independent check.
_ROW_SQL = ", ".join(
    f"nullif({name}, '') AS {name}" if kind.typeName() == "string" else name for name, kind in CRASH_FIELDS
)

SOURCE_COMPARISON_SQL = f"""
WITH both_sources AS (
  SELECT {_ROW_SQL}, 1 AS t, 0 AS e FROM crash_records
  UNION ALL SELECT {_ROW_SQL}, 0, 1 FROM ({CSV_EXPORT_INGEST_SQL}))
SELECT * EXCLUDE (t, e), CAST(sum(t) AS BIGINT) AS in_table, CAST(sum(e) AS BIGINT) AS in_exports
FROM both_sources GROUP BY ALL HAVING sum(t) <> sum(e)
"""
