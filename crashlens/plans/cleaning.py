"""One clean crash table from all raw export files.

Files uploaded again under another name are left out, lines that don't parse
are set aside, and every category label gets the spelling that is most common
in the result itself. The spellings can only be learned once the repeated files
are gone, so the parsed lines are written first and read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import normal_form
from ..operators import exports
from ..operators.lineage import scratch_path
from ..operators.quality import LABEL_COLUMNS, SPACE_CLASS_SQL


def label_corrections(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The labels to replace: ``column_name``, ``variant`` and its ``label``.

    Among a column's values with one normal form, the most frequent one is
    kept, ties going to the smallest by code points. Blank values become null.
    Values that stay as they are give no row.
    """
    columns = columns or LABEL_COLUMNS
    combinations = rows.groupBy(*columns).agg(F.count("*").alias("rows"))
    counted = (
        combinations.unpivot(["rows"], columns, "column_name", "variant")
        .where("variant IS NOT NULL")
        .groupBy("column_name", "variant").agg(F.sum("rows").alias("rows"))
        .withColumn("canonical", normal_form(F.col("variant")))
    )
    preferred = counted.groupBy("column_name", "canonical").agg(
        F.min(F.struct((-F.col("rows")).alias("rows"), "variant")).alias("best")
    )
    label = F.when(F.col("canonical") != "", F.col("best.variant")).alias("label")
    corrected = counted.join(preferred, ["column_name", "canonical"]).select("column_name", "variant", label)
    return corrected.where("label IS NULL OR label <> variant")


def correct_labels(rows: DataFrame, corrections: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``rows`` with the labels replaced as ``corrections`` says."""
    names = rows.columns
    for column in columns or LABEL_COLUMNS:
        of_column = corrections.where(F.col("column_name") == column).select(
            F.col("variant").alias(column), F.struct("label").alias("_correction")
        )
        label = F.when(F.col("_correction").isNull(), F.col(column)).otherwise(F.col("_correction.label"))
        rows = rows.join(of_column, column, "left").withColumn(column, label).drop("_correction")
    return rows.select(*names)


def write_clean_crash_table(lines: DataFrame, crash_path: str, quarantine_path: str, repeats_path: str) -> None:
    """Write the clean crash table, the quarantined lines and the files left out.

    Of files with equal content only the one with the smallest name is loaded.
    ``repeats_path`` lists the others with ``same_as``, the file loaded instead.
    """
    spark = lines.sparkSession
    exports.duplicate_files(lines).where("file_name <> same_as").select("file_name", "same_as").write.parquet(repeats_path)
    loaded = lines.join(spark.read.parquet(repeats_path), "file_name", "left_anti")

    parsed_path, corrections_path = scratch_path(spark, "parsed-lines"), scratch_path(spark, "label-corrections")
    classified = exports.classify_lines(loaded)
    classified.write.partitionBy("kind").parquet(parsed_path)
    parsed = spark.read.schema(classified.schema).parquet(parsed_path)
    parsed.where("kind = 'bad'").select(*exports.QUARANTINE_COLUMNS).write.parquet(quarantine_path)

    good = parsed.where("kind = 'good'").select(*exports.PARSED_COLUMNS)
    # Read back from a table, the corrections have a known size, and Spark broadcasts them only if they are few.
    label_corrections(good).write.parquet(corrections_path)
    correct_labels(good, spark.read.parquet(corrections_path)).write.parquet(crash_path)


def _preferred_sql(column: str) -> str:
    """The spelling of ``column`` to keep, in DuckDB's SQL dialect."""
    normal = f"upper(trim(regexp_replace(nfc_normalize({column}), '{SPACE_CLASS_SQL}+', ' ', 'g')))"
    return f"""
      (SELECT arg_min(v, (-n, v)) FROM (SELECT {column} AS v, {normal} AS k, count(*) AS n FROM good GROUP BY ALL)
       WHERE k <> '' AND k = {normal.replace(column, "g." + column)}) AS {column}"""


# The clean crash table in DuckDB's SQL dialect, over a view named crash_csv_lines. Tests run it as an independent check.
CLEAN_CRASH_TABLE_SQL = f"""
WITH good AS (
  SELECT * FROM ({exports.CSV_EXPORT_INGEST_SQL})
  WHERE file_name NOT IN (SELECT file_name FROM ({exports.DUPLICATE_EXPORT_FILES_SQL}) WHERE file_name <> same_as))
SELECT file_name, line_no, year, month, day, {_preferred_sql("weekend")}, hour, {_preferred_sql("collision_type")},
       {_preferred_sql("injury_type")}, {_preferred_sql("primary_factor")}, reported_location, latitude, longitude
FROM good AS g
"""
