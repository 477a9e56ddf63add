"""The four crash reports, as DataFrame code and as SQL text.

* crashes by year and collision type,
* crashes by year and primary factor (every crash, whatever its injury),
* crashes by primary factor, ascending by count,
* incapacitating crashes by primary factor, ascending by count.

Keys are compared as stored: case, spaces and Unicode matter, the empty
string is a value and null is a group of its own. No group has count 0.

``report_bundle`` derives all four from one scan: it counts crashes per
(year, collision_type, primary_factor), with the incapacitating ones
alongside, and rolls that small table up four ways. The fine table has one
row per label combination present, not per crash, so the rollups are cheap
at any input size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.counting import filter_injury_type, grouped_count, sort_by_count
from ..schema import INCAPACITATING, REPORT_NAMES

BUNDLE_COLUMNS = ["report", "year", "collision_type", "primary_factor", "count"]


def crashes_by_year_and_type(crashes: DataFrame) -> DataFrame:
    """Crashes per (year, collision_type); unordered."""
    return grouped_count(crashes, ["year", "collision_type"])


def crashes_by_year_and_factor(crashes: DataFrame) -> DataFrame:
    """Crashes per (year, primary_factor), all injury types; unordered."""
    return grouped_count(crashes, ["year", "primary_factor"])


def crashes_by_factor(crashes: DataFrame) -> DataFrame:
    """Crashes per primary_factor, ascending by count."""
    return sort_by_count(grouped_count(crashes, ["primary_factor"]))


def incapacitating_by_factor(crashes: DataFrame, severity: str = INCAPACITATING) -> DataFrame:
    """Crashes of exactly ``severity`` per primary_factor, ascending by count."""
    return sort_by_count(grouped_count(filter_injury_type(crashes, severity), ["primary_factor"]))


# The four reports as Spark SQL. ``{crashes}`` is bound to a DataFrame by
# ``spark.sql(text, crashes=df)``, so no named view is created or left behind.
YEAR_TYPE_STATEMENT = """
SELECT year, collision_type, count(*) AS count
FROM {crashes}
GROUP BY year, collision_type
"""

YEAR_FACTOR_STATEMENT = """
SELECT year, primary_factor, count(*) AS count
FROM {crashes}
GROUP BY year, primary_factor
"""

FACTOR_STATEMENT = """
SELECT primary_factor, count(*) AS count
FROM {crashes}
GROUP BY primary_factor
ORDER BY count ASC, primary_factor ASC NULLS FIRST
"""

CASUALTY_FACTOR_STATEMENT = """
SELECT primary_factor, count(*) AS count
FROM {crashes}
WHERE injury_type = :severity
GROUP BY primary_factor
ORDER BY count ASC, primary_factor ASC NULLS FIRST
"""


def sql_crashes_by_year_and_type(spark: SparkSession, crashes: DataFrame) -> DataFrame:
    return spark.sql(YEAR_TYPE_STATEMENT, crashes=crashes)


def sql_crashes_by_year_and_factor(spark: SparkSession, crashes: DataFrame) -> DataFrame:
    return spark.sql(YEAR_FACTOR_STATEMENT, crashes=crashes)


def sql_crashes_by_factor(spark: SparkSession, crashes: DataFrame) -> DataFrame:
    return spark.sql(FACTOR_STATEMENT, crashes=crashes)


def sql_incapacitating_by_factor(spark: SparkSession, crashes: DataFrame,
                                 severity: str = INCAPACITATING) -> DataFrame:
    return spark.sql(CASUALTY_FACTOR_STATEMENT, args={"severity": severity}, crashes=crashes)


def fine_counts(crashes: DataFrame, severity: str = INCAPACITATING) -> DataFrame:
    """Crashes and crashes of ``severity`` per (year, collision_type, primary_factor)."""
    return crashes.groupBy("year", "collision_type", "primary_factor").agg(
        F.count(F.lit(1)).alias("count"),
        F.count_if(F.col("injury_type") == F.lit(severity)).alias("severe"),
    )


def reports_from_fine(fine: DataFrame) -> dict[str, DataFrame]:
    """Roll the fine counts up into the four reports, keyed by output name."""
    # Every rollup reads both counts, so column pruning cannot split the fine
    # aggregate in two and all four reports share one scan of the input.
    fine = fine.where((F.col("severe") >= 0) & (F.col("count") > 0))
    a1 = fine.groupBy("year", "collision_type").agg(F.sum("count").alias("count"))
    a2 = fine.groupBy("year", "primary_factor").agg(F.sum("count").alias("count"))
    a3 = fine.groupBy("primary_factor").agg(F.sum("count").alias("count"))
    a4 = (
        fine.groupBy("primary_factor")
        .agg(F.sum("severe").alias("count"))
        .where(F.col("count") > 0)
    )
    return dict(zip(REPORT_NAMES, [a1, a2, sort_by_count(a3), sort_by_count(a4)]))


def report_rows(fine: DataFrame) -> DataFrame:
    """What each fine count adds to the four reports, stacked and not summed up yet.

    For reports that are merged with stored ones anyway: one aggregate then
    sums up all of them. Counts may be below zero, to take something back.
    """
    def row(name: str, count: str, *keys: str) -> Column:
        absent = {"year": F.lit(None).cast("int")}
        values = [F.col(c) if c in keys else absent.get(c, F.lit(None).cast("string")) for c in BUNDLE_COLUMNS[1:-1]]
        named = [v.alias(c) for v, c in zip(values, BUNDLE_COLUMNS[1:-1])]
        return F.struct(F.lit(name).alias("report"), *named, F.col(count).alias("count"))

    by_type, by_year, by_factor, casualties = REPORT_NAMES
    rows = F.array(
        row(by_type, "count", "year", "collision_type"),
        row(by_year, "count", "year", "primary_factor"),
        row(by_factor, "count", "primary_factor"),
        row(casualties, "severe", "primary_factor"),
    )
    return fine.select(F.inline(rows)).where("count <> 0")


def reports(crashes: DataFrame, severity: str = INCAPACITATING) -> dict[str, DataFrame]:
    """The four reports of one crash table from a single scan, keyed by output name."""
    return reports_from_fine(fine_counts(crashes, severity))


def stack_reports(named: dict[str, DataFrame]) -> DataFrame:
    """Stack named reports into one table with a ``report`` column.

    Columns a report lacks are null; a null in a column it has is a real key.
    """
    frames = []
    for name, df in named.items():
        cols = []
        for c in BUNDLE_COLUMNS:
            if c == "report":
                cols.append(F.lit(name).alias("report"))
            elif c in df.columns:
                cols.append(F.col(c))
            else:
                cols.append(F.lit(None).cast("int" if c == "year" else "string").alias(c))
        frames.append(df.select(*cols))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def report_bundle(crashes: DataFrame, severity: str = INCAPACITATING) -> DataFrame:
    """All four reports of one crash table, stacked, from a single scan."""
    return stack_reports(reports(crashes, severity))


def consistency_check(crashes: DataFrame, bundle: DataFrame | None = None) -> DataFrame:
    """Check the laws linking the four reports and the input row count, one row per law.

    ``bundle`` holds the reports to check, stacked as by ``stack_reports``;
    without it, those of ``crashes`` are computed. A missing report breaks the
    laws that it is part of, unless there are no crashes.
    """
    if bundle is None:
        bundle = report_bundle(crashes)
    rows = crashes.agg(F.count("*").alias("count")).withColumn("report", F.lit("rows"))
    names = dict(zip(("a1", "a2", "a3", "a4"), REPORT_NAMES), rows="rows")
    by_factor = (
        bundle.select("report", "primary_factor", "count")
        .unionByName(rows, allowMissingColumns=True)
        .groupBy("primary_factor")
        .agg(*[F.sum(F.when(F.col("report") == name, F.col("count"))).alias(key) for key, name in names.items()])
    )

    def sums_to_rows(report: str) -> Column:
        return F.coalesce(F.sum(report), F.lit(0)) == F.sum("rows")

    laws = {
        "a1_sum": sums_to_rows("a1"),
        "a2_sum": sums_to_rows("a2"),
        "a3_sum": sums_to_rows("a3"),
        "a2_years_equal_a3": F.bool_and(F.col("a2").eqNullSafe(F.col("a3"))),
        "a4_within_a3": F.bool_and(F.col("a4").isNull() | F.coalesce(F.col("a4") <= F.col("a3"), F.lit(False))),
    }
    checked = by_factor.agg(*[holds.alias(law) for law, holds in laws.items()])
    return checked.select(F.inline(F.array(*[F.struct(F.lit(law).alias("law"), F.col(law).alias("holds")) for law in laws])))


# Portable statements of each report's result in DuckDB's SQL dialect, over a
# view named crash_records. Tests run them as an independent check.
CRASHES_BY_YEAR_AND_TYPE_SQL = """
SELECT year, collision_type, CAST(count(*) AS BIGINT) AS count
FROM crash_records GROUP BY year, collision_type
"""

CRASHES_BY_YEAR_AND_FACTOR_SQL = """
SELECT year, primary_factor, CAST(count(*) AS BIGINT) AS count
FROM crash_records GROUP BY year, primary_factor
"""

CRASHES_BY_FACTOR_SQL = """
SELECT primary_factor, CAST(count(*) AS BIGINT) AS count
FROM crash_records GROUP BY primary_factor ORDER BY count
"""

INCAPACITATING_BY_FACTOR_SQL = """
SELECT primary_factor, CAST(count(*) AS BIGINT) AS count
FROM crash_records WHERE injury_type = 'Incapacitating'
GROUP BY primary_factor ORDER BY count
"""

REPORT_BUNDLE_SQL = f"""
SELECT 'collisionTypeCountPerYear' AS report, year, collision_type,
       CAST(NULL AS VARCHAR) AS primary_factor, count
FROM ({CRASHES_BY_YEAR_AND_TYPE_SQL})
UNION ALL
SELECT 'injuriesPerFactorPerYear', year, NULL, primary_factor, count
FROM ({CRASHES_BY_YEAR_AND_FACTOR_SQL})
UNION ALL
SELECT 'injuriesPerFactor', NULL, NULL, primary_factor, count
FROM ({CRASHES_BY_FACTOR_SQL})
UNION ALL
SELECT 'casualtyPerFactor', NULL, NULL, primary_factor, count
FROM ({INCAPACITATING_BY_FACTOR_SQL})
"""

FEED_REPORTS_CURRENT_SQL = REPORT_BUNDLE_SQL.replace(
    "crash_records",
    """(SELECT * FROM crash_feed
        QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY version DESC, feed_seq) = 1
          AND change <> 'delete')""",
)

FILTER_INCAPACITATING_SQL = """
SELECT * FROM crash_records WHERE injury_type = 'Incapacitating'
"""

CONFORM_FEED_SQL = """
SELECT year, month, day, weekend, hour, collision_type, injury_type, primary_factor,
       reported_location, latitude, longitude
FROM crash_feed
"""

YEAR_TYPE_COUNTS_ASCENDING_SQL = CRASHES_BY_YEAR_AND_TYPE_SQL + "ORDER BY count"

FACTOR_COUNTS_DESCENDING_SQL = """
SELECT primary_factor, CAST(count(*) AS BIGINT) AS count
FROM crash_records GROUP BY primary_factor ORDER BY count DESC
"""

REPORT_CONSISTENCY_CHECK_SQL = """
WITH n AS (SELECT count(*) AS n FROM crash_records),
a1 AS (SELECT year, collision_type, count(*) AS c FROM crash_records GROUP BY ALL),
a2 AS (SELECT year, primary_factor, count(*) AS c FROM crash_records GROUP BY ALL),
a3 AS (SELECT primary_factor, count(*) AS c FROM crash_records GROUP BY ALL),
a4 AS (SELECT primary_factor, count(*) AS c FROM crash_records
       WHERE injury_type = 'Incapacitating' GROUP BY ALL),
a2f AS (SELECT primary_factor, sum(c) AS c FROM a2 GROUP BY ALL)
SELECT 'a1_sum' AS law, coalesce((SELECT sum(c) FROM a1), 0) = (SELECT n FROM n) AS holds
UNION ALL SELECT 'a2_sum', coalesce((SELECT sum(c) FROM a2), 0) = (SELECT n FROM n)
UNION ALL SELECT 'a3_sum', coalesce((SELECT sum(c) FROM a3), 0) = (SELECT n FROM n)
UNION ALL SELECT 'a2_years_equal_a3', coalesce((
  SELECT bool_and(coalesce(a2f.c = a3.c, false))
  FROM a2f FULL JOIN a3 ON a2f.primary_factor IS NOT DISTINCT FROM a3.primary_factor), true)
UNION ALL SELECT 'a4_within_a3', coalesce((
  SELECT bool_and(coalesce(a4.c <= a3.c, false))
  FROM a4 LEFT JOIN a3 ON a4.primary_factor IS NOT DISTINCT FROM a3.primary_factor), true)
"""
