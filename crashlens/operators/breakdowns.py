"""Breakdowns of the crash table beyond the four reports.

Each breakdown first aggregates the crash rows once; windows, joins and
ratios then run on the aggregated rows, whose number is bounded by the
label combinations present, not by the number of crashes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import crash_date, iso_day_of_week
from ..schema import INCAPACITATING
from .counting import dense_rank_within, grouped_count, top_overall, top_per_group

DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def top_collision_type_per_year(crashes: DataFrame) -> DataFrame:
    """The most common collision type(s) of each year, ties kept."""
    return top_per_group(grouped_count(crashes, ["year", "collision_type"]), ["year"])


def top_factor_per_year(crashes: DataFrame) -> DataFrame:
    """The primary factor(s) behind the most crashes of each year, ties kept."""
    return top_per_group(grouped_count(crashes, ["year", "primary_factor"]), ["year"])


def top_factor_overall(crashes: DataFrame) -> DataFrame:
    """The primary factor(s) behind the most crashes over all years."""
    return top_overall(grouped_count(crashes, ["primary_factor"]))


def top_casualty_factor(crashes: DataFrame, severity: str = INCAPACITATING) -> DataFrame:
    """The primary factor(s) behind the most crashes of exactly ``severity``."""
    kept = crashes.where(F.col("injury_type") == F.lit(severity))
    return top_overall(grouped_count(kept, ["primary_factor"]))


def factor_share_per_year(crashes: DataFrame) -> DataFrame:
    """Each factor's share of its year's crashes."""
    counts = grouped_count(crashes, ["year", "primary_factor"])
    total = F.sum("count").over(Window.partitionBy("year"))
    return (
        counts.withColumn("year_total", total.cast("long"))
        .withColumn("share", F.col("count") / F.col("year_total"))
    )


def incapacitating_rate_by_factor(crashes: DataFrame, severity: str = INCAPACITATING) -> DataFrame:
    """Crashes, crashes of ``severity`` and their ratio per primary factor."""
    return (
        crashes.groupBy("primary_factor")
        .agg(
            F.count(F.lit(1)).alias("crashes"),
            F.count_if(F.col("injury_type") == F.lit(severity)).alias("incapacitating"),
        )
        .withColumn("rate", F.col("incapacitating") / F.col("crashes"))
    )


def severity_by_collision_type(crashes: DataFrame) -> DataFrame:
    """Crashes per (collision_type, injury_type)."""
    return grouped_count(crashes, ["collision_type", "injury_type"])


def crashes_by_hour_and_weekend(crashes: DataFrame) -> DataFrame:
    """Crashes per stored (hour, weekend) pair: the daily crash profile."""
    return grouped_count(crashes, ["hour", "weekend"])


def monthly_crash_trend(crashes: DataFrame) -> DataFrame:
    """Crashes per (year, month) with the running total through each year."""
    counts = grouped_count(
        crashes.where(F.col("year").isNotNull() & F.col("month").isNotNull()), ["year", "month"]
    )
    upto = (
        Window.partitionBy("year")
        .orderBy("month")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return counts.withColumn("running_total", F.sum("count").over(upto).cast("long"))


def year_over_year_change_by_type(crashes: DataFrame) -> DataFrame:
    """Each collision type's yearly count against the previous year's."""
    counts = grouped_count(crashes.where(F.col("year").isNotNull()), ["year", "collision_type"])
    prev = counts.select(
        (F.col("year").cast("long") + 1).alias("_year"),
        F.col("collision_type").alias("_type"),
        F.col("count").alias("previous"),
    )
    joined = counts.join(
        prev,
        (counts["year"] == prev["_year"]) & counts["collision_type"].eqNullSafe(prev["_type"]),
        "left",
    )
    return joined.select(
        "year",
        "collision_type",
        "count",
        "previous",
        (F.col("count") - F.col("previous")).alias("change"),
    )


def distinct_locations_per_year(crashes: DataFrame) -> DataFrame:
    """Exact number of different non-null reported locations per year."""
    return crashes.groupBy("year").agg(
        F.count_distinct("reported_location").alias("locations")
    )


def crash_count_cube(crashes: DataFrame) -> DataFrame:
    """Crash counts for every subset of (year, collision_type, injury_type).

    ``grouping_id`` is 4 when year is rolled up, plus 2 for collision_type,
    plus 1 for injury_type. The crash rows are counted once per full key
    first; only those counts are expanded into the eight grouping sets.
    """
    keys = ["year", "collision_type", "injury_type"]
    fine = grouped_count(crashes, keys)
    return fine.cube(*keys).agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.sum("count").cast("long").alias("count"),
    ).select("grouping_id", *keys, "count")


def factor_rank_per_year(crashes: DataFrame) -> DataFrame:
    """Dense rank of primary factors within each year by crash count."""
    return dense_rank_within(grouped_count(crashes, ["year", "primary_factor"]), ["year"])


def weekend_share_by_factor(crashes: DataFrame) -> DataFrame:
    """Weekday against weekend crashes per primary factor."""
    agg = crashes.groupBy("primary_factor").agg(
        F.count_if(F.col("weekend") == "Weekend").alias("weekend"),
        F.count_if(F.col("weekend") == "Weekday").alias("weekday"),
        F.count(F.lit(1)).alias("_all"),
    )
    both = F.col("weekend") + F.col("weekday")
    return agg.select(
        "primary_factor",
        "weekend",
        "weekday",
        (F.col("_all") - both).alias("other"),
        F.when(both > 0, F.col("weekend") / both).alias("weekend_share"),
    )


def crashes_by_day_of_week(crashes: DataFrame) -> DataFrame:
    """Crashes per day of week of the real crash date (1 = Monday)."""
    dated = crashes.select(crash_date().alias("d")).where(F.col("d").isNotNull())
    counts = grouped_count(dated.select(iso_day_of_week(F.col("d")).alias("dow")), ["dow"])
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    return counts.select("dow", F.element_at(names, F.col("dow")).alias("day_name"), "count")


# Portable statements of each breakdown's result in DuckDB's SQL dialect,
# over a view named crash_records. Tests run them as an independent check.
_REAL_DATE_SQL = """
    year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND day >= 1
    AND day <= CASE WHEN month = 2 THEN
                      CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0
                           THEN 29 ELSE 28 END
                    WHEN month IN (4, 6, 9, 11) THEN 30 ELSE 31 END
"""

TOP_COLLISION_TYPE_PER_YEAR_SQL = """
SELECT year, collision_type, count FROM (
  SELECT year, collision_type, CAST(count(*) AS BIGINT) AS count
  FROM crash_records GROUP BY year, collision_type)
QUALIFY count = max(count) OVER (PARTITION BY year)
"""

TOP_FACTOR_PER_YEAR_SQL = """
SELECT year, primary_factor, count FROM (
  SELECT year, primary_factor, CAST(count(*) AS BIGINT) AS count
  FROM crash_records GROUP BY year, primary_factor)
QUALIFY count = max(count) OVER (PARTITION BY year)
"""

TOP_FACTOR_OVERALL_SQL = """
WITH c AS (SELECT primary_factor, CAST(count(*) AS BIGINT) AS count
           FROM crash_records GROUP BY primary_factor)
SELECT primary_factor, count FROM c WHERE count = (SELECT max(count) FROM c)
"""

TOP_CASUALTY_FACTOR_SQL = """
WITH c AS (SELECT primary_factor, CAST(count(*) AS BIGINT) AS count
           FROM crash_records WHERE injury_type = 'Incapacitating' GROUP BY primary_factor)
SELECT primary_factor, count FROM c WHERE count = (SELECT max(count) FROM c)
"""

FACTOR_SHARE_PER_YEAR_SQL = """
SELECT year, primary_factor, count,
       CAST(sum(count) OVER (PARTITION BY year) AS BIGINT) AS year_total,
       count / sum(count) OVER (PARTITION BY year) AS share
FROM (SELECT year, primary_factor, CAST(count(*) AS BIGINT) AS count
      FROM crash_records GROUP BY year, primary_factor)
"""

INCAPACITATING_RATE_BY_FACTOR_SQL = """
SELECT primary_factor, crashes, incapacitating,
       CAST(incapacitating AS DOUBLE) / crashes AS rate
FROM (SELECT primary_factor, CAST(count(*) AS BIGINT) AS crashes,
             CAST(count_if(coalesce(injury_type = 'Incapacitating', false)) AS BIGINT) AS incapacitating
      FROM crash_records GROUP BY primary_factor)
"""

SEVERITY_BY_COLLISION_TYPE_SQL = """
SELECT collision_type, injury_type, CAST(count(*) AS BIGINT) AS count
FROM crash_records GROUP BY collision_type, injury_type
"""

CRASHES_BY_HOUR_AND_WEEKEND_SQL = """
SELECT hour, weekend, CAST(count(*) AS BIGINT) AS count
FROM crash_records GROUP BY hour, weekend
"""

MONTHLY_CRASH_TREND_SQL = """
SELECT year, month, count,
       CAST(sum(count) OVER (PARTITION BY year ORDER BY month
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total
FROM (SELECT year, month, CAST(count(*) AS BIGINT) AS count FROM crash_records
      WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month)
"""

YEAR_OVER_YEAR_CHANGE_BY_TYPE_SQL = """
WITH c AS (SELECT year, collision_type, CAST(count(*) AS BIGINT) AS count
           FROM crash_records WHERE year IS NOT NULL GROUP BY year, collision_type)
SELECT c.year, c.collision_type, c.count, p.count AS previous, c.count - p.count AS change
FROM c LEFT JOIN c AS p
  ON p.year = c.year - 1 AND p.collision_type IS NOT DISTINCT FROM c.collision_type
"""

DISTINCT_LOCATIONS_PER_YEAR_SQL = """
SELECT year, CAST(count(DISTINCT reported_location) AS BIGINT) AS locations
FROM crash_records GROUP BY year
"""

CRASH_COUNT_CUBE_SQL = """
SELECT CAST(grouping(year, collision_type, injury_type) AS INTEGER) AS grouping_id,
       year, collision_type, injury_type, CAST(count(*) AS BIGINT) AS count
FROM crash_records GROUP BY CUBE (year, collision_type, injury_type)
"""

FACTOR_RANK_PER_YEAR_SQL = """
SELECT year, primary_factor, count,
       CAST(dense_rank() OVER (PARTITION BY year ORDER BY count DESC) AS INTEGER) AS rank
FROM (SELECT year, primary_factor, CAST(count(*) AS BIGINT) AS count
      FROM crash_records GROUP BY year, primary_factor)
"""

WEEKEND_SHARE_BY_FACTOR_SQL = """
SELECT primary_factor, weekend, weekday, total - weekend - weekday AS other,
       CASE WHEN weekend + weekday > 0 THEN CAST(weekend AS DOUBLE) / (weekend + weekday) END
         AS weekend_share
FROM (SELECT primary_factor,
             CAST(count_if(coalesce(weekend = 'Weekend', false)) AS BIGINT) AS weekend,
             CAST(count_if(coalesce(weekend = 'Weekday', false)) AS BIGINT) AS weekday,
             CAST(count(*) AS BIGINT) AS total
      FROM crash_records GROUP BY primary_factor)
"""

CRASHES_BY_DAY_OF_WEEK_SQL = f"""
SELECT CAST(isodow(d) AS INTEGER) AS dow,
       ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'][isodow(d)]
         AS day_name,
       CAST(count(*) AS BIGINT) AS count
FROM (SELECT try(make_date(year, month, day)) AS d FROM crash_records WHERE {_REAL_DATE_SQL})
GROUP BY isodow(d)
"""
