"""Every crash query as a function of a session and a folder of tables.

The folder holds the crash tables as Parquet (``crash_records.parquet``,
``crash_feed.parquet``, ``crash_csv_lines.parquet``). Each function reads
what it needs from there and returns the query's DataFrame, unexecuted
unless the query itself has to write or iterate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import approx, breakdowns, comparison, feed, models, positions
from .operators.counting import filter_injury_type, grouped_count, preview, sort_by_count
from .operators.lineage import scratch_path
from .plans import cleaning, incremental, reports
from .schema import CRASH_SCHEMA, conform
from .sources import csv as csv_io
from .sources.tables import crash_csv_lines, crash_feed, crash_records

# The four reports, their SQL forms and the bundle of all four.


def crashes_by_year_and_type(spark: SparkSession, folder: str) -> DataFrame:
    return reports.crashes_by_year_and_type(crash_records(spark, folder))


def crashes_by_year_and_factor(spark: SparkSession, folder: str) -> DataFrame:
    return reports.crashes_by_year_and_factor(crash_records(spark, folder))


def crashes_by_factor(spark: SparkSession, folder: str) -> DataFrame:
    return reports.crashes_by_factor(crash_records(spark, folder))


def incapacitating_by_factor(spark: SparkSession, folder: str) -> DataFrame:
    return reports.incapacitating_by_factor(crash_records(spark, folder))


def sql_crashes_by_year_and_type(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sql_crashes_by_year_and_type(spark, crash_records(spark, folder))


def sql_crashes_by_year_and_factor(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sql_crashes_by_year_and_factor(spark, crash_records(spark, folder))


def sql_crashes_by_factor(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sql_crashes_by_factor(spark, crash_records(spark, folder))


def sql_incapacitating_by_factor(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sql_incapacitating_by_factor(spark, crash_records(spark, folder))


def report_bundle(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_bundle(crash_records(spark, folder))


def report_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    return reports.consistency_check(crash_records(spark, folder))


# The operators the reports are built from.


def filter_incapacitating(spark: SparkSession, folder: str) -> DataFrame:
    return filter_injury_type(crash_records(spark, folder))


def conform_feed_to_crash_schema(spark: SparkSession, folder: str) -> DataFrame:
    return conform(crash_feed(spark, folder), CRASH_SCHEMA)


def year_type_counts_ascending(spark: SparkSession, folder: str) -> DataFrame:
    return sort_by_count(reports.crashes_by_year_and_type(crash_records(spark, folder)))


def factor_counts_descending(spark: SparkSession, folder: str) -> DataFrame:
    counts = grouped_count(crash_records(spark, folder), ["primary_factor"])
    return sort_by_count(counts, ascending=False)


def preview_crashes(spark: SparkSession, folder: str) -> DataFrame:
    return preview(crash_records(spark, folder), 5)


def bernoulli_sample(spark: SparkSession, folder: str) -> DataFrame:
    return approx.bernoulli_sample(crash_records(spark, folder), 0.01, seed=42)


# Breakdowns of the crash table.


def top_collision_type_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.top_collision_type_per_year(crash_records(spark, folder))


def top_factor_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.top_factor_per_year(crash_records(spark, folder))


def top_factor_overall(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.top_factor_overall(crash_records(spark, folder))


def top_casualty_factor(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.top_casualty_factor(crash_records(spark, folder))


def factor_share_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.factor_share_per_year(crash_records(spark, folder))


def incapacitating_rate_by_factor(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.incapacitating_rate_by_factor(crash_records(spark, folder))


def severity_by_collision_type(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.severity_by_collision_type(crash_records(spark, folder))


def crashes_by_hour_and_weekend(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.crashes_by_hour_and_weekend(crash_records(spark, folder))


def monthly_crash_trend(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.monthly_crash_trend(crash_records(spark, folder))


def year_over_year_change_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.year_over_year_change_by_type(crash_records(spark, folder))


def distinct_locations_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.distinct_locations_per_year(crash_records(spark, folder))


def crash_count_cube(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.crash_count_cube(crash_records(spark, folder))


def factor_rank_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.factor_rank_per_year(crash_records(spark, folder))


def weekend_share_by_factor(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.weekend_share_by_factor(crash_records(spark, folder))


def crashes_by_day_of_week(spark: SparkSession, folder: str) -> DataFrame:
    return breakdowns.crashes_by_day_of_week(crash_records(spark, folder))


# Approximate and sampled summaries.


def approx_distinct_locations_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_locations_per_year(crash_records(spark, folder))


def approx_hour_quantiles_by_factor(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_hour_quantiles_by_factor(crash_records(spark, folder))


def approx_top_locations(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_locations(crash_records(spark, folder))


def sampled_factor_estimates(spark: SparkSession, folder: str) -> DataFrame:
    return approx.sampled_factor_estimates(crash_records(spark, folder), 0.01, seed=42)


# Locations and places.


# Data quality.


def position_repair(spark: SparkSession, folder: str) -> DataFrame:
    return positions.repair_positions(crash_records(spark, folder))


# The change feed.


def feed_dedup_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return feed.dedup_deliveries(crash_feed(spark, folder))


def record_version_history(spark: SparkSession, folder: str) -> DataFrame:
    return feed.record_version_history(crash_feed(spark, folder))


def feed_snapshot_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return feed.snapshot_as_of(crash_feed(spark, folder), "2010-01-01 00:00:00")


def late_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    return feed.late_delivery_report(crash_feed(spark, folder))


def feed_change_counts_daily(spark: SparkSession, folder: str) -> DataFrame:
    return feed.change_counts_daily(crash_feed(spark, folder))


def severity_upgrades(spark: SparkSession, folder: str) -> DataFrame:
    return feed.severity_upgrades(crash_feed(spark, folder))


def feed_reports_current(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_bundle(feed.current_state(crash_feed(spark, folder)))


def chatty_records(spark: SparkSession, folder: str) -> DataFrame:
    return feed.chatty_records(crash_feed(spark, folder), 10)


def out_of_order_versions(spark: SparkSession, folder: str) -> DataFrame:
    return feed.out_of_order_versions(crash_feed(spark, folder))


def feed_current_state(spark: SparkSession, folder: str) -> DataFrame:
    return feed.current_state(crash_feed(spark, folder))


def keyed_sample(spark: SparkSession, folder: str) -> DataFrame:
    return feed.keyed_sample(crash_feed(spark, folder), seed=42, fraction=0.1)


# Raw CSV export lines.


# Queries that write tables and read them back. Their outputs go to fresh
# folders under the session's shared checkpoint folder.


def csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    path = scratch_path(spark, "factor-report")
    report = reports.crashes_by_factor(crash_records(spark, folder))
    csv_io.write_csv(report, path, header=False, order=["count", "primary_factor"])
    return csv_io.read_csv(spark, path, "primary_factor STRING, count BIGINT")


def csv_sink_header(spark: SparkSession, folder: str) -> DataFrame:
    path = scratch_path(spark, "crash-csv")
    csv_io.write_csv(crash_records(spark, folder), path, header=True)
    return csv_io.read_crash_csv(spark, path, header=True, line_breaks=True)


def clean_crash_table(spark: SparkSession, folder: str) -> DataFrame:
    path = scratch_path(spark, "clean-crashes")
    cleaning.write_clean_crash_table(
        crash_csv_lines(spark, folder), path, scratch_path(spark, "quarantine"), scratch_path(spark, "repeated-files")
    )
    return spark.read.parquet(path)


def feed_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    store = scratch_path(spark, "feed-merge")
    # Replaying history: a year of monthly batches per merge step.
    incremental.incremental_feed_merge(spark, crash_feed(spark, folder), store, per_step=12)
    return incremental.current_table(spark, store)


def incremental_report_merge(spark: SparkSession, folder: str) -> DataFrame:
    store = scratch_path(spark, "report-store")
    crashes = crash_records(spark, folder)
    first = crashes.where(F.col("year") <= 2009)
    rest = crashes.where(~(F.col("year") <= 2009) | F.col("year").isNull())
    incremental.merge_report_load(spark, store, first, "years-through-2009")
    incremental.merge_report_load(spark, store, rest, "later-and-unknown-years")
    return incremental.stored_reports(spark, store)


# Models.


def incapacitating_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.risk_model_scores(crash_records(spark, folder), scratch_path(spark, "risk-model"))


def crash_count_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return models.monthly_forecast(crash_records(spark, folder))
