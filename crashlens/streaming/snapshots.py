"""The four reports as of the end of each arrival month, published while the feed streams in.

An arrival month is closed once a later month has arrivals. What a closed month
shows can still change: a row that comes late corrects its own month and every
later one. So the job doesn't keep reports but movements, which say how many
crashes joined or left a report's group in a month. A month's report is the sum
of all movements up to it, and a late row changes only a few of them.

Each micro-batch writes one folder and then records itself in a ledger:

* ``state``: per record and arrival month the highest version that arrived;
* ``moves``: the changes of the movements;
* ``months``: the arrival months of the batch;
* ``reports`` and ``published``: the reports of the months it closed or corrected.

A batch that is replayed after a stop finds itself in the ledger and does nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.dates import utc_date
from ..plans import incremental
from ..schema import INCAPACITATING, REPORT_NAMES
from .feed import _start

_CONTENT = ["year", "collision_type", "primary_factor", "injury_type"]
_GROUP = ["report", "year", "collision_type", "primary_factor"]
_REPORTS = "arrival_month DATE, report STRING, year INT, collision_type STRING, primary_factor STRING, count BIGINT"
_SCHEMAS = {
    "state": "record_id BIGINT, arrival_month DATE, version INT, received_at TIMESTAMP, feed_seq BIGINT, "
             "change STRING, year INT, collision_type STRING, primary_factor STRING, injury_type STRING",
    "moves": _REPORTS,
    "months": "arrival_month DATE",
    "reports": f"{_REPORTS}, step BIGINT",
    "published": "arrival_month DATE, step BIGINT",
}


def _highest_versions(rows: DataFrame) -> DataFrame:
    """Per record and arrival month, the highest version; its earliest delivery gives the content."""
    others = ["version", "received_at", "feed_seq", "change", *_CONTENT]
    order = F.struct(F.col("version"), (-F.unix_micros("received_at")).alias("_r"), (-F.col("feed_seq")).alias("_s"))
    best = F.max_by(F.struct(*others), order).alias("_row")
    return rows.groupBy("record_id", "arrival_month").agg(best).select("record_id", "arrival_month", "_row.*")


def _movements(highest: DataFrame, severity: str) -> DataFrame:
    """How many crashes join (or, below zero, leave) each report's groups in each month."""
    by_month = Window.partitionBy("record_id").orderBy("arrival_month")
    known = F.max("version").over(by_month.rowsBetween(Window.unboundedPreceding, -1))
    newer = highest.withColumn("_known", known).where("_known IS NULL OR version > _known")
    content = F.when(F.col("change") != "delete", F.struct(*_CONTENT))
    turns = newer.select("arrival_month", content.alias("joined"), F.lag(content).over(by_month).alias("left"))
    both = F.expr("inline(array(struct(joined AS row, 1 AS sign), struct(left AS row, -1 AS sign)))")
    moved = turns.select("arrival_month", both).where("row IS NOT NULL")
    fine = moved.groupBy("arrival_month", "row").agg(F.sum("sign").alias("count"))

    def group(name: str, *columns: str):
        return F.struct(
            F.lit(name).alias("report"),
            *[
                (F.col(f"row.{c}") if c in columns else F.lit(None).cast("int" if c == "year" else "string")).alias(c)
                for c in _GROUP[1:]
            ],
        )

    by_type, by_year, by_factor, casualties = REPORT_NAMES
    severe = F.col("row.injury_type") == severity
    groups = F.array(
        group(by_type, "year", "collision_type"),
        group(by_year, "year", "primary_factor"),
        group(by_factor, "primary_factor"),
        F.when(severe, group(casualties, "primary_factor")),
    )
    return fine.select("arrival_month", "count", F.explode(F.array_compact(groups)).alias("g")).select(
        "arrival_month", "g.*", "count"
    )


def _summed(moves: DataFrame) -> DataFrame:
    total = moves.groupBy("arrival_month", *_GROUP).agg(F.sum("count").alias("count"))
    return total.where("count <> 0")


def _reports_of(moves: DataFrame, months: list[dt.date]) -> DataFrame:
    """The reports at the end of each of ``months``: each group's sum lasts until its next movement."""
    by_month = Window.partitionBy(*_GROUP).orderBy("arrival_month")
    lasting = _summed(moves).select(
        F.col("arrival_month").alias("since"),
        F.lead("arrival_month").over(by_month).alias("until"),
        *_GROUP,
        F.sum("count").over(by_month).alias("count"),
    )
    wanted = F.array(*[F.lit(month) for month in months]).cast("array<date>")
    shown = F.filter(wanted, lambda m: (m >= F.col("since")) & (F.col("until").isNull() | (m < F.col("until"))))
    return lasting.where("count > 0").select(F.explode(shown).alias("arrival_month"), *_GROUP, "count")


def _read(spark: SparkSession, paths: list[str], part: str) -> DataFrame:
    reader = spark.read.schema(_SCHEMAS[part])
    return reader.parquet(*[f"{path}/{part}" for path in paths]) if paths else spark.createDataFrame([], _SCHEMAS[part])


def _months(spark: SparkSession, paths: list[str]) -> set[dt.date]:
    """Arrival months, of which a century has 1200."""
    return {row.arrival_month for row in _read(spark, paths, "months").distinct().collect()}


def report_snapshots(stream: DataFrame, out: str, checkpoint: str, severity: str = INCAPACITATING,
                     once: bool = True, compact_every: int = 16) -> StreamingQuery:
    """Publish the reports of each closed arrival month under ``out``, and correct them when rows come late."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark, step = batch.sparkSession, f"batch-{batch_id:012d}"
        entries = incremental._ledger_rows(spark, out)
        if any(entry[0] == step for entry in entries):
            return
        live = incremental._live_paths(entries)
        path = incremental._new_state_path(out, step)

        arrived = batch.withColumn("arrival_month", F.trunc(utc_date("received_at"), "month"))
        _highest_versions(arrived).write.parquet(f"{path}/state")
        rows = _read(spark, [path], "state")
        rows.select("arrival_month").distinct().coalesce(1).write.parquet(f"{path}/months")

        # Only records with new rows can move; what they did before is taken back.
        touched = _read(spark, live, "state").join(rows.select("record_id").distinct(), "record_id", "left_semi")
        before = _movements(_highest_versions(touched), severity)
        after = _movements(_highest_versions(touched.unionByName(rows)), severity)
        moves = _summed(after.unionByName(before.withColumn("count", -F.col("count"))))
        moves.coalesce(1).write.parquet(f"{path}/moves")

        known, new = _months(spark, live), _months(spark, [path])
        changed = _read(spark, [path], "moves").agg(F.min("arrival_month")).first()[0]
        first = min([*(new - known), *([changed] if changed else []), *sorted(known)[-1:]], default=None)
        closed = [month for month in sorted(known | new)[:-1] if month >= first]
        number = F.lit(len(entries)).cast("long").alias("step")
        reports = _reports_of(_read(spark, [*live, path], "moves"), closed)
        reports.select("*", number).coalesce(1).write.parquet(f"{path}/reports")
        shown = spark.createDataFrame([(month,) for month in closed], _SCHEMAS["months"])
        shown.select("*", number).coalesce(1).write.parquet(f"{path}/published")
        incremental._record(spark, out, step, path, len(entries), "delta")
        if len(live) >= compact_every:
            _compact(spark, out, [*live, path], len(entries) + 1)

    return _start(stream, checkpoint, publish, once=once)


def _compact(spark: SparkSession, out: str, live: list[str], number: int) -> None:
    """Fold the folders of many batches into one."""
    path = incremental._new_state_path(out, "compacted")
    step = F.lit(number).cast("long").alias("step")
    _highest_versions(_read(spark, live, "state")).write.parquet(f"{path}/state")
    _summed(_read(spark, live, "moves")).coalesce(1).write.parquet(f"{path}/moves")
    _read(spark, live, "months").distinct().coalesce(1).write.parquet(f"{path}/months")
    snapshots_table(spark, out).select("*", step).coalesce(1).write.parquet(f"{path}/reports")
    published = _read(spark, live, "published").select("arrival_month").distinct()
    published.select("*", step).coalesce(1).write.parquet(f"{path}/published")
    incremental._record(spark, out, f"compacted-{number}", path, number, "base")


def snapshots_table(spark: SparkSession, out: str) -> DataFrame:
    """The reports of every closed arrival month, as last published."""
    live = incremental._live_paths(incremental._ledger_rows(spark, out))
    latest = _read(spark, live, "published").groupBy("arrival_month").agg(F.max("step").alias("step"))
    return _read(spark, live, "reports").join(latest, ["arrival_month", "step"]).drop("step")


# The published reports in DuckDB's SQL dialect, over a view named crash_feed: the feed is
# taken as it stood at the end of each closed month. Tests run it as an independent check.
REPORT_SNAPSHOTS_SQL = """
WITH months AS (
  SELECT DISTINCT date_trunc('month', timezone('UTC', received_at)) AS m FROM crash_feed),
live AS (
  SELECT * FROM months JOIN crash_feed ON timezone('UTC', received_at) < m + INTERVAL 1 MONTH
  WHERE m < (SELECT max(m) FROM months)
  QUALIFY row_number() OVER (PARTITION BY m, record_id ORDER BY version DESC, received_at, feed_seq) = 1
    AND change <> 'delete')
SELECT CAST(m AS DATE) AS arrival_month, * EXCLUDE (m) FROM (
  SELECT m, 'collisionTypeCountPerYear' AS report, year, collision_type, NULL AS primary_factor, count(*) AS count
  FROM live GROUP BY ALL
  UNION ALL SELECT m, 'injuriesPerFactorPerYear', year, NULL, primary_factor, count(*) FROM live GROUP BY ALL
  UNION ALL SELECT m, 'injuriesPerFactor', NULL, NULL, primary_factor, count(*) FROM live GROUP BY ALL
  UNION ALL SELECT m, 'casualtyPerFactor', NULL, NULL, primary_factor, count(*) FROM live
  WHERE injury_type = 'Incapacitating' GROUP BY ALL)
"""
