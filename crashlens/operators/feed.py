"""The change feed: de-duplication, version history and current state.

A feed row is one delivered change message. ``(record_id, version)`` names
one change; its rows differ only in ``feed_seq`` and ``received_at``
(redeliveries and retries). The current state of a record is its highest
version, whatever order the messages arrived in; a delete as the highest
version removes the record.

Per-record work is a hash aggregate keyed by ``record_id`` (or by
``(record_id, version)``), with the newest row chosen by ``max_by`` inside
the aggregate, so even records with hundreds of versions are reduced
map-side before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import MICROS_PER_DAY, crash_time_micros, utc_date
from ..functions.hashing import in_keyed_sample
from ..schema import CRASH_COLUMNS, FEED_COLUMNS
from .counting import top_k_with_ties

CURRENT_COLUMNS = ["record_id", "version", *CRASH_COLUMNS]
SEVERE = ["Incapacitating", "Fatal"]


def dedup_deliveries(feed: DataFrame) -> DataFrame:
    """One row per (record_id, version): its delivery with the smallest feed_seq."""
    others = [c for c in FEED_COLUMNS if c not in ("record_id", "version")]
    first = F.min_by(F.struct(*others), F.col("feed_seq")).alias("_row")
    return (
        feed.groupBy("record_id", "version")
        .agg(first)
        .select("record_id", "version", "_row.*")
        .select(*FEED_COLUMNS)
    )


def record_version_history(feed: DataFrame) -> DataFrame:
    """Versions, deliveries, first and last arrival and deletion per record.

    Deliveries are first counted per (record_id, version) and then rolled up
    per record, two partial aggregates instead of a distinct count.
    """
    per_version = feed.groupBy("record_id", "version").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("received_at").alias("first"),
        F.max("received_at").alias("last"),
        F.bool_or(F.col("change") == "delete").alias("deleted"),
    )
    return per_version.groupBy("record_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max("version").alias("max_version"),
        F.sum("n").cast("long").alias("deliveries"),
        F.min("first").alias("first_received_at"),
        F.max("last").alias("last_received_at"),
        F.coalesce(F.bool_or("deleted"), F.lit(False)).alias("deleted"),
    )


def newest_versions(feed: DataFrame) -> DataFrame:
    """Each record's highest version with its change kind and content, deletes included.

    Should two deliveries of that version disagree, the first delivered
    (smallest feed_seq) wins, so the result never depends on row order.
    """
    order = F.struct(F.col("version"), (-F.col("feed_seq")).alias("_first"))
    newest = F.max_by(F.struct("version", "change", *CRASH_COLUMNS), order)
    return feed.groupBy("record_id").agg(newest.alias("_row")).select("record_id", "_row.*")


def current_state(feed: DataFrame) -> DataFrame:
    """The live crash table: one row per record whose highest version is not a delete."""
    return newest_versions(feed).where(F.col("change") != "delete").select(*CURRENT_COLUMNS)


def snapshot_as_of(feed: DataFrame, instant: dt.datetime | str = "2010-01-01 00:00:00") -> DataFrame:
    """The crash table as it stood at ``instant`` (UTC), from earlier deliveries only."""
    if isinstance(instant, str):
        instant = dt.datetime.fromisoformat(instant)
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=dt.timezone.utc)
    micros = int(instant.timestamp()) * 1_000_000 + instant.microsecond
    before = feed.where(F.unix_micros("received_at") < F.lit(micros))
    return current_state(before)


def _first_version(*columns: str) -> F.Column:
    """Aggregate: the content of a record's first delivered version-1 row."""
    return F.min(F.when(F.col("version") == 1, F.struct("feed_seq", *columns)))


def late_delivery_report(feed: DataFrame) -> DataFrame:
    """Per crash year: records, records later than 30 and 365 days, largest delay."""
    per_record = feed.groupBy("record_id").agg(
        _first_version("year", "month", "day", "hour").alias("v1"),
        F.min(F.unix_micros("received_at")).alias("first_micros"),
    )
    timed = per_record.select(
        F.col("v1.year").alias("year"),
        (F.col("first_micros") - crash_time_micros("v1.year", "v1.month", "v1.day", "v1.hour")).alias("delay"),
    ).where(F.col("delay").isNotNull())
    return timed.groupBy("year").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("delay") > 30 * MICROS_PER_DAY).alias("late_30d"),
        F.count_if(F.col("delay") > 365 * MICROS_PER_DAY).alias("late_365d"),
        F.floor(F.max("delay") / MICROS_PER_DAY).cast("long").alias("max_delay_days"),
    )


def change_counts_daily(feed: DataFrame) -> DataFrame:
    """Feed traffic per UTC arrival day and change kind.

    Counted in three rolled-up steps (per message, per change, per day and
    kind), each a partial aggregate, rather than with distinct counts that
    would expand every feed row.
    """
    keyed = feed.select(utc_date("received_at").alias("day"), "change", "record_id", "version", "feed_seq")
    per_message = keyed.groupBy("day", "change", "record_id", "version", "feed_seq").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_change = per_message.groupBy("day", "change", "record_id", "version").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("n").alias("deliveries")
    )
    return per_change.groupBy("day", "change").agg(
        F.sum("deliveries").cast("long").alias("deliveries"),
        F.sum("messages").cast("long").alias("messages"),
        F.count(F.lit(1)).alias("changes"),
    )


def severity_upgrades(feed: DataFrame) -> DataFrame:
    """Records first reported as not severe and later updated to a severe injury."""
    severe = F.col("injury_type").isin(*SEVERE)
    upgrade = F.when(
        (F.col("version") > 1) & (F.col("change") == "update") & F.coalesce(severe, F.lit(False)),
        F.struct("version", "feed_seq", "injury_type"),
    )
    per_record = feed.groupBy("record_id").agg(
        _first_version("injury_type").alias("v1"),
        F.min(upgrade).alias("up"),
    )
    first_severe = F.coalesce(F.col("v1.injury_type").isin(*SEVERE), F.lit(False))
    return per_record.where(
        F.col("v1").isNotNull() & ~first_severe & F.col("up").isNotNull()
    ).select(
        "record_id",
        F.col("v1.injury_type").alias("first_injury_type"),
        F.col("up.version").alias("upgrade_version"),
        F.col("up.injury_type").alias("upgraded_to"),
    )


def chatty_records(feed: DataFrame, k: int = 10) -> DataFrame:
    """The records with the most versions, every tie at the tenth kept."""
    per_version = feed.groupBy("record_id", "version").agg(F.count(F.lit(1)).alias("n"))
    per_record = per_version.groupBy("record_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("n").cast("long").alias("deliveries"),
    )
    return top_k_with_ties(per_record, k, value="versions").select(
        "record_id", "versions", "deliveries", "rank"
    )


def out_of_order_versions(feed: DataFrame) -> DataFrame:
    """Versions whose first arrival precedes the first arrival of the version before."""
    arrival = feed.groupBy("record_id", "version").agg(F.min("received_at").alias("arrival"))
    previous = arrival.select(
        "record_id",
        (F.col("version") + 1).alias("version"),
        F.col("arrival").alias("previous_arrival"),
    )
    return (
        arrival.where(F.col("version") > 1)
        .join(previous, ["record_id", "version"])
        .where(F.col("arrival") < F.col("previous_arrival"))
        .select("record_id", "version", "arrival", "previous_arrival")
    )


def keyed_sample(feed: DataFrame, seed: int = 42, fraction: float = 0.1,
                 key: str = "record_id") -> DataFrame:
    """Every row whose key falls in the seeded keyed sample; all of a key's rows together."""
    return feed.where(in_keyed_sample(F.col(key), seed, fraction))


# Portable statements of each query's result in DuckDB's SQL dialect, over a
# view named crash_feed. Tests run them as an independent check.
_CONTENT = ("year, month, day, weekend, hour, collision_type, injury_type, primary_factor, "
            "reported_location, latitude, longitude")

FEED_DEDUP_DELIVERIES_SQL = """
SELECT * FROM crash_feed
QUALIFY row_number() OVER (PARTITION BY record_id, version ORDER BY feed_seq) = 1
"""

RECORD_VERSION_HISTORY_SQL = """
SELECT record_id, CAST(count(DISTINCT version) AS BIGINT) AS versions,
       max(version) AS max_version, CAST(count(*) AS BIGINT) AS deliveries,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       bool_or(change = 'delete') AS deleted
FROM crash_feed GROUP BY record_id
"""

FEED_UPSERT_CURRENT_SQL = f"""
SELECT record_id, version, {_CONTENT} FROM crash_feed
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY version DESC, feed_seq) = 1
  AND change <> 'delete'
"""

FEED_SNAPSHOT_AS_OF_SQL = f"""
SELECT record_id, version, {_CONTENT} FROM crash_feed
WHERE received_at < TIMESTAMPTZ '2010-01-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY version DESC, feed_seq) = 1
  AND change <> 'delete'
"""

LATE_DELIVERY_REPORT_SQL = """
WITH per_record AS (
  SELECT record_id,
         min(epoch_us(received_at)) AS first_us,
         arg_min(struct_pack(year, month, day, hour), feed_seq)
           FILTER (WHERE version = 1) AS v1
  FROM crash_feed GROUP BY record_id),
timed AS (
  SELECT v1.year AS year,
         first_us - (CAST(try(make_date(v1.year, v1.month, v1.day)) - DATE '1970-01-01' AS BIGINT) * 86400000000
                     + (CAST(v1.hour // 100 AS BIGINT) * 60 + v1.hour % 100) * 60000000) AS delay
  FROM per_record
  WHERE v1 IS NOT NULL AND v1.hour >= 0 AND v1.hour < 2400 AND v1.hour % 100 < 60
    AND v1.year BETWEEN 1 AND 9999 AND v1.month BETWEEN 1 AND 12 AND v1.day >= 1
    AND v1.day <= CASE WHEN v1.month = 2 THEN
                    CASE WHEN (v1.year % 4 = 0 AND v1.year % 100 <> 0) OR v1.year % 400 = 0
                         THEN 29 ELSE 28 END
                  WHEN v1.month IN (4, 6, 9, 11) THEN 30 ELSE 31 END)
SELECT year, CAST(count(*) AS BIGINT) AS records,
       CAST(count_if(coalesce(delay > 30 * 86400000000, false)) AS BIGINT) AS late_30d,
       CAST(count_if(coalesce(delay > 365 * 86400000000, false)) AS BIGINT) AS late_365d,
       CAST(floor(max(delay) / 86400000000) AS BIGINT) AS max_delay_days
FROM timed GROUP BY year
"""

FEED_CHANGE_COUNTS_DAILY_SQL = """
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, change,
       CAST(count(*) AS BIGINT) AS deliveries,
       CAST(count(DISTINCT feed_seq) AS BIGINT) AS messages,
       CAST(count(DISTINCT (record_id, version)) AS BIGINT) AS changes
FROM crash_feed GROUP BY 1, 2
"""

SEVERITY_UPGRADES_SQL = """
WITH v1 AS (
  SELECT record_id, arg_min(injury_type, feed_seq) AS first_injury_type
  FROM crash_feed WHERE version = 1 GROUP BY record_id),
up AS (
  SELECT record_id, min(version) AS upgrade_version,
         arg_min(injury_type, (version, feed_seq)) AS upgraded_to
  FROM crash_feed
  WHERE version > 1 AND change = 'update' AND injury_type IN ('Incapacitating', 'Fatal')
  GROUP BY record_id)
SELECT v1.record_id, first_injury_type, upgrade_version, upgraded_to
FROM v1 JOIN up USING (record_id)
WHERE first_injury_type IS NULL OR first_injury_type NOT IN ('Incapacitating', 'Fatal')
"""

CHATTY_RECORDS_SQL = """
SELECT record_id, versions, deliveries, rank FROM (
  SELECT record_id, CAST(count(DISTINCT version) AS BIGINT) AS versions,
         CAST(count(*) AS BIGINT) AS deliveries,
         CAST(rank() OVER (ORDER BY count(DISTINCT version) DESC) AS INTEGER) AS rank
  FROM crash_feed GROUP BY record_id)
WHERE rank <= 10
"""

OUT_OF_ORDER_VERSIONS_SQL = """
WITH a AS (SELECT record_id, version, min(received_at) AS arrival
           FROM crash_feed GROUP BY record_id, version)
SELECT a.record_id, a.version, a.arrival, p.arrival AS previous_arrival
FROM a JOIN a AS p ON p.record_id = a.record_id AND p.version = a.version - 1
WHERE a.version > 1 AND a.arrival < p.arrival
"""

KEYED_SAMPLE_SQL = """
SELECT * FROM crash_feed
WHERE substr(md5('42:' || CAST(record_id AS VARCHAR)), 1, 8) < '1999999a'
"""

NEW_RECORD_COUNTS_SQL = """
SELECT year, collision_type, CAST(count(*) AS BIGINT) AS count FROM (
  SELECT record_id, arg_min(struct_pack(year, collision_type), feed_seq) AS v
  FROM crash_feed WHERE version = 1 GROUP BY record_id)
CROSS JOIN LATERAL (SELECT v.year AS year, v.collision_type AS collision_type)
GROUP BY year, collision_type
"""

HOTSPOT_ALERTS_SQL = """
WITH firsts AS (
  SELECT record_id, arg_min(struct_pack(year, month, day, reported_location), feed_seq) AS v
  FROM crash_feed WHERE version = 1 GROUP BY record_id)
SELECT v.reported_location AS reported_location,
       try(make_date(v.year, v.month, v.day)) AS crash_date,
       CAST(count(*) AS BIGINT) AS crashes
FROM firsts
WHERE v.reported_location IS NOT NULL AND try(make_date(v.year, v.month, v.day)) IS NOT NULL
  AND v.year BETWEEN 1 AND 9999
GROUP BY 1, 2 HAVING count(*) >= 5
"""

MONTHLY_COUNTS_WITH_LATENESS_SQL = """
WITH firsts AS (
  SELECT record_id, min(received_at) AS arrival,
         arg_min(struct_pack(year, month), (received_at, feed_seq)) AS v
  FROM crash_feed WHERE version = 1 GROUP BY record_id),
timed AS (
  SELECT v.year AS year, v.month AS month,
         arrival < CAST(make_date(v.year, v.month, 1) + INTERVAL 1 MONTH + INTERVAL 30 DAY
                        AS TIMESTAMP) AT TIME ZONE 'UTC' AS on_time
  FROM firsts WHERE v.year BETWEEN 2003 AND 2015 AND v.month BETWEEN 1 AND 12)
SELECT year, month, CAST(count_if(on_time) AS BIGINT) AS counted,
       CAST(count_if(NOT on_time) AS BIGINT) AS late
FROM timed GROUP BY year, month
"""
