"""Streaming jobs over the change feed.

Each job reads change messages as a stream (any streaming DataFrame with the
feed's columns, such as Parquet files landing in a folder), keeps its
progress in a checkpoint folder and writes its results to tables under an
output folder. Sinks are idempotent per micro-batch: a batch writes fresh
folders and then records itself in a ledger, so a batch replayed after a
restart is recognised and skipped, and nothing is applied twice.

* ``current_state``: upserts every batch into the keyed current table;
  an older version never replaces a newer one, deletes stay as tombstones.
* ``feed_reports``: keeps the four reports over the live records, moving a
  record's count from its old groups to its new ones when a newer version
  arrives and dropping groups whose count falls to zero.
* ``dedup_deliveries``: passes each (record_id, version) on once.
* ``new_record_counts``: counts first versions per (year, collision_type).
* ``monthly_counts_with_lateness``: counts new records per crash month,
  closing a month 30 days after it ends and counting later arrivals apart.
* ``hotspot_alerts``: raises an alert when a location and day reach K crashes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.dates import MICROS_PER_DAY, crash_date
from ..operators.feed import dedup_deliveries as first_deliveries
from ..plans import incremental
from ..plans.reports import BUNDLE_COLUMNS, report_rows
from ..schema import FEED_COLUMNS, FEED_SCHEMA, INCAPACITATING


def read_feed_files(spark: SparkSession, folder: str, files_per_batch: int = 2) -> DataFrame:
    """Change messages as a stream of Parquet files landing in ``folder``."""
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def _start(df: DataFrame, checkpoint: str, handler=None, once: bool = True) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    if handler is not None:
        writer = writer.foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def _already_done(spark: SparkSession, store: str, batch_id: int) -> bool:
    step = f"batch-{batch_id:012d}"
    return any(s == step for s, _, _ in incremental.read_ledger(spark, store))


# The keyed current table, upserted per micro-batch.


def current_state(stream: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Upsert each micro-batch into the keyed current table kept under ``out``."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        step = f"batch-{batch_id:012d}"
        incremental.merge_feed_batches(spark, out, [(step, batch)])

    return _start(stream, checkpoint, upsert, once=once)


def current_table(spark: SparkSession, out: str) -> DataFrame:
    return incremental.current_table(spark, out)


# The four reports over the live records, maintained by signed deltas.


def _signed_rows(rows: DataFrame, severity: str) -> DataFrame:
    """What ``rows`` add to the four reports; their ``sign`` column says whether they join or leave."""
    fine = rows.groupBy("year", "collision_type", "primary_factor").agg(
        F.sum("sign").alias("count"),
        F.sum(F.when(F.col("injury_type") == F.lit(severity), F.col("sign")).otherwise(0)).alias("severe"),
    )
    return report_rows(fine)


def feed_reports(stream: DataFrame, out: str, checkpoint: str,
                 severity: str = INCAPACITATING, once: bool = True) -> StreamingQuery:
    """Keep the four reports over the live records under ``out``.

    Per micro-batch: the batch's newest version of each record is compared
    with the stored one; a record whose version advances takes back its old
    content's counts (if it was live) and adds its new content's counts (if
    not deleted). The keyed state and the report counts are written as one
    ledgered step, so a replayed batch changes nothing.
    """
    state_store = f"{out.rstrip('/')}/state"
    report_store = f"{out.rstrip('/')}/reports"

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        step = f"batch-{batch_id:012d}"
        if _already_done(spark, report_store, batch_id):
            return
        entries = incremental._ledger_rows(spark, state_store)
        if step not in [e[0] for e in entries]:
            incremental.merge_feed_batches(spark, state_store, [(step, batch)])
            entries = incremental._ledger_rows(spark, state_store)
        # The state step can be from before a stop; compare against the state it was merged into.
        i = [e[0] for e in entries].index(step)
        # The step's delta holds exactly the records whose version advanced.
        moved = spark.read.parquet(entries[i][1])
        counted = ["change", "year", "collision_type", "primary_factor", "injury_type"]
        signed = moved.select(*counted, F.lit(1).alias("sign"))
        old = incremental.state_as_of(spark, state_store, i, ["record_id", "version", *counted], of=moved)
        if old is not None:
            signed = signed.unionByName(old.select(*counted, F.lit(-1).alias("sign")))
        delta = _signed_rows(signed.where(F.col("change") != "delete"), severity)
        reports_ledger = incremental.read_ledger(spark, report_store)
        if reports_ledger:
            delta = spark.read.parquet(reports_ledger[-1][1]).unionByName(delta)
        group_keys = [c for c in BUNDLE_COLUMNS if c != "count"]
        stored = (
            delta.groupBy(*group_keys).agg(F.sum("count").cast("long").alias("count"))
            .where(F.col("count") != 0)
        )
        path = incremental._new_state_path(report_store, step)
        stored.repartition(1).write.parquet(path)
        incremental._record(spark, report_store, step, path, len(reports_ledger))

    return _start(stream, checkpoint, apply, once=once)


def reports_table(spark: SparkSession, out: str) -> DataFrame:
    return incremental.stored_reports(spark, f"{out.rstrip('/')}/reports")


# Rows that come first of their key, looked up in what earlier batches wrote.


def _new_firsts(batch: DataFrame, earlier: DataFrame | None, keys: list[str], order: list[str]) -> DataFrame:
    """The first row of each key in ``batch``, if no row of ``earlier`` comes before it.

    ``order`` names the columns that decide; among them, ``_new`` is 1 for rows
    of the batch and 0 for earlier ones. ``_before`` is the earlier first row.
    """
    rows = batch.withColumn("_new", F.lit(1))
    if earlier is not None:
        rows = rows.unionByName(earlier.withColumn("_new", F.lit(0)), allowMissingColumns=True)
    row = F.struct(*order, *[c for c in rows.columns if c not in (*keys, *order)])
    firsts = rows.groupBy(*keys).agg(F.min(row).alias("_row"), F.min(F.when(F.col("_new") == 0, row)).alias("_before"))
    return firsts.where("_row._new = 1").select(*keys, "_row.*", "_before").drop("_new")


def _kept(spark: SparkSession, store: str, step: str, rows_after: Callable[[DataFrame | None], DataFrame]) -> list[str]:
    """The folders written under ``store`` up to ``step``, whose rows follow from those of earlier steps.

    A step repeated after a stop finds its folder and writes nothing.
    """
    folders = {name: path for name, path, _ in incremental.read_ledger(spark, store)}
    if step not in folders:
        earlier = spark.read.parquet(*folders.values()) if folders else None
        path = incremental._new_state_path(store, step)
        rows_after(earlier).write.parquet(path)
        incremental._record(spark, store, step, path, len(folders))
        folders[step] = path
    return list(folders.values())[: list(folders).index(step) + 1]


# Passing each change on once.


def dedup_deliveries(stream: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append each (record_id, version) to ``out`` as its delivery with the smallest feed_seq.

    The changes in ``out`` are those passed on before. Should a smaller
    feed_seq come in a later batch, it is appended as a correction, which
    ``deliveries_table`` prefers.
    """
    keys = ["record_id", "version"]

    def write(batch: DataFrame, batch_id: int) -> None:
        def unseen(passed_on: DataFrame | None) -> DataFrame:
            seen = passed_on.select(*keys, "feed_seq") if passed_on is not None else None
            return _new_firsts(batch, seen, keys, ["feed_seq", "_new"]).select(*FEED_COLUMNS)

        _kept(batch.sparkSession, out, f"batch-{batch_id:012d}", unseen)

    return _start(stream, checkpoint, write, once=once)


def deliveries_table(spark: SparkSession, out: str) -> DataFrame:
    """Each change once, as written by ``dedup_deliveries``, corrections applied."""
    return first_deliveries(appended_table(spark, out))


def appended_table(spark: SparkSession, out: str, schema: str | None = None) -> DataFrame:
    """All batch outputs recorded in ``out``'s ledger, as one table."""
    paths = [p for _, p, _ in incremental.read_ledger(spark, out)]
    if not paths:
        raise FileNotFoundError(f"no batch has been written to {out}")
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(*paths)


# Counting first versions.


def _count_new_records(stream: DataFrame, out: str, checkpoint: str, groups: dict[str, Column], name: str,
                       once: bool, shown: str = "true") -> StreamingQuery:
    """Append to ``out`` the groups that get new records in a batch, with all their records so far.

    A record counts once, by the version-1 delivery with the smallest feed_seq
    in the first batch that has one. Counted records are kept with their
    groups. ``shown`` is the condition for a group to be appended.
    """

    def count(batch: DataFrame, batch_id: int) -> None:
        spark, step = batch.sparkSession, f"batch-{batch_id:012d}"
        if _already_done(spark, out, batch_id):
            return
        delivered = batch.where(F.col("version") == 1).select("record_id", "feed_seq", *[c.alias(g) for g, c in groups.items()])

        def unseen(counted: DataFrame | None) -> DataFrame:
            seen = counted.select("record_id") if counted is not None else None
            return _new_firsts(delivered, seen, ["record_id"], ["_new", "feed_seq"]).select("record_id", *groups)

        *earlier, latest = _kept(spark, f"{out.rstrip('/')}/_records", step, unseen)
        records = spark.read.parquet(latest).withColumn("_new", F.lit(True))
        if earlier:
            records = records.unionByName(spark.read.parquet(*earlier).withColumn("_new", F.lit(False)))
        counts = records.groupBy(*groups).agg(F.count(F.lit(1)).alias(name), F.bool_or("_new").alias("_new"))
        path = incremental._new_state_path(out, step)
        counts.where("_new").where(shown).drop("_new").withColumn(
            "_batch", F.lit(batch_id)
        ).write.parquet(path)
        incremental._record(spark, out, step, path, batch_id)

    return _start(stream, checkpoint, count, once=once)


def new_record_counts(stream: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Per (year, collision_type), the number of records whose first version arrived."""
    groups = {name: F.col(name) for name in ("year", "collision_type")}
    return _count_new_records(stream, out, checkpoint, groups, "count", once)


def latest_groups(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """The newest row of every group that ``out`` has counts of."""
    rows = appended_table(spark, out)
    value_cols = [c for c in rows.columns if c not in keys and c != "_batch"]
    newest = F.max_by(F.struct(*value_cols), F.col("_batch"))
    return rows.groupBy(*keys).agg(newest.alias("_v")).select(*keys, "_v.*")


# Monthly counts with a 30-day lateness deadline.

_MONTH_OUT = "year INT, month INT, counted LONG, late LONG"


def _deadline_us():
    """First instant (UTC) of the month after (year, month), plus 30 days, in microseconds."""
    following = F.add_months(F.make_date(F.col("year"), F.col("month"), F.lit(1)), 1)
    return (F.unix_date(following).cast("long") + 30) * MICROS_PER_DAY


def _open_months(out: str) -> str:
    return f"{out.rstrip('/')}/_open"


def monthly_counts_with_lateness(stream: DataFrame, out: str, checkpoint: str,
                                 first_year: int = 2003, last_year: int = 2015,
                                 once: bool = True) -> StreamingQuery:
    """New records per crash month; months close 30 days after they end.

    Each record counts once, by its earliest version-1 delivery, which is kept
    for later batches. Should an earlier one come in one of these, the record's
    count moves to where that one belongs. The sink holds the on-time counts of
    open months and the arrival-time clock (the latest arrival seen) in a
    small ledgered table; a month is emitted and dropped from it once the
    clock passes the month's deadline, and records arriving after their
    month's deadline are emitted apart as late. Only open months are held.
    """
    open_store = _open_months(out)
    arrival = ["arrival_us", "feed_seq", "year", "month"]

    def moved_arrivals(batch: DataFrame, step: str) -> DataFrame:
        """Earliest arrivals that are new with this batch, with sign 1, and those that they replace, with sign -1."""
        delivered = batch.where(F.col("version") == 1).select(
            "record_id", F.unix_micros("received_at").alias("arrival_us"), "feed_seq", "year", "month"
        )

        def earliest(kept: DataFrame | None) -> DataFrame:
            seen = kept.select("record_id", *arrival) if kept is not None else None
            found = _new_firsts(delivered, seen, ["record_id"], ["arrival_us", "feed_seq", "_new"])
            return found.select("record_id", *arrival, F.struct(*[F.col(f"_before.{c}") for c in arrival]).alias("before"))

        spark = batch.sparkSession
        changed = spark.read.parquet(_kept(spark, f"{out.rstrip('/')}/_arrivals", step, earliest)[-1])
        rows = changed.select(*arrival, F.lit(1).alias("sign")).unionByName(
            changed.where("before.feed_seq IS NOT NULL").select("before.*", F.lit(-1).alias("sign"))
        )
        # The earliest version-1 delivery decides; its month must then be valid.
        return rows.where(F.col("year").between(first_year, last_year) & F.col("month").between(1, 12))

    def close_months(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        step = f"batch-{batch_id:012d}"
        if _already_done(spark, out, batch_id):
            return
        entries = incremental._ledger_rows(spark, open_store)
        steps = [e[0] for e in entries]
        upto = steps.index(step) if step in steps else len(entries)
        held = spark.read.parquet(entries[upto - 1][1]) if upto else None
        rows = moved_arrivals(batch, step).withColumn("deadline", _deadline_us())
        per_month = rows.groupBy("year", "month").agg(
            F.sum(F.when(F.col("arrival_us") < F.col("deadline"), F.col("sign")).otherwise(0)).alias("on_time"),
            F.sum(F.when(F.col("arrival_us") >= F.col("deadline"), F.col("sign")).otherwise(0)).alias("late"),
            F.max("arrival_us").alias("latest"),
        )
        if held is not None:
            previous = held.where(F.col("year").isNotNull()).select(
                "year", "month", F.col("counted").alias("on_time"),
                F.lit(0).cast("long").alias("late"), F.col("clock").alias("latest"),
            )
            per_month = per_month.unionByName(previous)
        # The clock is a single number: the latest arrival seen so far.
        clock_rows = per_month.agg(F.max("latest").alias("clock"))
        if held is not None:
            clock_rows = clock_rows.unionByName(held.agg(F.max("clock").alias("clock")))
        clock = clock_rows.agg(F.max("clock")).first()[0]
        totals = per_month.groupBy("year", "month").agg(
            F.sum("on_time").cast("long").alias("counted"), F.sum("late").cast("long").alias("late")
        ).withColumn("deadline", _deadline_us()).persist()
        try:
            if step not in steps:
                still_open = totals.where(F.col("deadline") > F.lit(clock)).select(
                    "year", "month", "counted", F.lit(clock).cast("long").alias("clock")
                )
                marker = spark.range(1).select(
                    F.lit(None).cast("int").alias("year"), F.lit(None).cast("int").alias("month"),
                    F.lit(0).cast("long").alias("counted"), F.lit(clock).cast("long").alias("clock"),
                )
                path = incremental._new_state_path(open_store, step)
                still_open.unionByName(marker).coalesce(1).write.parquet(path)
                incremental._record(spark, open_store, step, path, len(entries))
            closed = totals.where(F.col("deadline") <= F.lit(clock)).select(
                "year", "month", "counted", F.lit(0).cast("long").alias("late")
            )
            late = totals.where(F.col("late") != 0).select(
                "year", "month", F.lit(0).cast("long").alias("counted"), "late"
            )
            path = incremental._new_state_path(out, step)
            closed.unionByName(late).where((F.col("counted") != 0) | (F.col("late") != 0)).write.parquet(path)
            incremental._record(spark, out, step, path, batch_id)
        finally:
            totals.unpersist()

    return _start(stream, checkpoint, close_months, once=once)


def monthly_counts_table(spark: SparkSession, out: str) -> DataFrame:
    """On-time and late counts of every month with a record; open months have their counts so far."""
    rows = appended_table(spark, out, _MONTH_OUT)
    # A stop can leave a newer open state whose closed months are not in ``out`` yet, so take that of the last output.
    last = incremental.read_ledger(spark, out)[-1][0]
    held = next(path for step, path, *_ in incremental._ledger_rows(spark, _open_months(out)) if step == last)
    still_open = spark.read.parquet(held).where(F.col("year").isNotNull()).select(
        "year", "month", "counted", F.lit(0).cast("long").alias("late")
    )
    rows = rows.unionByName(still_open)
    return rows.groupBy("year", "month").agg(
        F.sum("counted").cast("long").alias("counted"), F.sum("late").cast("long").alias("late")
    ).where((F.col("counted") > 0) | (F.col("late") > 0))


# Hotspot alerts.


def hotspot_alerts(stream: DataFrame, out: str, checkpoint: str, threshold: int = 5,
                   once: bool = True) -> StreamingQuery:
    """Alerts for (location, crash date) pairs reaching ``threshold`` new records."""
    groups = {"reported_location": F.col("reported_location"), "crash_date": crash_date()}
    reached = f"reported_location IS NOT NULL AND crash_date IS NOT NULL AND crashes >= {threshold}"
    return _count_new_records(stream, out, checkpoint, groups, "crashes", once, reached)
