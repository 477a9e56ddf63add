"""Streaming jobs end where their batch counterparts are, and survive restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from crashlens.operators import feed as feed_ops
from crashlens.plans import incremental
from crashlens.plans import reports as R
from crashlens.schema import CRASH_FIELDS, FEED_SCHEMA
from crashlens.streaming import feed as feed_stream
from crashlens.streaming import files as file_stream
from crashlens.streaming import snapshots
from crashlens.sources.tables import crash_csv_lines, crash_feed

from .helpers import assert_same_bag, duckdb_rows


def _stage_feed(spark, folder, target, years):
    """Write the feed's deliveries of ``years`` (by arrival) as one file per year."""
    feed = crash_feed(spark, folder)
    arrival_year = F.year("received_at")
    for y in years:
        feed.where(arrival_year == y).coalesce(1).write.mode("append").parquet(target)


def _all_years(spark, folder):
    return sorted(r[0] for r in crash_feed(spark, folder).select(F.year("received_at")).distinct().collect())


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


@pytest.fixture()
def feed_files(spark, sf0001, scratch_dir):
    years = _all_years(spark, sf0001)
    path = os.path.join(scratch_dir, "arrivals")
    _stage_feed(spark, sf0001, path, years[:-3])
    return path, years


def _restart_with_rest(spark, sf0001, path, years):
    _stage_feed(spark, sf0001, path, years[-3:])


def test_current_state_upserts_and_restarts(spark, sf0001, scratch_dir, feed_files):
    path, years = feed_files
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    _run(feed_stream.current_state(feed_stream.read_feed_files(spark, path), out, ckpt))
    _restart_with_rest(spark, sf0001, path, years)
    _run(feed_stream.current_state(feed_stream.read_feed_files(spark, path), out, ckpt))
    _run(feed_stream.current_state(feed_stream.read_feed_files(spark, path), out, ckpt))
    want = feed_ops.current_state(crash_feed(spark, sf0001))
    assert_same_bag(feed_stream.current_table(spark, out).collect(), want.collect())


def test_feed_reports_follow_versions(spark, sf0001, scratch_dir, feed_files):
    path, years = feed_files
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    _run(feed_stream.feed_reports(feed_stream.read_feed_files(spark, path), out, ckpt))
    _restart_with_rest(spark, sf0001, path, years)
    _run(feed_stream.feed_reports(feed_stream.read_feed_files(spark, path), out, ckpt))
    want = R.report_bundle(feed_ops.current_state(crash_feed(spark, sf0001)))
    got = feed_stream.reports_table(spark, out)
    assert got.where(F.col("count") <= 0).count() == 0
    assert_same_bag(got.collect(), want.collect())


def test_state_of_some_records_leaves_the_others_out(spark, scratch_dir):
    # Made-up messages: record 1 gets a second version, record 2 stays.
    def batch(*rows):
        absent = {name: F.lit(None).cast(kind) for name, kind in CRASH_FIELDS if name != "year"}
        given = "feed_seq LONG, record_id LONG, version INT, change STRING, year INT"
        return spark.createDataFrame([(i, r, v, "upsert", y) for i, (r, v, y) in enumerate(rows)], given).withColumns(absent)

    store = os.path.join(scratch_dir, "some-records")
    incremental.merge_feed_batches(spark, store, [("a", batch((1, 1, 2009), (2, 1, 2010))), ("b", batch((1, 2, 2011)))])
    moved = spark.createDataFrame([(1,)], "record_id LONG")
    wanted = ["record_id", "version", "year"]
    assert [tuple(r) for r in incremental.state_as_of(spark, store, 1, wanted, of=moved).collect()] == [(1, 1, 2009)]
    assert [tuple(r) for r in incremental.state_as_of(spark, store, 2, wanted, of=moved).collect()] == [(1, 2, 2011)]


def test_dedup_deliveries_passes_each_change_once(spark, sf0001, scratch_dir, feed_files):
    path, years = feed_files
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    _run(feed_stream.dedup_deliveries(feed_stream.read_feed_files(spark, path), out, ckpt))
    _restart_with_rest(spark, sf0001, path, years)
    _run(feed_stream.dedup_deliveries(feed_stream.read_feed_files(spark, path), out, ckpt))
    got = feed_stream.deliveries_table(spark, out)
    assert got.count() == got.select("record_id", "version").distinct().count()
    assert_same_bag(got.collect(), feed_ops.dedup_deliveries(crash_feed(spark, sf0001)).collect())


def test_a_smaller_feed_seq_in_a_later_file_wins(spark, scratch_dir):
    path, out, ckpt = (os.path.join(scratch_dir, name) for name in ("arrivals", "deduped", "deduped-ckpt"))
    # Made-up deliveries: (feed_seq, record_id) of version 1, in two files.
    for rows, want in [([(5, 1), (6, 1), (7, 2)], {(5, 1), (7, 2)}), ([(3, 1), (9, 2), (4, 3)], {(3, 1), (7, 2), (4, 3)})]:
        given = spark.createDataFrame(rows, "feed_seq long, record_id long").withColumn("version", F.lit(1))
        columns = [
            (F.col(f.name) if f.name in given.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in FEED_SCHEMA.fields
        ]
        given.select(columns).coalesce(1).write.mode("append").parquet(path)
        _run(feed_stream.dedup_deliveries(feed_stream.read_feed_files(spark, path), out, ckpt))
        assert {(r.feed_seq, r.record_id) for r in feed_stream.deliveries_table(spark, out).collect()} == want


def test_new_records_monthly_and_alerts(spark, sf0001, scratch_dir, feed_files):
    path, years = feed_files
    _restart_with_rest(spark, sf0001, path, years)
    stream = feed_stream.read_feed_files(spark, path)
    runs = {}
    for name, start in [
        ("new", lambda o, c: feed_stream.new_record_counts(stream, o, c)),
        ("monthly", lambda o, c: feed_stream.monthly_counts_with_lateness(stream, o, c)),
        ("alerts", lambda o, c: feed_stream.hotspot_alerts(stream, o, c, threshold=2)),
    ]:
        out, ckpt = os.path.join(scratch_dir, name), os.path.join(scratch_dir, f"{name}-ckpt")
        _run(start(out, ckpt))
        runs[name] = out
    assert_same_bag(
        feed_stream.latest_groups(spark, runs["new"], ["year", "collision_type"]).collect(),
        duckdb_rows(sf0001, feed_ops.NEW_RECORD_COUNTS_SQL),
    )
    assert_same_bag(
        feed_stream.monthly_counts_table(spark, runs["monthly"]).collect(),
        duckdb_rows(sf0001, feed_ops.MONTHLY_COUNTS_WITH_LATENESS_SQL),
    )
    alerts = feed_stream.latest_groups(spark, runs["alerts"], ["reported_location", "crash_date"])
    assert_same_bag(
        alerts.collect(),
        duckdb_rows(sf0001, feed_ops.HOTSPOT_ALERTS_SQL.replace(">= 5", ">= 2")),
    )


def _stage_export_files(spark, folder, target):
    lines = crash_csv_lines(spark, folder)
    (
        lines.repartition("file_name").sortWithinPartitions("file_name", "line_no")
        .select("file_name", "line").write.partitionBy("file_name").text(target)
    )


def test_monthly_counts_survive_a_restart(spark, sf0001, scratch_dir, feed_files):
    path, years = feed_files
    out, ckpt = os.path.join(scratch_dir, "monthly"), os.path.join(scratch_dir, "monthly-ckpt")
    _run(feed_stream.monthly_counts_with_lateness(feed_stream.read_feed_files(spark, path), out, ckpt))
    _restart_with_rest(spark, sf0001, path, years)
    _run(feed_stream.monthly_counts_with_lateness(feed_stream.read_feed_files(spark, path), out, ckpt))
    _run(feed_stream.monthly_counts_with_lateness(feed_stream.read_feed_files(spark, path), out, ckpt))
    assert_same_bag(
        feed_stream.monthly_counts_table(spark, out).collect(),
        duckdb_rows(sf0001, feed_ops.MONTHLY_COUNTS_WITH_LATENESS_SQL),
    )


def test_monthly_counts_include_open_months(spark, scratch_dir):
    path, out, ckpt = (os.path.join(scratch_dir, name) for name in ("arrivals", "monthly", "monthly-ckpt"))
    # Made-up deliveries: the first file ends while December is open, the second closes it with a late record.
    # Of record 3's two copies of one instant the first, with the smaller feed_seq, counts.
    # The third file brings earlier copies: record 1 moves to November, 4 is on time after all, 2 has no month any more.
    files = [
        [(1, 12, "2016-01-05"), (2, 12, "2016-01-06"), (3, 10, "2016-01-05"), (3, 11, "2016-01-05")],
        [(4, 12, "2016-03-01"), (1, 9, "2016-03-01")],
        [(1, 11, "2015-12-01"), (4, 12, "2016-01-02"), (2, None, "2016-01-01"), (3, 8, "2016-01-06")],
    ]
    wanted = [{12: (2, 0), 10: (0, 1)}, {12: (2, 1), 10: (0, 1)}, {11: (1, 0), 12: (1, 0), 10: (0, 1)}]
    for rows, want in zip(files, wanted):
        given = spark.createDataFrame(rows, "record_id long, month int, received_at string")
        given = given.withColumns({"version": F.lit(1), "year": F.lit(2015), "feed_seq": F.coalesce("month", F.lit(0))})
        columns = [
            (F.col(f.name) if f.name in given.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in FEED_SCHEMA.fields
        ]
        given.select(columns).coalesce(1).write.mode("append").parquet(path)
        _run(feed_stream.monthly_counts_with_lateness(feed_stream.read_feed_files(spark, path), out, ckpt))
        got = feed_stream.monthly_counts_table(spark, out).collect()
        assert {r["month"]: (r["counted"], r["late"]) for r in got} == want


def test_csv_stream_takes_plain_files_once(spark, scratch_dir):
    landing, out, ckpt = (os.path.join(scratch_dir, name) for name in ("landing", "out", "ckpt"))
    os.makedirs(landing)
    # Made-up export lines; the second file arrives after the first run, the third run finds nothing new.
    line = "2011,4,20,Weekday,200,Cyclist,Fatal,TAILGATING,X,41.6,-84.9"
    for name, text in [("a.csv", f"{line}\r\n\n{line}\n"), ("b+c d.csv", f"oops\n{line}"), (None, None)]:
        if name:
            with open(os.path.join(landing, name), "w", newline="") as file:
                file.write(text)
        _run(file_stream.ingest(file_stream.read_export_files(spark, landing), out, ckpt))
    rows = feed_stream.appended_table(spark, f"{out}/crashes").collect()
    assert sorted((os.path.basename(r["file_name"]), r["line_no"]) for r in rows) == [("a.csv", 1), ("a.csv", 3), ("b+c d.csv", 2)]
    bad = feed_stream.appended_table(spark, f"{out}/quarantine").collect()
    assert [(r["line_no"], r["reason"]) for r in bad] == [(1, "field_count")]


def test_report_snapshots_match_each_month_and_survive_a_restart(spark, sf0001, scratch_dir, feed_files):
    path, years = feed_files
    out, ckpt = os.path.join(scratch_dir, "snapshots"), os.path.join(scratch_dir, "snapshots-ckpt")

    def replay():
        _run(snapshots.report_snapshots(feed_stream.read_feed_files(spark, path), out, ckpt, compact_every=5))

    replay()
    _restart_with_rest(spark, sf0001, path, years)
    replay()
    replay()
    found = snapshots.snapshots_table(spark, out)
    assert_same_bag(found.collect(), duckdb_rows(sf0001, snapshots.REPORT_SNAPSHOTS_SQL))


def test_late_rows_correct_published_months(spark, scratch_dir):
    path, out, ckpt = (os.path.join(scratch_dir, name) for name in ("arrivals", "snapshots", "snapshots-ckpt"))
    # Made-up deliveries: record, version, change, factor, arrival.
    batches = [
        [(1, 1, "insert", "A", "2010-01-05"), (2, 1, "insert", "A", "2010-01-31 23:59:59"), (1, 2, "update", "B", "2010-02-01")],
        [(1, 3, "delete", None, "2010-04-02"), (2, 2, "delete", None, "2010-04-02")],
        # Version 3 of record 2 reached the system in January, but comes last; and so does a month without a change.
        [(2, 3, "update", "C", "2010-01-20"), (1, 1, "insert", "A", "2010-03-01"), (3, 1, "insert", None, "2010-05-01")],
    ]
    expected = [
        {("2010-01-01", "A", 2)},
        {("2010-01-01", "A", 2), ("2010-02-01", "A", 1), ("2010-02-01", "B", 1)},
        {("2010-01-01", "A", 1), ("2010-01-01", "C", 1), ("2010-02-01", "B", 1), ("2010-02-01", "C", 1),
         ("2010-03-01", "B", 1), ("2010-03-01", "C", 1), ("2010-04-01", "C", 1)},
    ]
    for number, (rows, want) in enumerate(zip(batches, expected)):
        given = spark.createDataFrame(rows, "record_id long, version int, change string, primary_factor string, received_at string")
        given = given.withColumn("feed_seq", F.lit(number))
        columns = [
            (F.col(f.name) if f.name in given.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in FEED_SCHEMA.fields
        ]
        given.select(columns).coalesce(1).write.mode("append").parquet(path)
        _run(snapshots.report_snapshots(feed_stream.read_feed_files(spark, path), out, ckpt))
        found = snapshots.snapshots_table(spark, out).where("report = 'injuriesPerFactor'").collect()
        assert {(str(r.arrival_month), r.primary_factor, r["count"]) for r in found} == want


def _made_up_feed(spark, path, rows):
    """Made-up version-1 deliveries in one file: record, feed_seq, collision type, place."""
    given = spark.createDataFrame(rows, "record_id long, feed_seq long, collision_type string, reported_location string")
    given = given.withColumns({
        "version": F.lit(1), "year": F.lit(2010), "month": F.lit(5), "day": F.lit(3),
        "received_at": F.timestamp_seconds(F.lit(1_273_000_000) + F.col("feed_seq")),
    })
    columns = [
        (F.col(f.name) if f.name in given.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in FEED_SCHEMA.fields
    ]
    given.select(columns).coalesce(1).write.mode("append").parquet(path)


def _keyed_results(spark, scratch_dir, start, result):
    """A keyed stream's rows after each of two batches; none of its operators calls Python for each key."""
    path, out, ckpt = (os.path.join(scratch_dir, name) for name in ("arrivals", "out", "ckpt"))
    found = []
    for rows in [
        [(1, 5, "Bus", "A"), (1, 4, "2-Car", "A"), (2, 6, "Bus", "A"), (3, 7, None, None)],
        [(1, 3, "1-Car", "B"), (2, 8, "Bus", "A"), (4, 9, "Bus", "A"), (5, 10, None, "B"), (None, 11, None, "B")],
    ]:
        _made_up_feed(spark, path, rows)
        query = start(feed_stream.read_feed_files(spark, path), out, ckpt)
        _run(query)
        assert [len(p["stateOperators"]) for p in query.recentProgress] == [0] * len(query.recentProgress)
        found.append({tuple(r) for r in result(out).collect()})
    return found


def test_changes_are_passed_on_without_python_per_change(spark, scratch_dir):
    found = _keyed_results(
        spark, scratch_dir, feed_stream.dedup_deliveries,
        lambda out: feed_stream.deliveries_table(spark, out).select("record_id", "feed_seq", "collision_type"),
    )
    assert found == [
        {(1, 4, "2-Car"), (2, 6, "Bus"), (3, 7, None)},
        {(1, 3, "1-Car"), (2, 6, "Bus"), (3, 7, None), (4, 9, "Bus"), (5, 10, None), (None, 11, None)},
    ]


def test_alerts_are_raised_without_python_per_record(spark, scratch_dir):
    found = _keyed_results(
        spark, scratch_dir, lambda *where: feed_stream.hotspot_alerts(*where, threshold=2),
        lambda out: feed_stream.latest_groups(spark, out, ["reported_location", "crash_date"]).select("reported_location", "crashes"),
    )
    assert found == [{("A", 2)}, {("A", 3), ("B", 2)}]


def test_new_records_are_counted_without_python_per_record(spark, scratch_dir):
    found = _keyed_results(
        spark, scratch_dir, feed_stream.new_record_counts,
        lambda out: feed_stream.latest_groups(spark, out, ["year", "collision_type"]),
    )
    assert found == [
        {(2010, "2-Car", 1), (2010, "Bus", 1), (2010, None, 1)},
        {(2010, "2-Car", 1), (2010, "Bus", 2), (2010, None, 3)},
    ]


def test_months_are_counted_without_python_per_record(spark, scratch_dir):
    found = _keyed_results(
        spark, scratch_dir, feed_stream.monthly_counts_with_lateness, lambda out: feed_stream.monthly_counts_table(spark, out)
    )
    assert found == [{(2010, 5, 3, 0)}, {(2010, 5, 6, 0)}]
