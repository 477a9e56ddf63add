"""Sources, sinks, storage layouts, the report job and incremental merges."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from crashlens.operators import feed as feed_ops
from crashlens.operators.counting import preview
from crashlens.plans import incremental, job
from crashlens.plans import reports as R
from crashlens.schema import CRASH_COLUMNS, CRASH_SCHEMA, REPORT_NAMES
from crashlens.sources import csv as csv_io
from crashlens.sources import jdbc as jdbc_io
from crashlens.sources.tables import crash_feed, crash_records

from .helpers import as_bag, assert_same_bag

LOSSLESS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "nullValue": "\\N"}


def _strip(row):
    out = []
    for v in row:
        if isinstance(v, str):
            v = v.strip() or None
        out.append(v)
    return tuple(out)


def _part_files(path):
    return sorted(glob.glob(os.path.join(path, "part-*")))


def test_csv_sink_one_ordered_file_and_refuses_existing(spark, sf0001, scratch_dir):
    report = R.crashes_by_factor(crash_records(spark, sf0001))
    path = os.path.join(scratch_dir, "factors")
    csv_io.write_csv(report, path, order=["count", "primary_factor"])
    files = _part_files(path)
    assert len(files) == 1
    back = csv_io.read_csv(spark, path, "primary_factor STRING, count BIGINT")
    assert as_bag(back.collect()) == as_bag(_strip(r) for r in report.collect())
    with open(files[0]) as fh:
        first = fh.readline()
    assert not first.startswith("primary_factor")
    counts = [int(line.rsplit(",", 1)[1]) for line in open(files[0]).read().splitlines()]
    assert counts == sorted(counts)
    with pytest.raises(Exception):
        csv_io.write_csv(report, path)
    assert _part_files(path) == files


def test_csv_sink_header_round_trip(spark, sf0001, scratch_dir):
    crashes = crash_records(spark, sf0001)
    path = os.path.join(scratch_dir, "crashes")
    csv_io.write_csv(crashes, path, header=True)
    files = _part_files(path)
    assert len(files) == 1
    assert open(files[0]).readline().strip() == ",".join(CRASH_COLUMNS)
    back = csv_io.read_crash_csv(spark, path, header=True)
    assert as_bag(back.collect()) == as_bag(_strip(r) for r in crashes.collect())


def test_lossless_csv_options_keep_text(spark, scratch_dir):
    df = spark.createDataFrame([(" a ", 1), ("", 2), (None, 3), ('say "hi", then go', 4)], "k STRING, n INT")
    default = os.path.join(scratch_dir, "default")
    csv_io.write_csv(df, default)
    back = csv_io.read_csv(spark, default, "k STRING, n INT")
    assert as_bag(back.collect()) == as_bag([("a", 1), (None, 2), (None, 3), ('say "hi", then go', 4)])
    exact = os.path.join(scratch_dir, "exact")
    csv_io.write_csv(df, exact, options=LOSSLESS)
    back = csv_io.read_csv(spark, exact, "k STRING, n INT", options=LOSSLESS)
    assert as_bag(back.collect()) == as_bag(df.collect())


# Export lines made up for the test, with the rows they give: numbers in forms that
# are no plain decimals, quotes in odd places, short and long lines.
SCANNED_LINES = [
    ("\u00a0 \t", None),
    ("2011,+5,-4,Weekday,900.0,1-Car, Fatal ,A,B,41.6d,-85", (2011, None, -4, "Weekday", None, "1-Car", " Fatal ", "A", "B", None, -85.0)),
    ('2012,1,2,"a ""b"", c", 3, "x, y",,"",Z, 41.6,NaN\r', (2012, 1, 2, 'a "b", c', None, ' "x, y"', None, None, "Z", None, None)),
    ("", None),
    ("99999999999,1", (None, 1) + (None,) * 9),
    ("1,2,3,d,4,e,f,g,h,.5,6.,extra,more", (1, 2, 3, "d", 4, "e", "f", "g", "h", 0.5, 6.0)),
]


@pytest.mark.parametrize("header", [False, True])
def test_crash_csv_scan_rules(spark, scratch_dir, header):
    names = ["one.csv", "two.csv", "three.csv"]
    for name in names:
        with open(os.path.join(scratch_dir, name), "w", newline="") as file:
            file.write("\n".join(line for line, _ in SCANNED_LINES))
    rows = [row for _, row in SCANNED_LINES if row][int(header):]
    assert as_bag(csv_io.read_crash_csv(spark, scratch_dir, header=header).collect()) == as_bag(rows * len(names))


def test_doubles_of_any_size_survive_a_csv_round_trip(spark, scratch_dir):
    values = [41681546.0, 1e-5, -2.5e-30, 5e-324, 1.7976931348623157e308, 100.0, 0.0, 41.6]
    rows = [(None,) * 9 + (value, -value) for value in values]
    path = os.path.join(scratch_dir, "doubles")
    csv_io.write_csv(spark.createDataFrame(rows, CRASH_SCHEMA), path)
    assert {tuple(r)[9:] for r in csv_io.read_crash_csv(spark, path).collect()} == {(v, -v) for v in values}


def test_unclosed_quote_keeps_the_fields_before_it(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "one.csv"), "w") as file:
        file.write('2011,4,20,Weekday,200,"Cyc,Fatal\n2012,5\n')
    first, second = sorted(csv_io.read_crash_csv(spark, scratch_dir).collect())
    assert tuple(first)[:5] == (2011, 4, 20, "Weekday", 200) and tuple(second)[:3] == (2012, 5, None)


def test_report_job_csv_route(spark, sf0001, scratch_dir):
    crashes = crash_records(spark, sf0001)
    source = os.path.join(scratch_dir, "source")
    csv_io.write_csv(crashes, source, files=3, options=LOSSLESS)
    sink = os.path.join(scratch_dir, "sink")
    job.run_report_job(spark, "CSV", "Csv", source, sink, null_text=LOSSLESS["nullValue"])
    for name in ["collisionTypeCountPerYear", "injuriesPerFactorPerYear", "injuriesPerFactor", "casualtyPerFactor"]:
        assert len(_part_files(os.path.join(sink, name))) == 1
    back = job.read_written_reports(spark, "csv", sink)
    want = R.report_bundle(crashes).collect()
    assert as_bag(back.collect()) == as_bag(
        tuple(_strip([r[0], r[1], r[2], r[3]])) + (r[4],) for r in want
    )
    with pytest.raises(Exception):
        job.run_report_job(spark, "csv", "csv", source, sink, null_text=LOSSLESS["nullValue"])


def contents(folder):
    return {path: open(path, "rb").read() for path in glob.glob(f"{folder}/**", recursive=True) if os.path.isfile(path)}


@pytest.mark.parametrize("finished", [0, 1, 3, 4])
def test_report_job_resumes_where_it_stopped(spark, sf0001, scratch_dir, finished):
    source, sink = os.path.join(scratch_dir, "source"), os.path.join(scratch_dir, "sink")
    csv_io.write_csv(crash_records(spark, sf0001), source, options=LOSSLESS)
    arguments = {"spark": spark, "source_kind": "csv", "sink_kind": "csv", "source": source, "null_text": LOSSLESS["nullValue"]}
    job.run_report_job(**arguments, sink=f"{sink}-whole")
    if finished:
        job.run_report_job(**arguments, sink=sink, only=dict.fromkeys(REPORT_NAMES[:finished], True))
    if finished < 4:
        # Made up: what a stopped write leaves, a file in place and another one under way.
        begun = os.path.join(sink, REPORT_NAMES[finished])
        os.makedirs(os.path.join(begun, "_temporary", "0"))
        with open(os.path.join(begun, "part-00000-stopped.csv"), "w") as file:
            file.write("A,1\n")
        with pytest.raises(Exception):
            job.run_report_job(**arguments, sink=sink, only={REPORT_NAMES[finished]: True})
    before = {name: contents(os.path.join(sink, name)) for name in REPORT_NAMES[:finished]}
    job.run_report_job(**arguments, sink=sink, resume=True)
    for name in REPORT_NAMES:
        whole, resumed = _part_files(os.path.join(f"{sink}-whole", name)), _part_files(os.path.join(sink, name))
        assert len(resumed) == 1
        assert sorted(open(resumed[0])) == sorted(open(whole[0]))
        assert before.get(name) in (None, contents(os.path.join(sink, name)))
    everything = contents(sink)
    job.run_report_job(**arguments, sink=sink, resume=True)
    assert contents(sink) == everything


def test_texts_with_line_breaks_survive_a_csv_round_trip(spark, scratch_dir):
    texts = ["A\nB", "A\r\nB", "A\rB", 'say "A\n\nB", then', "C"]
    rows = [(2011, 1, 2, "Weekday", 900, "1-Car", "Fatal", "F", text, 41.5, -85.0) for text in texts]
    path = os.path.join(scratch_dir, "breaks")
    csv_io.write_csv(spark.createDataFrame(rows, CRASH_SCHEMA), path, header=True)
    back = csv_io.read_crash_csv(spark, path, header=True, line_breaks=True)
    assert as_bag(back.collect()) == as_bag(rows)


@pytest.mark.parametrize("n", [0, 2, 5, 9])
def test_preview_returns_stored_rows(spark, n):
    rows = [(None,) * 11, (None,) * 11] + [
        (2011, 1, 2, " Weekday", 900, "1-Car", "Fatal", "F", "long " * 900 + str(i), 41.5, None) for i in range(4)
    ]
    found = preview(spark.createDataFrame(rows, CRASH_SCHEMA).repartition(3), n).collect()
    assert len(found) == min(n, len(rows))
    assert not as_bag(found) - as_bag(rows)


def test_report_job_rejects_unknown_kinds_before_reading(spark, scratch_dir):
    missing = os.path.join(scratch_dir, "does-not-exist")
    with pytest.raises(job.UnknownKind):
        job.run_report_job(spark, "s3", "csv", missing, missing)
    with pytest.raises(job.UnknownKind):
        job.run_report_job(spark, "csv", "mysql", missing, missing)
    assert not os.path.exists(missing)


def test_sample_export_single_file_with_header(spark, sf001, scratch_dir):
    crashes = crash_records(spark, sf001)
    source = os.path.join(scratch_dir, "source")
    csv_io.write_csv(crashes, source, files=4)
    target = os.path.join(scratch_dir, "sample")
    job.sample_export(spark, source, target, 0.05, seed=11)
    files = _part_files(target)
    assert len(files) == 1
    assert open(files[0]).readline().strip() == ",".join(CRASH_COLUMNS)
    rows = csv_io.read_crash_csv(spark, target, header=True).collect()
    assert not (as_bag(rows) - as_bag(_strip(r) for r in crashes.collect()))
    again = os.path.join(scratch_dir, "sample-again")
    job.sample_export(spark, source, again, 0.05, seed=11)
    assert as_bag(csv_io.read_crash_csv(spark, again, header=True).collect()) == as_bag(rows)
    with pytest.raises(Exception):
        job.sample_export(spark, source, target, 0.05, seed=11)


def test_jdbc_settings_hide_the_password():
    # Made-up connection settings for the test.
    conn = jdbc_io.JdbcConnection("jdbc:mysql://db.example/crashes", "com.mysql.Driver", "etl", "s3cr3t")
    assert "s3cr3t" not in repr(conn) and "s3cr3t" not in str(conn)
    opts = jdbc_io.read_options(conn, "crashes", jdbc_io.PartitionedRead("year", 2003, 2015, 4))
    assert opts["partitionColumn"] == "year" and opts["numPartitions"] == "4"
    assert opts["dbtable"] == "crashes" and opts["password"] == "s3cr3t"
    with pytest.raises(ValueError):
        jdbc_io.PartitionedRead("year", 10, 1, 4).options()


def test_incremental_report_merge(spark, sf0001, scratch_dir):
    crashes = crash_records(spark, sf0001)
    store = os.path.join(scratch_dir, "store")
    first = crashes.where(F.col("year") <= 2009)
    rest = crashes.where(~(F.col("year") <= 2009) | F.col("year").isNull())
    assert incremental.merge_report_load(spark, store, first, "a")
    assert incremental.merge_report_load(spark, store, rest, "b")
    assert not incremental.merge_report_load(spark, store, rest, "b")
    assert_same_bag(incremental.stored_reports(spark, store).collect(), R.report_bundle(crashes).collect())


def test_a_load_is_merged_in_few_jobs(spark, sf0001, scratch_dir):
    store, crashes = os.path.join(scratch_dir, "merged"), crash_records(spark, sf0001)
    incremental.merge_report_load(spark, store, crashes, "a")
    spark.sparkContext.setJobGroup("merge a load", "")
    try:
        incremental.merge_report_load(spark, store, crashes, "b")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("merge a load")) < 12
    twice = R.report_bundle(crashes).withColumn("count", F.col("count") * 2)
    assert_same_bag(incremental.stored_reports(spark, store).collect(), twice.collect())


@pytest.mark.parametrize("per_step,before", [(1, "2005-01-01"), (7, None)])
def test_feed_merge_in_batches_restarts(spark, odd, scratch_dir, per_step, before):
    feed = crash_feed(spark, odd)
    if before:
        # One batch per step over the first two years of deliveries.
        feed = feed.where(F.col("received_at") < F.lit(before).cast("timestamp"))
    store = os.path.join(scratch_dir, "merge")
    first = incremental.incremental_feed_merge(spark, feed, store, stop_after=5, per_step=per_step)
    assert first == 5
    rest = incremental.incremental_feed_merge(spark, feed, store, per_step=per_step)
    assert rest > 0
    assert incremental.incremental_feed_merge(spark, feed, store, per_step=per_step) == 0
    steps = [s for s, _, _ in incremental.read_ledger(spark, store) if not s.startswith("compacted-")]
    assert len(steps) == len(set(steps)) == first + rest
    assert_same_bag(
        incremental.current_table(spark, store).collect(),
        feed_ops.current_state(feed).collect(),
    )


def test_apply_batch_keeps_newer_and_tombstones(spark):
    cols = "record_id BIGINT, version INT, change STRING, feed_seq BIGINT, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in CRASH_SCHEMA.fields
    )

    def rows(*specs):
        return spark.createDataFrame(
            [(r, v, c, s, 2010, 1, 1, "Weekday", 900, "1-Car", inj, "F", "X", 41.5, -85.0)
             for r, v, c, s, inj in specs],
            cols,
        )

    state = incremental.apply_batch(None, rows((1, 2, "update", 10, "Fatal"), (2, 3, "delete", 11, None)))
    later = incremental.apply_batch(state, rows((1, 1, "insert", 12, "Incapacitating"),
                                                 (2, 2, "update", 13, "Fatal"),
                                                 (3, 1, "insert", 14, "Fatal")))
    got = {r["record_id"]: (r["version"], r["change"]) for r in later.collect()}
    assert got == {1: (2, "update"), 2: (3, "delete"), 3: (1, "insert")}
