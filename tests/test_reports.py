"""The four reports: golden rows, dirty CSV input, edge cases and laws."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from crashlens.operators.counting import sort_by_count
from crashlens.plans import reports as R
from crashlens.schema import CRASH_SCHEMA, REPORT_NAMES, SchemaMismatch, conform
from crashlens.sources.csv import read_crash_csv
from crashlens.sources.tables import crash_records

from .helpers import as_bag

SPEED = "SPEED TOO FAST FOR WEATHER CONDITIONS"
BACKING = "UNSAFE BACKING"
OFF_ROAD = "RAN OFF ROAD RIGHT"

# Five made-up crash rows shaped like the source's export rows.
GOLDEN = [
    (2011, 1, 4, "Weekday", 800, "2-Car", "Incapacitating", SPEED, "OAK & 1ST", 39.11, -86.51),
    (2011, 2, 5, "Weekend", 2200, "1-Car", "No Injury/unknown", SPEED, "MILL RD", 39.12, -86.52),
    (2011, 6, 7, "Weekday", 1300, "2-Car", "No Injury/unknown", BACKING, "ELM ST", 39.13, -86.53),
    (2006, 9, 3, "Weekend", 100, "1-Car", "No Injury/unknown", OFF_ROAD, "LAKE RD", 39.14, -86.54),
    (2006, 12, 6, "Weekday", 1700, "2-Car", "No Injury/unknown", SPEED, "PINE & 2ND", 39.15, -86.55),
]

GOLDEN_A1 = [(2011, "2-Car", 2), (2011, "1-Car", 1), (2006, "2-Car", 1), (2006, "1-Car", 1)]
GOLDEN_A2 = [(2011, SPEED, 2), (2011, BACKING, 1), (2006, SPEED, 1), (2006, OFF_ROAD, 1)]
GOLDEN_A3 = [(OFF_ROAD, 1), (BACKING, 1), (SPEED, 3)]
GOLDEN_A4 = [(SPEED, 1)]


@pytest.fixture()
def golden(spark):
    return spark.createDataFrame(GOLDEN, CRASH_SCHEMA)


def _four(spark, crashes):
    return [
        R.crashes_by_year_and_type(crashes),
        R.crashes_by_year_and_factor(crashes),
        R.crashes_by_factor(crashes),
        R.incapacitating_by_factor(crashes),
    ]


def _sql_four(spark, crashes):
    return [
        R.sql_crashes_by_year_and_type(spark, crashes),
        R.sql_crashes_by_year_and_factor(spark, crashes),
        R.sql_crashes_by_factor(spark, crashes),
        R.sql_incapacitating_by_factor(spark, crashes),
    ]


@pytest.mark.parametrize("form", [_four, _sql_four], ids=["dataframe", "sql"])
def test_golden_rows(spark, golden, form):
    got = [df.collect() for df in form(spark, golden)]
    for rows, want in zip(got, [GOLDEN_A1, GOLDEN_A2, GOLDEN_A3, GOLDEN_A4]):
        assert as_bag(rows) == as_bag(want)


def test_bundle_matches_separate_reports(spark, golden):
    bundle = R.report_bundle(golden)
    for name, df in zip(REPORT_NAMES, _four(spark, golden)):
        part = bundle.where(F.col("report") == name).select(*df.columns)
        assert as_bag(part.collect()) == as_bag(df.collect())


def test_sql_form_leaves_no_view(spark, golden):
    before = {t.name for t in spark.catalog.listTables()}
    [df.collect() for df in _sql_four(spark, golden)]
    assert {t.name for t in spark.catalog.listTables()} == before


def test_ascending_order_of_third_and_fourth(spark, sf001):
    crashes = crash_records(spark, sf001)
    for df in [R.crashes_by_factor(crashes), R.incapacitating_by_factor(crashes),
               R.sql_crashes_by_factor(spark, crashes)]:
        counts = [r["count"] for r in df.collect()]
        assert counts == sorted(counts)


def test_severity_is_exact(spark):
    rows = [
        (2020, 1, 1, "Weekday", 900, "1-Car", value, "F", "X", 41.5, -85.0)
        for value in ["Incapacitating", "incapacitating", "Incapacitating ", " Incapacitating",
                      "Non-incapacitating", "Fatal", "", None, "INCAPACITATING"]
    ]
    df = spark.createDataFrame(rows, CRASH_SCHEMA)
    assert as_bag(R.incapacitating_by_factor(df).collect()) == as_bag([("F", 1)])


def test_edge_inputs(spark, golden):
    empty = spark.createDataFrame([], CRASH_SCHEMA)
    assert all(df.count() == 0 for df in _four(spark, empty))
    doubled = golden.unionAll(golden)
    for single, double in zip(_four(spark, golden), _four(spark, doubled)):
        want = {k[:-1]: k[-1] * 2 for k in as_bag(single.collect())}
        got = {k[:-1]: k[-1] for k in as_bag(double.collect())}
        assert got == want
    without_first = spark.createDataFrame(GOLDEN[1:], CRASH_SCHEMA)
    assert R.incapacitating_by_factor(without_first).count() == 0


def test_null_keys_form_groups_and_empty_string_is_its_own(spark):
    rows = [
        (None, 1, 1, "Weekday", 900, None, "Incapacitating", None, "X", 41.5, -85.0),
        (None, 1, 1, "Weekday", 900, "", "Incapacitating", "", "X", 41.5, -85.0),
        (2020, 1, 1, "Weekday", 900, None, "Fatal", None, "X", 41.5, -85.0),
    ]
    df = spark.createDataFrame(rows, CRASH_SCHEMA)
    assert as_bag(R.crashes_by_year_and_type(df).collect()) == as_bag(
        [(None, None, 1), (None, "", 1), (2020, None, 1)]
    )
    assert as_bag(R.incapacitating_by_factor(df).collect()) == as_bag([(None, 1), ("", 1)])


def test_laws_on_tables(spark, sf001, odd):
    for folder in [sf001, odd]:
        crashes = crash_records(spark, folder)
        n = crashes.count()
        a1, a2, a3, a4 = _four(spark, crashes)
        for report in (a1, a2, a3):
            assert report.agg(F.sum("count")).first()[0] == n
        checks = R.consistency_check(crashes).collect()
        assert {r["law"] for r in checks} == {
            "a1_sum", "a2_sum", "a3_sum", "a2_years_equal_a3", "a4_within_a3"
        }
        assert all(r["holds"] for r in checks)


# Made-up CSV lines: clean, a decimal hour with a trailing space in the
# severity, a bad year with a quoted comma, empty fields, a short line, and
# lower case with an extra field.
DIRTY_CSV = """Year,Month,Day,Weekend?,Hour,Collision Type,Injury Type,Primary Factor,Reported Location,Latitude,Longitude
2020,1,2,Weekday,900,2-Car,Incapacitating,A,X,39.1,-86.5
2020,1,2,Weekday,900.0,2-Car,Incapacitating ,A,X,39.1,-86.5
oops,1,2,Weekday,900,1-Car,Fatal,"B, C",X,39.1,-86.5
2021,1,2,Weekend,,,Incapacitating,"",X,,
2021,1,2
2021,1,2,Weekend,0,1-Car,incapacitating,a,X,0,0,extra
"""


def _dirty(spark, scratch_dir, header):
    path = os.path.join(scratch_dir, "dirty.csv")
    with open(path, "w") as fh:
        fh.write(DIRTY_CSV)
    return read_crash_csv(spark, path, header=header)


def test_dirty_csv_with_header(spark, scratch_dir):
    crashes = _dirty(spark, scratch_dir, header=True)
    a1, a2, a3, a4 = [df.collect() for df in _four(spark, crashes)]
    assert as_bag(a1) == as_bag([(2020, "2-Car", 2), (2021, None, 2), (2021, "1-Car", 1), (None, "1-Car", 1)])
    assert as_bag(a2) == as_bag([(2020, "A", 2), (2021, None, 2), (2021, "a", 1), (None, "B, C", 1)])
    assert as_bag(a3) == as_bag([("B, C", 1), ("a", 1), (None, 2), ("A", 2)])
    assert as_bag(a4) == as_bag([(None, 1), ("A", 1)])


def test_dirty_csv_header_read_as_data(spark, scratch_dir):
    crashes = _dirty(spark, scratch_dir, header=False)
    assert crashes.count() == 7
    a1 = as_bag(R.crashes_by_year_and_type(crashes).collect())
    assert a1[(None, "Collision Type", 1)] == 1
    a4 = as_bag(R.incapacitating_by_factor(crashes).collect())
    assert a4 == as_bag([(None, 1), ("A", 1)])


def test_conform_binds_by_name(spark, sf001):
    from crashlens.sources.tables import crash_feed

    feed = crash_feed(spark, sf001)
    bound = conform(feed)
    assert bound.schema == conform(bound).schema
    assert bound.columns == [f.name for f in CRASH_SCHEMA.fields]
    assert bound.count() == feed.count()
    upper = feed.select(*[F.col(c).alias(c.upper()) for c in feed.columns])
    assert conform(upper).columns == bound.columns
    with pytest.raises(SchemaMismatch, match="latitude"):
        conform(feed.drop("latitude"))
    with pytest.raises(SchemaMismatch, match="year"):
        conform(feed.withColumn("year", F.col("year").cast("long")))
    widened = conform(feed.withColumn("latitude", F.col("latitude").cast("float")))
    assert dict(widened.dtypes)["latitude"] == "double"


def test_sort_orders(spark, sf001):
    crashes = crash_records(spark, sf001)
    counts = R.crashes_by_year_and_type(crashes)
    asc = [r["count"] for r in sort_by_count(counts).collect()]
    desc = [r["count"] for r in sort_by_count(counts, ascending=False).collect()]
    assert asc == sorted(asc) and desc == sorted(desc, reverse=True)


def test_report_plan_is_pruned_and_pushed(spark, sf001):
    plan = R.incapacitating_by_factor(crash_records(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(injury_type), EqualTo(injury_type,Incapacitating)]" in plan
    assert "ReadSchema: struct<injury_type:string,primary_factor:string>" in plan
    assert "Python" not in plan


def test_bundle_scans_the_input_once(spark, sf001):
    bundle = R.report_bundle(crash_records(spark, sf001))
    bundle.collect()
    plan = bundle._jdf.queryExecution().executedPlan().toString()
    final = plan.split("== Initial Plan ==")[0]
    assert final.count("FileScan") == 1
    assert final.count("ReusedExchange") == 3


def test_consistency_check_finds_damaged_reports(spark):
    # Made-up crashes; each damage is to one stored count and breaks the laws named beside it.
    rows = [(2015, "A", "F", "Incapacitating"), (2014, "A", "F", "Fatal"), (2014, None, None, "Incapacitating")]
    given = spark.createDataFrame(rows, "year int, collision_type string, primary_factor string, injury_type string")
    bundle = R.report_bundle(given)
    damages = {
        "collisionTypeCountPerYear": {"a1_sum"},
        "injuriesPerFactorPerYear": {"a2_sum", "a2_years_equal_a3"},
        "injuriesPerFactor": {"a3_sum", "a2_years_equal_a3"},
        "casualtyPerFactor": {"a4_within_a3"},
        "none": set(),
    }
    for report, broken in damages.items():
        damaged = bundle.withColumn("count", F.when(F.col("report") == report, F.col("count") + 5).otherwise(F.col("count")))
        found = R.consistency_check(given, damaged).collect()
        assert len(found) == 5
        assert {r["law"] for r in found if not r["holds"]} == broken
