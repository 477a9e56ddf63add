"""History spans, follow-on crashes, repaired positions and source comparison on small rows."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from crashlens.operators import comparison, positions
from crashlens.schema import CRASH_SCHEMA, FEED_SCHEMA

UTC = dt.timezone.utc


def message(seq, record, version, change, minute, content="A", **fields):
    """A made-up change message that arrives ``minute`` minutes into 2010."""
    row = dict.fromkeys(FEED_SCHEMA.fieldNames())
    row |= {"feed_seq": seq, "record_id": record, "version": version, "change": change}
    row["received_at"] = dt.datetime(2010, 1, 1, tzinfo=UTC) + dt.timedelta(minutes=minute)
    if change != "delete":
        row["primary_factor"] = content
    return tuple((row | fields).values())


RECORD = "record_id long, year int, month int, day int, hour int, latitude double, longitude double"


def crash(location, latitude, longitude):
    row = dict.fromkeys(CRASH_SCHEMA.fieldNames())
    return tuple((row | {"reported_location": location, "latitude": latitude, "longitude": longitude}).values())


def test_positions_come_from_the_same_location(spark):
    rows = [
        crash("Elm St", 41.1, -85.1), crash("ELM  ST ", 41.2, -85.3), crash("elm st", 41.2, -85.2),
        crash("Elm St", 41.9, -84.3), crash("elm\tst", None, -85.0), crash(" Elm St", 0.0, 0.0),
        crash("Oak", -85.0, 41.5), crash("Oak", 41.5, 85.0),
        crash(None, 41.3, -85.0), crash(None, None, None), crash("  ", 41.3, -85.0), crash(" ", None, None),
        crash("Elm St", None, None), crash("Elm St", None, None),
    ]
    repaired = positions.repair_positions(spark.createDataFrame(rows, CRASH_SCHEMA))
    found = sorted(
        ((r.reported_location or "-", r.latitude, r.longitude, r.position_source) for r in repaired.collect()), key=str
    )
    middle = (41.2, (-85.1 + -85.2) / 2)
    assert found == sorted([
        ("Elm St", 41.1, -85.1, "stored"), ("ELM  ST ", 41.2, -85.3, "stored"), ("elm st", 41.2, -85.2, "stored"),
        ("Elm St", 41.9, -84.3, "stored"), ("elm\tst", *middle, "location"), (" Elm St", *middle, "location"),
        ("Oak", None, None, "none"), ("Oak", None, None, "none"),
        ("-", 41.3, -85.0, "stored"), ("-", None, None, "none"), ("  ", 41.3, -85.0, "stored"), (" ", None, None, "none"),
        ("Elm St", *middle, "location"), ("Elm St", *middle, "location"),
    ], key=str)
    assert positions.repair_positions(spark.createDataFrame([], CRASH_SCHEMA)).count() == 0


@pytest.mark.parametrize("stretch", [1e-5, 0.5, 100.0])
def test_medians_are_exact_whatever_the_stretch(spark, stretch):
    made_up = random.Random(3)
    rows = [
        (made_up.choice(["a", "b", "c", None]), made_up.choice([None, -3.0, 7.25, made_up.gauss(0, 4)]), made_up.randint(1, 3))
        for _ in range(300)
    ] + [("one", 5.5, 1), ("none", None, 1)]
    medians = positions.exact_medians(spark.createDataFrame(rows, "k string, v double, times int"), ["k"], "v", stretch)
    expected = {}
    for key in {k for k, *_ in rows} - {"none"}:
        expected[key] = statistics.median([v for k, v, times in rows if k == key and v is not None for _ in range(times)])
    assert {r.k: r.v for r in medians.collect()} == expected


def test_sources_are_compared_as_bags(spark):
    table = [crash("A", 41.0, None), crash("A", 41.0, None), crash("a", 41.0, None), crash("", 0.0, None), crash("B", 1.0, 1.0)]
    exports = [crash("A", 41.0, None), crash(None, -0.0, None), crash("B", 1.0, 1.0), crash("C ", None, None)]
    found = comparison.compare_sources(spark.createDataFrame(table, CRASH_SCHEMA), spark.createDataFrame(exports, CRASH_SCHEMA))
    assert {(r.reported_location, r.in_table, r.in_exports) for r in found.collect()} == {("A", 2, 1), ("a", 1, 0), ("C ", 0, 1)}
    same = spark.createDataFrame(table, CRASH_SCHEMA)
    assert comparison.compare_sources(same, same.orderBy(F.rand(1))).isEmpty()
