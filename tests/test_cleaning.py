"""The clean crash table on small export files made up for the test."""

from __future__ import annotations

import os

from crashlens.plans import cleaning
from crashlens.schema import CSV_LINE_SCHEMA


def line(factor, kind="1-Car", year="2011"):
    return f"{year},1,2,Weekday,900,{kind},Fatal,{factor},Elm St,41.5,-85.0"


FILES = {
    "b.csv": ["", line("Ice"), line(" ICE "), line("ICE"), line("  "), line("Ice", "2-Car", "oops")],
    "a.csv": [line("ice", "1-CAR"), line("ICE"), line("Snow"), line("SNOW")],
    # Uploaded again: its lines must not tip the balance towards "ice".
    "a.csv (1)": [line("ice", "1-CAR"), line("ICE"), line("Snow"), line("SNOW")],
    "c.csv": ["a,b"],
}


def clean(spark, folder, files):
    lines = [(name, i + 1, text) for name, texts in files.items() for i, text in enumerate(texts)]
    paths = [os.path.join(folder, name) for name in ("crashes", "quarantine", "repeats")]
    cleaning.write_clean_crash_table(spark.createDataFrame(lines, CSV_LINE_SCHEMA), *paths)
    return [spark.read.parquet(path).collect() for path in paths]


def test_clean_table_quarantine_and_repeats(spark, scratch_dir):
    crashes, quarantine, repeats = clean(spark, scratch_dir, FILES)
    assert {(r.file_name, r.line_no): (r.collision_type, r.primary_factor) for r in crashes} == {
        ("b.csv", 2): ("1-Car", "ICE"), ("b.csv", 3): ("1-Car", "ICE"), ("b.csv", 4): ("1-Car", "ICE"),
        ("b.csv", 5): ("1-Car", None), ("a.csv", 1): ("1-Car", "ICE"), ("a.csv", 2): ("1-Car", "ICE"),
        # One row each: the smaller by code points.
        ("a.csv", 3): ("1-Car", "SNOW"), ("a.csv", 4): ("1-Car", "SNOW"),
    }
    assert {(r.file_name, r.line_no, r.reason) for r in quarantine} == {("b.csv", 6, "bad_number"), ("c.csv", 1, "field_count")}
    assert [tuple(r) for r in repeats] == [("a.csv (1)", "a.csv")]


def test_another_upload_changes_nothing(spark, scratch_dir):
    before = clean(spark, os.path.join(scratch_dir, "before"), FILES)
    after = clean(spark, os.path.join(scratch_dir, "after"), FILES | {"d.csv": FILES["b.csv"]})
    assert sorted(before[0], key=str) == sorted(after[0], key=str)
    assert sorted(before[1]) == sorted(after[1])


def test_no_lines_give_an_empty_table(spark, scratch_dir):
    assert clean(spark, scratch_dir, {}) == [[], [], []]
