"""Approximate summaries within their stated error, and samples by their laws."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from crashlens.operators import approx
from crashlens.operators.feed import keyed_sample
from crashlens.schema import CRASH_SCHEMA
from crashlens.sources.tables import crash_feed, crash_records

from .helpers import as_bag


def test_distinct_locations_estimate(spark, sf001, odd):
    from crashlens.operators.breakdowns import distinct_locations_per_year

    for folder in [sf001, odd]:
        crashes = crash_records(spark, folder)
        exact = {r["year"]: r["locations"] for r in distinct_locations_per_year(crashes).collect()}
        est = {r["year"]: r["estimate"] for r in approx.approx_distinct_locations_per_year(crashes).collect()}
        assert est.keys() == exact.keys()
        for y, n in exact.items():
            assert abs(est[y] - n) <= max(0.1 * n, 5)


def test_hour_quantiles_rank_error(spark, sf001):
    crashes = crash_records(spark, sf001)
    got = {r["primary_factor"]: (r["p50"], r["p90"]) for r in approx.approx_hour_quantiles_by_factor(crashes).collect()}
    hours: dict = {}
    for r in crashes.where(F.col("hour").isNotNull()).select("primary_factor", "hour").collect():
        hours.setdefault(r[0], []).append(r[1])
    assert got.keys() == hours.keys()
    for factor, values in hours.items():
        n = len(values)
        for q, answer in zip([0.5, 0.9], got[factor]):
            assert answer in values
            below = sum(v < answer for v in values)
            at_or_below = sum(v <= answer for v in values)
            assert below <= q * n + 0.01 * n
            assert at_or_below >= q * n - 0.01 * n


def test_frequent_items_bounds_on_skewed_data(spark):
    # One key holds a third of the rows; the rest is a long tail.
    rows = [("HOT",)] * 3000 + [(f"K{i % 40}",) for i in range(4000)] + [(f"T{i}",) for i in range(2000)]
    rows += [(None,)] * 50
    df = spark.createDataFrame(rows, "item STRING").repartition(7)
    out = {r["item"]: r["estimate"] for r in approx.frequent_items(df, "item", 0.01, k=400).collect()}
    truth = Counter(r[0] for r in rows if r[0] is not None)
    n = sum(truth.values())
    for item, c in truth.items():
        if c >= 0.01 * n:
            assert item in out
    for item, e in out.items():
        assert truth[item] >= 0.005 * n
        assert abs(e - truth[item]) <= 0.005 * n


def test_approx_top_locations_on_table(spark, sf001):
    crashes = crash_records(spark, sf001)
    located = crashes.where(F.col("reported_location").isNotNull())
    n = located.count()
    truth = {r[0]: r[1] for r in located.groupBy("reported_location").count().collect()}
    out = {r[0]: r[1] for r in approx.approx_top_locations(crashes).collect()}
    assert {k for k, c in truth.items() if c >= 0.01 * n} <= set(out)
    assert all(truth[k] >= 0.005 * n and abs(e - truth[k]) <= 0.005 * n for k, e in out.items())


def test_bernoulli_sample_laws(spark, sf001):
    crashes = crash_records(spark, sf001)
    n = crashes.count()
    f = 0.01
    sample = approx.bernoulli_sample(crashes, f, seed=7)
    rows = sample.collect()
    assert abs(len(rows) - f * n) <= 4 * math.sqrt(n * f * (1 - f))
    assert not (as_bag(rows) - as_bag(crashes.collect()))
    assert as_bag(rows) == as_bag(approx.bernoulli_sample(crashes, f, seed=7).collect())
    assert approx.bernoulli_sample(crashes, 0.0).count() == 0
    assert approx.bernoulli_sample(crashes, 1.0).count() == n


def test_sampled_factor_estimates_within_bound(spark, sf001):
    crashes = crash_records(spark, sf001)
    f = 0.01
    truth = {r[0]: r[1] for r in crashes.groupBy("primary_factor").count().collect()}
    est = approx.sampled_factor_estimates(crashes, f, seed=3).collect()
    for factor, e in est:
        c = truth[factor]
        assert abs(e - c) <= 4 * math.sqrt(c * (1 - f) / f) + 1 / f


def test_keyed_sample_is_by_key_and_layout_free(spark, sf001):
    feed = crash_feed(spark, sf001)
    a = keyed_sample(feed, 42, 0.1)
    b = keyed_sample(feed.repartition(5, "feed_seq").orderBy(F.rand(1)), 42, 0.1)
    assert as_bag(a.collect()) == as_bag(b.collect())
    inside = {r[0] for r in a.select("record_id").distinct().collect()}
    per_key = feed.where(F.col("record_id").isin(list(inside))).count()
    assert per_key == a.count()
    assert keyed_sample(feed, 42, 1.0).count() == feed.count()
    assert keyed_sample(feed, 42, 0.0).count() == 0


def test_keyed_hash_matches_written_rule(spark):
    import hashlib

    df = spark.createDataFrame([(7300000000123,), (5,), (-3,)], "record_id BIGINT")
    got = {r[0] for r in keyed_sample(df, 42, 0.5).collect()}
    want = {
        k for k in (7300000000123, 5, -3)
        if int(hashlib.md5(f"42:{k}".encode()).hexdigest()[:8], 16) < 0.5 * 2**32
    }
    assert got == want


def test_crash_schema_round_trip_of_sample_rows(spark):
    rows = [(2020, 1, 1, "Weekday", 900, "1-Car", "Fatal", "F", "X", 41.5, -85.0)]
    df = spark.createDataFrame(rows, CRASH_SCHEMA)
    assert approx.bernoulli_sample(df, 1.0).collect() == df.collect()
