"""Inputs that grow between runs, long chains and lines with very many quotes."""

from __future__ import annotations

import os
from crashlens.operators import breakdowns
from crashlens.operators import feed as feed_ops
from crashlens.operators.components import connected_components
from crashlens.plans import incremental
from crashlens.sources.tables import crash_feed
from tests.helpers import assert_same_bag


def test_feed_merge_takes_later_deliveries(spark, odd, scratch_dir):
    feed = crash_feed(spark, odd).where("received_at < timestamp'2005-01-01'")
    store = os.path.join(scratch_dir, "merge")
    assert incremental.incremental_feed_merge(spark, feed.where("feed_seq % 3 <> 0"), store, per_step=12) > 0
    # A stop while staging leaves a folder without a result.
    os.makedirs(os.path.join(store, "batches", "stopped"))
    assert incremental.incremental_feed_merge(spark, feed, store, per_step=12) > 0
    assert_same_bag(incremental.current_table(spark, store).collect(), feed_ops.current_state(feed).collect())
    assert incremental.incremental_feed_merge(spark, feed, store, per_step=12) == 0


def test_components_of_a_long_chain_and_strange_links(spark):
    links = [(i, i + 1) for i in range(300)] + [(900, 901), (901, 901), (None, 5), (900, 901)]
    found = {tuple(r) for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert found == {(i, 0) for i in range(301)} | {(900, 900), (901, 900)}


def test_largest_year_has_no_following_year(spark):
    crashes = spark.createDataFrame(
        [(2**31 - 1, "Bus"), (2**31 - 2, "Bus"), (None, "Bus")], "year int, collision_type string"
    )
    got = {r.year: (r["count"], r.previous) for r in breakdowns.year_over_year_change_by_type(crashes).collect()}
    assert got == {2**31 - 1: (1, 1), 2**31 - 2: (1, None)}
