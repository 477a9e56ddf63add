"""Approximate and sampled summaries for very large crash tables.

* distinct counts use HyperLogLog++ (``approx_count_distinct``),
* quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``),
* frequent locations use mergeable Misra-Gries summaries: each task keeps at
  most ``k`` counters over its rows, and the per-task summaries are summed.
  A counter underestimates its item's true count by at most N / (k + 1), so
  with k = 400 every item holding 1 % of the rows is found and no item below
  0.5 % is reported, in one pass and O(k) memory per task, with no shuffle of
  raw rows however skewed the data is.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle

from .counting import grouped_count

# Executors run this module's Python functions; ship their code with them
# so the package need not be installed where the tasks run.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def approx_distinct_locations_per_year(crashes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct non-null reported locations per year."""
    return crashes.groupBy("year").agg(
        F.approx_count_distinct("reported_location", rsd).cast("long").alias("estimate")
    )


def approx_hour_quantiles_by_factor(crashes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th-percentile HHMM hour per primary factor.

    The rank error is at most n / ``accuracy`` within a group of n rows.
    """
    q = F.percentile_approx("hour", [0.5, 0.9], accuracy)
    return (
        crashes.where(F.col("hour").isNotNull())
        .groupBy("primary_factor")
        .agg(q.alias("_q"))
        .select(
            "primary_factor",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
        )
    )


_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("item", T.StringType(), True),
        T.StructField("counter", T.LongType(), False),
        T.StructField("rows", T.LongType(), False),
    ]
)


def _misra_gries(k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            values = batch["item"]
            rows += len(values)
            counts = values.value_counts(dropna=True)
            merged = counters.add(counts, fill_value=0).astype("int64")
            if len(merged) > k:
                cut = merged.nlargest(k + 1).iloc[-1]
                merged = merged[merged > cut] - cut
            counters = merged
        out = pd.DataFrame({"item": counters.index.astype(object), "counter": counters.values})
        out["rows"] = 0
        # One extra row per task carries its row count.
        total = pd.DataFrame({"item": [None], "counter": [0], "rows": [rows]})
        yield pd.concat([out, total], ignore_index=True).astype({"counter": "int64", "rows": "int64"})

    return summarise


def frequent_items(df: DataFrame, column: str, share: float = 0.01, k: int = 400) -> DataFrame:
    """Non-null values of ``column`` holding at least ``share`` of its non-null rows.

    Returns ``item`` and ``estimate``, an underestimate by at most N/(k+1).
    Reported items have estimate >= (share - 1/(k+1)) * N, so an item whose
    true count is below that never appears.
    """
    items = df.select(F.col(column).alias("item")).where(F.col("item").isNotNull())
    summaries = items.mapInPandas(_misra_gries(k), _SUMMARY_SCHEMA)
    merged = summaries.groupBy("item").agg(
        F.sum("counter").alias("estimate"), F.sum("rows").alias("rows")
    )
    total = merged.where(F.col("item").isNull()).select(F.col("rows").alias("_n"))
    candidates = merged.where(F.col("item").isNotNull()).select("item", "estimate")
    threshold = (F.lit(share) - F.lit(1.0) / (k + 1)) * F.col("_n")
    return (
        candidates.join(F.broadcast(total), F.col("estimate") >= threshold, "left_semi")
        .select("item", F.col("estimate").cast("long").alias("estimate"))
    )


def approx_top_locations(crashes: DataFrame, share: float = 0.01, k: int = 400) -> DataFrame:
    """Reported locations holding at least ``share`` of located crashes, approximately."""
    return frequent_items(crashes, "reported_location", share, k).withColumnRenamed(
        "item", "reported_location"
    )


def bernoulli_sample(df: DataFrame, fraction: float, seed: int | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The same seed over the same input layout keeps the same rows.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    if fraction == 0.0:
        return df.limit(0)
    if fraction == 1.0:
        return df
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def sampled_factor_estimates(crashes: DataFrame, fraction: float = 0.01,
                             seed: int | None = None) -> DataFrame:
    """Crash counts per primary factor estimated from a Bernoulli sample."""
    sample = bernoulli_sample(crashes.select("primary_factor"), fraction, seed)
    return grouped_count(sample, ["primary_factor"]).select(
        "primary_factor", (F.col("count") / F.lit(fraction)).alias("estimate")
    )
