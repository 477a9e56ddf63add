"""Grouped counts, the severity filter, sorting, previews and top-k with ties.

All counting is a hash aggregate: Spark counts within each input partition
first and shuffles only one partial row per key and partition, so a key that
holds a large share of the rows costs no more than any other key. Null keys
form their own group, as SQL ``GROUP BY`` does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schema import INCAPACITATING


def grouped_count(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """One row per distinct key combination present, with its row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def filter_injury_type(df: DataFrame, severity: str = INCAPACITATING) -> DataFrame:
    """Keep rows whose ``injury_type`` equals ``severity`` exactly.

    Case, surrounding spaces and accents matter; a null never matches.
    """
    return df.where(F.col("injury_type") == F.lit(severity))


def sort_by_count(df: DataFrame, ascending: bool = True, count_col: str = "count") -> DataFrame:
    """Globally order a report by its count.

    The other columns break ties so that the order is stable from run to
    run; nulls sort first. The sort runs on aggregated rows only.
    """
    keys = [c for c in df.columns if c != count_col]
    first = F.col(count_col).asc() if ascending else F.col(count_col).desc()
    return df.orderBy(first, *[F.col(k).asc_nulls_first() for k in keys])


def preview(df: DataFrame, n: int = 5, order: Sequence[Column] | None = None) -> DataFrame:
    """The first ``n`` rows as a small table; with ``order``, the top ``n``."""
    if order:
        return df.orderBy(*order).limit(n)
    return df.limit(n)


def top_per_group(df: DataFrame, group: Sequence[str], value: str = "count") -> DataFrame:
    """Rows whose ``value`` is the largest within their group, ties kept.

    Meant for aggregated input, whose groups are small.
    """
    w = Window.partitionBy(*group)
    return (
        df.withColumn("_best", F.max(value).over(w))
        .where(F.col(value) == F.col("_best"))
        .drop("_best")
    )


def top_overall(df: DataFrame, value: str = "count") -> DataFrame:
    """Rows whose ``value`` equals the overall largest value, ties kept."""
    best = df.agg(F.max(value).alias("_best"))
    return df.join(F.broadcast(best), F.col(value) == F.col("_best"), "left_semi")


def dense_rank_within(df: DataFrame, group: Sequence[str], value: str = "count",
                      name: str = "rank") -> DataFrame:
    """Dense rank by descending ``value`` within each group of aggregated rows."""
    w = Window.partitionBy(*group).orderBy(F.col(value).desc())
    return df.withColumn(name, F.dense_rank().over(w).cast("int"))


def top_k_with_ties(df: DataFrame, k: int, value: str = "count", name: str = "rank") -> DataFrame:
    """Rows ranked at most ``k`` by descending ``value``, every tie at the cut kept.

    ``rank`` is one plus the number of rows with a larger value. The cut
    value comes from a bounded top-k (each partition keeps ``k`` rows), and
    ranks are computed from per-value row counts, so no step gathers the
    whole input in one task, however many rows tie at the cut.
    """
    cut = df.orderBy(F.col(value).desc()).limit(k).agg(F.min(value).alias("_cut"))
    kept = df.join(F.broadcast(cut), F.col(value) >= F.col("_cut"), "left_semi")
    per_value = kept.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    larger = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_value.select(
        value, (F.coalesce(F.sum("_n").over(larger), F.lit(0)) + 1).cast("int").alias(name)
    )
    return kept.join(F.broadcast(ranks), value)
