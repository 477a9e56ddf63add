"""Typical positions of locations, for crashes without a usable position.

The typical position is an exact median per location. A very busy location
has more rows than one task should hold, so its middle value is found from
counts: first the narrow stretch of degrees that holds the middle rank, then
the value within it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import normal_form
from ..schema import CRASH_COLUMNS
from .quality import COUNTY_BOX, SPACE_CLASS_SQL, position_reason

#: Width of a stretch in degrees, about a metre. A box of one degree has 100,000 of them.
STRETCH = 1e-5


def exact_medians(values: DataFrame, keys: list[str], value: str, stretch: float) -> DataFrame:
    """The median of ``value`` per group of ``keys``, from one row or more per group.

    ``times`` says how often a row's value counts. The median is the middle
    value, or the mean of the two middle ones. No task sees more of a group
    than its stretches of width ``stretch``, or the values within one. Null
    values are left out; null keys form a group.
    """
    named = values.where(F.col(value).isNotNull()).select(
        F.struct(*keys).alias("key"), F.col(value).alias("value"), "times"
    )
    counted = (
        named.groupBy("key", "value").agg(F.sum("times").alias("times"))
        .withColumn("stretch", F.floor(F.col("value") / stretch))
    )
    group = Window.partitionBy("key")
    upto = group.orderBy("stretch").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretches = (
        counted.groupBy("key", "stretch").agg(F.sum("times").alias("rows"))
        .select(
            "key", "stretch", (F.sum("rows").over(upto) - F.col("rows")).alias("before"), "rows",
            F.sum("rows").over(group).alias("total"),
        )
        .withColumn("low", F.expr("(total + 1) div 2"))
        .withColumn("high", F.expr("total div 2 + 1"))
        .where("before < high AND before + rows >= low")
        .select("key", "stretch", "before", "low", "high")
    )
    within = Window.partitionBy("key", "stretch").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.col("before") + F.sum("times").over(within)
    ranked = counted.join(stretches, ["key", "stretch"]).select(
        "key", "value", "low", "high", last.alias("last"), (last - F.col("times")).alias("ahead")
    )
    # A middle value counts once for each of the two middle ranks it stands at.
    middle = sum((((F.col("ahead") < F.col(r)) & (F.col(r) <= F.col("last"))).cast("int") for r in ("low", "high")), F.lit(0))
    medians = ranked.withColumn("ranks", middle).groupBy("key").agg(
        (F.sum(F.when(F.col("ranks") > 0, F.col("value") * F.col("ranks"))) / 2).alias(value)
    )
    return medians.select("key.*", value)


def repair_positions(crashes: DataFrame, box: Mapping[str, float] = COUNTY_BOX) -> DataFrame:
    """All crash rows, with the typical position of their location where their own is unusable.

    ``position_source`` is 'stored' for a usable position inside ``box``,
    'location' for the median latitude and longitude of all usable rows whose
    location has the same normal form (case and extra white space don't
    matter), and 'none', with a null position, if there is no such row or the
    location is null or blank.
    """
    usable = position_reason(**box) == "ok"
    names = (
        crashes.where(F.col("reported_location").isNotNull()).select("reported_location").distinct()
        .select("reported_location", normal_form(F.col("reported_location")).alias("place"))
        .where("place <> ''")
    )
    counted = crashes.where(usable).groupBy("reported_location", "latitude", "longitude").agg(F.count("*").alias("times"))
    by_axis = counted.join(names, "reported_location").select("place", "latitude", "longitude", "times").unpivot(
        ["place", "times"], ["latitude", "longitude"], "axis", "degrees"
    )
    medians = exact_medians(by_axis, ["place", "axis"], "degrees", STRETCH)
    typical = medians.groupBy("place").agg(
        *[F.max(F.when(F.col("axis") == axis, F.col("degrees"))).alias(f"typical_{axis}") for axis in ("latitude", "longitude")]
    )
    by_spelling = names.join(typical, "place").drop("place")
    stored = crashes.where(usable).select(*CRASH_COLUMNS, F.lit("stored").alias("position_source"))
    repaired = crashes.where(~usable).join(by_spelling, "reported_location", "left").select(
        *CRASH_COLUMNS[:-2],
        F.col("typical_latitude").alias("latitude"),
        F.col("typical_longitude").alias("longitude"),
        F.when(F.col("typical_latitude").isNull(), "none").otherwise("location").alias("position_source"),
    )
    return stored.unionByName(repaired)


# The result in DuckDB's SQL dialect, over a view named crash_records. Tests run it as an independent check.
_OK_SQL = "latitude BETWEEN 41.0 AND 42.2 AND longitude BETWEEN -85.6 AND -84.2"

REPAIRED_POSITIONS_SQL = f"""
WITH named AS (
  SELECT *, coalesce({_OK_SQL}, false) AS usable,
         nullif(upper(trim(regexp_replace(nfc_normalize(reported_location), '{SPACE_CLASS_SQL}+', ' ', 'g'))), '') AS place
  FROM crash_records),
typical AS (
  SELECT place, median(latitude) AS lat, median(longitude) AS lon
  FROM named WHERE usable AND place IS NOT NULL GROUP BY place)
SELECT year, month, day, weekend, hour, collision_type, injury_type, primary_factor, reported_location,
       CASE WHEN usable THEN latitude ELSE lat END AS latitude,
       CASE WHEN usable THEN longitude ELSE lon END AS longitude,
       CASE WHEN usable THEN 'stored' WHEN lat IS NULL THEN 'none' ELSE 'location' END AS position_source
FROM named LEFT JOIN typical USING (place)
"""
