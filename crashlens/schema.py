"""The crash table's fixed schema and the binding of other tables to it.

A crash row has eleven columns. Their order is the column order of the CSV
exports, which bind fields by position; every column is nullable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The eleven crash columns, in CSV field order, with their types.
CRASH_FIELDS: list[tuple[str, T.DataType]] = [
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("day", T.IntegerType()),
    ("weekend", T.StringType()),
    ("hour", T.IntegerType()),
    ("collision_type", T.StringType()),
    ("injury_type", T.StringType()),
    ("primary_factor", T.StringType()),
    ("reported_location", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
]

CRASH_COLUMNS: list[str] = [name for name, _ in CRASH_FIELDS]

CRASH_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CRASH_FIELDS])

# The change feed: message metadata followed by the record's full content.
FEED_META_FIELDS: list[tuple[str, T.DataType]] = [
    ("feed_seq", T.LongType()),
    ("record_id", T.LongType()),
    ("version", T.IntegerType()),
    ("change", T.StringType()),
    ("received_at", T.TimestampType()),
]
FEED_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in FEED_META_FIELDS + CRASH_FIELDS]
)
FEED_COLUMNS: list[str] = [f.name for f in FEED_SCHEMA.fields]

# Raw CSV export lines: one row per physical line of an export file.
CSV_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# Labels a clean crash row may hold, exactly as the source spells them.
WEEKEND_LABELS = ["Weekday", "Weekend"]
COLLISION_TYPES = ["2-Car", "1-Car", "3+ Cars", "Moped/Motorcycle", "Pedestrian", "Cyclist", "Bus"]
INJURY_TYPES = ["No injury/unknown", "Non-incapacitating", "Incapacitating", "Fatal"]

# The severity the casualty report counts.
INCAPACITATING = "Incapacitating"

# Output names of the four reports, as the report job writes them.
REPORT_NAMES = [
    "collisionTypeCountPerYear",
    "injuriesPerFactorPerYear",
    "injuriesPerFactor",
    "casualtyPerFactor",
]

# Lossless widenings accepted when binding a column to the crash schema.
_WIDENS_TO: dict[type, tuple[type, ...]] = {
    T.IntegerType: (T.ByteType, T.ShortType, T.IntegerType),
    T.DoubleType: (T.ByteType, T.ShortType, T.IntegerType, T.FloatType, T.DoubleType),
    T.StringType: (T.StringType, T.CharType, T.VarcharType),
    T.LongType: (T.ByteType, T.ShortType, T.IntegerType, T.LongType),
    T.TimestampType: (T.TimestampType,),
    T.BooleanType: (T.BooleanType,),
}


class SchemaMismatch(ValueError):
    """A table cannot be bound to a fixed schema."""


def conform(df: DataFrame, schema: T.StructType = CRASH_SCHEMA) -> DataFrame:
    """Bind ``df`` to ``schema`` by column name, case-insensitively.

    Returns exactly the schema's columns in its order, cast to its types.
    Fails, before any row is read, when a column is missing or its type
    cannot be widened to the target type without loss. Extra columns are
    dropped.
    """
    by_lower: dict[str, T.StructField] = {}
    for field in df.schema.fields:
        by_lower.setdefault(field.name.lower(), field)
    columns = []
    for target in schema.fields:
        source = by_lower.get(target.name.lower())
        if source is None:
            raise SchemaMismatch(f"column {target.name!r} is missing")
        allowed = _WIDENS_TO.get(type(target.dataType), (type(target.dataType),))
        if not isinstance(source.dataType, allowed):
            raise SchemaMismatch(
                f"column {target.name!r} has type {source.dataType.simpleString()}, "
                f"which does not widen losslessly to {target.dataType.simpleString()}"
            )
        col = F.col(f"`{source.name}`")
        if source.dataType != target.dataType:
            col = col.cast(target.dataType)
        columns.append(col.alias(target.name))
    return df.select(*columns)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or the first of ``name_``, ``name__`` and so on that is no column of ``df`` in any case."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
