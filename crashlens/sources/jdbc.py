"""Relational databases over JDBC: the crash table's database source and sink.

Connection settings are arguments. The password never appears in a
connection's text form, in error messages raised here or in any output.

The source reads the whole table and binds it to the crash schema by name
(no ``.schema()`` is passed to the reader, since the JDBC source rejects a
schema that differs from the database's even in nullability). An optional
partitioned read splits the table on a numeric column into ranges read in
parallel; Spark's first and last ranges are open-ended and the first also
takes nulls, so the bounds only divide the work and never drop rows.

The sink replaces the target table on every run (drop and re-create).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ..schema import CRASH_SCHEMA, conform


@dataclass(frozen=True)
class JdbcConnection:
    """Where and as whom to connect; ``password`` is kept out of ``repr``."""

    url: str
    driver: str
    user: str
    password: str = field(repr=False)
    extra: dict[str, str] = field(default_factory=dict, repr=False)

    def options(self) -> dict[str, str]:
        return {
            "url": self.url,
            "driver": self.driver,
            "user": self.user,
            "password": self.password,
            **self.extra,
        }

    def __str__(self) -> str:
        return f"JdbcConnection(url={self.url!r}, driver={self.driver!r}, user={self.user!r})"


@dataclass(frozen=True)
class PartitionedRead:
    """Split a read on ``column`` into ``partitions`` ranges between the bounds."""

    column: str
    lower: int
    upper: int
    partitions: int

    def options(self) -> dict[str, str]:
        if self.partitions < 1 or self.upper < self.lower:
            raise ValueError("need partitions >= 1 and lower <= upper")
        return {
            "partitionColumn": self.column,
            "lowerBound": str(self.lower),
            "upperBound": str(self.upper),
            "numPartitions": str(self.partitions),
        }


def read_options(conn: JdbcConnection, table: str, split: PartitionedRead | None = None,
                 push_down_predicate: bool = True, fetch_size: int = 10_000) -> dict[str, str]:
    opts = {
        **conn.options(),
        "dbtable": table,
        "fetchsize": str(fetch_size),
        "pushDownPredicate": str(push_down_predicate).lower(),
    }
    if split is not None:
        opts.update(split.options())
    return opts


def read_table(spark: SparkSession, conn: JdbcConnection, table: str,
               split: PartitionedRead | None = None, push_down_predicate: bool = True) -> DataFrame:
    """Read a whole database table as it is."""
    return (
        spark.read.format("jdbc")
        .options(**read_options(conn, table, split, push_down_predicate))
        .load()
    )


def read_crash_table(spark: SparkSession, conn: JdbcConnection, table: str,
                     split: PartitionedRead | None = None,
                     push_down_predicate: bool = True) -> DataFrame:
    """Read the crash table and bind it to the 11-column schema by name."""
    return conform(read_table(spark, conn, table, split, push_down_predicate), CRASH_SCHEMA)


def write_options(conn: JdbcConnection, table: str, batch_size: int = 10_000) -> dict[str, str]:
    return {**conn.options(), "dbtable": table, "batchsize": str(batch_size)}


def write_table(df: DataFrame, conn: JdbcConnection, table: str,
                connections: int = 1, mode: str = "overwrite") -> None:
    """Replace ``table`` with the rows of ``df``.

    ``connections`` sets the number of concurrent writers, and so of
    database connections. Rows are shuffled into that many tasks, so the
    work before the write keeps its own parallelism however few writers the
    database allows.
    """
    out = df.repartition(connections) if connections else df
    out.write.format("jdbc").mode(mode).options(**write_options(conn, table)).save()
