"""The report job and the sample export.

The report job reads the crash table from CSV files or a database table,
computes the four reports and writes each under its own name to a CSV
folder or a database table. Source and sink kinds are checked before any
data is read. All four reports come from one scan: the fine counts per
(year, collision_type, primary_factor) are checkpointed once, so the four
writes neither rescan the source nor see different versions of it.

The sample export keeps each crash row of a CSV source with a given
probability and writes the kept rows as one CSV file with a header.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ..operators.approx import bernoulli_sample
from ..operators.lineage import cut_lineage
from ..schema import INCAPACITATING, REPORT_NAMES
from ..sources import csv as csv_io
from ..sources import folders
from ..sources import jdbc as jdbc_io
from .reports import fine_counts, reports_from_fine, stack_reports

KINDS = ("csv", "jdbc")

# Reports written in ascending count order, with their keys as tie-breaks.
ORDERED_REPORTS = {
    "injuriesPerFactor": ["count", "primary_factor"],
    "casualtyPerFactor": ["count", "primary_factor"],
}


class UnknownKind(ValueError):
    """A source or sink kind other than csv or jdbc."""


def _kind(value: str, role: str) -> str:
    kind = str(value).strip().lower()
    if kind not in KINDS:
        raise UnknownKind(f"unknown {role} kind {value!r}; use one of {', '.join(KINDS)}")
    return kind


def read_source(spark: SparkSession, kind: str, location: str,
                conn: jdbc_io.JdbcConnection | None = None,
                split: jdbc_io.PartitionedRead | None = None,
                null_text: str = "") -> DataFrame:
    """The crash table from a headerless CSV location or a database table."""
    kind = _kind(kind, "source")
    if kind == "csv":
        return csv_io.read_crash_csv(spark, location, header=False, null_text=null_text)
    if conn is None:
        raise ValueError("a jdbc source needs a connection")
    return jdbc_io.read_crash_table(spark, conn, location, split)


def write_report(df: DataFrame, name: str, kind: str, location: str,
                 conn: jdbc_io.JdbcConnection | None = None) -> None:
    """Write one report: a headerless single-file CSV folder, or a replaced table."""
    kind = _kind(kind, "sink")
    order = ORDERED_REPORTS.get(name)
    if kind == "csv":
        csv_io.write_csv(df, f"{location.rstrip('/')}/{name}", header=False, order=order)
    else:
        if conn is None:
            raise ValueError("a jdbc sink needs a connection")
        out = df.repartition(1).sortWithinPartitions(*order) if order else df
        jdbc_io.write_table(out, conn, name, connections=0 if order else 1)


def run_report_job(spark: SparkSession, source_kind: str, sink_kind: str, source: str,
                   sink: str, source_conn: jdbc_io.JdbcConnection | None = None,
                   sink_conn: jdbc_io.JdbcConnection | None = None,
                   severity: str = INCAPACITATING,
                   only: Mapping[str, bool] | None = None,
                   null_text: str = "", resume: bool = False) -> dict[str, DataFrame]:
    """Read the crash table, compute the four reports and write each by name.

    ``source`` is a CSV location or a table name; ``sink`` is a base folder
    (one sub-folder per report) or ignored for a database, whose tables are
    named after the reports. ``only`` restricts which reports are written.
    ``null_text`` is what a null field holds in a CSV source. Returns the
    reports as computed.

    An existing CSV folder makes the job fail, unless it is told to ``resume``
    a run that stopped: finished folders then stay as they are, a partly
    written one is moved to ``_stopped`` in the sink and written anew, and
    missing ones are added. Database tables are replaced whole in any case.
    """
    source_kind = _kind(source_kind, "source")
    sink_kind = _kind(sink_kind, "sink")
    crashes = read_source(spark, source_kind, source, source_conn, null_text=null_text)
    wanted = [name for name in REPORT_NAMES if only is None or only.get(name, False)]
    if resume and sink_kind == "csv":
        wanted = _unfinished(spark, sink, wanted)
    fine = fine_counts(crashes, severity)
    named = reports_from_fine(cut_lineage(fine) if wanted else fine)
    for name in wanted:
        write_report(named[name], name, sink_kind, sink, sink_conn)
    return named


def _unfinished(spark: SparkSession, sink: str, names: list[str]) -> list[str]:
    """The reports without a finished folder in ``sink``; partly written folders are set aside."""
    paths = {name: f"{sink.rstrip('/')}/{name}" for name in names}
    missing = [name for name, path in paths.items() if not folders.is_finished(spark, path)]
    for name in missing:
        if folders.exists(spark, paths[name]):
            folders.set_aside(spark, paths[name])
    return missing


def read_written_reports(spark: SparkSession, sink_kind: str, sink: str,
                         conn: jdbc_io.JdbcConnection | None = None) -> DataFrame:
    """The four written reports read back and stacked, as the job wrote them."""
    schemas = {
        "collisionTypeCountPerYear": "year INT, collision_type STRING, count BIGINT",
        "injuriesPerFactorPerYear": "year INT, primary_factor STRING, count BIGINT",
        "injuriesPerFactor": "primary_factor STRING, count BIGINT",
        "casualtyPerFactor": "primary_factor STRING, count BIGINT",
    }
    kind = _kind(sink_kind, "sink")
    named = {}
    for name in REPORT_NAMES:
        if kind == "csv":
            named[name] = csv_io.read_csv(spark, f"{sink.rstrip('/')}/{name}", schemas[name])
        else:
            named[name] = jdbc_io.read_table(spark, conn, name)
    return stack_reports(named)


def sample_export(spark: SparkSession, source: str, target: str, fraction: float,
                  seed: int | None = None) -> None:
    """Write a Bernoulli sample of a headerless crash CSV source as one CSV with a header.

    The scan and the sampling run in parallel across the source; only the
    kept rows are shuffled into the single output task. An existing target
    folder makes the export fail without writing.
    """
    crashes = csv_io.read_crash_csv(spark, source, header=False)
    csv_io.write_csv(bernoulli_sample(crashes, fraction, seed), target, header=True)
