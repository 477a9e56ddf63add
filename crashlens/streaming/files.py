"""Streaming jobs over crash export files landing in a folder.

Each arriving file is read whole (a file is the unit of delivery), split
into numbered lines and classified by the same rules as the batch ingest:
good lines become typed crash rows, bad lines go to the quarantine with
their reason. The file source's checkpoint records processed files, so a
restart skips them; the sinks ledger each micro-batch, so a replayed batch
writes nothing twice.

``ingest`` appends crash rows and quarantined lines per batch;
``reports`` also keeps the four reports current by merging each batch's
counts into the stored ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.exports import classify_lines, good_rows, quarantined_lines
from ..plans import incremental
from ..schema import CRASH_COLUMNS, INCAPACITATING
from .feed import _already_done, _start

# A folder that names the file in it, as partitioned writes lay them out.
NAMING_FOLDER = r"/file_name=([^/]+)/[^/]+$"


def _unescape(path: Column) -> Column:
    """Percent escapes resolved; unlike in a form's data, a plus sign stands for itself."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def read_export_files(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Export files as a stream of (file_name, line_no, line) rows.

    ``folder`` is searched with its sub-folders. A file's name is its path,
    or <name> if it lies in a sub-folder ``file_name=<name>``. A batch takes
    all new files unless ``files_per_batch`` says otherwise. Lines are split
    on line feeds; a carriage return before one stays part of the line, and
    the empty piece after a final line feed is not a line.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = _unescape(F.col("_metadata.file_path"))
    named = _unescape(F.regexp_extract(path, NAMING_FOLDER, 1))
    files = reader.text(folder, wholetext=True).select(
        "value", F.when(path.rlike(NAMING_FOLDER), named).otherwise(path).alias("file_name")
    )
    body = F.regexp_replace(F.col("value"), r"\n$", "")
    return files.select(
        "file_name", F.posexplode(F.split(body, "\n", -1)).alias("pos", "line")
    ).select("file_name", (F.col("pos") + 1).alias("line_no"), "line")


def _write_step(spark: SparkSession, store: str, batch_id: int, df: DataFrame) -> None:
    step = f"batch-{batch_id:012d}"
    path = incremental._new_state_path(store, step)
    df.write.parquet(path)
    incremental._record(spark, store, step, path, batch_id)


def ingest(lines: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append each batch's good rows to ``out``/crashes and bad lines to ``out``/quarantine."""
    crashes, quarantine = f"{out.rstrip('/')}/crashes", f"{out.rstrip('/')}/quarantine"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        classified = batch.persist()
        try:
            if not _already_done(spark, quarantine, batch_id):
                _write_step(spark, quarantine, batch_id, quarantined_lines(classified))
            if not _already_done(spark, crashes, batch_id):
                _write_step(spark, crashes, batch_id, good_rows(classified))
        finally:
            classified.unpersist()

    return _start(classify_lines(lines), checkpoint, write, once=once)


def reports(lines: DataFrame, out: str, checkpoint: str, severity: str = INCAPACITATING,
            once: bool = True) -> StreamingQuery:
    """Keep the four reports over all good rows, plus the quarantine, under ``out``."""
    store, quarantine = f"{out.rstrip('/')}/reports", f"{out.rstrip('/')}/quarantine"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        classified = batch.persist()
        try:
            if not _already_done(spark, quarantine, batch_id):
                _write_step(spark, quarantine, batch_id, quarantined_lines(classified))
            rows = good_rows(classified).select(*CRASH_COLUMNS)
            incremental.merge_report_load(spark, store, rows, f"batch-{batch_id:012d}", severity)
        finally:
            classified.unpersist()

    return _start(classify_lines(lines), checkpoint, write, once=once)
