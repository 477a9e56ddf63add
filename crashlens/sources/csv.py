"""CSV files: the crash table's file source and the reports' file sink.

The source binds fields by position to the fixed 11-column schema and never
infers types. It splits lines and reads numbers by the same rules as the
export ingest, but permissively: an unparseable number or an empty field
becomes null, short lines are padded with nulls and extra fields are dropped,
so every non-blank line yields a row. Whether files start with a header is an
explicit argument, off by default.

The sink writes one part file by default and fails when the target folder
exists. Spark's default text options apply unless overridden: the writer
strips outer white space and writes an empty string as ``""``, which reads
back as null.

Both sides quote the common way: a double quote inside a quoted field is
written, and read, as two double quotes (Spark's own default escapes it
with a backslash instead, which other CSV tools do not read).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import csvline as L
from ..schema import CRASH_COLUMNS

# A quote inside a quoted field is doubled.
QUOTING = {"quote": '"', "escape": '"'}


def read_csv(spark: SparkSession, path: str | Sequence[str], schema, header: bool = False,
             options: dict[str, str] | None = None) -> DataFrame:
    """Read CSV files with a fixed schema, the library's quoting and permissive parsing."""
    reader = (
        spark.read.schema(schema)
        .option("header", str(bool(header)).lower())
        .option("mode", "PERMISSIVE")
        .option("recursiveFileLookup", "true")
    )
    for key, value in {**QUOTING, **(options or {})}.items():
        reader = reader.option(key, value)
    return reader.csv(path if isinstance(path, str) else list(path))


def _without_headers(lines: DataFrame) -> DataFrame:
    """The text of ``lines`` but for each file's first line that is not blank.

    A scan hands over each block of a file as one run of rows in line order,
    so the header is the first such row of the block that starts the file.
    """

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            at = np.flatnonzero(batch.column(1).to_numpy(zero_copy_only=False))
            if len(at):
                files = batch.column(2).dictionary_encode()
                file = files.indices.to_numpy()[at]
                new = np.append(files.dictionary[file[0]].as_py() != last, file[1:] != file[:-1])
                last = files.dictionary[file[-1]].as_py()
                keep = np.ones(batch.num_rows, bool)
                keep[at[new]] = False
                batch = batch.filter(pa.array(keep))
            yield batch.select([0])

    may_be_header = (F.col("_metadata.file_block_start") == 0) & ~L.is_blank_line(F.col("text"))
    return lines.select("text", may_be_header.alias("may_be_header"), "_metadata.file_path").mapInArrow(drop, "text string")


def _typed(values: Sequence[Column]) -> list[Column]:
    return [L.typed_value(i, v).alias(CRASH_COLUMNS[i]) for i, v in enumerate(values)]


def read_crash_csv(spark: SparkSession, path: str | Sequence[str], header: bool = False,
                   null_text: str = "", line_breaks: bool = False) -> DataFrame:
    """Read crash CSV files with the fixed schema, permissively.

    ``path`` may be a file, a folder (searched recursively) or a list of
    them, on any file system Spark can reach. With ``header``, the first line
    of each file that is not blank gives no row, whatever it holds. Fields
    equal to ``null_text`` are null; if that is not the empty text, empty
    fields stay empty texts. With ``line_breaks``, quoted texts may hold line
    breaks, as in files of ``write_csv``; each file is then read by one task.
    """
    if line_breaks:
        texts = ", ".join(f"`{name}` STRING" for name in CRASH_COLUMNS)
        options = {"multiLine": "true", "lineSep": "\n", "nullValue": null_text}
        rows = read_csv(spark, path, texts, header, options)
        return rows.select(*_typed([F.col(name) for name in CRASH_COLUMNS]))
    files = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n")
    lines = files.text(path if isinstance(path, str) else list(path))
    lines = lines.withColumn("text", L.line_text(F.col("value")))
    if header:
        lines = _without_headers(lines)
    text = F.col("text")
    # A generator keeps the split computed once per line.
    fields = lines.select(F.inline(F.when(~L.is_blank_line(text), F.array(F.struct(L.split_fields(text).alias("raw"))))))
    values = [L.unquote(F.get("raw", i), null_text) for i in range(len(CRASH_COLUMNS))]
    return fields.select(*_typed(values))


def _plain_decimal(number: Column) -> Column:
    """A double's text without an exponent, which stands for the same double.

    340 decimals hold the smallest double; zeros at the end are dropped.
    """
    text = number.cast("string")
    plain = F.regexp_replace(F.format_string("%.340f", number), r"\.?0+$", "")
    return F.when(text.contains("E"), plain).otherwise(text)


def write_csv(df: DataFrame, path: str, header: bool = False,
              order: Sequence[str | Column] | None = None, files: int | None = 1,
              options: dict[str, str] | None = None, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV into a new folder.

    With ``files`` set, rows are shuffled into that many part files, so the
    work before the write keeps its parallelism (unlike a coalesce, which
    would pull the upstream stage into the same few tasks). ``order`` sorts
    rows within each file; with one file that is a total order. Doubles are
    written as plain decimals, the only form the crash table's source reads.
    """
    out = df.repartition(files) if files else df
    if order:
        out = out.sortWithinPartitions(*order)
    doubles = [name for name, kind in out.dtypes if kind == "double"]
    out = out.withColumns({name: _plain_decimal(F.col(f"`{name}`")) for name in doubles})
    writer = out.write.mode(mode).option("header", str(bool(header)).lower())
    for key, value in {**QUOTING, **(options or {})}.items():
        writer = writer.option(key, value)
    writer.csv(path)
