"""Shards cut from a Hilbert curve over several metadata columns.

Each column is quantised into cells of about equal row counts, and every
document gets the position of its cell on the Hilbert curve, which keeps
neighbours in all columns close together. The sorted documents are cut into
runs of nearly equal bytes. A shard then covers a small box of the metadata
space, so readers that filter on any of the columns skip most files.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from crashlens.llm.shipping import ship_package
from crashlens.operators.lineage import cut_lineage
from crashlens.sources.tables import read_table

#: Each column is cut into 2 ** CELL_BITS cells.
CELL_BITS = 5
#: Bytes that a document takes besides its text.
ROW_BYTES = 16
SHARDS = 40


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of cell numbers below 2 ** bits.

    Works from the coarsest cells to the finest: wherever a bit of a column is
    set, the finer bits of the first column are mirrored, else they are
    swapped with those of that column. That turns each sub-cube so that the
    curve runs through it without a jump. The Gray code of the bits gives the order.
    """
    axes = cells.T.astype(np.uint64).copy()
    one = np.uint64(1)
    for bit in range(bits - 1, 0, -1):
        finer = (one << np.uint64(bit)) - one
        for axis in axes:
            is_set = (axis >> np.uint64(bit)) & one == one
            swapped = np.where(is_set, np.uint64(0), (axes[0] ^ axis) & finer)
            axes[0] ^= np.where(is_set, finer, swapped)
            axis ^= swapped
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    flips = np.zeros(len(cells), np.uint64)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where((axes[-1] >> np.uint64(bit)) & one == one, (one << np.uint64(bit)) - one, np.uint64(0))
    axes ^= flips
    index = np.zeros(len(cells), np.uint64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            index = (index << one) | ((axis >> np.uint64(bit)) & one)
    return index.astype(np.int64)


def _as_number(docs: DataFrame, column: str) -> Column:
    """A number that keeps the column's order; of a string, its first six bytes. Null comes first."""
    if isinstance(docs.schema[column].dataType, NumericType):
        number = F.nanvl(F.col(column).cast("double"), F.lit(float("inf")))
    else:
        head = F.rpad(F.hex(F.substring(F.encode(F.col(column).cast("string"), "UTF-8"), 1, 6)), 12, "0")
        number = F.conv(head, 16, 10).cast("double")
    return F.coalesce(number, F.lit(float("-inf")))


def hilbert_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    shards: int = SHARDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Assign every document to one of ``shards`` runs of the curve, of nearly equal bytes.

    Returns the id, ``size`` (bytes of the text, none for null, and
    ``ROW_BYTES``), ``text_crc32`` (of an empty text for null), ``shard``,
    ``slot`` (place in the shard, from 0) and ``curve``. Equal texts lie side
    by side within their cell. Null metadata sorts first, repeated rows all
    get a slot, and an empty table gives no rows. A shard may stay empty when
    single documents are larger than a shard. Only metadata is sorted, not texts.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col(text_column), F.lit(""))
    small = cut_lineage(
        docs.select(
            F.col(id_column).alias("doc_id"),
            (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
            F.array(*[_as_number(docs, column) for column in dimensions]).alias("place"),
        )
    )
    parts = 1 << CELL_BITS
    shares = [i / parts for i in range(1, parts)]
    found = small.agg(
        *[F.percentile_approx(F.col("place")[i], shares).alias(f"d{i}") for i in range(len(dimensions))],
        F.sum("size").alias("total"),
    ).first()
    cuts = [np.unique(found[i] or [0.0]) for i in range(len(dimensions))]
    total = found["total"] or 1
    id_type = StructType([small.schema["doc_id"]]).simpleString()[len("struct<") : -1]

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = np.array(batch.column(3).to_pylist(), float).reshape(-1, len(cuts))
            cells = np.stack([np.searchsorted(c, places[:, i], side="right") for i, c in enumerate(cuts)], axis=1)
            curve = pa.array(hilbert_index(cells, CELL_BITS))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], curve], ["doc_id", "size", "text_crc32", "curve"])

    columns = f"{id_type}, size long, text_crc32 long, curve long"
    order = ["curve", "text_crc32", "doc_id"]
    ordered = cut_lineage(
        small.mapInArrow(locate, columns)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("part", F.spark_partition_id())
    )
    # One row for each partition of the sorted table: where it begins among all bytes.
    sizes = {row.part: row.size for row in ordered.groupBy("part").agg(F.sum("size").alias("size")).collect()}
    before, firsts = 0, {}
    for part in sorted(sizes):
        firsts[part], before = before, before + sizes[part]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, slots = None, {}
        for batch in batches:
            if not batch.num_rows:
                continue
            part = batch.column(4)[0].as_py()
            at = firsts[part] if at is None else at
            size = batch.column(1).to_numpy()
            ends = at + np.cumsum(size)
            # A document belongs where its middle falls. Whole numbers keep this exact at any size.
            shard = np.array([(2 * int(e) - int(s)) * shards // (2 * total) for e, s in zip(ends, size)])
            slot = np.zeros(len(shard), np.int64)
            for number in np.unique(shard):
                rows = np.flatnonzero(shard == number)
                slot[rows] = slots.get(number, 0) + np.arange(len(rows))
                slots[number] = slots.get(number, 0) + len(rows)
            at = int(ends[-1])
            added = [pa.array(shard.astype(np.int32)), pa.array(slot), batch.column(4)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], *added], ["doc_id", "size", "text_crc32", "curve", "shard", "slot", "part"]
            )

    placed = cut_lineage(ordered.mapInArrow(cut, f"{columns}, shard int, slot long, part int"))
    # A shard's rows in earlier partitions come first: at most partitions + shards rows.
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("rows")).collect()
    earlier, seen = [], {}
    for row in sorted(counts, key=lambda r: (r.shard, r.part)):
        earlier.append((row.shard, row.part, seen.get(row.shard, 0)))
        seen[row.shard] = seen.get(row.shard, 0) + row.rows
    offsets = docs.sparkSession.createDataFrame(earlier, "shard int, part int, earlier long")
    return placed.join(F.broadcast(offsets), ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("earlier")).alias("slot"), "curve"
    )


def write_shards(docs: DataFrame, assigned: DataFrame, path: str, id_column: str = "doc_id") -> None:
    """Write whole documents as Parquet, one folder for each shard, in the curve's order.

    ``id_column`` must identify documents. Fails if ``path`` exists.
    """
    places = assigned.select(F.col("doc_id").alias(id_column), F.col("shard").alias("_shard"), F.col("slot").alias("_slot"))
    rows = docs.join(places, id_column).repartition("_shard").sortWithinPartitions("_shard", "_slot")
    rows.drop("_slot").withColumnRenamed("_shard", "shard").write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All ``documents`` in 40 shards of nearly equal bytes, ordered by source, language and length."""
    assigned = hilbert_shards(read_table(spark, sf_dir, "documents"), ["source", "lang", "n_chars"])
    return assigned.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
