"""Drawing documents in proportion to how much they resemble a target text collection.

Runs of words are hashed into buckets. A bucket's gain says how much more
frequent it is in the target than in the documents, and a document's weight is
the mean gain of its runs. Weights are read from one array of gains, so texts
never meet a table of words. Adding a fixed random number to each weight and
keeping the highest sums draws without replacement, in proportion to e to the
power of the weight.

The scores are kept in a table. The lowest score still drawn is found by
counting: each job counts the documents above some thresholds and narrows the
range around the cutoff, first for the score, then for the id among equal scores.
Only the drawn documents are sorted, by ranges, to give them their ranks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crashlens.llm.shipping import ship_package
from crashlens.llm.words import LETTER_OR_DIGIT, Scan, scan_words
from crashlens.operators.lineage import cut_lineage, scratch_path
from crashlens.sources.tables import read_table

BUCKETS = 10_000
#: Thresholds counted by one job, which narrow a range to about a fifteenth.
THRESHOLDS = 15
#: Words up to this length in bytes are hashed together, longer ones one by one.
SHORT_WORD = 48


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ (np.uint32(0xEDB88320) * (table & np.uint32(1)))
    return table


_CRC = _crc_table()


def _append_byte(sums: np.ndarray, byte: np.ndarray | int) -> np.ndarray:
    return _CRC[(sums ^ byte) & np.uint32(0xFF)] ^ (sums >> np.uint32(8))


def crc32_of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, begun: np.ndarray | None = None) -> np.ndarray:
    """The CRC-32 of each span of ``data``, going on from the checksums ``begun`` if given."""
    begun = np.zeros(len(starts), np.uint32) if begun is None else begun
    lengths = ends - starts
    order = np.argsort(-lengths, kind="stable")
    order = order[np.searchsorted(-lengths[order], -SHORT_WORD) :]
    sums, first = ~begun[order], starts[order]
    left = np.searchsorted(-lengths[order], -np.arange(SHORT_WORD))  # spans longer than 0, 1, 2, ... bytes
    for at, count in enumerate(left.tolist()):
        if not count:
            break
        sums[:count] = _append_byte(sums[:count], data[first[:count] + at])
    result = np.empty(len(starts), np.uint32)
    result[order] = ~sums
    for i in np.flatnonzero(lengths > SHORT_WORD).tolist():
        result[i] = zlib.crc32(data[starts[i] : ends[i]].tobytes(), int(begun[i]))
    return result


def run_buckets(scan: Scan, longest_run: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each number of words up to ``longest_run``, the first word and the bucket of every run."""
    last = np.repeat(scan.bounds[1:], np.diff(scan.bounds))  # the word after each word's text
    sums = np.zeros(len(scan.starts), np.uint32)
    first = np.arange(len(scan.starts))
    for words in range(longest_run):
        if words:
            first = first[first + words < last[first]]
            sums[first] = ~_append_byte(~sums[first], np.uint32(0x20))
        added = first + words
        sums[first] = crc32_of(scan.data, scan.starts[added], scan.ends[added], sums[first])
        yield first, (sums[first] % np.uint32(buckets)).astype(np.int64)


def bucket_counts(texts: DataFrame, longest_run: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of words of all ``texts``, a table of one column, fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for scan in scan_words(batch.column(0), LETTER_OR_DIGIT):
                for _, found in run_buckets(scan, longest_run, buckets):
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "runs"])

    total = np.zeros(buckets, np.int64)
    summed = texts.mapInArrow(count, "bucket long, runs long").groupBy("bucket").agg(F.sum("runs").alias("runs"))
    found = summed.toArrow()  # at most one row per bucket
    total[found["bucket"].to_numpy()] = found["runs"].to_numpy()
    return total


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of each bucket's share in the target over that in the source, rounded down."""
    one_each = len(source)
    ratio = ((target + 1.0) * (source.sum() + one_each)) / ((source + 1.0) * (target.sum() + one_each))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def document_weights(docs: DataFrame, gains: np.ndarray, longest_run: int = 1) -> DataFrame:
    """``docs``, an id and a text column, as ``doc_id``, ``n_words``, ``n_features`` and ``weight``."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, runs, gained = (np.zeros(batch.num_rows, np.int64) for _ in range(3))
            for scan in scan_words(batch.column(1), LETTER_OR_DIGIT):
                texts = slice(scan.first, scan.first + scan.texts)
                words[texts] = np.diff(scan.bounds)
                for first, found in run_buckets(scan, longest_run, len(gains)):
                    upto = np.searchsorted(first, scan.bounds)
                    runs[texts] += np.diff(upto)
                    gained[texts] += np.diff(np.append(0, np.cumsum(gains[found]))[upto])
            weights = gained // np.maximum(runs, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, (words, runs, weights))], ["doc_id", "n_words", "n_features", "weight"]
            )

    id_type = StructType([docs.schema["doc_id"]]).simpleString()[len("struct<") : -1]
    return docs.mapInArrow(weigh, f"{id_type}, n_words long, n_features long, weight long")


def random_part(doc_id: Column, seed: int) -> Column:
    """The number added to a document's weight: the same in every run with this seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-1000 * F.log(-F.log(share))).cast("long")


def smallest_with(rows: DataFrame, value: str, wanted: int) -> int | None:
    """The smallest number that at least ``wanted`` rows don't exceed in ``value``, an integer column.

    Null if there are fewer rows, or none is wanted.
    """
    low, high, found = rows.agg(F.min(value), F.max(value), F.count(value)).first()
    if not 0 < wanted <= found:
        return None
    while low < high:
        tried = sorted({low + (high - low) * i // (THRESHOLDS + 1) for i in range(THRESHOLDS + 1)})
        counts = rows.agg(*[F.count_if(F.col(value) <= t) for t in tried]).first()
        enough = [t for t, count in zip(tried, counts) if count >= wanted]
        low = max([t + 1 for t, count in zip(tried, counts) if count < wanted], default=low)
        high = min(enough, default=high)
    return low


def _ranked(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` with ``rank``, counted from 1 in the given order, without sorting all of them in one task."""
    numbered = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("rank", F.monotonically_increasing_id())
    # The number of a row is its partition's number and, in the lower 33 bits, its place there.
    numbered = cut_lineage(numbered)
    partition = F.shiftright("rank", 33)
    sizes = numbered.groupBy(partition.alias("part")).count().orderBy("part").collect()
    ahead = np.cumsum([0, *(row["count"] for row in sizes)]).tolist()
    starts = rows.sparkSession.createDataFrame([(row.part, n) for row, n in zip(sizes, ahead)], "part long, ahead long")
    within = F.col("rank").bitwiseAND(F.lit((1 << 33) - 1))
    placed = numbered.join(F.broadcast(starts), partition == F.col("part"))  # one row per partition
    return placed.withColumn("rank", F.col("ahead") + within + 1).drop("part", "ahead")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    seed: int = 2024,
    longest_run: int = 1,
    buckets: int = BUCKETS,
    id_column: str = "doc_id",
    text_column: str = "text",
    target_text_column: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``least_words`` words, by resemblance to ``target``.

    Returns for every document ``doc_id``, ``n_features`` (its runs of up to
    ``longest_run`` words), ``weight``, ``score`` and ``rank``, which counts
    the drawn documents from the highest score and is null for others. Equal
    scores go to the smaller id, an integer.

    Words are runs of letters and digits, lower-cased in A-Z. A null or empty
    text has none and weight 0. If ids repeat, each row counts, and rows of one
    score and id are drawn together. Without a target or without documents the
    gains follow from the counts of zero. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    gains = bucket_gains(
        bucket_counts(target.select(target_text_column), longest_run, buckets),
        bucket_counts(source.select("text"), longest_run, buckets),
    )
    path = scratch_path(spark, "resampling-scores")
    scored = document_weights(source, gains, longest_run)
    scored.withColumn("score", F.col("weight") + random_part(F.col("doc_id"), seed)).write.parquet(path)
    scored = spark.read.parquet(path)

    # The smallest of the negative scores are the highest scores.
    eligible = scored.where(F.col("n_words") >= least_words).select("doc_id", (-F.col("score")).alias("below"))
    wanted = percent * eligible.count() // 100
    cutoff = smallest_with(eligible, "below", wanted)
    drawn = F.lit(False)
    if cutoff is not None:
        surely = eligible.where(F.col("below") < cutoff).count()
        last_id = smallest_with(eligible.where(F.col("below") == cutoff), "doc_id", wanted - surely)
        at_cutoff = (F.col("score") == -cutoff) & (F.col("doc_id") <= last_id)
        drawn = (F.col("n_words") >= least_words) & ((F.col("score") > -cutoff) | at_cutoff)
    drawn = F.coalesce(drawn, F.lit(False))
    columns = ["doc_id", "n_features", "weight", "score"]
    ranked = _ranked(scored.where(drawn).select(*columns), [F.desc("score"), F.asc("doc_id")])
    others = scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank"))
    return others.unionByName(ranked)


def resampled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A tenth of ``documents``, drawn by their resemblance to ``benchmark``, with all scores."""
    return resample(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
