"""Exact Jaccard join of documents on sets of word shingles.

Two sets link when they share at least three quarters of their union. Linked
sets of n and m shingles differ in few: one misses at most a quarter of its
own. So if every set's shingles are put in one common order, rarest first,
linked sets share a shingle within their first quarter and one more, and share
two within one more than that. These give the keys under which sets meet:

* light sets, which are small, are listed under all pairs of their first shingles;
* heavy sets are listed under each of their first shingles, and the lists are scanned.

The border between the two is the size at which a set's pairs become dearer
than scanning its lists. Sets just below it are listed in both ways, so that
light and heavy sets meet too.

A list is not expanded into all of its pairs. Each set is compared with the
list's most typical one, and links found so join sets into components. Then
only sets of different components are compared, and only if sketches of their
differences leave a link possible. Every possible link between components is
checked on the full sets, so no component is missed and none is joined wrongly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crashlens.llm.shipping import ship_package
from crashlens.llm.words import NOT_SPACE, mix, rolling, scan_words
from crashlens.operators.components import connected_components
from crashlens.operators.lineage import cut_lineage
from crashlens.sources.tables import read_table

SHINGLE_WORDS = 5
#: Shingles seen in so many sets of one slice of the input are common and come late in the
#: order. Only the most common ones are remembered. Neither number changes any result.
COMMON_IN_SLICE = 3
COMMON_REMEMBERED = 1_000_000
SLICE_BYTES = 16 << 20
SKETCH_WORDS = 16
BLOCK_SETS = 4000


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes in rising order; fewer than five words make one shingle."""
    for scan in scan_words(texts, NOT_SPACE):
        shingles = rolling(scan.hashes, SHINGLE_WORDS)
        for first, last in zip(scan.bounds[:-1].tolist(), scan.bounds[1:].tolist()):
            if last - first >= SHINGLE_WORDS:
                found = np.sort(shingles[first : last - SHINGLE_WORDS + 1])
                yield found[np.append(True, found[1:] != found[:-1])]
            else:
                words = scan.hashes[first:last]
                yield mix(rolling(words, len(words)) + np.uint64(len(words))) if len(words) else words


def _slices(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[pa.RecordBatch]:
    """The batches, cut so that each holds about ``SLICE_BYTES`` of text."""
    for batch in batches:
        if batch.num_rows:
            rows = max(1, int(SLICE_BYTES * batch.num_rows // max(batch.column(text).nbytes, 1)))
            for first in range(0, batch.num_rows, rows):
                yield batch.slice(first, rows)


def set_name(shingles: np.ndarray) -> int:
    """A 64-bit fingerprint of a set; equal sets have equal names."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))]))[0])


def sketch(shingles: np.ndarray, words: int = SKETCH_WORDS) -> np.ndarray:
    """For each of 64 * ``words`` groups of shingles, whether the set has an odd number of them.

    Two sets differ in at least as many shingles as their sketches in bits.
    """
    groups = (shingles >> np.uint64(20)).astype(np.int64) & (64 * words - 1)
    odd = np.bincount(groups, minlength=64 * words).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64)


def full_sketch(shingles: np.ndarray) -> bytes:
    """A sketch with at least as many groups as the set has shingles, so that it tells large sets apart too."""
    return sketch(shingles, max(SKETCH_WORDS, 1 << (max(len(shingles) - 1, 1) // 64).bit_length())).tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """In how many shingles two sets differ at least, by their full sketches."""
    one, other = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    size = min(len(one), len(other))
    # Groups of a longer sketch fall together modulo the shorter one's number.
    one, other = (np.bitwise_xor.reduce(x.reshape(-1, size), axis=0) for x in (one, other))
    return int(np.bitwise_count(one ^ other).sum())


def _signed(values: list[int] | np.ndarray) -> np.ndarray:
    return np.array(values, np.uint64).view(np.int64)


def _describe(source: DataFrame, id_type: str) -> DataFrame:
    """One row per document with its set's name, size and sketch; and one per common shingle of a slice."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, 1):
            sets = list(shingle_sets(batch.column(1)))
            names = [set_name(s) if len(s) else 0 for s in sets]
            different = {name: s for name, s in zip(names, sets) if len(s)}
            every = np.sort(np.concatenate([*different.values(), np.zeros(0, np.uint64)]))
            starts = np.flatnonzero(np.append(True, every[1:] != every[:-1])) if len(every) else np.zeros(0, int)
            counts = np.diff(np.append(starts, len(every)))
            common = counts >= COMMON_IN_SLICE
            shingles, counts, blank = every[starts[common]], counts[common], int(common.sum())
            rows = batch.num_rows
            sketches = np.concatenate([*map(sketch, sets), np.zeros(0, np.int64)])
            sketches = pa.ListArray.from_arrays(
                pa.array(np.append(np.arange(rows + 1) * SKETCH_WORDS, np.full(blank, rows * SKETCH_WORDS)), pa.int32()),
                pa.array(sketches),
            )
            yield pa.RecordBatch.from_arrays(
                [
                    pa.concat_arrays([batch.column(0), pa.nulls(blank, batch.column(0).type)]),
                    pa.array(np.append([len(s) for s in sets], counts), pa.int64()),
                    pa.array(np.append(_signed(names), shingles.view(np.int64))),
                    sketches,
                    pa.concat_arrays([pa.array(map(full_sketch, sets), pa.binary()), pa.nulls(blank, pa.binary())]),
                    pa.array(np.arange(rows + blank) >= rows),
                ],
                ["doc_id", "size", "name", "sketch", "full", "common"],
            )

    return source.mapInArrow(describe, f"{id_type}, size long, name long, sketch array<long>, full binary, common boolean")


class ShingleOrder:
    """The common order of shingles: rare ones by hash, then common ones by count."""

    def __init__(self, shingles: np.ndarray, counts: np.ndarray) -> None:
        order = np.argsort(shingles)
        self.shingles, self.counts = np.append(shingles[order], np.uint64(0)), counts[order]

    def first(self, shingles: np.ndarray, number: int) -> tuple[np.ndarray, int]:
        """The first ``number`` shingles of a set, and how many of all its shingles are common."""
        at = np.searchsorted(self.shingles[:-1], shingles)
        common = (self.shingles[at] == shingles) & (at < len(self.counts))
        rare = shingles[~common]
        if len(rare) >= number:
            return rare[:number], len(shingles) - len(rare)
        late = shingles[common]
        late = late[np.lexsort((late, self.counts[at[common]]))]
        return np.concatenate([rare, late[: number - len(rare)]]), len(late)


def light_size(companions: float) -> int:
    """The largest size at which listing pairs costs no more than scanning lists.

    ``companions`` is the mean number of other sets on a list.
    """
    size = 3
    while size < 400:
        first = (size + 1) // 4 + 1
        if (first + 1) * first / 2 > first * (1 + companions):
            break
        size += 1
    return size


def meeting_keys(shingles: np.ndarray, order: ShingleOrder, light: int) -> tuple[np.ndarray, int]:
    """The keys under which a set is listed, and how many of its shingles are common."""
    size = len(shingles)
    first, common = order.first(shingles, size // 4 + 2)
    keys = [first[: size // 4 + 1]] if 4 * size > 3 * light else []
    if size <= light:
        a, b = np.triu_indices(len(first), 1)
        low, high = np.minimum(first[a], first[b]), np.maximum(first[a], first[b])
        keys.append(mix(mix(low) + high))
    return np.concatenate(keys), common


def _lists(source: DataFrame, order: ShingleOrder, light: int) -> DataFrame:
    """One row per set and key, once for each task that met the set."""

    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, 0):
            sets = {set_name(s): s for s in shingle_sets(batch.column(0)) if len(s)}
            found = [meeting_keys(s, order, light) for s in sets.values()]
            lengths = [len(keys) for keys, _ in found]
            typical = [1000 * common // len(s) for (_, common), s in zip(found, sets.values())]
            columns = [
                np.concatenate([*[keys for keys, _ in found], np.zeros(0, np.uint64)]).view(np.int64),
                np.repeat(_signed(list(sets)), lengths),
                np.repeat(np.array(typical, np.int32), lengths),
            ]
            table = pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "name", "typical"])
            for first in range(0, table.num_rows, 200_000):
                yield table.slice(first, 200_000)

    return source.select("text").mapInArrow(keys_of, "key long, name long, typical int")


def _with_pivots(lists: DataFrame) -> DataFrame:
    """Each list's sets but the first, with that first, most typical one as ``pivot``."""

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key = last_name = pivot = None
        for batch in batches:
            if not batch.num_rows:
                continue
            key, name = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            new = np.append(last_key is None or key[0] != last_key, key[1:] != key[:-1])
            again = ~new & (name == np.append(name[0] if last_name is None else last_name, name[:-1]))
            at = np.maximum.accumulate(np.where(new, np.arange(len(key)), -1))
            pivots = np.where(at >= 0, name[at], 0 if pivot is None else pivot)
            kept = ~new & ~again
            last_key, last_name, pivot = key[-1], name[-1], pivots[-1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column[kept]) for column in (key, name, pivots)], ["key", "name", "pivot"]
            )

    ordered = lists.repartition("key").sortWithinPartitions("key", F.desc("typical"), "name")
    return ordered.select("key", "name").mapInArrow(pair, "key long, name long, pivot long")


def _possible(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those pairs (a, b) of documents whose sizes and full sketches allow a link.

    At most a seventh of both sets' shingles together may differ.
    """
    sides = [sets.select(F.col("doc").alias(x), F.col("size").alias(f"size_{x}"), F.col("full").alias(f"full_{x}")) for x in "ab"]
    joined = pairs.join(sides[0], "a").join(sides[1], "b").where(
        4 * F.least("size_a", "size_b") >= 3 * F.greatest("size_a", "size_b")
    )

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(2).to_numpy() + batch.column(3).to_numpy()
            differ = map(least_difference, batch.column(4).to_pylist(), batch.column(5).to_pylist())
            kept = 7 * np.fromiter(differ, np.int64, batch.num_rows) <= sizes
            yield batch.select([0, 1]).filter(pa.array(kept))

    result = StructType([joined.schema["a"], joined.schema["b"]])
    return joined.select("a", "b", "size_a", "size_b", "full_a", "full_b").mapInArrow(close, result)


def _linked(pairs: DataFrame, source: DataFrame) -> DataFrame:
    """Those pairs (a, b) of documents whose full shingle sets link."""
    pairs = cut_lineage(pairs.withColumn("block", F.pmod(F.xxhash64("b"), F.lit(64)).cast("int")))
    needed = pairs.select("a").union(pairs.select("b")).toDF("doc_id")
    # A bitmap of fixed size keeps most other documents out of the join.
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 24))
    marks = {
        row.bucket: row.bits
        for row in needed.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        .collect()
    }
    bits = np.zeros(((1 << 24) // 32768 + 2, 4096), np.uint8)
    for bucket, mark in marks.items():
        bits[bucket] = np.frombuffer(mark, np.uint8)

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(2).to_numpy()
            marked = bits[batch.column(1).to_numpy(), at // 8] >> (at % 8).astype(np.uint8) & 1
            part = batch.filter(pa.array(marked.astype(bool)))
            found = pa.array([s.tobytes() for s in shingle_sets(part.column(3))], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column(0), found], ["doc_id", "shingles"])

    id_type = StructType([source.schema["doc_id"]]).simpleString()[len("struct<") : -1]
    sets = source.select("doc_id", F.bitmap_bucket_number(place), F.bitmap_bit_position(place), "text").mapInArrow(
        shingles, f"{id_type}, shingles binary"
    )
    # Each block of a set's partners follows the set itself, so a task holds one set at a time.
    heads = pairs.select(F.col("a").alias("doc_id"), "a", "block").distinct()
    heads = heads.withColumn("b", F.lit(None).cast(source.schema["doc_id"].dataType))
    rows = heads.unionByName(pairs.select(F.col("b").alias("doc_id"), "a", "block", "b")).join(sets, "doc_id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = np.zeros(0, np.uint64)
        for batch in batches:
            keep = []
            for partner, shingles in zip(batch.column(1), batch.column(2)):
                own = np.frombuffer(shingles.as_buffer(), np.uint64)
                if not partner.is_valid:
                    head = own
                    keep.append(False)
                    continue
                both = np.sort(np.concatenate([head, own]))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= 75 * (len(both) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    ordered = rows.repartition("a", "block").sortWithinPartitions("a", "block", F.asc_nulls_first("b"))
    result = StructType([ordered.schema["a"], ordered.schema["b"]])
    return ordered.select("a", "b", "shingles").mapInArrow(compare, result)


def _across_components(lists: DataFrame, sets: DataFrame, components: DataFrame) -> DataFrame:
    """Pairs of document ids on one list and in different components that may link."""
    members = (
        lists.join(sets.select("name", "doc"), "name")
        .join(components, F.col("doc") == F.col("node"), "left")
        .select("key", "doc", F.coalesce("component", "doc").alias("component"))
    )
    mixed = (
        members.groupBy("key")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members"))
        .where("low <> high")
        .select("key", F.ceil(F.col("members") / BLOCK_SETS).cast("int").alias("blocks"))
    )
    # Sketches are wide, so only sets that still have someone to meet get theirs.
    blocks = (
        members.join(mixed, "key")
        .join(sets.select("doc", "size", "sketch"), "doc")
        .withColumn("block", F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})
        .select("key", "i", "j", "block", "doc", "size", "component", "sketch")
    )

    def compare(table: pa.Table) -> pa.Table:
        doc, size = table["doc"], table["size"].to_numpy()
        bits = table["sketch"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, SKETCH_WORDS)
        component = table["component"].combine_chunks().dictionary_encode().indices.to_numpy()
        block = table["block"].to_numpy()
        across = table["i"][0].as_py() != table["j"][0].as_py()
        # Sets outside the largest component are compared with all others, a few at a time.
        few = np.flatnonzero(component != np.bincount(component).argmax())
        found = [np.zeros((2, 0), np.int64)]
        for first in range(0, len(few), 64):
            some = few[first : first + 64]
            fits = (component[some][:, None] != component[None, :]) & (
                4 * np.minimum(size[some][:, None], size) >= 3 * np.maximum(size[some][:, None], size)
            )
            if across:
                fits &= block[some][:, None] != block[None, :]
            x, y = np.nonzero(fits)
            x = some[x]
            differ = np.bitwise_count(bits[x] ^ bits[y]).sum(axis=1, dtype=np.int64)
            close = 7 * differ <= size[x] + size[y]
            found.append(np.stack([x[close], y[close]]))
        x, y = np.concatenate(found, axis=1)
        return pa.table({"x": doc.take(pa.array(x)), "y": doc.take(pa.array(y))})

    kind = sets.schema["doc"].dataType.simpleString()
    pairs = blocks.groupBy("key", "i", "j").applyInArrow(compare, f"x {kind}, y {kind}")
    return pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents by links of a Jaccard similarity of 0.75 or more.

    Returns one row per document: the id, ``n_shingles`` and ``component_id``,
    the smallest id that links lead to. Null and empty texts have no shingles
    and stay alone. Copies have equal sets and so one component. Ids must
    identify documents; rows that repeat one count once if their texts are
    equal. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    id_type = StructType([source.schema["doc_id"]]).simpleString()[len("struct<") : -1]
    described = cut_lineage(_describe(source, id_type))
    documents = described.where("NOT common").drop("common")
    sets = cut_lineage(
        documents.where("size > 0")
        .groupBy("name")
        .agg(F.min("doc_id").alias("doc"), *[F.first(c).alias(c) for c in ("size", "sketch", "full")])
    )
    counted = described.where("common").groupBy("name").agg(F.sum("size").alias("count"))
    common = counted.orderBy(F.desc("count"), "name").limit(COMMON_REMEMBERED).toArrow()
    counts = common["count"].to_numpy()
    order = ShingleOrder(common["name"].to_numpy().view(np.uint64), counts)
    total = sets.agg(F.sum("size")).first()[0] or 1
    light = light_size(float(counts.sum()) / total)
    lists = cut_lineage(_with_pivots(_lists(source, order, light)))

    named = sets.select("name", "doc")
    near = (
        lists.select("pivot", "name")
        .distinct()
        .join(named.toDF("pivot", "a"), "pivot")
        .join(named.toDF("name", "b"), "name")
        .select("a", "b")
    )
    links = cut_lineage(_linked(_possible(near, sets), source))
    components = connected_components(links)
    across = _across_components(lists.select("key", "name"), sets, components)
    rest = _linked(_possible(across, sets), source)
    components = connected_components(links.unionByName(rest))
    groups = sets.select("name", "doc").join(components, F.col("doc") == F.col("node"), "left")
    grouped = groups.withColumnRenamed("name", "group")
    return documents.join(grouped, (F.col("name") == F.col("group")) & (F.col("size") > 0), "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "doc", "doc_id").alias("component_id"),
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shingle counts and components of all ``documents``."""
    return similar_documents(read_table(spark, sf_dir, "documents"))
