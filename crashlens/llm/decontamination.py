"""Finding benchmark passages in documents by winnowed fingerprints.

A benchmark passage is any run of 13 words of an item, or a shorter item as a
whole. From every 9 neighbouring 5-word hashes, winnowing keeps the smallest.
A shared run of 13 words holds 9 such hashes, so both sides keep the same one
and a join on fingerprints finds every shared passage. The documents found are
then compared word by word with their items, which extends hits to full spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crashlens.llm.shipping import ship_package
from crashlens.llm.words import LETTER_OR_DIGIT, rolling, scan_words
from crashlens.operators.lineage import cut_lineage
from crashlens.sources.tables import read_table

PASSAGE_WORDS = 13
GRAM_WORDS = 5
WINDOW_GRAMS = PASSAGE_WORDS - GRAM_WORDS + 1
#: A benchmark with at most so many fingerprints is sent to the tasks, which then drop all
#: others at once. A larger one is joined by a shuffle.
FINGERPRINTS_SENT = 1_000_000


def word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """Of each text, the hashes of its lower-cased words of letters and digits."""
    for scan in scan_words(texts, LETTER_OR_DIGIT):
        for text in range(scan.texts):
            yield scan.hashes[scan.bounds[text] : scan.bounds[text + 1]]


def winnow(words: np.ndarray) -> np.ndarray:
    """The smallest 5-word hash of every window of 9."""
    grams = rolling(words, GRAM_WORDS)
    if len(grams) < WINDOW_GRAMS:
        return grams[:0]
    # Minima over 2, 4 and 8 neighbours, then two of those overlap to 9.
    lows = grams
    for shift in (1, 2, 4):
        lows = np.minimum(lows[:-shift], lows[shift:])
    lows = np.minimum(lows[:-1], lows[1:])
    return np.unique(lows)


def _keys(words: np.ndarray, lengths: tuple[int, ...]) -> np.ndarray:
    """A document's fingerprints: winnowed ones, and all runs as long as some short item."""
    return np.concatenate([winnow(words), *(rolling(words, n) + np.uint64(n) for n in lengths)])


def _item_keys(items: DataFrame) -> DataFrame:
    """One row per fingerprint of an item: ``key``, ``item_id``, and the item's ``words`` if it is short."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [(np.zeros(0, np.uint64), 0)]
            for words in word_hashes(batch.column(1)):
                short = 0 < len(words) < PASSAGE_WORDS
                found = rolling(words, len(words)) + np.uint64(len(words)) if short else winnow(words)
                out.append((found, len(words) if short else 0))
            counts = [len(found) for found, _ in out[1:]]
            rows = np.repeat(np.arange(len(counts)), counts)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([found for found, _ in out]).view(np.int64)),
                    batch.column(0).take(pa.array(rows)),
                    pa.array(np.repeat([short for _, short in out[1:]], counts).astype(np.int32)),
                ],
                ["key", "item_id", "words"],
            )

    return items.mapInArrow(keys, "key long, item_id string, words int")


def benchmark_overlap(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """One row per document: how much of it is benchmark text.

    Returns the id, ``n_words``, ``n_hit`` (words inside a benchmark passage),
    ``spans`` (first word and number of words of each stretch of hit words)
    and ``items`` (ids, as strings in their order, of the items with a passage
    in the document). Null and empty texts have no words and no hits, and
    empty items match nothing. Repeated rows are each judged by their own
    text. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    bench = items.select(F.col(item_id_column).cast("string").alias("item_id"), F.col(item_text_column).alias("text"))
    index = cut_lineage(_item_keys(bench))
    lengths = tuple(row.words for row in index.where("words > 0").select("words").distinct().collect())
    sent = index.select("key").limit(FINGERPRINTS_SENT + 1).toArrow()["key"].to_numpy()
    known = np.unique(sent.view(np.uint64)) if len(sent) <= FINGERPRINTS_SENT else None

    id_type = StructType([source.schema["doc_id"]]).simpleString()[len("struct<") : -1]

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys = [], []
            for words in word_hashes(batch.column(1)):
                found = _keys(words, lengths)
                if known is not None:
                    at = np.searchsorted(known, found)
                    found = found[np.append(known, np.uint64(0))[at] == found] if len(known) else found[:0]
                counts.append(len(words))
                keys.append(np.unique(found).view(np.int64))
            hit = pa.array([len(k) > 0 for k in keys], pa.bool_())
            offsets = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
            keys = np.concatenate([*keys, np.zeros(0, np.int64)])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(counts, pa.int64()),
                    pa.compute.if_else(hit, batch.column(1), None),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys)),
                ],
                ["doc_id", "n_words", "text", "keys"],
            )

    found = cut_lineage(
        source.mapInArrow(fingerprints, f"{id_type}, n_words long, text string, keys array<long>")
    )
    pairs = found.select("doc_id", F.explode("keys").alias("key")).join(index, "key").select("doc_id", "item_id")
    candidates = (
        pairs.distinct()
        .join(bench, "item_id")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("item_id", "text")).alias("candidates"))
    )
    result = f"{id_type}, n_words long, n_hit long, spans array<struct<start: long, words: long>>, items array<string>"

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marked = [
                _marked_spans(words, [(c["item_id"], c["text"]) for c in possible or ()])
                for words, possible in zip(word_hashes(batch.column(2)), batch.column(3).to_pylist())
            ]
            n_hit, spans, ids = zip(*marked) if marked else ((), (), ())
            spans_type = pa.list_(pa.struct([("start", pa.int64()), ("words", pa.int64())]))
            arrays = [pa.array(n_hit, pa.int64()), pa.array(spans, spans_type), pa.array(ids, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *arrays], ["doc_id", "n_words", "n_hit", "spans", "items"]
            )

    suspects = found.where("size(keys) > 0").select("doc_id", "n_words", "text")
    compared = suspects.join(candidates, "doc_id", "left").mapInArrow(extend, result)
    clean = found.where("size(keys) = 0").select(
        "doc_id",
        "n_words",
        F.lit(0).cast("long").alias("n_hit"),
        F.array().cast("array<struct<start: long, words: long>>").alias("spans"),
        F.array().cast("array<string>").alias("items"),
    )
    return clean.unionByName(compared)


@lru_cache(10_000)
def _passages(text: str) -> tuple[int, np.ndarray]:
    """The length of an item's passages and their hashes."""
    words = next(word_hashes(pa.array([text])))
    length = min(len(words), PASSAGE_WORDS)
    return length, np.unique(rolling(words, length)) if length else words


def _marked_spans(words: np.ndarray, items: list[tuple[str, str]]) -> tuple[int, list[dict], list[str]]:
    """Words inside passages of the items, as a count and as spans, and the ids of the items that hit."""
    edges = np.zeros(len(words) + 1, np.int64)
    runs: dict[int, np.ndarray] = {}
    ids = set()
    for item_id, text in items:
        length, passages = _passages(text or "")
        if not length or length > len(words):
            continue
        if length not in runs:
            runs[length] = rolling(words, length)
        starts = np.flatnonzero(np.isin(runs[length], passages))
        if len(starts):
            ids.add(item_id)
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + length, -1)
    inside = np.concatenate([[False], np.cumsum(edges[:-1]) > 0, [False]])
    turns = np.flatnonzero(inside[1:] != inside[:-1])
    spans = [{"start": int(a), "words": int(b - a)} for a, b in zip(turns[::2], turns[1::2])]
    return int(inside.sum()), spans, sorted(i for i in ids if i is not None)


def is_contaminated(n_hit: str = "n_hit", n_words: str = "n_words"):
    """At least a twentieth of the document's words are benchmark text."""
    return (F.col(n_hit) > 0) & (F.col(n_hit) * 20 >= F.col(n_words))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All ``documents`` with the share of their words that ``benchmark`` items hold too."""
    overlap = benchmark_overlap(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
