"""Harmonic packing of tokenized documents into training sequences.

A harmonic class k stands for pieces of a k-th of a sequence, so exactly k of
them fill one. Every document is cut into pieces of such lengths, largest
first; after two or three cuts hardly anything is left. Tokens below a 64th of
a sequence form one last piece, whose class is its own length. Every class of
every task fills its sequences on its own by counting pieces, so nothing is
shuffled, and a lost task is simply run again.

What a task's classes hold when its input ends is laid end to end into full
sequences. The rest becomes sequences whose lengths are powers of two, which
need no padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crashlens.llm.shipping import ship_package
from crashlens.llm.words import NOT_SPACE, ragged, scan_words
from crashlens.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
#: Classes from this one on are as fine as single lengths.
FINEST_CLASS = 64
#: Distinct words whose tokens a worker remembers, at about 40 bytes each; beyond it, it starts afresh.
REMEMBERED_WORDS = 1_000_000
#: Words tokenized at a time; the tokenizer's own results are some 50 times as large as the ids.
WORDS_AT_ONCE = 5_000


def _cut_classes() -> np.ndarray:
    """Letters and digits against plain punctuation: the tokenizer never joins the two.

    The apostrophe starts contractions, and ``<``, ``|`` and ``>`` occur in
    special tokens, so no word is cut beside them.
    """
    classes = np.zeros(256, np.uint8)
    for code in range(0x21, 0x7F):
        if chr(code).isalnum():
            classes[code] = 1
        elif chr(code) not in "'|<>":
            classes[code] = 2
    return classes


_CLASSES = _cut_classes()


class WordTokenizer:
    """Token ids of whole texts, from a tokenizer that drops white space.

    Each distinct word goes through the tokenizer once; texts are then put
    together from the remembered ids. Valid for tokenizers that split at white
    space and between letters and punctuation, as ``TOKENIZER_FILE`` does.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        if len(self.hashes) + len(hashes) > REMEMBERED_WORDS:
            self.forget()
        counts, ids = [], []
        for first in range(0, len(words), WORDS_AT_ONCE):
            some = self.tokenizer.encode_batch_fast(words[first : first + WORDS_AT_ONCE], add_special_tokens=False)
            coded = [encoding.ids for encoding in some]
            counts += map(len, coded)
            ids.append(np.fromiter(chain.from_iterable(coded), np.uint32))
        lengths = np.array(counts, np.int64)
        starts = len(self.ids) + np.cumsum(lengths) - lengths
        self.ids = np.concatenate([self.ids, *ids])
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.starts = np.insert(self.starts, at, starts)
        self.lengths = np.insert(self.lengths, at, lengths)

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, in order."""
        for scan in scan_words(texts, NOT_SPACE, lower=False, cut_after=_CLASSES):
            distinct = np.sort(scan.hashes)
            distinct = distinct[np.append(True, distinct[1:] != distinct[:-1])] if len(distinct) else distinct
            word = np.searchsorted(distinct, scan.hashes)
            known = np.searchsorted(self.hashes, distinct)
            new = np.append(self.hashes, np.uint64(0))[known] != distinct
            new |= known == len(self.hashes)
            if new.any():
                example = np.zeros(len(distinct), np.int64)
                example[word] = np.arange(len(word))
                if len(self.hashes) + new.sum() > REMEMBERED_WORDS:
                    self.forget()
                    new[:] = True
                raw, at = scan.data.tobytes(), example[new]
                self.learn(
                    distinct[new],
                    [raw[a:b].decode("utf-8", "replace") for a, b in zip(scan.starts[at].tolist(), scan.ends[at].tolist())],
                )
                known = np.searchsorted(self.hashes, distinct)
            entry = known[word]
            lengths = self.lengths[entry]
            ids = self.ids[ragged(self.starts[entry], lengths)]
            sums = np.append(0, np.cumsum(lengths))[scan.bounds]
            for text in range(scan.texts):
                yield ids[sums[text] : sums[text + 1]]


def piece_lengths(tokens: int, capacity: int = SEQUENCE_TOKENS) -> list[int]:
    """Cut ``tokens`` into lengths of which a whole number fills a sequence, but for a few tokens."""
    lengths = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        parts = -(-capacity // rest)
        length = capacity // parts if parts <= FINEST_CLASS else rest
        lengths.append(length)
        rest -= length
    return lengths


class HarmonicBins:
    """One task's open sequences, one for each piece length."""

    def __init__(self, first_sequence: int, capacity: int) -> None:
        self.capacity, self.next_sequence = capacity, first_sequence
        self.waiting: dict[int, list[tuple]] = {}
        self.cuts = [piece_lengths(rest, capacity) for rest in range(capacity)]

    def add(self, doc_id, ids: np.ndarray) -> Iterator[tuple]:
        """Take a document; return the pieces of the sequences that it fills."""
        start = 0
        for length in [self.capacity] * (len(ids) // self.capacity) + self.cuts[len(ids) % self.capacity]:
            pieces = self.waiting.setdefault(length, [])
            pieces.append((doc_id, start, ids[start : start + length], len(ids)))
            start += length
            if len(pieces) == self.capacity // length:
                for slot, piece in enumerate(self.waiting.pop(length)):
                    yield *piece, self.next_sequence, slot * length
                self.next_sequence += 1

    def close(self) -> Iterator[tuple]:
        """The pieces still waiting, end to end, cut where a sequence ends."""
        waiting = [piece for length in sorted(self.waiting, reverse=True) for piece in self.waiting[length]]
        total = sum(len(piece[2]) for piece in waiting)
        room = used = 0
        for doc_id, start, ids, doc_tokens in waiting:
            while len(ids):
                if used == room:
                    room, used = min(self.capacity, 1 << (total.bit_length() - 1)), 0
                    self.next_sequence += 1
                taken = min(len(ids), room - used)
                yield doc_id, start, ids[:taken], doc_tokens, self.next_sequence - 1, used
                start, ids, used, total = start + taken, ids[taken:], used + taken, total - taken


def pack_documents(
    docs: DataFrame,
    tokenizer_folder: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Pack every document into sequences of ``capacity`` tokens, a power of two.

    Returns one row per piece of a document: the id, ``start`` (tokens of the
    document before the piece), ``length``, ``token_ids`` (little-endian
    unsigned 32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset``
    (where the piece begins in its sequence). A document's tokens are followed
    by ``end_id``; a null or empty text has that token alone. Equal ids or
    repeated rows are packed as separate documents. Other columns are ignored,
    and an empty table gives no pieces. The folder of tokenizer files must
    exist on every executor.
    """
    ship_package(docs.sparkSession)
    path = os.path.join(tokenizer_folder, TOKENIZER_FILE)
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    schema = StructType([source.schema["doc_id"]]).simpleString()[len("struct<") : -1]
    schema = f"{schema}, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = _worker_tokenizer(path)
        bins = HarmonicBins(TaskContext.get().partitionId() << 40, capacity)
        end = np.array([end_id], np.uint32)

        def batch_of(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
            ids, starts, tokens, doc_tokens, sequences, offsets = zip(*rows)
            columns = [
                pa.array(ids, id_type),
                pa.array(starts, pa.int64()),
                pa.array([len(t) for t in tokens], pa.int64()),
                pa.array([t.astype("<u4", copy=False).tobytes() for t in tokens], pa.binary()),
                pa.array(doc_tokens, pa.int64()),
                pa.array(sequences, pa.int64()),
                pa.array(offsets, pa.int64()),
            ]
            names = ["doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays(columns, names)

        id_type = pa.int64()
        ready: list[tuple] = []
        for batch in batches:
            id_type = batch.column(0).type
            for doc_id, ids in zip(batch.column(0).to_pylist(), tokenize(batch.column(1))):
                ready.extend(bins.add(doc_id, np.append(ids, end)))
                if len(ready) >= 4000:
                    yield batch_of(ready, id_type)
                    ready = []
        ready.extend(bins.close())
        if ready:
            yield batch_of(ready, id_type)

    return source.mapInArrow(pack, schema)


_tokenizers: dict[str, WordTokenizer] = {}


def _worker_tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer of this file, with the words that it has met in earlier tasks."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_folder: str | None = None) -> DataFrame:
    """All ``documents`` packed into 4096-token sequences, with a checksum of each piece's ids."""
    docs = read_table(spark, sf_dir, "documents")
    packed = pack_documents(docs, tokenizer_folder or os.environ["TOKENIZER_DIR"])
    return packed.select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
