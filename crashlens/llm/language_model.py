"""Scoring texts with a log-bilinear neural language model.

The model predicts each token from the text before it: the vector of the last
token and the mean vector of some dozens before are weighted and added up, and
multiplied with the vector of every class. A softmax makes probabilities of the
products. The mean is renewed every few tokens, so that its part of the
softmax is computed once for all of them. Frequent words are classes of their own; all
others share a class with the words of the same ending, so that even a word
never seen before says something about its text. More text gives more classes.

Training is by noise-contrastive estimation, which tells true tokens from
random ones and so needs no sum over the classes. The documents are dealt into
rounds by their ids. In each round, every task starts from the same parameters
and trains on about a million tokens, and the results are averaged. A small
corpus is trained in one task, so its scores hardly depend on how the table is
partitioned.

A word that shares its class also gets its share of that class, from exact
counts over the whole corpus. Counts of rare words are joined, not broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crashlens.llm.shipping import ship_package
from crashlens.llm.words import NOT_SPACE, scan_words
from crashlens.operators.lineage import cut_lineage
from crashlens.sources.tables import read_table

VECTOR_SIZE = 16
#: Words whose counts every task holds; all others are joined.
FREQUENT_WORDS = 65_536
SMOOTHING = 0.1
BATCH_TOKENS = 1024
NOISE_TOKENS = 64
#: Tokens that are averaged, and the number of tokens after which the mean is renewed.
WINDOW = 48
BLOCK = 8
#: Each document is trained on in one of these.
ROUNDS = 4
#: Tokens that a task trains on, at least, where a round has as many.
TASK_TOKENS = 1_000_000

#: The token that ends every text.
END = np.uint64(0x5EED_0F_7E47_E2D)


def class_number(tokens: int) -> int:
    """Words, and as many endings, with a class of their own: 100 for half a million tokens, 1000 for five billion."""
    return math.ceil(3.76 * tokens**0.25)


def tokens_of(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For some texts at a time: their tokens end to end, the tokens' last two bytes, and how many tokens each text has."""
    for scan in scan_words(texts, NOT_SPACE):
        counts = np.diff(scan.bounds) + 1
        tokens, endings = np.full(len(scan.hashes) + scan.texts, END), np.zeros(len(scan.hashes) + scan.texts, np.int32)
        words = np.ones(len(tokens), bool)
        words[np.cumsum(counts) - 1] = False
        tokens[words] = scan.hashes
        before = np.where(scan.ends - scan.starts > 1, scan.data[scan.ends - 2], 0)
        endings[words] = before.astype(np.int32) * 256 + scan.data[scan.ends - 1]
        yield tokens, endings, counts


def _count_tokens(source: DataFrame) -> DataFrame:
    """How often each token occurs in the documents marked as ``learned``, with its ending."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Slices are counted one by one, which bounds the memory; the aggregate adds them up within the task.
            for tokens, endings, _ in tokens_of(batch.filter(batch.column(1)).column(0)):
                found, first, counts = np.unique(tokens, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(endings[first]), pa.array(counts, pa.int64())],
                    ["token", "ending", "count"],
                )

    counted = source.select("text", "learned").mapInArrow(count, "token long, ending int, count long")
    return counted.groupBy("token").agg(F.max("ending").alias("ending"), F.sum("count").alias("count"))


@dataclass
class Vocabulary:
    """The classes of all tokens, and the counts of frequent ones.

    Classes are numbered: words with one of their own, then endings, then all
    other endings together.
    """

    tokens: np.ndarray  # frequent tokens, ascending
    counts: np.ndarray
    own_classes: np.ndarray  # of the frequent tokens, -1 where the ending decides
    ending_classes: np.ndarray  # of each of the 65,536 endings
    sizes: np.ndarray  # smoothed number of tokens in each class
    own: int

    @classmethod
    def of(cls, frequent: pa.Table, endings: pa.Table, classes: int) -> Vocabulary:
        """From the frequent tokens in falling order, and the ``count`` and ``words`` of each ending."""
        tokens, counts = frequent["token"].to_numpy().view(np.uint64), frequent["count"].to_numpy()
        own = min(classes, len(tokens))
        totals, words = np.zeros(1 << 16), np.zeros(1 << 16)
        totals[endings["ending"].to_numpy()] = endings["count"].to_numpy()
        words[endings["ending"].to_numpy()] = endings["words"].to_numpy()
        np.subtract.at(totals, frequent["ending"].to_numpy()[:own], counts[:own])
        np.subtract.at(words, frequent["ending"].to_numpy()[:own], 1)
        common = np.argsort(-totals, kind="stable")[:classes]
        ending_classes = np.full(1 << 16, own + len(common))
        ending_classes[common] = own + np.arange(len(common))
        number = own + len(common) + 1
        sizes = np.bincount(ending_classes, totals + SMOOTHING * words, number) + SMOOTHING
        sizes[:own] += counts[:own]
        order = np.argsort(tokens)
        own_classes = np.where(np.arange(len(tokens)) < own, np.arange(len(tokens)), -1)
        return cls(tokens[order], counts[order], own_classes[order], ending_classes, sizes, own)

    def find(self, tokens: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class of each token, and its count or -1 where only the joined counts know it."""
        classes = self.ending_classes[endings]
        if not len(self.tokens):
            return classes, np.full(len(tokens), -1)
        at = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
        found = self.tokens[at] == tokens
        return np.where(found & (self.own_classes[at] >= 0), self.own_classes[at], classes), np.where(found, self.counts[at], -1)


def _add_by_class(values: np.ndarray, classes: np.ndarray, into: np.ndarray) -> None:
    """Add each row of ``values`` to the row of ``into`` that its class names."""
    order = np.argsort(classes, kind="stable")
    ordered = classes[order]
    firsts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    into[ordered[firsts]] += np.add.reduceat(values[order], firsts)


class LogBilinearModel:
    """Vectors of context and predicted classes, weights of the two parts of a context, and a bias for each class."""

    def __init__(self, shares: np.ndarray, size: int = VECTOR_SIZE) -> None:
        random = np.random.default_rng(3)
        self.shares = shares / shares.sum()
        self.parameters = {
            "context": random.normal(0, 0.3, (len(shares), size)).astype(np.float32),
            "position": np.repeat(np.array([[0.5], [1.0]], np.float32), size, axis=1),
            "predicted": np.zeros((len(shares), size), np.float32),
            "bias": np.log(self.shares).astype(np.float32),
        }

    def flat(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in self.parameters.values()])

    def load(self, flat: np.ndarray) -> None:
        at = 0
        for name, old in self.parameters.items():
            self.parameters[name] = flat[at : at + old.size].reshape(old.shape).astype(np.float32)
            at += old.size

    def batches(self, classes: np.ndarray, counts: np.ndarray) -> Iterator[Batch]:
        """Runs of tokens with what precedes them; ``counts`` are the texts' numbers of tokens."""
        starts = np.repeat(np.cumsum(counts) - counts, counts)
        for first in range(0, len(classes), BATCH_TOKENS):
            last = min(first + BATCH_TOKENS, len(classes))
            reach = max(first - WINDOW - BLOCK, 0)
            yield Batch(classes[reach:last], starts[first:last] - reach, first - reach)

    def contexts(self, batch: Batch) -> tuple[np.ndarray, np.ndarray]:
        """The vector of the token before each token, and the mean vector of each block."""
        vectors = self.parameters["context"][batch.classes]
        sums = np.zeros((len(vectors) + 1, vectors.shape[1]), np.float32)
        np.cumsum(vectors, axis=0, out=sums[1:])
        near = np.where(batch.follows[:, None], vectors[np.arange(batch.first, len(vectors)) - 1], 0)
        return near, (sums[batch.far_ends] - sums[batch.far_starts]) / batch.far_sizes[:, None]

    def train(self, texts: Iterator[tuple[np.ndarray, np.ndarray]], rate: float = 0.1) -> int:
        """Noise-contrastive steps over texts, given as classes end to end and the texts' sizes."""
        p, random, seen = self.parameters, np.random.default_rng(7), 0
        squares = {name: np.full(values.shape, 1.0, np.float32) for name, values in p.items()}
        log_noise = np.log(self.shares * NOISE_TOKENS).astype(np.float32)
        ladder = np.cumsum(self.shares)
        for classes, counts in texts:
            for batch in self.batches(classes, counts):
                target = batch.classes[batch.first :]
                noise = np.minimum(np.searchsorted(ladder, random.random(NOISE_TOKENS)), len(ladder) - 1)
                near, far = self.contexts(batch)
                guess = near * p["position"][0] + (far * p["position"][1])[batch.blocks]
                true = np.einsum("ij,ij->i", guess, p["predicted"][target]) + p["bias"][target] - log_noise[target]
                false = guess @ p["predicted"][noise].T + (p["bias"] - log_noise)[noise]
                true, false = -1 / (1 + np.exp(true)), 1 / (1 + np.exp(-false))
                pull = true[:, None] * p["predicted"][target] + false @ p["predicted"][noise]
                slopes = {name: np.zeros_like(values) for name, values in p.items()}
                _add_by_class(true[:, None] * guess, target, slopes["predicted"])
                _add_by_class(false.T @ guess, noise, slopes["predicted"])
                slopes["bias"] = np.bincount(target, true, len(self.shares)) + np.bincount(
                    noise, false.sum(axis=0), len(self.shares)
                )
                _add_by_class(batch.spread(pull, p["position"]), batch.classes, slopes["context"])
                slopes["position"] = np.stack([(near * pull).sum(axis=0), (far * batch.by_block(pull)).sum(axis=0)])
                for name, slope in slopes.items():
                    squares[name] += slope**2
                    p[name] -= (rate * slope / np.sqrt(squares[name])).astype(np.float32)
                seen += len(target)
        return seen

    def log_probabilities(self, classes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Natural logarithms of the normalised probabilities of the classes of some texts."""
        p, found = self.parameters, [np.zeros(0)]
        # exp(a + b) = exp(a) exp(b): the part of the last token is one of a few, that of the mean is shared by a block.
        # The last row stands for no token before.
        by_class = np.append(p["context"] * p["position"][0], np.zeros((1, p["context"].shape[1]), np.float32), axis=0)
        near_powers, near_highest = _powers(by_class @ p["predicted"].T + p["bias"])
        for batch in self.batches(classes, counts):
            near, far = self.contexts(batch)
            far *= p["position"][1]
            target = batch.classes[batch.first :]
            before = batch.classes[np.arange(batch.first, len(batch.classes)) - 1]
            before = np.where(batch.follows, before, len(by_class) - 1)
            far_powers, far_highest = _powers(far @ p["predicted"].T)
            sums = np.empty(len(target))
            for first in range(0, len(target), 128):  # small enough for the processor's cache
                part = slice(first, first + 128)
                sums[part] = np.einsum("ij,ij->i", near_powers[before[part]], far_powers[batch.blocks[part]])
            guess = near * p["position"][0] + far[batch.blocks]
            true = np.einsum("ij,ij->i", guess, p["predicted"][target]) + p["bias"][target]
            found.append(true - near_highest[before] - far_highest[batch.blocks] - np.log(sums))
        return np.concatenate(found)


def _powers(products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The exponentials of each row less its highest value, and these highest values."""
    highest = products.max(axis=1)
    products -= highest[:, None]
    return np.exp(products, out=products), highest


class Batch:
    """Tokens from ``first`` on, after the tokens that their contexts reach back to.

    ``starts`` are the first tokens of their texts. Blocks are counted from there.
    """

    def __init__(self, classes: np.ndarray, starts: np.ndarray, first: int) -> None:
        self.classes, self.first = classes, first
        at = np.arange(first, len(classes))
        self.follows = at > starts
        anchors = at - (at - starts) % BLOCK
        self.firsts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
        self.blocks = np.repeat(np.arange(len(self.firsts)), np.diff(np.append(self.firsts, len(at))))
        self.far_ends = anchors[self.firsts]
        self.far_starts = np.maximum(self.far_ends - WINDOW, np.maximum(starts[self.firsts], 0))
        self.far_sizes = np.maximum(self.far_ends - self.far_starts, 1).astype(np.float32)

    def by_block(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.firsts)

    def spread(self, pull: np.ndarray, position: np.ndarray) -> np.ndarray:
        """What each token receives from the contexts that it is part of."""
        # Means are of ranges of tokens. A token is in those that start up to it, less those that end up to it.
        sums = np.zeros((len(self.firsts) + 1, pull.shape[1]), np.float32)
        np.cumsum(self.by_block(pull) * (position[1] / self.far_sizes[:, None]), axis=0, out=sums[1:])
        at = np.arange(len(self.classes))
        received = sums[np.searchsorted(self.far_starts, at, side="right")]
        received -= sums[np.searchsorted(self.far_ends, at, side="right")]
        near = np.where(self.follows[:, None], pull * position[0], 0)
        skipped = int(self.first == 0)  # nothing stands before the very first token
        received[self.first - 1 + skipped : -1] += near[skipped:]
        return received


def _train(source: DataFrame, vocabulary: Vocabulary, total: int) -> LogBilinearModel:
    """Train on all documents marked as ``learned``; tasks count by their numbers of tokens."""
    model = LogBilinearModel(vocabulary.sizes)
    for number in range(ROUNDS if total else 0):
        start = model.flat()
        dealt = source.where(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == number).where("learned")
        texts = dealt.select("text").coalesce(max(total // ROUNDS // TASK_TOKENS, 1))

        def train(batches: Iterator[pa.RecordBatch], start: np.ndarray = start) -> Iterator[pa.RecordBatch]:
            def classes_of() -> Iterator[tuple[np.ndarray, np.ndarray]]:
                for batch in batches:
                    for tokens, endings, counts in tokens_of(batch.column(0)):
                        yield vocabulary.find(tokens, endings)[0], counts

            own = LogBilinearModel(vocabulary.sizes)
            own.load(start)
            seen = own.train(classes_of())
            if seen:
                values = own.flat()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.arange(len(values), dtype=np.int32)),
                        pa.array(values),
                        pa.array(np.full(len(values), seen)),
                    ],
                    ["parameter", "value", "seen"],
                )

        trained = texts.mapInArrow(train, "parameter int, value float, seen long")
        mean = F.sum(F.col("value") * F.col("seen")) / F.sum("seen")
        means = trained.groupBy("parameter").agg(mean.alias("mean")).toArrow()
        if means.num_rows:
            flat = np.zeros(means.num_rows)
            flat[means["parameter"].to_numpy()] = means["mean"].to_numpy()
            model.load(flat)
    return model


def score_documents(
    docs: DataFrame, learned: Column, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Learn from the documents for which ``learned`` holds, and score all.

    Returns the id, ``learned``, ``n_tokens``, ``n_known`` (tokens that occur
    in what was learned), ``train_tokens``, ``base_score`` (smoothed counts of
    single tokens) and ``score`` (the model), both decimal logarithms of the
    text's probability. Null and empty texts are one token, their end. Ids
    must identify documents: the figures of rows with the same id are added
    up. Other columns are ignored. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    source = docs.select(
        F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), F.coalesce(learned, F.lit(False)).alias("learned")
    )
    counts = cut_lineage(_count_tokens(source))
    # At most 65,536 endings of two bytes.
    endings = counts.groupBy("ending").agg(F.sum("count").alias("count"), F.count("*").alias("words")).toArrow()
    total, distinct = int(np.sum(endings["count"].to_numpy())), int(np.sum(endings["words"].to_numpy()))
    frequent = counts.orderBy(F.desc("count"), "token").limit(FREQUENT_WORDS).toArrow()
    vocabulary = Vocabulary.of(frequent, endings, class_number(total))
    model = _train(source, vocabulary, total)
    id_type = StructType([source.schema["doc_id"]]).simpleString()[len("struct<") : -1]
    sums = "learned: boolean, tokens: long, known: long, base: double, model: double"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of a rare token and its number; a document's first row also holds its other sums."""
        for batch in batches:
            first_text = 0
            for tokens, token_endings, sizes in tokens_of(batch.column(1)):
                text = np.repeat(np.arange(len(sizes)), sizes)
                classes, count = vocabulary.find(tokens, token_endings)
                rare, shared = count < 0, classes >= vocabulary.own
                logs = np.where(rare, 0.0, np.log10(np.maximum(count, 0) + SMOOTHING))
                chance = model.log_probabilities(classes, sizes) / math.log(10)
                chance += np.where(shared, logs - np.log10(vocabulary.sizes)[classes], 0.0)

                def by_text(values: np.ndarray) -> np.ndarray:
                    return np.bincount(text, values, len(sizes))

                # One row for each document first, then its rare tokens. The former takes a token that no text has.
                rows = np.concatenate([np.arange(len(sizes)), text[rare]])
                heads = np.arange(len(rows)) < len(sizes)
                fields = [
                    batch.column(2).slice(first_text, len(sizes)),
                    pa.array(sizes, pa.int64()),
                    pa.array(by_text(~rare).astype(np.int64)),
                    pa.array(by_text(logs)),
                    pa.array(by_text(chance)),
                ]
                numbers = pa.StructArray.from_arrays(fields, ["learned", "tokens", "known", "base", "model"])
                picked = pa.array(np.where(heads, rows, 0), mask=~heads)
                keys = np.concatenate([np.arange(len(sizes)).astype(np.int64) + first_text, tokens[rare].view(np.int64)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows + first_text)), pa.array(keys), numbers.take(picked)],
                    ["doc_id", "token", "sums"],
                )
                first_text += len(sizes)

    scored = source.mapInArrow(score, f"{id_type}, token long, sums struct<{sums}>")
    rare_log = F.when(F.col("sums").isNull(), F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)).otherwise(0.0)
    return (
        scored.join(counts.select("token", "count"), "token", "left")
        .groupBy("doc_id")
        .agg(
            F.max("sums.learned").alias("learned"),
            F.sum("sums.tokens").alias("n_tokens"),
            (F.sum("sums.known") + F.count_if(F.col("sums").isNull() & F.col("count").isNotNull())).alias("n_known"),
            F.sum("sums.base").alias("base"),
            F.sum("sums.model").alias("model"),
            F.sum(rare_log).alias("rare"),
        )
        .select(
            "doc_id",
            "learned",
            "n_tokens",
            "n_known",
            F.lit(total).cast("long").alias("train_tokens"),
            (
                F.col("base") + F.col("rare") - F.col("n_tokens") * math.log10(total + SMOOTHING * (distinct + 1))
            ).alias("base_score"),
            (F.col("model") + F.col("rare")).alias("score"),
        )
    )


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all ``documents``; a tenth of them, by a checksum of the id, is held out of training."""
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 10 == 0
    scored = score_documents(read_table(spark, sf_dir, "documents"), ~held_out)
    return scored.select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
