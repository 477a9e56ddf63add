"""Severity of toxic language by cumulative-link ordinal regression.

A document's features are the hashes of its words and of their first letters,
each counted once. One weight per feature gives a score; ordered thresholds
cut the score into grades, so all grades share the weights:
P(grade > k) = logistic(score - threshold k). The expected severity is the sum
of these probabilities over all thresholds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from crashlens.llm.shipping import ship_package
from crashlens.llm.words import LETTER_OR_DIGIT, hash_spans, scan_words
from crashlens.sources.tables import read_table

FEATURE_BITS = 18
STEM_BYTES = 7
#: At most so many labelled documents are used for fitting, chosen by a hash of their ids.
FITTED_DOCUMENTS = 16_000
FITTING_STEPS = 200
#: Features of fewer fitted documents carry no weight.
LEAST_DOCUMENTS = 3
#: Documents from this expected severity on are toxic. On documents kept out of the fit it
#: finds more of the toxic ones than 0.5 does, at as few false alarms.
TOXIC_SEVERITY = 0.25


def text_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For some texts at a time: all their features, text by text, and how many each has."""
    size = np.uint64(1 << FEATURE_BITS)
    for scan in scan_words(pc.utf8_lower(texts.fill_null("")), LETTER_OR_DIGIT):
        stems = hash_spans(scan.data, scan.starts, np.minimum(scan.ends, scan.starts + STEM_BYTES))
        text = np.repeat(np.arange(scan.texts, dtype=np.uint64), np.diff(scan.bounds)) * size
        both = np.sort(np.concatenate([text + scan.hashes % size, text + (stems + np.uint64(1)) % size]))
        both = both[np.append(True, both[1:] != both[:-1])] if len(both) else both
        yield (both % size).astype(np.int32), np.bincount((both // size).astype(np.int64), minlength=scan.texts)


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of each text's run of values."""
    ends = np.cumsum(counts)
    totals = np.append(0.0, np.cumsum(values, dtype=np.float64))
    return totals[ends] - totals[ends - counts]


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class OrdinalModel:
    """Weights of the features and ordered thresholds between grades 0, 1, 2, ..."""

    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """P(grade > k) for each text and threshold k."""
        score = _sums(self.weights[features], counts)
        return _logistic(score[:, None] - self.thresholds[None, :])


def _relevance(features: np.ndarray, text: np.ndarray, grades: np.ndarray) -> np.ndarray:
    """How much more often each feature occurs above the mean grade than below, or the reverse.

    The absolute logarithm of that ratio; 0 for features of under ``LEAST_DOCUMENTS`` documents.
    """
    high = grades > grades.mean()
    share = high.mean()
    holds = np.bincount(features, minlength=1 << FEATURE_BITS)
    holds_high = np.bincount(features, high[text], minlength=1 << FEATURE_BITS)
    ratio = (holds_high + share) * ((~high).sum() + 1) / ((holds - holds_high + 1 - share) * (high.sum() + 1))
    return np.where(holds >= LEAST_DOCUMENTS, np.abs(np.log(ratio)), 0.0)


def fit_ordinal(
    features: np.ndarray, counts: np.ndarray, grades: np.ndarray, steps: int = FITTING_STEPS, penalty: float = 1e-4
) -> OrdinalModel:
    """Fit by maximum likelihood, by gradient steps with momentum.

    Features are scaled by their relevance, so that a few telling words count
    for more than the many words that occur by chance. With no documents, or
    all of one grade, every weight is 0.
    """
    levels = max(int(grades.max(initial=0)), 1)
    shares = np.array([np.mean(grades > k) if len(grades) else 0.0 for k in range(levels)])
    shares = np.clip(shares, 1e-3, 1 - 1e-3)
    thresholds = np.maximum.accumulate(np.log(1 / shares - 1) + 1e-3 * np.arange(levels))
    weights = np.zeros(1 << FEATURE_BITS)
    if not len(grades) or grades.min() == grades.max():
        return OrdinalModel(weights.astype(np.float32), thresholds)
    text, rows = np.repeat(np.arange(len(counts), dtype=np.int32), counts), np.arange(len(grades))
    # Most features are rare; without them the fit takes a fraction of the memory.
    telling = np.bincount(features, minlength=len(weights))[features] >= LEAST_DOCUMENTS
    features, text = features[telling], text[telling]
    counts = np.bincount(text, minlength=len(counts))
    scale = _relevance(features, text, grades)
    # The first threshold, and the logarithms of the steps between thresholds, which keep their order.
    ends = np.append(thresholds[0], np.log(np.maximum(np.diff(thresholds), 1e-3)))
    pull, end_pull, size = np.zeros_like(weights), np.zeros_like(ends), 0.0
    for step in range(steps):
        thresholds = np.cumsum(np.append(ends[0], np.exp(ends[1:])))
        score = _sums((weights * scale)[features], counts)
        above = _logistic(score[:, None] - thresholds[None, :])
        edges = np.concatenate([np.ones((len(rows), 1)), above, np.zeros((len(rows), 1))], axis=1)
        slopes = edges * (1 - edges)
        chance = np.maximum(edges[rows, grades] - edges[rows, grades + 1], 1e-12) * len(rows)
        low, high = slopes[rows, grades] / chance, slopes[rows, grades + 1] / chance
        slope = np.bincount(features, (high - low)[text], minlength=len(weights)) * scale + penalty * weights
        by_threshold = np.bincount(grades, low, levels + 2) - np.bincount(grades + 1, high, levels + 2)
        end_slope = np.cumsum(by_threshold[1:-1][::-1])[::-1] * np.append(1.0, np.exp(ends[1:]))
        pull += 0.1 * (slope - pull)
        end_pull += 0.1 * (end_slope - end_pull)
        size = np.mean(slope**2) if not step else 0.99 * size + 0.01 * np.mean(slope**2)
        weights -= 0.02 * pull / np.sqrt(size + 1e-30)
        ends -= 2 * end_pull
    thresholds = np.cumsum(np.append(ends[0], np.exp(ends[1:])))
    return OrdinalModel((weights * scale).astype(np.float32), thresholds)


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    grade_column: str = "toxic",
    id_column: str = "doc_id",
    text_column: str = "text",
    fitted_documents: int = FITTED_DOCUMENTS,
) -> OrdinalModel:
    """Fit on labelled documents; grades are whole numbers from 0, rows without one are left out.

    The sample is a bounded number of documents, so it is fitted in one place.
    """
    ship_package(docs.sparkSession)
    graded = labels.select(F.col(id_column).alias("id"), F.col(grade_column).cast("int").alias("grade"))
    sample = graded.where("grade >= 0").orderBy(F.xxhash64("id"), "id", "grade").limit(fitted_documents)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                part.tobytes()
                for features, counts in text_features(batch.column(0))
                for part in np.split(features, np.cumsum(counts)[:-1])
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.binary()), batch.column(1)], ["features", "grade"]
            )

    rows = (
        texts.join(F.broadcast(sample), "id").select("text", "grade").mapInArrow(featurize, "features binary, grade int")
    ).toArrow()
    counts = pc.binary_length(rows["features"]).to_numpy().astype(np.int64) // 4
    features = np.concatenate([*(np.frombuffer(x.as_buffer(), np.int32) for x in rows["features"]), np.zeros(0, np.int32)])
    grades = rows["grade"].to_numpy().astype(np.int64)
    del rows
    return fit_ordinal(features, counts, grades)


def expected_severity(
    docs: DataFrame, model: OrdinalModel, text_column: str = "text", output: str = "severity"
) -> DataFrame:
    """Add the expected grade of each document's whole text as the last column ``output``.

    Null and empty texts have no features and so no sign of toxicity: 0.
    All other columns and repeated rows stay as they are.
    """
    ship_package(docs.sparkSession)
    at = docs.columns.index(text_column)
    names = [f"c{i}" for i in range(len(docs.columns))]
    plain = docs.toDF(*names)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [
                np.where(counts > 0, model.exceedance(features, counts).sum(axis=1), 0.0)
                for features, counts in text_features(batch.column(at))
            ]
            severity = pa.array(np.concatenate([*parts, np.zeros(0)]))
            yield pa.RecordBatch.from_arrays([*batch.columns, severity], [*names, "severity"])

    schema = StructType([*plain.schema.fields, StructField("severity", DoubleType())])
    return plain.mapInArrow(score, schema).toDF(*docs.columns, output)


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected severity of all ``documents``, fitted on the grades in ``labels``.

    The labels know two grades, so the severity is the chance that a document is toxic.
    """
    docs = read_table(spark, sf_dir, "documents")
    model = fit_severity(docs, read_table(spark, sf_dir, "labels"))
    scored = expected_severity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", "severity", (F.col("severity") >= TOXIC_SEVERITY).alias("toxic"))
