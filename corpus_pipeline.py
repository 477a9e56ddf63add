"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the stage before it kept, written as
Parquet, and either drops documents or rewrites their texts. The last one packs
what is left.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.decontamination import benchmark_overlap, is_contaminated
from crashlens.llm.jaccard import similar_documents
from crashlens.llm.packing import pack_documents
from crashlens.llm.pseudonyms import pseudonymize, session_key
from crashlens.llm.toxicity import TOXIC_SEVERITY, expected_severity, fit_severity
from crashlens.operators.lineage import scratch_path
from crashlens.schema import free_name
from crashlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the severity from which a text counts as toxic."""
    model = fit_severity(docs, read_table(spark, sf_dir, "labels"))
    severity = free_name(docs, "severity")
    return expected_severity(docs, model, output=severity).where(F.col(severity) < TOXIC_SEVERITY).drop(severity)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of similar documents, the one with the smallest id."""
    repeated = similar_documents(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(repeated, "doc_id", "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not largely benchmark text."""
    overlap = benchmark_overlap(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(overlap.where(is_contaminated()).select("doc_id"), "doc_id", "left_anti")


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal values replaced by pseudonyms."""
    return pseudonymize(docs, session_key(spark))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens as pieces of training sequences."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; every stage's result is kept in the session's shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
