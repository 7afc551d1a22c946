"""Five-stage pipeline that converts a documents table into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input columns, including extra columns with any name. Every
stage processes texts without truncation and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triplemill.llm.corpus import read_table
from triplemill.llm.line_dedup import remove_repeated_lines
from triplemill.llm.queries import build_packing_layout, train_toxicity_with_holdout
from triplemill.llm.secret_examples import generate_seed_findings
from triplemill.llm.secret_scan import redact_secrets, train_secret_forest
from triplemill.llm.simhash import drop_near_duplicates
from triplemill.llm.toxicity import drop_toxic
from triplemill.scratch import materialize, release


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``.

    Null text is treated as empty. A score equal to the threshold counts as toxic. Duplicate rows
    are either all kept or all dropped.
    """
    return drop_toxic(
        docs,
        train_toxicity_with_holdout(read_table(spark, sf_dir, "documents"), sf_dir),
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines and drop documents that lose every line. Null and empty texts are kept.

    A line is retained in the document with the smallest id (nulls first), with ties broken by text
    hash. Duplicate rows count as one document and are not deduplicated against each other.
    """
    return remove_repeated_lines(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Null and empty texts form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping rows. Text with no credentials is unchanged.

    Null text stays null, and duplicate rows are redacted identically. A tied classifier vote
    counts as a secret.
    """
    return redact_secrets(docs, train_secret_forest(generate_seed_findings(spark)))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a sequence. Null or empty text yields only the EOS token.

    Duplicate rows and rows with a null id are all packed. Chunks of equal length are assigned in
    a deterministic order based only on their content.
    """
    return build_packing_layout(docs)


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("secret_scans", secret_scans),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each output as Parquet in shared scratch storage."""
    docs = source_docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs, previous_docs = materialize(stage(spark, docs, sf_dir)), docs
        if previous_docs is not source_docs:
            release(previous_docs)
    return docs
