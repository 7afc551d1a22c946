"""Predefined queries over a directory containing the Parquet tables ``documents, labels, pages``.

Each query applies one operator to a whole table. Token ids are reported as digests, not in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplemill.llm.byte_bpe import decode_ids, encode_documents, load_ranks
from triplemill.llm.corpus import read_table
from triplemill.llm.line_dedup import deduplicate_lines
from triplemill.llm.minhash import similar_groups
from triplemill.llm.packing import pack_documents
from triplemill.llm.quality import evaluate_quality
from triplemill.llm.secret_examples import generate_seed_findings
from triplemill.llm.secret_scan import scan_secrets, train_secret_forest
from triplemill.llm.simhash import near_duplicate_groups
from triplemill.llm.token_files import read_token_files, write_token_files
from triplemill.llm.tokenizing import ID_TYPE, resolve_vocabulary_path
from triplemill.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from triplemill.llm.url_filter import Rule, classify_urls, label_pages, learn_templates
from triplemill.scratch import scratch_path

URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, train_toxicity_with_holdout(docs, data_dir))
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def train_toxicity_with_holdout(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, holding out a third for evaluation."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return train_toxicity(docs, labels.where(~_is_held_out()))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, perplexity and quality filter result."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by URL alone and flag the pages held out from template learning."""
    pages = read_table(spark, data_dir, "pages")
    is_held_out = _is_held_out("page_id")
    tree = learn_templates(label_pages(pages.where(~is_held_out), URL_RULES))
    return classify_urls(pages, tree, URL_RULES).withColumn("held_out", is_held_out)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with duplicate lines removed, plus the removed line numbers."""
    return deduplicate_lines(read_table(spark, data_dir, "documents"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with secrets redacted, plus the classification of each candidate."""
    forest = train_secret_forest(generate_seed_findings(spark))
    return scan_secrets(read_table(spark, data_dir, "documents"), forest)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def minhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's four-word shingle count and the smallest id in its MinHash group."""
    return similar_groups(read_table(spark, data_dir, "documents"), shingle_words=4)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the training sequences."""
    return build_packing_layout(read_table(spark, data_dir, "documents"))


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Return chunk positions and checksums for sequences of 1,024 byte-level BPE tokens."""
    tokenizer_path = resolve_vocabulary_path("byte_bpe_50k.json")
    return pack_documents(
        docs, tokenizer_path, 0, payload=lambda ids: F.crc32(ids).alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and of the decoded bytes."""
    ranks = load_ranks(resolve_vocabulary_path("byte_bpe_50k.tiktoken"))
    return encode_documents(read_table(spark, data_dir, "documents"), ranks).select(
        "doc_id",
        F.expr(f"length(ids) div {ID_TYPE.itemsize}").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode_ids(spark, F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def token_file_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the documents as token files and return each document's position and checksum."""
    output_dir = output or scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(
        docs, output_dir, resolve_vocabulary_path("word_bpe_49k.json"), end_id=2
    )
    tokenized_docs = read_token_files(spark, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _is_held_out(key: str = "doc_id") -> Column:
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))
