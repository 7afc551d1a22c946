"""Helpers for reading a corpus and joining per-document results back to the source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplemill.operators.joins import join_on
from triplemill.session import apply_runtime_defaults
from triplemill.sizing import is_broadcastable


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return apply_runtime_defaults(spark).read.parquet(f"{data_dir}/{name}.parquet")


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def select_id_and_text(docs_df: DataFrame, *extra_cols: Column) -> DataFrame:
    return docs_df.select(F.col("doc_id").cast("long"), sanitized_text(), *extra_cols)


def document_key() -> Column:
    """Build an (id, text hash) key to disambiguate null or duplicate ids. Sorts by id, nulls first."""
    key_cols = F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(
        sanitized_text()
    ).alias("digest")
    return F.struct(*key_cols).alias("document")


def pack_keyed_rows(docs_df: DataFrame) -> DataFrame:
    """Return ``document, row``, nesting each row in a struct to avoid column name collisions."""
    return docs_df.select(document_key(), F.struct("*").alias("row"))


def unpack_rows(packed_df: DataFrame, new_text: Column) -> DataFrame:
    """Flatten the ``row`` struct, replacing ``text`` and updating ``n_chars`` if the text changed."""
    row = F.col("row").withField("text", new_text)
    row_schema = packed_df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        length = F.length(new_text).cast(row_schema["n_chars"].dataType)
        is_unchanged = new_text.eqNullSafe(F.col("row.text"))
        row = row.withField(
            "n_chars", F.when(is_unchanged, F.col("row.n_chars")).otherwise(length)
        )
    return packed_df.select(row.alias("row")).select("row.*")


def join_materialized(
    df: DataFrame,
    materialized_df: DataFrame,
    join_keys: str | list[str],
    how: str = "inner",
) -> DataFrame:
    """Join a materialized table, broadcasting it if small enough and splitting hot keys otherwise."""
    if is_broadcastable(materialized_df):
        return df.join(F.broadcast(materialized_df), join_keys, how)
    return join_on(df, materialized_df, join_keys, how)
