"""Pivot triples into one row per subject."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplemill.functions.terms import lang_is, object_term
from triplemill.functions.text import concat_distinct, null_if_empty, strip
from triplemill.vocabulary import LANGUAGES

NO_LANGUAGE = "nolang"


def min_object_per_predicate(
    graph: DataFrame, predicates: Mapping[str, str]
) -> DataFrame:
    """Return each predicate's minimum object term per subject ``s``, or null if it has none.

    ``predicates`` maps column names to predicates.
    """
    value, predicate = object_term(), F.col("p")
    min_exprs = [
        F.min(F.when(predicate == iri, value)).alias(name)
        for name, iri in predicates.items()
    ]
    return (
        graph.where(predicate.isin(*predicates.values())).groupBy("s").agg(*min_exprs)
    )


def property_table(graph: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Return one row per subject ``s`` with the minimum text matching each column's condition.

    ``ambiguous`` flags rows where any column had multiple distinct values. Each triple is assigned
    to the first column whose condition it satisfies.
    """
    name = F.coalesce(*(F.when(condition, name) for name, condition in columns.items()))
    matches_any = F.lit(False)
    for condition in columns.values():
        matches_any |= condition
    cells = graph.where(matches_any).select("s", name.alias("name"), "o")
    texts = {name: F.when(F.col("name") == name, F.col("o")) for name in columns}
    conflict_flags = [F.min(text) != F.max(text) for text in texts.values()]
    return cells.groupBy("s").agg(
        *(F.min(text).alias(name) for name, text in texts.items()),
        F.greatest(F.lit(False), *conflict_flags).alias("ambiguous"),
    )


def pivot_cells(cells: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pivot ``s, column, text`` to one row per subject, concatenating distinct values per cell.

    A row with a null ``column`` contributes no value but keeps its subject in the output.
    """
    masked = cells.select(
        "s", "column", F.when(F.isnotnull("column"), F.col("text")).alias("text")
    )
    merged = masked.groupBy("s", "column").agg(concat_distinct("text").alias("text"))
    entry = F.when(F.isnotnull("column"), F.struct("column", "text"))
    rows = merged.groupBy("s").agg(
        F.map_from_entries(F.collect_list(entry)).alias("cells")
    )
    return rows.selectExpr(
        "s", *(f"coalesce(cells['{name}'], '') AS `{name}`" for name in columns)
    )


def language_columns(prefix: str, languages: Sequence[str]) -> list[str]:
    return [f"{prefix}_{language}" for language in (*languages, NO_LANGUAGE)]


def language_column(prefix: Column, languages: Sequence[str]) -> Column:
    """Return the column name for a literal's language tag, or null for unlisted tags and nodes."""
    suffix = F.coalesce(null_if_empty("o_lang"), F.lit(NO_LANGUAGE))
    return F.when(lang_is(*languages, ""), F.concat(prefix, F.lit("_"), suffix))


def pivot_languages(
    graph: DataFrame, predicate: str, prefix: str, languages: Sequence[str] = LANGUAGES
) -> DataFrame:
    """Pivot a predicate to a row per subject, with a column per language and one for untagged text.

    Tags must match exactly, so ``de-ch`` does not match ``de``. Missing values become ``''``.
    """
    column = language_column(F.lit(prefix), languages)
    text = null_if_empty(strip("o"))
    cells = graph.where(F.col("p") == predicate).withColumns(
        {"column": column, "text": text}
    )
    return pivot_cells(cells, language_columns(prefix, languages))
