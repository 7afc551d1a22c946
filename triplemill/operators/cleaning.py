"""Config-driven cleaning of flat, all-string tables. Only very large recode tables need a shuffle."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplemill.functions.text import look_up, strip
from triplemill.scratch import materialize
from triplemill.sizing import (
    broadcast_if_small,
    collect_config_rows,
    collect_if_small,
    create_small_df,
)

# Missing-value tokens commonly found in spreadsheet and database exports.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A map literal lookup is a linear scan for every value, so larger mappings use a join.
MAX_INLINE_RECODES = 64

_RECODES_SCHEMA = "field_name string, old_value string, new_value string"

Recodes = Mapping[str, Mapping[str, str | None]] | DataFrame
"""Old and new values by column, or a table of any size of ``field_name, old_value, new_value``."""


@dataclass(frozen=True)
class CleaningRules:
    """Missing-value tokens, column renames, and value recodes keyed by renamed column."""

    missing_tokens: Collection[str] = MISSING_TOKENS
    renames: Mapping[str, str] = field(default_factory=dict)
    recodes: Recodes = field(default_factory=dict)

    @classmethod
    def from_table(cls, rules: DataFrame) -> CleaningRules:
        """Load ``rule_kind, field_name, old_value, new_value`` rows, skipping incomplete rules."""
        valid_rules = rules.dropna(subset="old_value")
        config_rules = valid_rules.where("rule_kind IN ('missing', 'rename')")
        config_rules = config_rules.select("rule_kind", "old_value", "new_value")
        rows = [
            tuple(row.values())
            for row in collect_config_rows(config_rules, "The rule table")
        ]
        tokens, renames = [], {}
        for kind, old, new in sorted(rows, key=str):
            if kind == "missing":
                tokens.append(old)
            elif new is not None:
                renames.setdefault(old, new)
        return cls(tuple(tokens), renames, valid_rules.where("rule_kind = 'recode'"))


def nullify_missing_values(
    df: DataFrame, tokens: Collection[str], columns: Sequence[str]
) -> DataFrame:
    """Replace missing-value tokens with null in the given columns."""
    token_literals = [F.lit(token) for token in tokens]
    cols_by_name = {name: _cell(name) for name in columns}
    return df.withColumns(
        {
            name: F.when(~col.isin(*token_literals), col)
            for name, col in cols_by_name.items()
        }
    )


def rename_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename all columns simultaneously, so that renames do not cascade."""
    return df.toDF(*(renames.get(name, name) for name in df.columns))


def recode_values(df: DataFrame, recodes: Recodes) -> DataFrame:
    """Recode each value at most once, leaving unmapped values unchanged.

    Recodes with a null target or for a missing column are ignored.
    """
    if not isinstance(recodes, DataFrame):
        rows = (
            (name, *pair)
            for name, mapping in recodes.items()
            for pair in mapping.items()
        )
        recodes = create_small_df(df.sparkSession, rows, _RECODES_SCHEMA)
    valid_recodes = recodes.where(
        F.col("field_name").isin(df.columns) & F.isnotnull("new_value")
    )
    valid_recodes = valid_recodes.groupBy("field_name", "old_value").agg(
        F.min("new_value")
    )

    if (
        inline_recodes := collect_if_small(valid_recodes, MAX_INLINE_RECODES)
    ) is not None:
        recodes_by_column = defaultdict(dict)
        for name, old, new in zip(*inline_recodes.to_pydict().values(), strict=True):
            recodes_by_column[name][old] = new
        recoded_cols = {
            name: look_up(_cell(name), mapping)
            for name, mapping in recodes_by_column.items()
        }
        return df.withColumns(
            {name: F.coalesce(recoded_cols[name], _cell(name)) for name in recoded_cols}
        )

    materialized_recodes = materialize(valid_recodes.toDF("name", "_old", "_new"))
    for (name,) in sorted(materialized_recodes.select("name").distinct().collect()):
        mapping = broadcast_if_small(
            materialized_recodes.where(F.col("name") == name).drop("name")
        )
        joined = df.join(mapping, _cell(name) == F.col("_old"), "left")
        df = joined.withColumn(name, F.coalesce("_new", _cell(name))).drop(
            "_old", "_new"
        )
    return df


def require_fields(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any required column. Blank strings do not count as null."""
    return df.dropna(subset=list(columns))


def profile_columns(df: DataFrame, group_col: str, columns: Sequence[str]) -> DataFrame:
    """Count null, blank, whitespace-padded and distinct values per group and string column."""
    unpivoted = df.unpivot(group_col, list(columns), "column_name", "value")
    frequencies = unpivoted.groupBy(group_col, "column_name", "value").count()
    value, trimmed = F.col("value"), strip("value")

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return frequencies.groupBy(group_col, "column_name").agg(
        F.sum("count").alias("n_rows"),
        count_where(value.isNull()).alias("n_null"),
        count_where(trimmed == "").alias("n_blank"),
        count_where((trimmed != "") & (trimmed != value)).alias("n_padded"),
        F.count(value).alias("n_distinct"),
        F.max(F.length(value)).alias("max_length"),
    )


def _cell(name: str) -> Column:
    """Reference a column by its quoted name, since exported names may contain dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")
