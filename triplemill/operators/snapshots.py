"""Change detection over a series of dated full snapshots, computed for all snapshots at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplemill.operators.graph import ADDED, REMOVED
from triplemill.sizing import collect_config_rows, create_small_df


def build_export_calendar(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row per snapshot date, with its ``previous_date`` and ``next_date``."""
    dates = sorted(
        row[date_col]
        for row in collect_config_rows(df.select(date_col), "The calendar")
    )
    entries = zip(dates, [None, *dates], [*dates[1:], None], strict=False)
    schema = f"{date_col} date, previous_date date, next_date date"
    return F.broadcast(create_small_df(df.sparkSession, entries, schema))


def diff_consecutive_snapshots(
    facts: DataFrame, calendar: DataFrame, date_col: str
) -> DataFrame:
    """Return the facts added or removed in each snapshot relative to the previous one.

    Each fact is emitted for its own snapshot and again as the prior state of the next one, so a
    single aggregation compares all consecutive snapshots.
    """
    key_cols = [name for name in facts.columns if name != date_col]
    sides = F.stack(F.lit(2), date_col, F.lit(ADDED), "next_date", F.lit(REMOVED))
    stacked = facts.join(calendar, date_col).select(
        sides.alias(date_col, "change"), *key_cols
    )
    diff_dates = calendar.dropna(subset="previous_date")
    is_added = F.col("change") == ADDED
    presence = (
        stacked.join(diff_dates, date_col, "left_semi")
        .groupBy(date_col, *key_cols)
        .agg(F.bool_or(is_added).alias("is_in"), F.bool_or(~is_added).alias("was_in"))
    )
    change = F.when(F.col("is_in"), ADDED).otherwise(REMOVED)
    return presence.where("is_in != was_in").select(
        date_col, change.alias("change"), *key_cols
    )


def build_version_history(
    df: DataFrame,
    key_col: str,
    date_col: str,
    state_cols: Sequence[str],
    tie_break_col: str,
) -> DataFrame:
    """Build an SCD Type 2 history: one row per key and run of consecutive, unchanged snapshots.

    ``valid_from`` is the run's first snapshot and ``valid_to`` the snapshot after its last, if any.
    Rows are first deduplicated per key and snapshot, keeping the greatest ``tie_break_col``, so no
    window partition has more rows than there are snapshots.
    """
    latest_state = F.max_by(F.struct(*state_cols), tie_break_col).alias("state")
    deduped = df.dropna(subset=key_col).groupBy(key_col, date_col).agg(latest_state)
    window = Window.partitionBy(key_col).orderBy(date_col)
    is_same_version = (F.lag(date_col).over(window) == F.col("previous_date")) & (
        F.lag("state").over(window) == F.col("state")
    )
    version_start = F.when(is_same_version, None).otherwise(F.col(date_col))
    versions = (
        deduped.join(build_export_calendar(df, date_col), date_col)
        .withColumn("start", version_start)
        .withColumn("valid_from", F.max("start").over(window))
        .withColumn(
            "is_last",
            ~F.lead("valid_from").over(window).eqNullSafe(F.col("valid_from")),
        )
    )
    valid_to = F.col("next_date").alias("valid_to")
    return versions.where("is_last").select(key_col, "valid_from", valid_to, "state.*")
