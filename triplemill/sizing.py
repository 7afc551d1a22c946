"""Size checks that guard broadcasts and collecting configuration tables to the driver."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BROADCAST_BYTES = 32 << 20
MAX_CONFIGURATION_ROWS = 100_000

_BYTES_PER_CELL = 16


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a table's estimated uncompressed size is within the broadcast limit.

    This triggers a full scan, so pass a table that is materialized or cheap to compute.
    """
    row_bytes = (
        f"octet_length(string(struct(*))) + {_BYTES_PER_CELL * len(table.columns)}"
    )
    return (
        table.selectExpr(f"sum({row_bytes})").first()[0] or 0
    ) <= MAX_BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small table. Return a larger one unchanged for a shuffle join."""
    return F.broadcast(table) if is_broadcastable(table) else table


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect as an Arrow table, or return ``None`` if over the row or broadcast size limit."""
    head = df.limit(max_rows + 1).toArrow()
    return (
        head
        if head.num_rows <= max_rows and head.nbytes <= MAX_BROADCAST_BYTES
        else None
    )


def collect_config_rows(df: DataFrame, description: str) -> list[dict[str, Any]]:
    """Collect a configuration table's distinct rows, raising ``ValueError`` if it is too large."""
    rows = collect_if_small(df.distinct(), MAX_CONFIGURATION_ROWS)
    if rows is None:
        raise ValueError(f"{description} is too large to be used as configuration")
    return rows.to_pylist()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a job summary, with size statistics for the optimizer."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    if not records:
        return spark.createDataFrame([], struct).limit(0)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
