"""Fixtures for the corpus operators. All text in these tests is synthetic."""

from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplemill import sizing
from triplemill.sizing import create_small_df

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "document",
        "code",
        "group",
        "count",
        "score",
        "start",
        "length",
        "ids",
        "lines",
    ),
    *(
        "fingerprint",
        "findings",
        "path",
        "host",
        "kept",
        "n_words",
        "block",
        "size",
        "a.b",
    ),
)


@pytest.fixture
def corpus(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a DataFrame factory that adds columns colliding with the operators' internal names."""

    def build(rows: list[tuple], schema: str = "doc_id long, text string") -> DataFrame:
        extra_columns = (F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
        return (
            create_small_df(spark, rows, schema).coalesce(3).select("*", *extra_columns)
        )

    return build


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(
    request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch, settings
) -> None:
    """Run a test with broadcast joins enabled, then disabled to simulate a large corpus."""
    if request.param == "shuffle":
        monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", -1)
        settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
