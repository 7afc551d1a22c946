"""Tests for retracting more triples than can be broadcast."""

from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.measuring import count_shuffled_rows
from triplemill import sizing
from triplemill.operators.maintenance import find_unsupported_triples


def test_triples_unaffected_by_retraction_are_not_shuffled(
    graph, monkeypatch, settings
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", -1)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    remaining_df = graph(" ".join(f":s :p {n} ." for n in range(2000)))
    unsupported_df = find_unsupported_triples(
        graph(":s :p 7, -1 .").withColumn("stated", F.lit(True)), remaining_df
    )
    assert 0 < count_shuffled_rows(unsupported_df) < 20
    assert_rows_equal(unsupported_df.select("o", "was_stated"), [("-1", True)])
