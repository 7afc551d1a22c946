"""MergeTable lookups when the key set is too large to broadcast."""

from tests.comparing import assert_rows_equal, collect_rows
from tests.measuring import count_shuffled_rows
from triplemill import sizing
from triplemill.operators.graph import merge
from triplemill.scratch import materialize
from triplemill.sources.merge_table import MergeTable


def test_lookup_and_merge_share_one_shuffle(
    spark, graph, output, monkeypatch, settings
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", -1)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    triples = graph(" ".join(f":s{n % 10} :p {n} ." for n in range(500)))
    table = MergeTable(spark, output, merge, lookup_key="s")
    table.merge(triples)
    table.merge(graph(":s1 :p 1 ."))
    result = table.look_up(materialize(triples.select("s").distinct()))
    assert (
        count_shuffled_rows(result) == 501 + 2 * 10
    )  # Keys are shuffled for both table parts.
    assert_rows_equal(result, collect_rows(triples))
