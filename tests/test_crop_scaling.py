"""Tests for the crop rollup on skewed data, where one crop accounts for most uses."""

from tests.building import expand_iri
from tests.comparing import assert_rows_equal, get_executed_plan
from triplemill.operators import fan_out
from triplemill.register.uses import crop_coverage


def test_rollup_repartitions_for_expanded_row_count(graph, monkeypatch):
    monkeypatch.setattr(fan_out, "PAIRS_PER_TASK", 10)
    text = ":wheat :parentCrop :cereal . :plant :childCrop :cereal ."
    for n in range(150):
        text += f" :p{n % 9} :indication :i{n} . :i{n} :cultivation :wheat; :pest :x{n % 4} ."
    coverage_df = crop_coverage(graph(text))
    assert "REPARTITION_BY_NUM" in get_executed_plan(coverage_df)
    n_direct = {":wheat": 9, ":cereal": 0, ":plant": 0}
    assert_rows_equal(
        coverage_df, [(expand_iri(crop), 9, 150, 4, n) for crop, n in n_direct.items()]
    )
