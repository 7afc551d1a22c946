"""Best-overlap search, checked against a brute-force comparison of all query/candidate pairs."""

import random

import pytest

from tests.comparing import assert_rows_equal
from triplemill.operators import overlap
from triplemill.sizing import create_small_df


def random_sets(prefix, n_sets, n_items, max_size):
    rng = random.Random(prefix)
    sets = (
        set(rng.sample(range(n_items), rng.randint(1, max_size))) for _ in range(n_sets)
    )
    return {f"{prefix}{index}": items for index, items in enumerate(sets)}


def reference_overlaps(wanted, candidates):
    covered = set().union(*candidates.values())
    for name, items in wanted.items():
        scores = (
            (-len(items & members), candidate)
            for candidate, members in candidates.items()
        )
        neg_overlap, best = min(scores, default=(0, None))
        yield name, len(items), len(items - covered), (
            best if neg_overlap else None
        ), -neg_overlap


def search(spark, wanted, candidates):
    rows = [
        (name, name in wanted, i)
        for name, items in (wanted | candidates).items()
        for i in items
    ]
    return overlap.find_best_overlaps(
        create_small_df(
            spark, rows, "name string, is_wanted boolean, item int"
        ).coalesce(2)
    )


@pytest.mark.parametrize("pairs_per_row", [0, 1, 10**6])
def test_best_match_is_independent_of_split_threshold(
    spark, monkeypatch, pairs_per_row
):
    monkeypatch.setattr(overlap, "PAIRS_PER_ROW", pairs_per_row)
    wanted = random_sets("w", 150, 14, 4) | {"alone": {98}, "mixed": {1, 2, 3, 98, 99}}
    candidates = random_sets("o", 150, 13, 4) | {"rare": {1, 2, 3, 99}}
    assert_rows_equal(
        search(spark, wanted, candidates), reference_overlaps(wanted, candidates)
    )


def test_handles_empty_inputs(spark):
    assert_rows_equal(search(spark, {"a": {1, 2}}, {}), [("a", 2, 2, None, 0)])
    assert_rows_equal(search(spark, {}, {}), [])


def test_comparisons_scale_at_most_linearly_for_fixed_item_count(spark, monkeypatch):
    original_scored, n_compared = overlap._scored, []

    def scored_spy(pairs, *args):
        n_compared[-1] += pairs.count()
        return original_scored(pairs, *args)

    monkeypatch.setattr(overlap, "_scored", scored_spy)
    for n_sets in (2000, 8000):
        n_compared.append(0)
        search(
            spark, random_sets("w", n_sets, 100, 4), random_sets("o", n_sets, 100, 4)
        )
    assert n_compared[1] < 4 * n_compared[0]
    assert n_compared[1] < overlap.PAIRS_PER_ROW * 2 * 8000
