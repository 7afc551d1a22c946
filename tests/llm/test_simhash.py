"""Tests for SimHash fingerprints, Hamming distance search and near-duplicate grouping."""

import random
from itertools import product

import numpy as np
import pytest
import xxhash

from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.texts import EDGE_CASE_ROWS, generate_text
from triplemill.llm import hamming
from triplemill.llm.simhash import drop_near_duplicates, near_duplicate_groups
from triplemill.sizing import create_small_df


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_groups(rows):
    codes = [reference_simhash(text) for _, text in rows]
    for (doc_id, _), code in zip(rows, codes):
        group, size = {code}, 0
        while size < (size := len(group)):
            group = {a for a in codes if any((a ^ b).bit_count() <= 2 for b in group)}
        ids = [
            i for (i, _), other in zip(rows, codes) if other in group and i is not None
        ]
        yield doc_id, f"{code:016x}", min(ids, default=None)


def test_groups_match_brute_force(corpus, either_join):
    words = generate_text(600, seed=2).split()
    edited_rows = []
    for step in range(40):
        words[step * 13] = f"edit{step}"
        edited_rows.append((100 + step, " ".join(words)))
    rows = EDGE_CASE_ROWS + edited_rows
    expected = list(reference_groups(rows))
    assert (
        len({group for *_, group in expected})
        < len({code for _, code, _ in expected}) - 5
    )
    assert_rows_equal(near_duplicate_groups(corpus(rows)), expected)


def test_drop_near_duplicates_keeps_one_row_per_group_with_all_columns(corpus):
    docs_df = corpus([*EDGE_CASE_ROWS, (20, "two words"), (None, "ONE")])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = [1, 4, 5, 6, 7, 8, 8, None, -(2**62), 2**62]
    assert_rows_equal(deduplicated_df.select("doc_id"), zip(expected_ids))


def test_empty_corpus_has_no_groups(corpus):
    assert_rows_equal(near_duplicate_groups(corpus([])), [])
    assert_rows_equal(drop_near_duplicates(corpus([])), [])


@pytest.mark.parametrize(
    ("distance", "probe_cost"), [(0, 8), (2, 8), (2, 0.01), (5, 8)]
)
def test_finds_all_pairs_within_hamming_distance(
    spark, monkeypatch, distance, probe_cost
):
    monkeypatch.setattr(hamming, "_PROBE_COST", probe_cost)
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(2)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), n % 4)) for n in range(600)
    )
    unsigned_codes = {rng.choice(centres) ^ mask for mask in flip_masks}
    codes = [code - (code >> 63 << 64) for code in unsigned_codes]
    matches_df = hamming.find_pairs_within_distance(
        create_small_df(spark, zip(codes), "code long"), distance
    )
    pairs = product(codes, codes)
    expected = {
        (a, b) for a, b in pairs if b < a and ((a ^ b) % 2**64).bit_count() <= distance
    }
    assert set(collect_rows(matches_df)) == expected


def test_thresholds_minimize_cost_subject_to_pigeonhole_principle():
    costs = np.random.default_rng(0).random((3, 5, 20)).cumsum(axis=1)
    thresholds, totals = hamming.allocate_thresholds(costs)
    assert (thresholds.sum(axis=0) == 3 - 3 + 1).all()
    valid_allocations = [
        allocation for allocation in product(range(5), repeat=3) if sum(allocation) == 4
    ]
    for code in range(20):
        min_cost = min(
            costs[range(3), allocation, code].sum() for allocation in valid_allocations
        )
        assert totals[code] == pytest.approx(min_cost)
        assert costs[range(3), thresholds[:, code] + 1, code].sum() == pytest.approx(
            min_cost
        )


@pytest.mark.parametrize(
    ("crowds", "probes_by_part"),
    [
        ((0, 0, 0), [1, 1, 1, 0]),
        ((1e6, 0, 1), [0, 22, 1, 0]),
        ((1e6, 1e6, 1e6), [0, 0, 0, 2081]),
    ],
)
def test_probe_plan_skips_parts_with_large_buckets(crowds, probes_by_part):
    parts = [list(range(start, 64, 3)) for start in range(3)]
    plan = hamming.ProbePlan(parts, 2, np.outer(crowds, np.ones(hamming._CELLS)))
    probed_parts = np.concatenate(
        [batch["part"] for batch in plan.probes(np.array([5]))]
    )
    assert np.bincount(probed_parts, minlength=4).tolist() == probes_by_part


def test_correlated_bits_share_a_part_and_part_width_grows_with_corpus_size():
    bit_groups = np.arange(64) % 4
    parts = hamming.group_bits((bit_groups[:, None] == bit_groups) * -0.5, 4)
    assert sorted(parts) == [list(range(start, 64, 4)) for start in range(4)]
    assert [hamming.choose_part_count(n, 2) for n in (10**6, 10**10)] == [3, 2]
