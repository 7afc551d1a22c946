"""Tests for duplicate groups found by LSH banding, checked against all-pairs edit distances."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.texts import EDGE_CASE_ROWS, levenshtein, generate_text
from triplemill.llm import band_pairs, edit_duplicates
from triplemill.llm.edit_distance import bounded_distance, bounded_distances
from triplemill.llm.edit_duplicates import edit_duplicate_groups
from triplemill.llm.edit_fingerprints import MAX_EDITS, sketch_of


def apply_random_edits(text, n_edits, rng):
    """Apply random insertions, substitutions and deletions to the text."""
    for _ in range(n_edits):
        pos, (replacement, n_removed) = rng.randrange(len(text)), rng.choice(
            [("#", 0), ("#", 1), ("", 1)]
        )
        text = text[:pos] + replacement + text[pos + n_removed :]
    return text


def test_verified_pairs_are_grouped_transitively(corpus):
    text, chain = generate_text(400, seed=5), []
    for step in range(6):
        text = f"{text[: step * 300]}##{text[step * 300 + 2 :]}"
        chain.append((30 - step, text))
    distant_text = text[:-40] + "#" * 40
    rows = [
        *chain,
        (40, distant_text),
        (41, None),
        (42, ""),
        (42, ""),
        (None, generate_text(50, seed=6)),
    ]
    groups_df = edit_duplicate_groups(corpus(rows), max_edits=2).select(
        "doc_id", "class_id"
    )
    expected = [(40, 40), (41, 41), (42, 41), (42, 41), (None, None)]
    assert_rows_equal(groups_df, [(i, 25) for i, _ in chain] + expected)
    assert_rows_equal(edit_duplicate_groups(corpus([])), [])


def test_high_recall_at_max_edits_without_false_positives(corpus):
    rng = random.Random(0)
    texts = [generate_text(rng.randint(100, 600), seed) for seed in range(60)]
    texts += [apply_random_edits(text, MAX_EDITS, rng) for text in texts]
    pairs = list(combinations(range(len(texts)), 2))
    expected = {
        (a, b) for a, b in pairs if bounded_distance(texts[a], texts[b], MAX_EDITS)
    }
    groups_df = edit_duplicate_groups(corpus(list(enumerate(texts))))
    group_by_doc_id = dict(collect_rows(groups_df.drop("fingerprint")))
    actual = {(a, b) for a, b in pairs if group_by_doc_id[a] == group_by_doc_id[b]}
    assert actual <= expected and len(actual) >= 0.9 * len(expected) > 0


def test_large_buckets_avoid_all_pairs_comparison(corpus, monkeypatch):
    original_verify = edit_duplicates._verified
    pair_counts = []

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(edit_duplicates, "_verified", verify_spy)
    rng = random.Random(0)
    base_text = generate_text(300, seed=5000)
    passage = generate_text(150, seed=5001)
    near_duplicates = [
        (1000 + i, apply_random_edits(base_text, 3, rng)) for i in range(1000)
    ]
    shared_prefix_rows = [
        (2000 + i, f"{passage} {generate_text(200, seed=i)[:700]}") for i in range(1000)
    ]
    groups_df = edit_duplicate_groups(
        corpus(near_duplicates + shared_prefix_rows + EDGE_CASE_ROWS)
    ).drop("fingerprint")
    expected_others = [
        (i, i if text else 1) for i, text in shared_prefix_rows + EDGE_CASE_ROWS
    ]
    assert_rows_equal(
        groups_df, [(i, 1000) for i, _ in near_duplicates] + expected_others
    )
    assert sum(pair_counts) < 10 * len(near_duplicates + shared_prefix_rows)


def test_sparse_bucket_is_grouped_exactly_without_materializing_all_pairs(
    corpus, monkeypatch
):
    def sketch_with_shared_band(column):
        bands = F.expr(
            f"transform(sequence(0, 23), n -> if(n = 5, 77, xxhash64(n, {column})))"
        )
        return sketch_of(column).withField("bands", bands)

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    original_verify = edit_duplicates._verified
    pair_counts = []
    rng = random.Random(0)
    monkeypatch.setattr(edit_duplicates, "sketch_of", sketch_with_shared_band)
    monkeypatch.setattr(edit_duplicates, "_verified", verify_spy)
    # Synthetic permutations of the same letters, so character counts cannot distinguish them.
    texts = ["".join(rng.sample("abcdefgh" * 12, 96)) for _ in range(150)]
    texts += [text[:-3] + "###" for text in texts]
    groups_df = edit_duplicate_groups(corpus(list(enumerate(texts)))).drop(
        "fingerprint"
    )
    assert_rows_equal(groups_df, [(i, i % 150) for i in range(300)])
    assert sum(pair_counts) < 2 * len(texts)


@pytest.mark.parametrize("members_per_slot", [7, 512])
def test_finds_all_matches_in_large_bucket(
    corpus, monkeypatch, settings, members_per_slot
):
    def sketch_with_shared_band(column):
        bands = F.expr(
            f"transform(sequence(0, 23), n -> if(n = 5, 77, xxhash64(n, {column})))"
        )
        return sketch_of(column).withField("bands", bands)

    monkeypatch.setattr(edit_duplicates, "sketch_of", sketch_with_shared_band)
    monkeypatch.setattr(band_pairs, "MEMBERS_PER_SLOT", members_per_slot)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "25"})
    texts = [generate_text(200, seed)[: 600 + 3 * seed] for seed in range(60)]
    texts += [text + "#" * MAX_EDITS for text in texts]
    groups_df = edit_duplicate_groups(corpus(list(enumerate(texts)))).drop(
        "fingerprint"
    )
    assert_rows_equal(groups_df, [(i, i % 60) for i in range(120)])


def test_verifying_many_partitions_in_one_task_does_not_exhaust_memory(
    corpus, monkeypatch, settings
):
    def sketch_with_first_word_band(column):
        band = f"if(n = 5, xxhash64(substring_index({column}, ' ', 1)), xxhash64(n, {column}))"
        bands = F.expr(f"transform(sequence(0, 23), n -> {band})")
        return sketch_of(column).withField("bands", bands)

    monkeypatch.setattr(edit_duplicates, "sketch_of", sketch_with_first_word_band)
    settings({"spark.sql.shuffle.partitions": "200"})
    # Two-document buckets populate every partition. The same task then sorts a large bucket.
    texts = [f"{max(seed, 20)} {generate_text(60, seed)}" for seed in range(700)]
    texts += [text + "#" for text in texts]
    groups_df = edit_duplicate_groups(corpus(list(enumerate(texts)))).drop(
        "fingerprint"
    )
    assert_rows_equal(groups_df, [(i, i % 700) for i in range(1400)])


@pytest.mark.parametrize("bound", [0, 1, 4, 7])
def test_batched_distances_match_levenshtein(bound):
    rng = random.Random(bound)
    texts = ["".join(rng.choices("a é🙂", k=rng.randrange(12))) for _ in range(50)]
    texts += [
        "",
        *(
            apply_random_edits(generate_text(60, seed=1), n_edits, rng)
            for n_edits in range(5)
        ),
    ]
    left, right = np.indices([len(texts)] * 2).reshape(2, -1)
    expected = [
        min(levenshtein(texts[a], texts[b]), bound + 1) for a, b in zip(left, right)
    ]
    assert bounded_distances(texts, left, right, bound).tolist() == expected
