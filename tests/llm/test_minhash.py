"""Tests for HyperMinHash sketches and grouping, against exact Jaccard similarity on synthetic text."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.building import read_table
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.texts import EDGE_CASE_ROWS, generate_text
from triplemill.llm import minhash, queries
from triplemill.llm.bucket_linking import ConnectedComponents
from triplemill.llm.hyperminhash import Sketcher, shingle_sets


def reference_shingles(text, shingle_size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def reference_groups(rows, shingle_size):
    """Group rows by exact Jaccard similarity, comparing every pair that shares a shingle."""
    row_shingles = [reference_shingles(text, shingle_size) for _, text in rows]
    inverted_index = defaultdict(list)
    groups = [{i} for i in range(len(rows))]
    for i, shingles in enumerate(row_shingles):
        for j, overlap in Counter(
            j for shingle in shingles for j in inverted_index[shingle]
        ).items():
            is_match = 100 * overlap >= 80 * (
                len(shingles) + len(row_shingles[j]) - overlap
            )
            if is_match and groups[i] is not groups[j]:
                groups[j] |= groups[i]
                for member in groups[i]:
                    groups[member] = groups[j]
        for shingle in shingles:
            inverted_index[shingle].append(i)
    for (doc_id, _), shingles, group in zip(rows, row_shingles, groups):
        min_id = min({rows[member][0] for member in group} - {None}, default=None)
        yield doc_id, len(shingles), min_id, doc_id == min_id


def apply_word_edits(text, n_edits, seed):
    words = text.split()
    for pos in random.Random(seed).sample(range(len(words)), n_edits):
        words[pos] = f"edit{seed}x{pos}"
    return " ".join(words)


def numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs in each subsequent verification call."""

    def confirm_spy(pairs_df, **kwargs):
        pair_counts.append(pairs_df.count())
        return original_confirm(pairs_df, **kwargs)

    pair_counts = []
    original_confirm = minhash._confirm
    monkeypatch.setattr(minhash, "_confirm", confirm_spy)
    return pair_counts


def test_register_stores_leading_zeros_and_mantissa_of_min_hash():
    shingles, bounds = shingle_sets(pa.array([generate_text(20, seed=1)]), 2)
    expected = [0] * 16
    for bits in sorted((f"{shingle:064b}" for shingle in shingles), reverse=True):
        zeros, _, rest = bits[4:].partition("1")
        expected[int(bits[:4], 2)] = (len(zeros) + 1) << 6 | int(rest[:6], 2)
    assert 0 in expected and Sketcher(4, 6).registers(shingles, bounds).tolist() == [
        expected
    ]


@pytest.mark.parametrize(
    ("shift", "similarity"), [(9000, 0.0), (3000, 0.5), (1000, 0.8)]
)
def test_similarity_estimate_corrects_for_register_collisions(shift, similarity):
    starts = [20_000 * pair + offset for pair in range(8) for offset in (0, shift)]
    shingles, bounds = shingle_sets(
        pa.array(numbered_words(n, n + 9000) for n in starts), 1
    )
    coarse_sketcher = Sketcher(bucket_bits=10, mantissa_bits=0)
    sizes = np.full(8, 9000)
    left, right = (
        coarse_sketcher.registers(shingles, bounds).reshape(8, 2, -1).swapaxes(0, 1)
    )
    assert np.mean(left == right) > similarity + 0.15 * (1 - similarity)
    estimates, _ = coarse_sketcher.similarities(left, right, sizes, sizes)
    assert estimates.mean() == pytest.approx(similarity, abs=0.04)


@pytest.mark.parametrize("size", [5, 40, 300, 3000])
def test_pairs_at_threshold_share_a_band_and_unrelated_pairs_do_not(size):
    ranges = [
        (size * pair, size * pair + n)
        for pair in range(200)
        for n in (size, size * 4 // 5)
    ]
    texts = pa.array(numbered_words(*span) for span in ranges)
    sketcher = Sketcher()
    registers = sketcher.registers(*shingle_sets(texts, 1))
    keys = sketcher.band_keys(registers, *sketcher.banding(0.8, minhash.MAX_MISS))
    assert (keys[::2] == keys[1::2]).any(axis=1).all() and not (
        keys[2:] == keys[:-2]
    ).any()


def test_groups_match_reference_for_edge_cases_and_exact_threshold(
    corpus, either_join, monkeypatch
):
    monkeypatch.setattr(minhash, "TILE_BYTES", 300_000)
    chain = [
        (100 + step, numbered_words(5 * step, 5 * step + 49)) for step in range(12)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *chain,
        (200, numbered_words(61, 110)),
        (20, "two\twords"),
        (21, "É"),
        (22, "é"),
        (23, apply_word_edits(generate_text(70_000, seed=1), 500, seed=2)),
        (24, "A TEXT without any id"),
    ]
    expected = list(reference_groups(rows, 5))
    assert (111, 45, 100, False) in expected and (200, 45, 200, True) in expected
    assert_rows_equal(minhash.similar_groups(corpus(rows)), expected)


def test_finds_all_matches_in_large_buckets_without_all_pairs_comparison(
    corpus, compared
):
    base_text = generate_text(120, seed=3)
    passage = generate_text(100, seed=4)
    near_duplicates = [apply_word_edits(base_text, 1 + n % 4, n) for n in range(600)]
    shared_prefix_texts = [
        f"{passage} {generate_text(18 + n % 9, seed=n + 10)}" for n in range(600)
    ]
    extended_texts = [f"{text} and a little more" for text in shared_prefix_texts[::50]]
    rows = list(
        enumerate(
            [
                base_text,
                *near_duplicates,
                *shared_prefix_texts,
                *extended_texts,
                *[generate_text(50, seed=5)] * 600,
            ]
        )
    )
    assert_rows_equal(
        minhash.similar_groups(corpus(rows), 4), reference_groups(rows, 4)
    )
    assert sum(compared) < 10 * len(rows)


def test_pivots_find_all_edges_in_sparsely_connected_bucket(spark):
    members_df = spark.range(300).selectExpr(
        "7 AS key", "id", "1 AS size", "1 AS reach"
    )
    components = ConnectedComponents(
        spark, lambda pairs_df: pairs_df.where("b < 200 AND a = 0 OR b - a = 97")
    )
    components.settle(components.open_buckets(members_df))
    assert components.label(spark.range(300)).select("group").distinct().count() == 1


def test_drop_near_duplicates_keeps_one_row_per_group_with_all_columns(corpus):
    text = generate_text(200, seed=6)
    retained_rows = [(1, text), (4, None), (5, "")]
    rows = [*retained_rows, (2, text), (None, apply_word_edits(text, 1, seed=1))]
    assert_rows_equal(
        minhash.drop_near_duplicates(corpus(rows)), collect_rows(corpus(retained_rows))
    )


def test_empty_corpus_has_no_groups(corpus):
    assert_rows_equal(minhash.similar_groups(corpus([])), [])


def test_sample_document_groups_match_reference(spark, medium_tables):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table(medium_tables, "documents")
    ]
    assert_rows_equal(
        queries.minhash_groups(spark, medium_tables), reference_groups(rows, 4)
    )
