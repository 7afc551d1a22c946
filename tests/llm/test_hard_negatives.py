"""Tests for hard-negative mining and 1-bit quantization, against brute force on synthetic vectors."""

import math

import numpy as np
import pytest

from tests.comparing import assert_rows_equal
from triplemill.llm import hard_negatives
from triplemill.llm.bit_codes import Quantizer
from triplemill.llm.hard_negatives import index_embeddings, mine_hard_negatives

EMBEDDINGS_SCHEMA = "vec_id long, label int, embedding array<double>"


def reference_negatives(rows, is_anchor):
    items = {
        (i, label, tuple(math.floor(256 * x) for x in vector))
        for i, label, vector in rows
    }
    for anchor, anchor_label, query in filter(lambda item: is_anchor(item[0]), items):
        scored = sorted(
            (-int(np.dot(query, v)), i, label) for i, label, v in items if i != anchor
        )
        for positive_score, positive, _ in [
            row for row in scored if row[2] == anchor_label
        ][:5]:
            candidates = [
                r
                for r in scored
                if r[2] != anchor_label
                and -80 * positive_score <= -100 * r[0] <= -100 * positive_score
            ]
            for rank, (score, negative, _) in enumerate(candidates[:5], start=1):
                yield anchor, positive, rank, negative, -positive_score, -score


@pytest.mark.parametrize(
    ("dimension", "n_codes"), [(1, 1), (3, 4), (64, 1), (64, 4), (200, 9)]
)
def test_intervals_contain_exact_inner_product(dimension, n_codes):
    rng = np.random.default_rng(dimension)
    vectors = np.vstack(
        [
            rng.integers(-99, 99, (300, dimension)),
            rng.integers(0, 10**8, (20, dimension)),
            np.eye(dimension, dtype=int),
            np.zeros((1, dimension), int),
        ]
    )
    quantizer = Quantizer(dimension, n_codes)
    codes = quantizer.encode(vectors)
    for query, probe in zip(vectors, quantizer.probes(vectors)):
        lower, upper = probe.intervals(codes)
        assert np.all((lower <= vectors @ query) & (vectors @ query <= upper))


def test_intervals_prune_most_rows_before_scoring():
    vectors = np.random.default_rng(0).normal(0, 32, (20_000, 64)).astype(int)
    quantizer = Quantizer(64)
    (probe,) = quantizer.probes(vectors[:1])
    tenth_best = np.sort(vectors @ vectors[0])[-10]
    assert np.mean(probe.intervals(quantizer.encode(vectors))[1] >= tenth_best) < 0.1


@pytest.mark.parametrize("entries_per_tile", [1 << 20, 150])
def test_mining_matches_brute_force(corpus, monkeypatch, entries_per_tile):
    monkeypatch.setattr(hard_negatives, "ROW_ENTRIES_PER_TILE", 8 * entries_per_tile)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ENTRIES_PER_TILE", entries_per_tile)
    rng = np.random.default_rng(5)
    # Using few distinct values produces many ties, and a third of the rows share one vector.
    vectors = rng.integers(-3, 4, (600, 6)) / 100
    vectors[::3] = vectors[0]
    rows = [
        (i, int(rng.integers(4)), vector) for i, vector in enumerate(vectors.tolist())
    ]
    embeddings_df = corpus(rows, EMBEDDINGS_SCHEMA)
    expected = list(reference_negatives(rows, lambda i: i % 10 == 0))
    assert len(expected) > 1000
    negatives_df = mine_hard_negatives(
        index_embeddings(embeddings_df), embeddings_df.where("vec_id % 10 = 0")
    )
    assert_rows_equal(negatives_df, expected)


def test_handles_edge_cases_and_skips_invalid_rows(corpus):
    valid_rows = [
        *[(1, 0, [1.0, 0.0])] * 2,
        (1, 1, [0.9, 0.1]),
        (2, 0, [0.625, 0.0]),
        (3, 1, [0.5, 0.0]),
        (4, 1, [0.625, 0.5]),
        (5, 1, [0.4999, 0.0]),
        (6, 0, [-1.0, 0.0]),
        (7, 0, [0.0, 0.0]),
        (-(2**63), 2, [0.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None],
        [math.nan, 0.0],
        [math.inf, 0.0],
        [1e30, 0.0],
    ]
    invalid_rows = [
        (None, 1, [0.6, 0.0]),
        (8, None, [0.6, 0.0]),
        *((9, 1, v) for v in invalid_vectors),
    ]
    embeddings_df = corpus(valid_rows + invalid_rows, EMBEDDINGS_SCHEMA)
    expected = list(reference_negatives(valid_rows, lambda i: True))
    assert {(1, 2, 1, 4, 40960, 40960), (1, 2, 2, 3, 40960, 32768)} < set(expected)
    assert_rows_equal(
        mine_hard_negatives(index_embeddings(embeddings_df), embeddings_df), expected
    )


def test_empty_index_or_anchors_return_no_negatives(corpus):
    empty_df = corpus([], EMBEDDINGS_SCHEMA)
    embeddings_df = corpus([(1, 0, [1.0])], EMBEDDINGS_SCHEMA)
    assert_rows_equal(
        mine_hard_negatives(index_embeddings(empty_df), embeddings_df), []
    )
    assert_rows_equal(
        mine_hard_negatives(index_embeddings(embeddings_df), empty_df), []
    )
