"""Tests for bounded edit distance, the edit-distance embedding and LSH banding."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_rows_equal
from tests.llm.texts import EDGE_CASE_ROWS, levenshtein, generate_text
from triplemill.llm import edit_fingerprints as prints
from triplemill.llm.arrays import hash_longs
from triplemill.llm.edit_distance import bounded_distance


@settings(max_examples=2000, deadline=None)
@given(st.text("abé", max_size=12), st.text("abé", max_size=12), st.integers(0, 8))
def test_bounded_distance_matches_levenshtein(left, right, bound):
    distance = levenshtein(left, right)
    assert bounded_distance(left, right, bound) == (
        distance if distance <= bound else None
    )


def reference_fingerprint(text):
    """Fingerprint the text with one coin flip per output position; a repeat of 1 advances the walk."""
    symbols = [*prints.text_to_symbols(text)]
    samples = []
    (positions,) = prints.sampled_positions(np.array([len(text)]))
    for repeats, sample_positions in zip(prints.build_repeat_table(), positions):
        input_pos, output = 0, []
        for output_pos in range(2 * len(text) + 1):
            output.append(symbols[input_pos] if input_pos < len(text) else 0)
            input_pos += repeats[output[-1], output_pos % repeats.shape[1]] == 1
        samples += (
            hash_longs(sample_positions << 8 | np.array(output)[sample_positions])
            & 0xFF
        ).tolist()
    return samples


@pytest.mark.parametrize("min_abreast", [1, 3, 100])
def test_batched_fingerprints_match_reference(monkeypatch, min_abreast):
    monkeypatch.setattr(prints, "_MIN_ABREAST", min_abreast)
    texts = [
        "",
        "a",
        "sixteen letters.",
        generate_text(400, seed=1),
        "漢字 🙂" * 9,
        generate_text(30, seed=2),
    ]
    assert prints.fingerprint_texts(texts).tolist() == list(
        map(reference_fingerprint, texts)
    )


def test_similarity_decreases_with_edits_and_near_duplicates_are_verified(corpus):
    text = generate_text(500, seed=1)
    other = generate_text(500, seed=2)
    others = [
        text,
        f"X{text[:900]}{text[902:]}",
        text[:1400] + other[1400:],
        other,
        None,
    ]
    rows = [(1, text, others), (2, None, None), (3, None, [""])]
    comparisons_df = prints.compare_texts(
        corpus(rows, "doc_id long, text string, others array<string>")
    )
    first, second, third = comparisons_df.orderBy("doc_id").collect()
    same, near, half, unrelated, empty = (
        comparison.likeness for comparison in first.comparisons
    )
    assert 1 == same > near > 0.7 > half > 0.35 and unrelated < 0.2 and empty < 0.05
    assert [comparison.edits for comparison in first.comparisons] == [
        0,
        3,
        None,
        None,
        None,
    ]
    assert second.comparisons == [] and third.comparisons == [
        (second.fingerprint, 1, 0)
    ]


def test_random_walks_mostly_resynchronize_so_near_duplicates_share_a_band():
    texts = [generate_text(500, seed) for seed in range(200)]
    edited = [f"X{text[:900]}{text[902:]}" for text in texts]
    is_equal = prints.fingerprint_texts(texts) == prints.fingerprint_texts(edited)
    assert is_equal.mean() > 0.9
    assert (
        (prints.embed_texts(texts)[1] == prints.embed_texts(edited)[1])
        .any(axis=1)
        .all()
    )


def test_document_fingerprints_match_text_fingerprints_for_edge_cases(corpus):
    expected = [
        (i, prints.fingerprint_texts([t or ""]).tobytes().hex())
        for i, t in EDGE_CASE_ROWS
    ]
    assert_rows_equal(prints.fingerprint_documents(corpus(EDGE_CASE_ROWS)), expected)
    assert_rows_equal(prints.fingerprint_documents(corpus([])), [])
