"""Tests for line deduplication, against a reference that compares each line with all earlier ones."""

import random

import pytest

from tests.comparing import assert_rows_equal
from tests.llm.texts import EDGE_CASE_ROWS, levenshtein, generate_text
from triplemill.llm import line_dedup
from triplemill.llm.line_dedup import deduplicate_lines, remove_repeated_lines


def reference_dedup(rows, max_edits, min_chars):
    seen = set()
    for doc_id, text in sorted(rows):
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            candidates = (
                other for other in seen if min(len(other), len(line)) >= min_chars
            )
            if line not in seen and all(
                levenshtein(line, other) > max_edits for other in candidates
            ):
                retained_lines.append(line)
            if line.strip():
                seen.add(line)
        yield doc_id, "\n".join(retained_lines), len(lines)


@pytest.mark.parametrize(("max_edits", "min_chars"), [(0, 1), (1, 1), (1, 8), (2, 1)])
def test_removes_line_iff_earlier_line_is_within_max_edits(
    corpus, max_edits, min_chars
):
    rng = random.Random(max_edits)

    def generate_line():
        return "".join(rng.choices("ab🙂", k=rng.randint(0, 7 + 3 * max_edits)))

    rows = [
        (i * 37 % 101, "\n".join(generate_line() for _ in range(4))) for i in range(80)
    ]
    deduplicated_df = deduplicate_lines(corpus(rows), max_edits, min_chars).drop(
        "removed_lines"
    )
    assert_rows_equal(deduplicated_df, reference_dedup(rows, max_edits, min_chars))


def test_edge_case_rows_without_duplicates_are_unchanged(corpus):
    assert_rows_equal(
        deduplicate_lines(corpus(EDGE_CASE_ROWS)).select("doc_id", "text"),
        EDGE_CASE_ROWS,
    )
    assert_rows_equal(remove_repeated_lines(corpus([])), [])


def test_drops_emptied_documents_and_recomputes_length_of_shortened_ones(corpus):
    long_line = generate_text(9000, seed=4)
    footer = "All rights reserved."
    rows = [
        (1, f"{long_line}\n\n{footer}", None),
        (2, f"{long_line[:30_000]}#{long_line[30_000:]}\n\nown line\n{footer}\r", 0),
        (3, f"{footer}\n \n{footer}", 0),
        (4, None, 5),
        (5, "\n".join(["the same line again"] * 50_000), 0),
    ]
    docs_df = corpus(rows, "doc_id long, text string, n_chars int")
    deduplicated_df = remove_repeated_lines(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [rows[0], (2, "\nown line", 9), rows[3], (5, "the same line again", 19)]
    assert_rows_equal(deduplicated_df.select("doc_id", "text", "n_chars"), expected)


def test_lines_that_only_share_a_template_emit_no_variants(corpus, monkeypatch):
    original_near_repeats = line_dedup._near_repeats
    candidate_counts = []

    def near_repeats_spy(candidates_df, max_edits):
        candidate_counts.append(candidates_df.count())
        return original_near_repeats(candidates_df, max_edits)

    monkeypatch.setattr(line_dedup, "_near_repeats", near_repeats_spy)
    template = "This page was last changed by an editor who noted that"
    rows = [(i, f"{template} {generate_text(20, seed=i)[:45]}") for i in range(3000)]
    rows.append((3000, f"{rows[5][1][:70]}#{rows[5][1][70:]}"))
    assert_rows_equal(
        deduplicate_lines(corpus(rows)).where("text = ''").select("doc_id"), [(3000,)]
    )
    assert candidate_counts == [2]
