"""Tests for the cutting-stock solver and sequence packing."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import groupby, product

import numpy as np
import pytest

from tests.building import read_table
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.test_tokens import reference_tokenizer
from tests.llm.texts import EDGE_CASE_ROWS, ids_of, generate_text
from triplemill.llm import cutting_stock, queries
from triplemill.llm.packing import (
    assemble_sequences,
    split_into_chunks,
    pack_documents,
    assign_chunks_to_sequences,
)
from triplemill.llm.tokenizing import resolve_vocabulary_path
from triplemill.sizing import create_small_df

TOKENIZER_FILE = "byte_bpe_50k.json"


def test_column_generation_improves_on_greedy_basis():
    demand = np.zeros(10, np.int64)
    demand[[2, 3]] = 2_000_000, 1_000_000
    assert (
        cutting_stock._greedy_basis(np.array([3, 4]), demand[[2, 3]] * 1.0, 10)[1].sum()
        > 1.16e6
    )
    assert cutting_stock.plan_bins(demand) == {((3, 2), (4, 1)): 1_000_000}


@pytest.mark.parametrize("seed", range(8))
def test_plan_is_near_optimal_for_perfectly_packable_items(seed):
    rng = random.Random(seed)
    demand = np.zeros(64, np.int64)
    n_bins = 0
    for _ in range(12):
        repeats = rng.randrange(10**5, 10**6)
        np.add.at(
            demand, np.diff([0, *sorted(rng.sample(range(10, 54), 2)), 64]) - 1, repeats
        )
        n_bins += repeats
    plan = cutting_stock.plan_bins(demand)
    packed_counts = np.zeros(64, np.int64)
    for pattern, repeats in plan.items():
        assert sum(size * count for size, count in pattern) <= 64
        for size, count in pattern:
            packed_counts[size - 1] += count * repeats
    assert (packed_counts == demand).all() and sum(plan.values()) <= n_bins * 1.0002


@pytest.mark.parametrize("capacity", [100, 1024])
def test_every_token_is_packed_once_without_gaps(corpus, capacity):
    rows = EDGE_CASE_ROWS + [
        (100 + i, generate_text(i * 7 % 500, seed=i)) for i in range(200)
    ]
    chunks_df = split_into_chunks(
        corpus(rows), resolve_vocabulary_path(TOKENIZER_FILE), 0, capacity
    )
    assigned_df = assign_chunks_to_sequences(chunks_df, capacity).cache()

    tokenizer = reference_tokenizer(TOKENIZER_FILE)
    expected = Counter()
    for doc_id, text in rows:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0)
        starts = range(0, len(ids), capacity)
        expected.update(
            (doc_id, start, len(ids), ids[start : start + capacity]) for start in starts
        )
    chunks = assigned_df.orderBy("sequence_id", "offset").collect()
    assert (
        Counter((c.doc_id, c.start, c.doc_tokens, (*ids_of(c.ids),)) for c in chunks)
        == expected
    )

    sequences = (
        assemble_sequences(assigned_df, 7, capacity).orderBy("sequence_id").collect()
    )
    for sequence_id, sequence_chunks in groupby(
        chunks, lambda chunk: chunk.sequence_id
    ):
        token_ids = []
        for chunk in sequence_chunks:
            assert (chunk.offset, chunk.length) == (
                len(token_ids),
                len(ids_of(chunk.ids)),
            )
            token_ids += ids_of(chunk.ids)
        assert sequences[sequence_id].n_tokens == len(token_ids) <= capacity
        assert ids_of(sequences[sequence_id].ids) == token_ids + [7] * (
            capacity - len(token_ids)
        )
    assert sum(chunk.length for chunk in chunks) > 0.99 * capacity * len(sequences)
    assigned_df.unpersist()


def test_assignment_of_tied_chunks_is_independent_of_partitioning(spark):
    rows = [(i, 300 + i % 2, i, "stale") for i in range(50)]
    chunks_df = create_small_df(
        spark, rows, "doc_id long, length long, rank int, sequence_id string"
    )
    assert_rows_equal(
        assign_chunks_to_sequences(chunks_df.repartition(5)),
        collect_rows(assign_chunks_to_sequences(chunks_df.coalesce(1))),
    )


def test_empty_corpus_has_no_sequences(corpus):
    assigned_df = assign_chunks_to_sequences(
        split_into_chunks(corpus([]), resolve_vocabulary_path(TOKENIZER_FILE), 0)
    )
    assert_rows_equal(assemble_sequences(assigned_df, 0), [])


@pytest.mark.parametrize("length", [None, 0, 1025])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="length from 1 to 1024"):
        assign_chunks_to_sequences(create_small_df(spark, [(length,)], "length long"))


def test_initial_basis_is_inverted_without_factorization(monkeypatch):
    monkeypatch.delattr(np.linalg, "inv")
    sizes = np.arange(1, 61)
    demand = np.random.default_rng(0).uniform(1, 99, 60)
    basis, _, inverse = cutting_stock._greedy_basis(sizes, demand, 64)
    assert np.allclose(inverse @ basis.T, np.eye(60))


def validate_and_measure_padding(layout_df, rows):
    """Assert that every token is packed exactly once without gaps, and return the padding ratio."""
    chunks = defaultdict(list)
    sequence_lengths = Counter()
    for chunk in sorted(layout_df.collect(), key=lambda chunk: chunk.offset):
        assert chunk.length > 0 and chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
        chunks[chunk.doc_id, chunk.doc_tokens, chunk.start].append(chunk)
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= 1024
    )

    tokenizer = reference_tokenizer(TOKENIZER_FILE)
    for doc_id, text in rows:
        ids, start = np.array([*tokenizer.encode(text or "").ids, 0], "<u4"), 0
        while start < len(ids):
            candidates = chunks[doc_id, len(ids), start]
            chunk = next(
                c
                for c in candidates
                if c.ids_crc32 == zlib.crc32(ids[start : start + c.length])
            )
            candidates.remove(chunk)
            start += chunk.length
        assert start == len(ids)
    assert not any(chunks.values())
    return 1 - sequence_lengths.total() / (1024 * len(sequence_lengths))


def generate_token_text(n_tokens, seed):
    """Generate text with one token per word, totaling `n_tokens` including the EOS token."""
    words = random.Random(seed).choices([" the", " of", " and", " to"], k=n_tokens - 1)
    return "".join(words)


@pytest.mark.parametrize("n_tokens", [5, 13, 513, 600])
def test_padding_is_low_when_uniform_length_does_not_divide_capacity(corpus, n_tokens):
    rows = [(i, generate_token_text(n_tokens, i)) for i in range(110_000 // n_tokens)]
    assert (
        validate_and_measure_padding(queries.build_packing_layout(corpus(rows)), rows)
        < 0.02
    )


def test_split_chunks_of_edge_case_rows_have_correct_token_ids(corpus, either_join):
    rows = EDGE_CASE_ROWS + [
        ([None, 7][i % 2], generate_token_text(600, i % 6)) for i in range(60)
    ]
    packed_df = pack_documents(corpus(rows), resolve_vocabulary_path(TOKENIZER_FILE), 0)
    assert (
        validate_and_measure_padding(
            packed_df.selectExpr("*", "crc32(ids) AS ids_crc32"), rows
        )
        < 0.01
    )


def test_sample_documents_are_packed_without_token_loss(spark, small_tables):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table(small_tables, "documents")
    ]
    assert (
        validate_and_measure_padding(queries.packed_pieces(spark, small_tables), rows)
        < 0.02
    )


@pytest.mark.parametrize("seed", range(20))
def test_plan_is_within_one_bin_of_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    sizes = rng.choice(np.arange(3, 14), 4, replace=False)
    demand = np.zeros(20, np.int64)
    demand[sizes - 1] = rng.integers(1, 6, 4)
    patterns = [
        counts for counts in product(range(6), repeat=4) if 0 < sizes @ counts <= 20
    ]

    @cache
    def count_min_bins(remaining):
        residuals = (
            tuple(n - used for n, used in zip(remaining, counts)) for counts in patterns
        )
        return min(
            (
                1 + count_min_bins(residual)
                for residual in residuals
                if min(residual) >= 0
            ),
            default=0,
        )

    n_bins = sum(cutting_stock.plan_bins(demand).values())
    assert 0 <= n_bins - count_min_bins(tuple(demand[sizes - 1].tolist())) <= 1


def test_logs_optimality_gap_when_work_budget_is_exhausted(monkeypatch, caplog):
    monkeypatch.setattr(cutting_stock, "_PIVOT_WORK", 0)
    cutting_stock.plan_bins(np.array([0, 0, 1200, 600, 0, 0, 0, 0, 0, 0]))
    assert "ended at 700 bins; 600 may be enough" in caplog.text
