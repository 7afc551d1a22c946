"""Tests for text statistics, the Kneser-Ney model (against a reference) and perplexity thresholds."""

import math
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import read_table
from tests.comparing import assert_rows_equal
from tests.llm.texts import EDGE_CASE_ROWS, generate_text
from triplemill.llm.kneser_ney import text_log_probabilities, train_language_model
from triplemill.llm.quality import COUNT_COLUMNS, compute_text_stats, evaluate_quality
from triplemill.llm.queries import quality_verdicts
from triplemill.sizing import create_small_df

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_counts(text):
    words = re.findall(WORD_PATTERN, text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("a#é\u00a0 \n\x0b") | st.text("a \n"), min_size=1, max_size=4))
def test_text_stats_match_reference(texts):
    counts = compute_text_stats(pa.array(texts))
    assert list(zip(*(counts[name] for name in COUNT_COLUMNS))) == list(
        map(reference_counts, texts)
    )


def ngrams(text, order):
    data = b"\xfe" * (order - 1) + text.encode() + b"\xff"
    return [data[i : i + order] for i in range(len(data) - order + 1)]


def reference_model(texts, order):
    """Build a textbook recursive Kneser-Ney model, pruning singletons of order 3 and above."""
    counts = Counter(gram for text in texts for gram in ngrams(text, order))
    discounted = {}
    totals = Counter()
    discounted_totals = Counter()
    for n in range(order, 0, -1):
        count_of_counts = Counter(counts.values())
        discounts = {}
        for k in (1, 2, 3):
            denominator = (
                count_of_counts[1] + 2 * count_of_counts[2]
            ) * count_of_counts[k]
            estimate = (
                k - (k + 1) * count_of_counts[1] * count_of_counts[k + 1] / denominator
                if denominator
                else 0
            )
            discounts[k] = estimate if 0 < estimate < k else k / 2
        for gram, count in counts.items():
            discounted[gram] = (
                0 if count == 1 and n >= 3 else count - discounts[min(count, 3)]
            )
            totals[gram[:-1]] += count
            discounted_totals[gram[:-1]] += discounted[gram]
        counts = Counter(gram[1:] for gram in counts)

    def probability(gram):
        lower_order_prob = probability(gram[1:]) if len(gram) > 1 else 1 / 256
        total = totals[gram[:-1]]
        return (
            (
                discounted.get(gram, 0)
                + (total - discounted_totals[gram[:-1]]) * lower_order_prob
            )
            / total
            if total
            else lower_order_prob
        )

    return probability


@pytest.mark.parametrize(
    ("order", "shard_entries", "broadcast"), [(5, 500, 300), (3, 10**6, 0)]
)
def test_log_probabilities_match_reference_model(
    spark, order, shard_entries, broadcast
):
    train_rows = [("a", generate_text(200, seed)) for seed in range(5)] + [
        ("b", "été " * 9),
        ("b", ""),
    ]
    eval_rows = [
        *train_rows,
        ("a", "unseen 漢字"),
        ("b", generate_text(20, seed=9)),
        ("unknown", "text"),
    ]
    texts_by_language = defaultdict(list)
    for lang, text in train_rows:
        texts_by_language[lang].append(text)
    reference_models = {
        lang: reference_model(texts_by_language[lang], order)
        for lang in dict(eval_rows)
    }
    context = b"ba ke"[1 - order :]
    assert sum(
        reference_models["a"](context + bytes([b])) for b in range(256)
    ) == pytest.approx(1)

    schema = "lang string, text string"
    model = train_language_model(
        create_small_df(spark, train_rows, schema), order, shard_entries
    )
    assert all(shard.hashes == sorted(shard.hashes) for shard in model.shards.collect())
    expected = [
        (lang, sum(math.log(reference_models[lang](g)) for g in ngrams(text, order)))
        for lang, text in eval_rows
    ]
    scored_df = text_log_probabilities(
        create_small_df(spark, eval_rows, schema), model, broadcast
    )
    assert_rows_equal(scored_df, expected)


def test_rejects_documents_outside_per_language_perplexity_range(corpus, either_join):
    rng = random.Random(0)

    def generate_noise():
        return " ".join("".join(rng.choices("qwxyzjkv", k=9)) for _ in range(200))

    low_perplexity_text = " ".join(
        rng.choices("ba ke mi no pu ra se ti vo la".split(), k=200)
    )
    rows = [(100 + i, generate_text(200, seed=i), "a", True) for i in range(30)]
    rows += [(200 + i, generate_noise(), "b", True) for i in range(15)]
    rows += [
        (300, generate_noise(), "a", False),
        (301, low_perplexity_text, "a", False),
        (302, generate_noise(), "rare", True),
    ]
    rows += [
        (303, "ba ke mi " * 40, "a", False),
        (304, generate_text(49, seed=1), "a", False),
    ]
    rows += [(i, text, None, i == -(2**62)) for i, text in EDGE_CASE_ROWS]
    docs_df = corpus([row[:3] for row in rows], "doc_id long, text string, lang string")
    quality_df = evaluate_quality(docs_df)
    assert_rows_equal(
        quality_df.select("doc_id", "kept"), [(row[0], row[3]) for row in rows]
    )
    outliers_df = quality_df.where("NOT kept AND NOT base_failed")
    assert_rows_equal(
        outliers_df.selectExpr("doc_id", "log_perplexity > upper"),
        [(300, True), (301, False)],
    )


def test_empty_corpus_has_no_quality_results(corpus):
    assert_rows_equal(evaluate_quality(corpus([])), [])


def test_rejects_noise_in_low_resource_and_unsegmented_languages(corpus):
    rng = random.Random(1)

    def generate_noise(word_length):
        return " ".join(
            "".join(rng.choices("qwxyzjcfh", k=word_length)) for _ in range(60)
        )

    def generate_unsegmented_text(seed):
        return " ".join(
            generate_text(60, 100 * seed + i).replace(" ", "") for i in range(60)
        )

    rows = [(i, generate_text(200, seed=i), "small") for i in range(8)] + [
        (-1, generate_noise(9), "small")
    ]
    rows += [(i, generate_unsegmented_text(i), "unspaced") for i in range(10, 25)] + [
        (-2, generate_noise(250), "unspaced")
    ]
    quality_df = evaluate_quality(corpus(rows, "doc_id long, text string, lang string"))
    expected = [(i, False, i >= 0) for i, _, _ in rows]
    assert_rows_equal(quality_df.select("doc_id", "base_failed", "kept"), expected)


def test_sample_document_stats_match_reference(spark, small_tables):
    docs = read_table(small_tables, "documents")
    expected = [(doc["doc_id"], *reference_counts(doc["text"] or "")) for doc in docs]
    assert_rows_equal(
        quality_verdicts(spark, small_tables).select("doc_id", *COUNT_COLUMNS), expected
    )
