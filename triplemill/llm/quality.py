"""Quality filters based on length, repetition and per-language perplexity bounds.

Very high perplexity under a model of the text's language indicates noise, such as keyword lists or
strings of symbols. Very low perplexity indicates filler. The bounds are outlier thresholds computed
from each language's own documents, not a fixed drop rate, so a clean corpus loses no rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplemill.llm.arrays import flatten_bytes, row_indices, row_sums
from triplemill.llm.corpus import select_id_and_text, join_materialized
from triplemill.llm.kneser_ney import (
    LanguageModel,
    text_log_probabilities,
    train_language_model,
)
from triplemill.scratch import materialize, release
from triplemill.session import register_module_by_value

register_module_by_value(__name__)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

IQR_MULTIPLIER = 4.0
MIN_MARGIN = 0.2
PRIOR_DOCUMENTS = 10.0
TERM_CHARS = 16

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_BIN_WIDTH = 0.001  # Relative to the value, so a few thousand bins cover any range.


def select_text_and_language(docs: DataFrame) -> DataFrame:
    """Select ``doc_id, text, lang``, treating null or missing ``lang`` as the language ``""``."""
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None)
    return select_id_and_text(docs, F.coalesce(lang, F.lit("")).alias("lang"))


def evaluate_quality(
    docs: DataFrame,
    model: LanguageModel | None = None,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_margin: float = MIN_MARGIN,
    prior_documents: float = PRIOR_DOCUMENTS,
) -> DataFrame:
    """Evaluate every document against the length, repetition and perplexity rules.

    Returns ``doc_id``, the ``COUNT_COLUMNS`` and ``base_failed, kept, log_perplexity, lower,
    upper``. ``base_failed`` flags too few words (including null or empty text) or too many repeated
    words. Any other document is kept if ``lower <= log_perplexity <= upper``. Perplexity is per
    term (see ``compute_text_stats``), using ``model`` or, by default, one trained on all ``docs``.

    A language's bounds extend ``iqr_multiplier`` interquartile ranges (IQR) beyond the quartiles of
    its documents that pass the base rules. The margin is at least ``min_margin`` times the median,
    since heavy duplication can collapse the IQR to zero. Small samples are unreliable, so each
    language's relative IQR is shrunk toward the pooled value for all languages, with a prior weight
    of ``prior_documents``.

    Duplicate rows and null ids are evaluated normally, and empty input yields no rows.
    """
    texts = select_text_and_language(docs)
    scored = text_log_probabilities(
        texts, model or train_language_model(texts), count=compute_text_stats
    )
    is_repetitive = f"100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    metrics = materialize(
        scored.selectExpr(
            "doc_id",
            *COUNT_COLUMNS,
            f"n_words < {MIN_WORDS} OR {is_repetitive} AS base_failed",
            "lang",
            "round(-log_p / greatest(n_terms, 1), 6) AS log_perplexity",
        )
    )
    bounds = _compute_language_bounds(
        metrics.where("NOT base_failed"), iqr_multiplier, min_margin, prior_documents
    )
    return join_materialized(metrics, bounds, "lang", "left").selectExpr(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "NOT base_failed AND coalesce(log_perplexity BETWEEN lower AND upper, true) AS kept",
        "log_perplexity",
        "lower",
        "upper",
    )


def compute_text_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute word, symbol and repetition counts for each text, splitting on ASCII whitespace.

    - ``n_words``: non-empty words.
    - ``word_chars``: code points in words.
    - ``n_symbols``: occurrences of the characters in ``SYMBOLS``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    - ``n_terms``: words containing a letter or digit. Each counts once per ``TERM_CHARS``
      characters, rounded up, since some scripts do not separate words with spaces.
    """
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    offsets = word_lists.offsets.to_numpy()
    vocabulary = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    lengths = pc.utf8_length(vocabulary).to_numpy()
    data, byte_offsets = flatten_bytes(vocabulary)
    is_term = np.asarray(pc.match_substring_regex(vocabulary, r"[\pL\pN]"))
    word_stats = {
        "n_words": lengths
        > 0,  # Leading or trailing whitespace produces an empty word.
        "word_chars": lengths,
        "n_symbols": row_sums(np.isin(data, list(SYMBOLS)), byte_offsets),
        "n_terms": is_term * -(-lengths // TERM_CHARS),
    }
    counts = {
        name: row_sums(values[word_ids], offsets) for name, values in word_stats.items()
    }

    is_word = lengths[word_ids] > 0
    repeat_text_indices = _repeated_word_text_indices(
        word_ids[is_word], row_indices(offsets)[is_word]
    )
    counts["n_repeat_words"] = np.bincount(repeat_text_indices, minlength=len(texts))
    dup_line_counts = map(_count_duplicate_lines, texts.cast(pa.binary()).to_pylist())
    return counts | {"n_dup_lines": np.fromiter(dup_line_counts, np.int64)}


def _repeated_word_text_indices(word_ids: np.ndarray, texts: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(texts[:-2] == texts[2:])
    trigrams = pd.DataFrame(
        {"text": texts[starts]} | {i: word_ids[starts + i] for i in range(3)}
    )
    repeated_starts = starts[trigrams.duplicated(keep=False).to_numpy()]
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[repeated_starts[:, None] + np.arange(3)] = True
    return texts[is_covered]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _compute_language_bounds(
    metrics: DataFrame, iqr_multiplier: float, min_margin: float, prior_documents: float
) -> DataFrame:
    """Compute and materialize ``lang, lower, upper`` from histogram quartiles over all rows."""
    bin_value = F.expm1(
        F.round(F.log1p("log_perplexity") / _BIN_WIDTH) * _BIN_WIDTH
    ).alias("value")
    quartiles = F.percentile("value", [0.25, 0.5, 0.75], F.col("count")).alias("q")
    histogram = metrics.groupBy("lang", bin_value).count()
    lang_stats = materialize(
        histogram.groupBy("lang")
        .agg(quartiles, (F.sum("count") - 1).alias("weight"))
        .withColumn("spread", F.expr("coalesce(try_divide(q[2] - q[0], q[1]), 0)"))
    )
    weighted_spread = F.col("weight") * F.col("spread")
    pooled_spread = (
        lang_stats.select(
            F.try_divide(F.sum(weighted_spread), F.sum("weight"))
        ).first()[0]
        or 0.0
    )
    spread = F.try_divide(
        weighted_spread + prior_documents * pooled_spread,
        F.col("weight") + prior_documents,
    )
    q1, median, q3 = (F.col("q")[i] for i in range(3))
    margin = F.greatest(iqr_multiplier * spread, F.lit(min_margin)) * median
    bound_cols = F.round(q1 - margin, 6).alias("lower"), F.round(q3 + margin, 6).alias(
        "upper"
    )
    bounds = materialize(lang_stats.select("lang", *bound_cols))
    release(lang_stats)
    return bounds
