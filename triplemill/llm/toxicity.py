"""A fastText-style toxicity classifier (based on Joulin et al. and Bojanowski et al., 2017).

A word's features are the word itself and its character n-grams. Each feature is hashed to an
embedding, and a linear softmax layer classifies the text's mean embedding. An unseen misspelling
shares most of its n-grams with the original word, so it gets a similar score.

The embeddings and softmax layer are trained jointly in NumPy on a bounded sample. Scoring is a
single pass over the corpus with no shuffle.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplemill.llm.arrays import lengths_to_offsets, row_sums, iter_text_slices
from triplemill.llm.corpus import select_id_and_text, sanitized_text
from triplemill.operators.joins import join_on
from triplemill.scratch import materialize, release
from triplemill.session import register_module_by_value
from triplemill.sizing import create_small_df

register_module_by_value(__name__)

THRESHOLD = 0.7
SAMPLE_ROWS_PER_CLASS = 2000
SAMPLE_BYTES_PER_CLASS = 4 << 20

BUCKET_BITS = 22
NGRAM_SIZES = (3, 4, 5)
DIMENSIONS = 8

_MIXER = 0x9E3779B97F4A7C15  # 2**64 divided by the golden ratio.
_PAGE_WORDS = 1 << 14
_EPOCHS = 60
_EMBEDDING_RATE, _SOFTMAX_RATE = 8.0, 0.1
_PRIOR_OCCURRENCES = 15
_MIN_BAG = (
    600  # Smaller bags are zero-padded so that one n-gram cannot dominate a short text.
)


@dataclass(frozen=True)
class ToxicityModel:
    """Parameters of ``softmax(mean(embeddings) @ weights + bias)``, where class 1 is toxic.

    ``embeddings`` has one row per entry in ``buckets``. Buckets unseen in training count as zero.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def log_odds(self) -> tuple[np.ndarray, float]:
        """Return the log odds of each bucket and of the bias.

        These can be precomputed because the mean commutes with the linear layer.
        """
        bucket_log_odds = np.zeros(1 << BUCKET_BITS, np.float32)
        bucket_log_odds[self.buckets] = self.embeddings @ (
            self.weights[:, 1] - self.weights[:, 0]
        )
        return bucket_log_odds, float(self.bias[1] - self.bias[0])


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = SAMPLE_ROWS_PER_CLASS,
    bytes_per_class: int = SAMPLE_BYTES_PER_CLASS,
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    For each class, distinct texts are sampled untruncated in hash order, up to the row and byte
    limits. Null ids and null labels are ignored. A text with conflicting labels counts as toxic.
    """
    digest = F.xxhash64("text").alias("digest")
    texts = select_id_and_text(docs).select(
        "*", digest, F.octet_length("text").alias("n_bytes")
    )
    typed_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int")
    )
    labelled = materialize(
        join_on(
            texts.drop("text"),
            typed_labels.where("toxic IN (0, 1)").distinct(),
            "doc_id",
        )
        .groupBy("digest", "n_bytes")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    )
    sampled_rows = []
    for label in (0, 1):
        remaining_bytes = bytes_per_class
        for row in (
            labelled.where(F.col("toxic") == label)
            .orderBy("digest")
            .take(rows_per_class)
        ):
            if row.n_bytes <= remaining_bytes:
                sampled_rows.append((row.doc_id, row.digest, label))
                remaining_bytes -= row.n_bytes
    release(labelled)

    sample_keys = create_small_df(
        docs.sparkSession, sampled_rows, "doc_id long, digest long, toxic int"
    )
    sample = texts.join(F.broadcast(sample_keys), ["doc_id", "digest"]).dropDuplicates(
        ["digest"]
    )
    train_table = sample.toArrow().sort_by("digest")
    return fit(train_table["text"].combine_chunks(), train_table["toxic"].to_numpy())


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id, score, predicted`` for every row, including duplicates.

    Each text is scored as a whole, and a null or empty text is scored by the bias alone. Scores at
    or above the threshold are predicted toxic. Empty input returns no rows.
    """
    scored = select_id_and_text(docs).select(
        "doc_id", _build_score_column(docs.sparkSession, model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged."""
    return docs.where(_build_score_column(docs.sparkSession, model) < threshold)


def score_texts(
    texts: pa.Array, bucket_log_odds: np.ndarray, bias: float
) -> np.ndarray:
    """Return the probability that each text is toxic, given a model's ``log_odds``."""
    bags = _BagOfWords.of(texts)
    return _sigmoid(bags.average(bucket_log_odds) + bias)


def fit(texts: pa.Array, labels: np.ndarray) -> ToxicityModel:
    """Fit a model by minimising class-balanced cross-entropy with Adam.

    A few words can make a long text toxic, and the rest are noise the model could overfit. Each
    embedding's learning rate is therefore scaled by how much its subword's frequency differs by
    class. If a class has no examples, every text scores the smoothed toxic rate (0.5 with no data).
    """
    bags = _BagOfWords.of(texts)
    class_counts = np.bincount(labels, minlength=2)
    pa.default_memory_pool().release_unused()
    buckets = bags.renumber()
    embeddings = np.zeros((len(buckets), DIMENSIONS), np.float32)
    weights = (
        np.random.default_rng(0).normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
    )
    bias = np.zeros(2) if class_counts.all() else np.log(class_counts + 1)

    if class_counts.all():
        optimizers = (
            _Adam(
                embeddings,
                _EMBEDDING_RATE
                * _compute_feature_relevance(bags, labels, len(buckets))[:, None],
            ),
            _Adam(weights, _SOFTMAX_RATE),
            _Adam(bias, _SOFTMAX_RATE),
        )
        sign = np.array(
            [-1, 1], np.float32
        )  # A binary softmax depends only on the logit difference.
        for _ in range(_EPOCHS):
            probabilities = _sigmoid(
                bags.average(embeddings @ (weights @ sign)) + bias @ sign
            )
            error = (probabilities - labels) / class_counts[labels]
            feature_grads = np.outer(
                bags.spread(error, len(buckets)).astype(np.float32), sign
            )
            gradients = (
                feature_grads @ weights.T,
                embeddings.T @ feature_grads,
                error.sum() * sign,
            )
            for optimizer, gradient in zip(optimizers, gradients, strict=True):
                optimizer.step(gradient)
    return ToxicityModel(buckets, embeddings, weights, bias)


@dataclass(frozen=True)
class _BagOfWords:
    """Texts encoded as word indices, so each distinct word is hashed to features only once.

    ``pages`` holds the ``_hash_subwords`` output in chunks of ``_PAGE_WORDS`` words, to keep
    temporary arrays small.
    """

    words: np.ndarray
    bounds: np.ndarray
    pages: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, texts: pa.Array) -> _BagOfWords:
        tokenized = pc.utf8_split_whitespace(texts)
        raw_words = tokenized.flatten().dictionary_encode()
        normalized = pc.utf8_trim(
            pc.utf8_lower(raw_words.dictionary), string.punctuation
        )
        normalized = normalized.dictionary_encode()
        starts = range(0, len(normalized.dictionary) + 1, _PAGE_WORDS)
        pages = [
            _hash_subwords(normalized.dictionary.slice(start, _PAGE_WORDS).to_pylist())
            for start in starts
        ]
        words = normalized.indices.take(raw_words.indices).to_numpy()
        return cls(words, lengths_to_offsets(tokenized.value_lengths()), pages)

    @cached_property
    def sizes(self) -> np.ndarray:
        feature_counts = [
            np.bincount(word_ids, minlength=_PAGE_WORDS) for word_ids, _ in self.pages
        ]
        return np.maximum(
            row_sums(np.hstack(feature_counts)[self.words], self.bounds), _MIN_BAG
        )

    def renumber(self) -> np.ndarray:
        """Reindex the observed features contiguously from 0, in place, and return their buckets."""
        is_seen = np.zeros(1 << BUCKET_BITS, bool)
        for _, features in self.pages:
            is_seen[features] = True
        ranks = np.cumsum(is_seen, dtype=np.int32)
        for _, features in self.pages:
            features[:] = ranks[features] - 1
        return np.flatnonzero(is_seen)

    def average(self, feature_values: np.ndarray) -> np.ndarray:
        """Return the mean feature value of each text."""
        word_sums = [
            np.bincount(word_ids, feature_values[features], _PAGE_WORDS)
            for word_ids, features in self.pages
        ]
        return row_sums(np.hstack(word_sums)[self.words], self.bounds) / self.sizes

    def spread(self, by_text: np.ndarray, n_features: int) -> np.ndarray:
        """Backpropagate per-text gradients to the features (the transpose of ``average``)."""
        word_grads = np.repeat(by_text / self.sizes, np.diff(self.bounds))
        return self.add_up(self.words, word_grads, n_features)

    def add_up(
        self, words: np.ndarray, weights: np.ndarray | None, n_features: int
    ) -> np.ndarray:
        """Return per-feature totals, adding each word's weight (default 1) to all its features."""
        word_totals = np.bincount(words, weights, len(self.pages) * _PAGE_WORDS)
        pages = zip(self.pages, word_totals.reshape(-1, _PAGE_WORDS), strict=True)
        return sum(
            np.bincount(features, totals[word_ids], n_features)
            for (word_ids, features), totals in pages
        )


class _Adam:
    """Adam optimizer that updates an array in place (Kingma and Ba, 2015)."""

    def __init__(self, params: np.ndarray, learning_rate: float | np.ndarray) -> None:
        self._values = params
        self._rate = learning_rate
        self._steps = 0
        self._mean = np.zeros_like(params)
        self._square = np.zeros_like(params)

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient**2 - self._square)
        rms = np.sqrt(self._square / (1 - 0.99**self._steps)) + 1e-12
        self._values -= self._rate * self._mean / (1 - 0.9**self._steps) / rms


def _hash_subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word and each n-gram of ``<word>``, returning aligned word indices and buckets."""
    delimited = "".join(f"<{word}>" for word in words).encode("utf-32-le")
    code_points = np.frombuffer(delimited, "<u4").astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64)
    char_to_word = np.repeat(np.arange(len(words)), lengths + 2)

    word_hashes = (
        np.fromiter(map(zlib.crc32, map(str.encode, words)), np.uint64) * _MIXER
    )
    word_ids = [np.flatnonzero(lengths)]
    hashes = [word_hashes[lengths > 0]]
    state = code_points * _MIXER
    for size in range(2, max(NGRAM_SIZES) + 1):
        state = (state[:-1] ^ code_points[size - 1 :]) * _MIXER
        if size in NGRAM_SIZES:
            is_within_word = char_to_word[: len(state)] == char_to_word[size - 1 :]
            word_ids.append(char_to_word[: len(state)][is_within_word])
            hashes.append(state[is_within_word])
    buckets = np.concatenate(hashes) >> 64 - BUCKET_BITS
    return np.concatenate(word_ids).astype(np.int16), buckets.astype(np.int32)


def _compute_feature_relevance(
    bags: _BagOfWords, labels: np.ndarray, n_features: int
) -> np.ndarray:
    """Score each feature from 0 to 1 by the smoothed log ratio of its per-class frequencies."""
    unique_words = list(map(np.unique, np.split(bags.words, bags.bounds[1:-1])))
    words_by_class = (
        np.hstack(list(compress(unique_words, labels == label))) for label in (0, 1)
    )
    counts = np.array(
        [bags.add_up(words, None, n_features) for words in words_by_class]
    )
    class_fractions = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    log_clean, log_toxic = np.log(counts / class_fractions + _PRIOR_OCCURRENCES)
    abs_log_ratio = np.abs(log_toxic - log_clean)
    # The full learning rate applies from a ratio of e**2, or the largest observed ratio if lower.
    return (
        np.minimum(abs_log_ratio / min(abs_log_ratio.max(initial=1e-9), 2), 1).astype(
            np.float32
        )
        ** 4
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _build_score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    broadcast_log_odds = spark.sparkContext.broadcast(model.log_odds())

    @F.arrow_udf("double")
    def predict_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for span in iter_text_slices(texts):
                yield pa.array(score_texts(texts[span], *broadcast_log_odds.value))

    return predict_toxicity(sanitized_text())
