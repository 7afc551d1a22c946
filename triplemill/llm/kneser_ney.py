"""Modified Kneser-Ney language models (Chen and Goodman, 1998), one for each language of a corpus.

Tokens are UTF-8 bytes, so there is no vocabulary limit and no out-of-vocabulary token. Spark counts
the n-grams of all documents and derives continuation counts, discounts and back-off weights. The
model is stored as shards of sorted hash arrays, and no task or broadcast ever holds all of it:
probabilities of the most frequent n-grams are precomputed and broadcast, and all other n-grams are
shuffled to their shard for lookup.

An n-gram is encoded as a long with its last byte in the least significant position, so its context
and suffixes can be extracted with shifts and masks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplemill.llm.arrays import (
    lengths_to_offsets,
    hash_longs,
    row_sums,
    split_batches,
)
from triplemill.llm.corpus import join_materialized
from triplemill.scratch import materialize, release
from triplemill.session import register_module_by_value

register_module_by_value(__name__)

ORDER = 5
SHARD_ENTRIES = 1 << 17
BROADCAST_NGRAMS = 1 << 20

_START, _END = 0xFE, 0xFF  # Text boundary markers; these bytes never occur in UTF-8.
_SLICE_BYTES = 1 << 20  # Each input byte needs an 8-byte element in several arrays.
_ORDER_SHIFT = 56  # Entry keys store the order in the bits above the n-gram.
_CONTEXT_FLAG = 1 << 60
_PRUNED_FROM_ORDER = 3

HashTable = tuple[np.ndarray, np.ndarray]  # Hashes in ascending order and their values.


@dataclass(frozen=True)
class LanguageModel:
    """Materialized counts (``lang, gram, count``) and shards (``lang, shard, hashes, values``).

    An entry is an n-gram's discounted probability or a context's back-off weight. Entries are
    sharded by the last two bytes of the context, with unigrams and bigrams replicated to every
    shard, so an n-gram's probability can be computed from a single shard (Brants et al., 2007).
    """

    counts: DataFrame
    shards: DataFrame
    n_shards: int
    order: int


def train_language_model(
    texts: DataFrame, order: int = ORDER, shard_entries: int = SHARD_ENTRIES
) -> LanguageModel:
    """Train a model on all ``lang, text`` rows. Neither column may contain nulls.

    Singleton n-grams of order three and above are pruned and their mass goes to the lower orders.
    Otherwise noise would score well simply because the scored text is part of the training data.
    """
    if not 3 <= order <= 7:
        raise ValueError("The order must be between 3 and 7")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, batch in _split_by_language(batches):
            ngrams, counts = pc.value_counts(_ngrams(batch["text"], order)[0]).flatten()
            langs = pa.repeat(lang, len(ngrams))
            yield pa.record_batch({"lang": langs, "gram": ngrams, "count": counts})

    partial_counts = texts.select("lang", "text").mapInArrow(
        count_ngrams, "lang string, gram long, count long"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )
    adjusted_counts = materialize(_adjusted_counts(counts, order))
    entries = materialize(_build_model_entries(adjusted_counts))
    n_shards = entries.count() // shard_entries + 1

    context_shard = F.array(_shard_id(F.col("context"), n_shards))
    shard_ids = F.when(F.col("n") > 2, context_shard).otherwise(
        F.sequence(F.lit(0), F.lit(n_shards - 1))
    )
    by_shard = entries.withColumn("shard", F.explode(shard_ids)).groupBy(
        "lang", "shard"
    )
    arrays = by_shard.agg(
        F.sort_array(F.collect_list(F.struct("hash", "value"))).alias("e")
    )
    shards = materialize(
        arrays.selectExpr("lang", "shard", "e.hash hashes", "e.value values")
    )
    release(adjusted_counts)
    release(entries)
    return LanguageModel(counts, shards, n_shards, order)


def ngram_log_probabilities(ngrams: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``lang, gram, log_p`` for the given distinct n-grams.

    Unknown languages fall back to a uniform distribution over bytes.
    """
    order = model.order

    def score_shard(queries: pa.Table, shard: pa.Table) -> pa.Table:
        table = tuple(
            pc.list_flatten(shard[name]).to_numpy() for name in ("hashes", "values")
        )
        log_p = np.log(_interpolate(queries["gram"].to_numpy(), table, order))
        return queries.select(["lang", "gram"]).append_column("log_p", pa.array(log_p))

    shard = _shard_id(F.shiftright("gram", 8), model.n_shards).alias("shard")
    queries = ngrams.select("lang", "gram", shard).groupBy("lang", "shard")
    cogrouped = queries.cogroup(model.shards.groupBy("lang", "shard"))
    return cogrouped.applyInArrow(score_shard, "lang string, gram long, log_p double")


def text_log_probabilities(
    texts: DataFrame,
    model: LanguageModel,
    broadcast_ngrams: int = BROADCAST_NGRAMS,
    count: Callable[[pa.Array], dict[str, np.ndarray]] = lambda texts: {},
) -> DataFrame:
    """Replace each row's ``text`` with ``log_p``, the natural logarithm of its probability.

    ``broadcast_ngrams`` limits the broadcast size and does not change the result. ``count``
    computes additional integer columns from the texts in the same pass, which avoids a second
    Python worker per task.
    """
    order, metadata = model.order, texts.drop("text")
    top_ngrams = texts.sparkSession.sparkContext.broadcast(
        _top_ngram_tables(model, broadcast_ngrams)
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, batch in _split_by_language(batches):
            ngrams, offsets = _ngrams(batch["text"], order)
            encoded = pa.array(ngrams).dictionary_encode()
            table = top_ngrams.value.get(lang, (np.zeros(0, np.int64), np.zeros(0)))
            log_p = _lookup(table, encoded.dictionary.to_numpy(), np.nan).take(
                encoded.indices
            )
            missing = np.flatnonzero(np.isnan(log_p))
            log_p[missing] = 0
            rare_ngrams = pa.ListArray.from_arrays(
                np.searchsorted(missing, offsets), ngrams[missing]
            )
            scored = batch.drop_columns("text").append_column("rare", rare_ngrams)
            for name, values in {
                "log_p": row_sums(log_p, offsets),
                **count(batch["text"]),
            }.items():
                scored = scored.append_column(name, pa.array(values))
            yield scored

    count_columns = list(count(pa.array([""])))
    schema = f"{metadata.schema.toDDL()}, rare array<long>, log_p double"
    schema += "".join(f", {name} long" for name in count_columns)
    scored = texts.mapInArrow(score_batches, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )
    scored = materialize(scored)
    rare_ngrams = scored.select("row", "lang", F.explode("rare").alias("gram"))
    rare_log_p = materialize(
        ngram_log_probabilities(rare_ngrams.drop("row").distinct(), model)
    )
    rare_scored = join_materialized(rare_ngrams, rare_log_p, ["lang", "gram"])
    rare_totals = materialize(
        rare_scored.groupBy("row").agg(F.sum("log_p").alias("rest"))
    )
    release(rare_log_p)
    joined = join_materialized(scored.drop("rare"), rare_totals, "row", "left")
    return joined.select(
        *metadata.columns, *count_columns, F.expr("log_p + coalesce(rest, 0) AS log_p")
    )


def _adjusted_counts(counts: DataFrame, order: int) -> DataFrame:
    """Return ``lang, n, gram, count``, using continuation counts below the highest order.

    An n-gram's continuation count is the number of distinct bytes that precede it.
    """
    suffixes = [
        f"struct({n} AS n, gram & {_mask(n)} AS gram)" for n in range(2, order + 1)
    ]
    ngrams = counts.selectExpr(
        "lang", f"inline(array({', '.join(suffixes)}))"
    ).distinct()
    continuations = ngrams.selectExpr(
        "lang", "n - 1 AS n", "gram & (shiftleft(1L, 8 * n - 8) - 1) gram"
    )
    continuation_counts = continuations.groupBy("lang", "n", "gram").count()
    return continuation_counts.unionByName(counts.withColumn("n", F.lit(order)))


def _build_model_entries(adjusted_counts: DataFrame) -> DataFrame:
    """Return ``lang, n, context, hash, value`` for the unpruned n-grams and their contexts."""
    counts_of_counts = [
        F.count_if(F.col("count") == k).alias(f"n{k}") for k in (1, 2, 3, 4)
    ]
    estimates = [
        F.expr(f"{k} - try_divide({k + 1}D * n1 * n{k + 1}, (n1 + 2D * n2) * n{k})")
        for k in (1, 2, 3)
    ]
    # Small corpora can produce invalid discount estimates; fall back to half the count.
    valid_discounts = [
        F.when((estimate > 0) & (estimate < k), estimate).otherwise(k / 2)
        for k, estimate in enumerate(estimates, 1)
    ]
    by_order = adjusted_counts.groupBy("lang", "n").agg(*counts_of_counts)
    discounts = materialize(
        by_order.select("lang", "n", F.array(*valid_discounts).alias("discounts"))
    )

    is_pruned = f"count = 1 AND n >= {_PRUNED_FROM_ORDER}"
    discounted_count = F.expr(
        f"if({is_pruned}, 0, count - discounts[int(least(count, 3)) - 1])"
    )
    context_window = Window.partitionBy("lang", "n", "context").orderBy(
        "gram"
    )  # At most 256 rows.
    full_window = context_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    context_total = F.sum("count").over(full_window)
    weighted = (
        join_materialized(adjusted_counts, discounts, ["lang", "n"])
        .withColumn("context", F.shiftright("gram", 8))
        .withColumns(
            {
                "own": discounted_count / context_total,
                "back_off": 1
                - F.sum(discounted_count).over(full_window) / context_total,
                "is_first": F.row_number().over(context_window) == 1,
            }
        )
    )
    order_tag = f"shiftleft(bigint(n), {_ORDER_SHIFT})"
    stack_expr = (
        f"stack(2, own > 0, xxhash64(gram | {order_tag}), own, is_first AND back_off < 1,"
        f" xxhash64(context | {order_tag} | {_CONTEXT_FLAG}), back_off) AS (is_needed, hash, value)"
    )
    return (
        weighted.selectExpr("lang", "n", "context", stack_expr)
        .where("is_needed")
        .drop("is_needed")
    )


def _top_ngram_tables(model: LanguageModel, limit: int) -> dict[str, HashTable]:
    """Return log probabilities of up to ``limit`` most frequent n-grams, keyed by language."""
    level = F.floor(F.log2("count") * 4).alias("level")
    min_level = np.inf
    for row in sorted(model.counts.groupBy(level).count().collect(), reverse=True):
        if (limit := limit - row["count"]) >= 0:
            min_level = row["level"]
    scored = ngram_log_probabilities(model.counts.where(level >= min_level), model)
    rows = (
        scored.select("lang", F.xxhash64("gram").alias("hash"), "log_p")
        .toArrow()
        .sort_by("hash")
    )
    by_lang = rows.group_by(
        "lang", use_threads=False
    )  # Single-threaded to preserve sort order.
    lists = by_lang.aggregate([("hash", "list"), ("log_p", "list")])
    columns = lists["lang"], lists["hash_list"], lists["log_p_list"]
    return {
        lang.as_py(): (hashes.values.to_numpy(), log_p.values.to_numpy())
        for lang, hashes, log_p in zip(*columns, strict=True)
    }


def _shard_id(context: Column, n_shards: int) -> Column:
    return F.pmod(F.hash(context.bitwiseAND(_mask(2))), F.lit(n_shards))


def _mask(n_bytes: int) -> int:
    return (1 << 8 * n_bytes) - 1


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in split_batches(batches, 8 * _SLICE_BYTES):
        for lang in batch["lang"].unique():
            rows = batch.filter(pc.equal(batch["lang"], lang))
            yield from (
                (lang.as_py(), chunk) for chunk in split_batches([rows], _SLICE_BYTES)
            )


def _ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each text byte and end marker, and the per-text offsets."""
    start = bytes([_START] * (order - 1))
    end = bytes([_END])
    data = b"".join(start + text + end for text in texts.cast(pa.binary()).to_pylist())
    windows = np.ndarray(len(data), ">i8", bytes(7) + data, strides=(1,))
    ngrams = windows[np.frombuffer(data, np.uint8) != _START].astype(np.int64)
    ngrams &= _mask(order)
    return ngrams, lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)


def _interpolate(ngrams: np.ndarray, table: HashTable, order: int) -> np.ndarray:
    probability = np.full(len(ngrams), 1 / 256)
    for n in range(1, order + 1):
        suffixes = ngrams & _mask(n)
        order_tag = n << _ORDER_SHIFT
        back_off = _lookup(table, suffixes >> 8 | order_tag | _CONTEXT_FLAG, 1.0)
        probability = _lookup(table, suffixes | order_tag, 0.0) + back_off * probability
    return probability


def _lookup(table: HashTable, keys: np.ndarray, default: float) -> np.ndarray:
    hashes, values = table
    if not len(hashes):
        return np.full(len(keys), default)
    key_hashes = hash_longs(keys)
    indices = np.minimum(np.searchsorted(hashes, key_hashes), len(hashes) - 1)
    return np.where(hashes[indices] == key_hashes, values[indices], default)
