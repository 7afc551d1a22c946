"""Multinomial naive Bayes over rows of ``item, feature``.

Graph nodes are used as features, so feature cardinality is unbounded. The model is therefore a
table with one row per feature, trained with an aggregation and applied with a join. An item's
features are never assembled into a vector.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplemill.functions.text import nested_literal
from triplemill.operators.graph import union_all
from triplemill.operators.joins import join_on
from triplemill.scratch import materialize
from triplemill.sizing import broadcast_if_small, collect_config_rows
from triplemill.sources.versions import Version


@dataclass(frozen=True)
class NaiveBayes:
    """Training counts per label and log-likelihoods per feature, in the same label order."""

    label_counts: dict[str, int]
    likelihoods: DataFrame

    @classmethod
    def train(
        cls, labels: DataFrame, features: DataFrame, smoothing: float = 0.5
    ) -> NaiveBayes:
        """Train on ``item, label`` rows and the distinct ``item, feature`` rows of those items."""
        count_rows = collect_config_rows(
            labels.groupBy("label").count(), "The set of labels"
        )
        label_counts = dict(sorted((row["label"], row["count"]) for row in count_rows))
        if not label_counts:
            raise ValueError("There are no labelled items to learn from")
        count_cols = [f"n{index}" for index in range(len(label_counts))]
        grouped = join_on(features, labels, "item").groupBy("feature")
        counts = (
            grouped.pivot("label", list(label_counts))
            .count()
            .toDF("feature", *count_cols)
        )
        counts = materialize(counts.fillna(0))
        n_features, *totals = counts.agg(F.count("*"), *map(F.sum, count_cols)).first()
        log_probs = ", ".join(
            f"ln(({name} + {smoothing}D) / {(total or 0) + smoothing * max(n_features, 1)}D)"
            for name, total in zip(count_cols, totals, strict=True)
        )
        return cls(
            label_counts, counts.selectExpr("feature", f"array({log_probs}) AS logs")
        )

    @classmethod
    def load(cls, version: Version) -> NaiveBayes:
        return cls(version.notes["label_counts"], version.read_table("likelihoods"))

    def save(self, version: Version) -> None:
        version.notes["label_counts"] = self.label_counts
        version.write_table("likelihoods", self.likelihoods)

    def predict(self, items: DataFrame, features: DataFrame) -> DataFrame:
        """Return ``item, predicted, confidence``, using the majority label if no feature is known."""
        item_features = join_on(features, items, "item", "left_semi")
        evidence = join_on(
            item_features, broadcast_if_small(self.likelihoods), "feature"
        )
        scores = ", ".join(
            f"{math.log(count)}D + coalesce(sum(logs[{index}]), 0)"
            for index, count in enumerate(self.label_counts.values())
        )
        scored = (
            union_all(evidence, items.select("item"))
            .groupBy("item")
            .agg(F.expr(f"array({scores})").alias("scores"))
            .withColumn("best", F.array_max("scores"))
        )
        labels = nested_literal(list(self.label_counts), "array<string>")
        predicted = F.element_at(labels, F.expr("int(array_position(scores, best))"))
        posterior = F.expr(
            "1 / aggregate(scores, 0D, (sum, score) -> sum + exp(score - best))"
        )
        return scored.select(
            "item", predicted.alias("predicted"), posterior.alias("confidence")
        )
