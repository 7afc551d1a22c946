"""Predict taxonomy classes for uncategorized products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplemill.operators.naive_bayes import NaiveBayes
from triplemill.plans.runs import JobResult, new_run
from triplemill.register.categories import product_features, product_labels
from triplemill.scratch import materialize
from triplemill.sizing import create_small_df
from triplemill.sources.versions import VersionStore
from triplemill.vocabulary import REGISTER, Vocabulary

# Product IRIs end in a random hexadecimal digit, so these suffixes hold out about 20% of products.
HELD_OUT_SUFFIXES = ("0", "1", "2")

_SUGGESTIONS_SCHEMA = (
    "product string, actual string, predicted string, confidence double"
)


def suggest_categories(
    graph: DataFrame,
    ontology: DataFrame,
    output: str,
    vocabulary: Vocabulary = REGISTER,
) -> JobResult:
    """Train a classifier on substances and pests, then score unlabelled and held-out products.

    The model is saved under ``model`` and reloaded for scoring. The run metrics compare its
    accuracy with the majority-class baseline on the held-out set. If the training set is empty,
    the result is empty and ``ok`` is false.
    """
    spark = graph.sparkSession
    labels = materialize(product_labels(graph, ontology, vocabulary))
    features = materialize(product_features(graph, vocabulary))
    should_score = F.isnull("label") | F.right("item", F.lit(1)).isin(
        *HELD_OUT_SUFFIXES
    )
    training_df = labels.where(~should_score)
    scoring_df = labels.where(should_score)
    with new_run(spark, output, "suggest_categories") as run:
        if training_df.isEmpty():
            run.notes["ok"] = False
            return JobResult(create_small_df(spark, [], _SUGGESTIONS_SCHEMA), run)
        model_store = VersionStore(spark, run.path("model"))
        with model_store.create() as version:
            NaiveBayes.train(training_df, features).save(version)
        predictions = NaiveBayes.load(model_store.latest()).predict(
            scoring_df, features
        )
        output_df = scoring_df.join(predictions, "item").selectExpr(
            "item AS product", "label AS actual", "predicted", "confidence"
        )
        suggestions = run.write_table("suggestions", output_df)
        run.notes.update(_held_out_accuracy(suggestions))
    return JobResult(suggestions, run)


def _held_out_accuracy(suggestions: DataFrame) -> dict[str, float | None]:
    label_counts = (
        suggestions.dropna(subset="actual")
        .groupBy("actual")
        .agg(F.count("*").alias("n"), F.expr("count_if(actual = predicted) AS n_right"))
    )
    metrics = label_counts.selectExpr(
        "coalesce(sum(n), 0) AS n_held_out",
        "sum(n_right) / sum(n) AS accuracy",
        "max(n) / sum(n) AS baseline",
    )
    return metrics.first().asDict()
