"""Apply a list of rules to a graph, once each and in order."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from triplemill.operators.graph import (
    GraphUpdate,
    apply_update,
    cluster_by_predicate,
    merge,
)
from triplemill.operators.inference import (
    annotation_rule,
    inverse_rule,
    subclass_rule,
    subproperty_rule,
)
from triplemill.scratch import materialize
from triplemill.session import temporary_conf
from triplemill.sizing import create_small_df
from triplemill.vocabulary import REGISTER, Vocabulary

log = logging.getLogger(__name__)

Rule = Callable[[DataFrame], GraphUpdate | DataFrame]
"""A function that takes a graph and returns an update, or just the triples to insert."""

# The export for ontology viewers exposes names as RDFS labels. The published graph must not,
# because its shapes forbid them.
ONTOLOGY_VIEW_RULES = ("inverse", "annotations", "subclass")
FULL_GRAPH_RULES = ("inverse", "subclass")

# Filtered scans read whole Parquet pages, and most predicates fill a fraction of a default page.
_ROWS_PER_PAGE = 2_000

# Longer IN lists fall back to reading every Parquet page in their min/max range. Spark's default
# is 10; keep the limit moderate because each value nests the filter one level deeper.
_MAX_PUSHED_PREDICATES = 200


class RuleStep(NamedTuple):
    """The outcome of one rule: its net changes and the resulting triple count."""

    step: int
    rule: str
    added: int
    removed: int
    n_triples: int
    ok: bool
    error: str | None


@dataclass(frozen=True)
class ReasoningResult:
    """The graph produced by a sequence of rules, with the outcome of each step."""

    graph: DataFrame
    n_triples: int
    steps: list[RuleStep]

    @property
    def ok(self) -> bool:
        return all(step.ok for step in self.steps)

    def report(self) -> DataFrame:
        schema = (
            "step int, rule string, added bigint, removed bigint, n_triples bigint,"
            " ok boolean, error string"
        )
        return create_small_df(self.graph.sparkSession, self.steps, schema)


def standard_rules(vocabulary: Vocabulary = REGISTER) -> dict[str, Rule]:
    """Return the built-in rules keyed by name."""
    return {
        "inverse": inverse_rule,
        "subproperty": subproperty_rule,
        "annotations": partial(annotation_rule, vocabulary=vocabulary),
        "subclass": subclass_rule,
    }


def apply_rules(
    triples: DataFrame, rules: Iterable[str | Rule], vocabulary: Vocabulary = REGISTER
) -> ReasoningResult:
    """Apply built-in rules (by name) and custom rules, each to the output of the previous one.

    Unknown or failing rules are recorded and leave the graph unchanged. The graph is materialized
    once, clustered so that a rule reads only the pages for its predicates. Each step materializes
    only its changes, which also surfaces any failure in the step that caused it.
    """
    merged = cluster_by_predicate(merge(triples), by_text=True)
    observation = Observation()
    with temporary_conf(
        triples.sparkSession, "parquet.page.row.count.limit", str(_ROWS_PER_PAGE)
    ):
        graph = materialize(merged.observe(observation, F.count("*").alias("n_rows")))
    return apply_rules_to_materialized(
        graph, observation.get["n_rows"], rules, vocabulary
    )


def apply_rules_to_materialized(
    graph: DataFrame,
    size: int,
    rules: Iterable[str | Rule],
    vocabulary: Vocabulary = REGISTER,
) -> ReasoningResult:
    """Like ``apply_rules``, for a graph that is already deduplicated, materialized and counted."""
    registry, steps = standard_rules(vocabulary), []
    spark = graph.sparkSession
    threshold = str(_MAX_PUSHED_PREDICATES)
    for step, rule in enumerate(rules, start=1):
        name = rule if isinstance(rule, str) else getattr(rule, "__name__", repr(rule))
        try:
            with temporary_conf(
                spark, "spark.sql.parquet.pushdown.inFilterThreshold", threshold
            ):
                updated = apply_update(graph, _run_rule(rule, registry, graph))
        except Exception as error:
            log.warning("Rule %s was skipped: %s", name, _summarize_error(error))
            steps.append(
                RuleStep(step, name, 0, 0, size, False, _summarize_error(error))
            )
        else:
            graph = updated.graph
            size += updated.n_added - updated.n_removed
            steps.append(
                RuleStep(
                    step, name, updated.n_added, updated.n_removed, size, True, None
                )
            )
    return ReasoningResult(graph, size, steps)


def _run_rule(
    rule: str | Rule, registry: dict[str, Rule], graph: DataFrame
) -> GraphUpdate:
    if isinstance(rule, str):
        if rule not in registry:
            raise LookupError(
                f"No rule is named {rule!r}; choose from {', '.join(registry)}"
            )
        rule = registry[rule]
    result = rule(graph)
    return result if isinstance(result, GraphUpdate) else GraphUpdate(result)


def _summarize_error(error: Exception) -> str:
    first_line = str(error).strip().partition("\n")[0]
    return f"{type(error).__name__}: {first_line}"
