"""Graph patterns as DataFrames of solutions, with one column per variable.

Variables that can only bind to nodes are string columns, which keeps join keys narrow and prevents
literals from being mistaken for nodes. All other variables are term structs. Null means unbound.
Each pattern is deduplicated after filtering on its predicate, which avoids deduplicating the whole
graph.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplemill.functions.terms import (
    TERM_TYPE,
    TRIPLE_COLUMNS,
    Term,
    is_blank_node,
    object_is_node,
    object_is,
    object_term,
    spread,
)
from triplemill.functions.text import as_column
from triplemill.operators.joins import join_on

Template = tuple[Column | str, Column | str, Column]
"""A subject (a column or its name), a predicate (a column or a constant IRI) and an object term."""


def matches_pattern(
    s: str | None = None, p: str | None = None, o: Term | None = None
) -> Column:
    """Build a filter on the given subject, predicate and object; ``None`` matches anything."""
    conditions = [
        F.col(name) == value
        for name, value in (("s", s), ("p", p))
        if value is not None
    ]
    if o is not None:
        conditions.append(object_is(o))
    return reduce(lambda left, right: left & right, conditions, F.lit(True))


def match(graph: DataFrame, condition: Column) -> DataFrame:
    """Return the distinct triples that satisfy a condition."""
    return graph.where(condition).select(*TRIPLE_COLUMNS).distinct()


def match_patterns(graph: DataFrame, conditions: dict[str, Column]) -> DataFrame:
    """Evaluate named conditions in one scan, returning a row per ``pattern`` and matching triple."""
    matched = match(
        graph, reduce(lambda left, right: left | right, conditions.values())
    )
    names = F.array(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    return matched.select(F.explode(names).alias("pattern"), *TRIPLE_COLUMNS).dropna(
        subset="pattern"
    )


def subjects(
    graph: DataFrame, predicate: str, subject: str, where: Column | None = None
) -> DataFrame:
    """Return the solutions of ``?subject predicate []``."""
    return (
        _filter_by_predicate(graph, predicate, where)
        .select("s")
        .toDF(subject)
        .distinct()
    )


def match_links(
    graph: DataFrame,
    predicate: str,
    subject: str,
    target: str,
    where: Column | None = None,
) -> DataFrame:
    """Return the solutions of ``?subject predicate ?target`` where the target is a node."""
    triples = _filter_by_predicate(graph, predicate, where).where(object_is_node())
    return triples.select("s", "o").toDF(subject, target).distinct()


def match_links_with_inverse(
    graph: DataFrame, predicate: str, inverse: str, subject: str, target: str
) -> DataFrame:
    """Return links matching ``?subject predicate ?target`` or ``?target inverse ?subject``."""
    forward = _filter_by_predicate(graph, predicate, object_is_node()).select("s", "o")
    backward = _filter_by_predicate(graph, inverse, object_is_node()).select("o", "s")
    return forward.union(backward).toDF(subject, target).distinct()


def values(
    graph: DataFrame,
    predicate: str,
    subject: str,
    value: str,
    where: Column | None = None,
) -> DataFrame:
    """Return the solutions of ``?subject predicate ?value``, with the value as a term struct."""
    triples = _filter_by_predicate(graph, predicate, where)
    return triples.select("s", object_term()).toDF(subject, value).distinct()


def join(*patterns: DataFrame) -> DataFrame:
    """Join patterns left to right, using their shared variables as join keys."""
    return reduce(
        lambda left, right: join_on(left, right, _shared_variables(left, right)),
        patterns,
    )


def exists(solutions: DataFrame, pattern: DataFrame) -> DataFrame:
    """Return the solutions that have a match in the pattern."""
    return join_on(
        solutions, pattern, _shared_variables(solutions, pattern), "left_semi"
    )


def not_exists(solutions: DataFrame, pattern: DataFrame) -> DataFrame:
    """Return the solutions that have no match in the pattern."""
    return join_on(
        solutions, pattern, _shared_variables(solutions, pattern), "left_anti"
    )


def optional(
    solutions: DataFrame, pattern: DataFrame, unbound: Sequence[str] = ()
) -> DataFrame:
    """Left join each solution to every compatible match, keeping unmatched solutions unchanged.

    ``unbound`` lists the shared variables that may be null in a solution. A null matches any value
    and is filled from the match, so each pattern row is keyed by both its value and null.

    Spark cannot split a skewed key on the optional side of an outer join, so matched and unmatched
    solutions are computed separately with an inner join and an anti join.
    """
    join_keys = _shared_variables(solutions.drop(*unbound), pattern)
    wildcard_keys = [f"demanded_{name}" for name in unbound]
    for name, key in zip(unbound, wildcard_keys, strict=True):
        solutions = solutions.withColumn(key, F.array(name))
        pattern = pattern.withColumn(
            key, F.explode(F.array(F.array(name), F.lit([None])))
        )
    join_keys += wildcard_keys
    matched = join_on(solutions.drop(*unbound), pattern, join_keys)
    unmatched = join_on(
        solutions, pattern.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    return matched.unionByName(unmatched, allowMissingColumns=True).drop(*wildcard_keys)


def left_join_details(solutions: DataFrame, details: DataFrame) -> DataFrame:
    """Apply ``optional`` as a single left join, for details with at most one row per join key."""
    return join_on(solutions, details, _shared_variables(solutions, details), "left")


def instantiate_templates(
    solutions: DataFrame, *templates: Template, keep: Sequence[str] = ()
) -> DataFrame:
    """Generate one triple per solution and template in a single pass, without deduplicating.

    Triples with an unbound position or a blank node predicate are dropped individually. The
    ``keep`` columns are passed through.
    """
    exprs = [
        expr
        for s, p, o in templates
        for expr in (as_column(s), F.lit(p), o.cast(TERM_TYPE))
    ]
    stacked = solutions.select(
        *keep, F.stack(F.lit(len(templates)), *exprs).alias("s", "p", "term")
    )
    is_valid = F.isnotnull("s") & ~is_blank_node("p") & F.isnotnull("term.text")
    return stacked.where(is_valid).select(*keep, "s", "p", *spread("term"))


def construct(solutions: DataFrame, *templates: Template) -> DataFrame:
    """Build a deduplicated graph by applying the templates to the solutions."""
    return instantiate_templates(solutions, *templates).distinct()


def _filter_by_predicate(
    graph: DataFrame, predicate: str, where: Column | None
) -> DataFrame:
    has_predicate = F.col("p") == predicate
    return graph.where(has_predicate if where is None else has_predicate & where)


def _shared_variables(left: DataFrame, right: DataFrame) -> list[str]:
    shared = [name for name in left.columns if name in right.columns]
    if not shared:
        raise ValueError(f"No variable is shared by {left.columns} and {right.columns}")
    return shared
