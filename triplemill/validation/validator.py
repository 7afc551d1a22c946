"""Find SHACL constraint violations with a single scan of the graph's values.

The relevant triples and the nodes to validate are materialized once, bucketed by subject.
Constraints are then evaluated in batches by type. Value checks, counts and joins to focus nodes
are all bucket-local; only looking up the node that a value references needs another shuffle.
Nested shapes are evaluated bottom-up, and each constraint is evaluated once regardless of how many
shapes reference it.

In DataFrames, a constraint is identified by its ``number``. Each node has ``tags``: its classes,
which make it a target, and its incoming paths, which determine the nested shapes that apply. A
failure is kept only if the node has a tag that the constraint applies to.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from contextlib import ExitStack
from functools import cached_property
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplemill.functions.terms import (
    LITERAL,
    TERM_TYPE,
    object_is_node,
    node,
    object_term,
)
from triplemill.functions.text import nested_literal
from triplemill.operators.graph import statements, union_all
from triplemill.operators.hierarchy import ClassHierarchy
from triplemill.operators.joins import join_lookup, join_on
from triplemill.operators.keyed_table import (
    SLOT,
    KeyedTable,
    choose_bucket_count,
    count_rows_per_cell,
)
from triplemill.scratch import BucketedTable, materialize, release
from triplemill.sizing import create_small_df
from triplemill.validation.constraints import (
    BROKEN,
    CLASSES,
    LISTS,
    satisfies_constraint,
    lookups,
)
from triplemill.validation.shapes import (
    COMPONENTS,
    COUNT_COMPONENTS,
    VALUE_COMPONENTS,
    Constraint,
    Shapes,
)
from triplemill.vocabulary import RDF, RDFS

ROWS_PER_BUCKET = 20_000

_FOCUS = [SLOT, "focus"]
_FAILURES_SCHEMA = f"focus string, tags array<string>, number int, value {TERM_TYPE}, lang string, n_values bigint"
_DETAILS = ("shape", "path", "component", "argument", "severity", "message")
_DETAILS_TYPE = (
    f"array<struct<{','.join(f'{name}:string' for name in _DETAILS)},"
    "checks:array<string>,reports:array<string>>>"
)
_BOUNDS_TYPE = (
    "map<string,array<struct<number:int,place:int,least:bigint,most:bigint>>>"
)

# Sentinel path for constraints that apply to the focus node itself.
_ITSELF = ""

# Prefix that turns a path into a tag for its value nodes. No class name starts with it.
_VALUE_OF = "^"


class _GraphSubset(NamedTuple):
    """The deduplicated triples and the nodes to validate for a subset of subjects."""

    triples: DataFrame
    nodes: DataFrame


class Validator:
    """Validates a graph against all or selected constraint components of the given shapes.

    The graph may contain duplicate rows. The class hierarchy is derived from the graph unless
    ``hierarchy`` is provided.
    """

    def __init__(
        self,
        graph: DataFrame,
        shapes: Shapes,
        components: Collection[str] = COMPONENTS,
        hierarchy: ClassHierarchy | None = None,
    ) -> None:
        self.graph = graph
        self.shapes = shapes
        self.reported = [
            constraint
            for constraint in shapes.constraints
            if constraint.component in components and shapes.targets(constraint.shape)
        ]
        self._hierarchy = hierarchy
        self._stored = ExitStack()
        self._checked_tags: dict[Constraint, set[str]] = defaultdict(set)
        for constraint in self.reported:
            self._check_on(constraint, shapes.targets(constraint.shape))
        self._numbers = {
            constraint: number for number, constraint in enumerate(self._checked_tags)
        }

    @property
    def nodes(self) -> DataFrame:
        """``focus, tags`` for each relevant node. Tags are its classes and incoming paths."""
        return self._nodes.select("focus", "tags")

    @cached_property
    def violations(self) -> DataFrame:
        """One row per validation result.

        Each row has ``focus`` and the constraint's ``shape, path, component, argument, severity``
        and ``message``. Where applicable, it also has the invalid ``value`` term, the duplicate
        ``lang`` or the count ``n_values``.
        """
        max_depth = max(map(self.shapes.depth, self._numbers), default=0)
        layers: list[DataFrame] = []
        for depth in range(max_depth + 1):
            constraints = [c for c in self._numbers if self.shapes.depth(c) == depth]
            layer = self._evaluate(constraints, layers)
            layers.append(layer if depth == max_depth else self._store(layer))
        return union_all(*layers).where("is_reported").drop("is_reported")

    def release(self) -> None:
        """Release the materialized tables. Call only when the results are no longer needed."""
        self._stored.close()

    def _store(self, df: DataFrame) -> DataFrame:
        table = materialize(df)
        self._stored.callback(release, table)
        return table

    @cached_property
    def _triples(self) -> KeyedTable:
        """The triples needed for validation. A subject-only scan runs first to detect skew."""
        paths = {
            RDF.type,
            *(constraint.path for constraint in self._numbers if constraint.path),
        }
        paths |= set() if self._hierarchy else {RDFS.subClassOf}
        spark = self.graph.sparkSession
        triples = statements(self.graph).where(F.col("p").isin(*paths))
        cell_counts = count_rows_per_cell(triples, "s")
        table = KeyedTable(
            spark,
            "s",
            choose_bucket_count(spark, sum(cell_counts.values()), ROWS_PER_BUCKET),
        )
        # Cluster rows by path so each constraint group's scan can skip the pages of other paths.
        table.add(
            triples.withColumn("run", F.hash("p")),
            cell_counts,
            distinct=True,
            order=["run"],
        )
        self._stored.callback(table.release)
        return table

    @cached_property
    def _nodes(self) -> DataFrame:
        tags = set().union(*self._checked_tags.values())
        triples = self._triples.read()
        for constraint in self._numbers:
            checks = (constraint, *self.shapes.nested_in(constraint))
            tags.update(
                check.argument.text for check in checks if check.component == "class"
            )
        paths = [
            tag.removeprefix(_VALUE_OF) for tag in tags if tag.startswith(_VALUE_OF)
        ]
        hierarchy = self._hierarchy or ClassHierarchy(triples)
        instances = hierarchy.classify(triples, tags).select("node", "class")
        edges = triples.where(F.col("p").isin(*paths) & object_is_node())
        node_tags = instances.union(
            edges.select("o", F.concat(F.lit(_VALUE_OF), "p"))
        ).toDF("s", "tag")
        by_node = self._triples.with_slot(node_tags).groupBy(self._triples.buckets.keys)
        nodes = BucketedTable(triples.sparkSession, self._triples.buckets)
        nodes.add(by_node.agg(F.collect_set("tag").alias("tags")))
        self._stored.callback(nodes.release)
        return nodes.read().withColumnRenamed("s", "focus")

    @cached_property
    def _parts(self) -> list[_GraphSubset]:
        """Subsets for single-bucket subjects and any skewed ones, which are deduplicated here."""
        non_skewed, *skewed = self._triples.parts(self._triples.read())
        triples = [non_skewed, *(self._store(df.distinct()) for df in skewed)]
        nodes = self._triples.parts(self._nodes.withColumnRenamed("focus", "s"))
        return [
            _GraphSubset(part_triples, part_nodes.withColumnRenamed("s", "focus"))
            for part_triples, part_nodes in zip(triples, nodes, strict=True)
        ]

    def _check_on(self, constraint: Constraint, tags: set[str]) -> None:
        """Register a constraint for nodes with these tags, and nested shapes for their values."""
        if tags <= self._checked_tags[constraint]:
            return
        self._checked_tags[constraint] |= tags
        for inner in self.shapes.nested_in(constraint):
            if inner.path is not None:
                self._check_on(
                    inner, {_VALUE_OF + constraint.path} if constraint.path else tags
                )

    def _evaluate(
        self, constraints: Sequence[Constraint], inner: Sequence[DataFrame]
    ) -> DataFrame:
        """Return the violations of one constraint layer, given those of its nested layers."""
        failures = chain(
            *(self._failures(part, constraints, inner) for part in self._parts)
        )
        empty_df = create_small_df(self.graph.sparkSession, [], _FAILURES_SCHEMA)
        return self._with_details(union_all(empty_df, *failures))

    def _failures(
        self,
        part: _GraphSubset,
        constraints: Sequence[Constraint],
        inner: Sequence[DataFrame],
    ) -> Iterator[DataFrame]:
        def iter_groups(
            *components: str,
        ) -> Iterator[tuple[list[Constraint], DataFrame]]:
            groups = defaultdict(list)
            for constraint in constraints:
                if constraint.component in components and not _is_disabled(constraint):
                    groups[lookups(constraint, self.shapes)].append(constraint)
            for lookup_names, group in groups.items():
                yield group, self._look_up(
                    self._values(part, group), lookup_names, inner
                )

        candidate_failures = [
            self._bad_values(*group) for group in iter_groups(*VALUE_COMPONENTS)
        ]
        candidate_failures += [
            self._repeated_tags(*group) for group in iter_groups("uniqueLang")
        ]
        if candidate_failures:
            yield union_all(*candidate_failures).join(part.nodes, _FOCUS)
        yield from (
            self._bad_counts(*group, part.nodes)
            for group in iter_groups(*COUNT_COMPONENTS)
        )

    @staticmethod
    def _values(part: _GraphSubset, constraints: Sequence[Constraint]) -> DataFrame:
        """Return each focus node's distinct ``path, value`` pairs for the constraints' paths."""
        paths = sorted({constraint.path or _ITSELF for constraint in constraints})
        values = part.triples.where(F.col("p").isin(*paths)).select(
            SLOT, "s", "p", object_term()
        )
        if _ITSELF in paths:
            values = values.union(
                part.nodes.select(*_FOCUS, F.lit(_ITSELF), node(F.col("focus")))
            )
        return values.toDF(*_FOCUS, "path", "value")

    def _look_up(
        self,
        values: DataFrame,
        lookup_names: Collection[str],
        inner: Sequence[DataFrame],
    ) -> DataFrame:
        """Enrich values with the requested lookups: list membership, classes or violated shapes."""
        for name in sorted(lookup_names):
            if name == LISTS:
                values = join_lookup(values, self.shapes.long_lists, "value", "left")
                continue
            lookup_df = (
                self.nodes
                if name == CLASSES
                else _collect_violated_shapes(union_all(*inner))
            )
            keyed_df = values.withColumn("target", F.col("value.text"))
            values = join_on(
                keyed_df, lookup_df.toDF("target", name), "target", "left"
            ).drop("target")
            values = values.withColumn(
                name, F.when(F.col("value.kind") != LITERAL, F.col(name))
            )
        return values

    def _bad_values(
        self, constraints: Sequence[Constraint], values: DataFrame
    ) -> DataFrame:
        number, shapes = F.col("number"), self.shapes
        conditions = [
            F.when(number == self._numbers[c], satisfies_constraint(c, shapes))
            for c in constraints
        ]
        checks = values.withColumn("number", self._numbers_on_path(constraints))
        return checks.where(~F.coalesce(*conditions)).select(*_FOCUS, "number", "value")

    def _repeated_tags(
        self, constraints: Sequence[Constraint], values: DataFrame
    ) -> DataFrame:
        by_language = values.where("value.lang != ''").groupBy(
            *_FOCUS, "path", "value.lang"
        )
        duplicates = by_language.agg(F.count("*").alias("n_values")).where(
            "n_values > 1"
        )
        return duplicates.withColumn("number", self._numbers_on_path(constraints)).drop(
            "path"
        )

    def _bad_counts(
        self, constraints: Sequence[Constraint], values: DataFrame, nodes: DataFrame
    ) -> DataFrame:
        """Count values once per subject and path, then check each node against its tags' bounds."""
        constraints_by_key = {
            (constraint.path, constraint.inner): constraint
            for constraint in constraints
        }
        count_exprs = [
            F.count_if(
                (F.col("path") == constraint.path)
                & satisfies_constraint(constraint, self.shapes)
            )
            for constraint in constraints_by_key.values()
        ]
        counts = values.groupBy(_FOCUS).agg(F.array(*count_exprs).alias("counts"))
        bounds = defaultdict(list)
        for constraint in constraints:
            bound_field = "most" if constraint.component == "maxCount" else "least"
            for tag in self._checked_tags[constraint]:
                bounds[tag].append(
                    {
                        "number": self._numbers[constraint],
                        "place": list(constraints_by_key).index(
                            (constraint.path, constraint.inner)
                        ),
                        bound_field: int(constraint.argument.text),
                    }
                )
        return (
            nodes.join(counts, _FOCUS, "left")
            .withColumn("tag", F.explode("tags"))
            .select(
                "*",
                F.inline(F.try_element_at(nested_literal(bounds, _BOUNDS_TYPE), "tag")),
            )
            .withColumn("n_values", F.expr("coalesce(counts[place], 0)"))
            .where("n_values < least OR n_values > most")
            .select(*_FOCUS, "tags", "number", "n_values")
            .distinct()
        )

    def _numbers_on_path(self, constraints: Sequence[Constraint]) -> Column:
        numbers = defaultdict(list)
        for constraint in constraints:
            numbers[constraint.path or _ITSELF].append(self._numbers[constraint])
        return F.explode(
            F.try_element_at(nested_literal(numbers, "map<string,array<int>>"), "path")
        )

    def _with_details(self, failures: DataFrame) -> DataFrame:
        """Add constraint metadata and filter failures to the nodes each constraint applies to."""
        targets = {c: self.shapes.targets(c.shape) for c in self.reported}
        metadata = [
            {name: getattr(constraint, name) for name in _DETAILS}
            | {
                "argument": constraint.argument.text,
                "checks": sorted(tags),
                "reports": sorted(targets.get(constraint, ())),
            }
            for constraint, tags in self._checked_tags.items()
        ]
        enriched_df = failures.withColumn(
            "about", F.get(nested_literal(metadata, _DETAILS_TYPE), "number")
        )
        return enriched_df.where("arrays_overlap(tags, about.checks)").selectExpr(
            "focus",
            *(f"about.{name}" for name in _DETAILS),
            "value",
            "lang",
            "n_values",
            "arrays_overlap(tags, about.reports) AS is_reported",
        )


def _is_disabled(constraint: Constraint) -> bool:
    return constraint.component == "uniqueLang" and constraint.argument.text != "true"


def _collect_violated_shapes(violations: DataFrame) -> DataFrame:
    return violations.groupBy("focus").agg(F.collect_set("shape").alias(BROKEN))
