"""SHACL shapes as configuration: a flat list of constraints, checked before any data is read."""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplemill.functions.terms import (
    BNODE,
    IRI,
    LITERAL,
    OBJECT_COLUMNS,
    TERM_TYPE,
    Term,
    object_term,
)
from triplemill.functions.text import look_up
from triplemill.functions.xsd import NUMERIC_DATATYPES
from triplemill.operators.graph import statements
from triplemill.operators.lists import list_members, unroll_lists
from triplemill.operators.patterns import left_join_details, join, match_links, match
from triplemill.operators.pivot import min_object_per_predicate
from triplemill.scratch import materialize
from triplemill.sizing import collect_config_rows, collect_if_small, create_small_df
from triplemill.vocabulary import RDF, SH

log = logging.getLogger(__name__)

# The supported SHACL Core constraint components, by the local names of their parameters.
COUNT_COMPONENTS = ("minCount", "maxCount", "qualifiedMinCount")
VALUE_COMPONENTS = (
    "datatype",
    "nodeKind",
    "pattern",
    "minLength",
    "class",
    "in",
    "minExclusive",
    "languageIn",
    "node",
)
COMPONENTS = (*COUNT_COMPONENTS, "uniqueLang", *VALUE_COMPONENTS)

# The SHACL name of each kind of term. A name such as ``BlankNodeOrIRI`` allows two.
NODE_KINDS = {BNODE: "BlankNode", IRI: "IRI", LITERAL: "Literal"}

# These two choose where lists are walked and searched. No result depends on them.
MAX_FETCHED_TRIPLES = 100_000
MAX_INLINE_MEMBERS = 32

_LIST_PARAMETERS = ("in", "languageIn")
_PARAMETERS = (*COMPONENTS, "qualifiedValueShape")
_STRUCTURE = ("targetClass", "property", "path", "severity", "message", "deactivated")
_DOCUMENTATION = ("name", "description", "order", "group", "defaultValue")
_PREFIX_DECLARATIONS = ("declare", "prefix", "namespace")
_UNDERSTOOD = {*_PARAMETERS, *_STRUCTURE, *_DOCUMENTATION, *_PREFIX_DECLARATIONS}


class ShapeError(ValueError):
    """The shapes are recursive or ill-formed, or use a part of SHACL that is not supported."""


@dataclass(frozen=True)
class Constraint:
    """One parameter of one shape. Without a ``path`` it applies to the focus node itself."""

    shape: str
    path: str | None
    component: str
    argument: Term
    members: tuple[Term, ...] | None  # None for a list in ``Shapes.long_lists``.
    inner: str | None
    severity: str
    message: str | None


class Shapes:
    """The constraints and targets of a shapes graph.

    An ``sh:in`` list may be as long as a code list is. Unless it is short, its members are not
    configuration but rows of the stored table ``long_lists``: each ``value`` with its ``lists``.
    """

    def __init__(self, graph: DataFrame) -> None:
        graph = statements(graph)
        whole = collect_if_small(graph.distinct(), MAX_FETCHED_TRIPLES)
        if whole is None:
            outside_lists = graph.where(~F.col("p").isin(RDF.first, RDF.rest))
            rows = collect_config_rows(outside_lists, "The shapes graph")
        else:
            rows = whole.to_pylist()
        self._facts: dict[str, dict[str, list[Term]]] = defaultdict(
            lambda: defaultdict(list)
        )
        for row in rows:
            self._facts[row["s"]][row["p"]].append(
                Term(*(row[name] for name in OBJECT_COLUMNS))
            )

        self._short_lists: dict[str, tuple[Term, ...]] = {}
        members = (
            self._unroll_lists(graph) if whole is None else self._read_lists(graph)
        )
        self.long_lists = members and materialize(
            members.groupBy(F.col("item").alias("value")).agg(
                F.collect_set("head").alias("lists")
            )
        )
        labels = sorted(self._facts)
        for label in labels:
            self._reject_unsupported(label)

        active = [
            label for label in labels if "true" not in self._texts(label, "deactivated")
        ]
        self._own = {label: list(self._read_constraints(label)) for label in active}
        self._targets: dict[str, set[str]] = defaultdict(set)
        for label in active:
            for shape in (label, *self._nodes(label, "property")):
                self._targets[shape].update(self._nodes(label, "targetClass"))

        self.constraints = [
            constraint for own in self._own.values() for constraint in own
        ]
        self.node_shapes = [
            label
            for label in labels
            if Term(SH.NodeShape) in self._objects(label, RDF.type)
        ]
        self.undefined = sorted(
            {c.inner for c in self.constraints if c.inner} - set(labels)
        )
        for label in self.undefined:
            log.warning(
                "Shape %s is referred to but not defined, so it accepts everything",
                label,
            )
        self._depths: dict[Constraint, int] = {}
        for constraint in self.constraints:
            self._measure(constraint, ())

    def targets(self, shape: str) -> set[str]:
        """The target classes of a shape, or of the node shapes that own a property shape."""
        return self._targets.get(shape, set())

    def required_by(self, shape: str | None) -> list[Constraint]:
        """All that a node must meet to conform: a shape's constraints and its property shapes'."""
        if shape not in self._own:
            return []
        parts = (shape, *self._nodes(shape, "property"))
        return [constraint for part in parts for constraint in self._own.get(part, [])]

    def nested_in(self, constraint: Constraint) -> list[Constraint]:
        """The constraints that a constraint's inner shapes put on each of its values."""
        direct = self.required_by(constraint.inner)
        on_value = [inner for inner in direct if inner.path is None]
        return direct + [
            deeper for inner in on_value for deeper in self.nested_in(inner)
        ]

    def depth(self, constraint: Constraint) -> int:
        """How many layers of property constraints must be evaluated before this one."""
        return self._depths[constraint]

    def _measure(self, constraint: Constraint, outer: tuple[Constraint, ...]) -> int:
        if constraint in outer:
            raise ShapeError(f"Shape {constraint.inner} is recursive")
        if constraint not in self._depths:
            below = [
                self._measure(inner, (*outer, constraint)) + (inner.path is not None)
                for inner in self.required_by(constraint.inner)
            ]
            self._depths[constraint] = max(below, default=0)
        return self._depths[constraint]

    def _read_constraints(self, shape: str) -> Iterator[Constraint]:
        path = min(self._texts(shape, "path"), default=None)
        message = min(self._texts(shape, "message"), default=None)
        severity = min(self._texts(shape, "severity"), default=SH.Violation)
        qualifier = min(self._texts(shape, "qualifiedValueShape"), default=None)
        for component in COMPONENTS:
            is_list = component in _LIST_PARAMETERS
            for argument in self._objects(shape, SH[component]):
                _check_argument(shape, component, argument)
                members = self._short_lists.get(argument.text) if is_list else ()
                inner = {"node": argument.text, "qualifiedMinCount": qualifier}.get(
                    component
                )
                if inner or component != "qualifiedMinCount":
                    yield Constraint(
                        shape,
                        path,
                        component,
                        argument,
                        members,
                        inner,
                        severity,
                        message,
                    )

    def _reject_unsupported(self, label: str) -> None:
        used = {
            p.removeprefix(SH.iri) for p in self._facts[label] if p.startswith(SH.iri)
        }
        if unknown := sorted(used - _UNDERSTOOD):
            raise ShapeError(
                f"Shape {label} uses sh:{unknown[0]}, which is not supported"
            )
        if "path" in used and [path.kind for path in self._objects(label, SH.path)] != [
            IRI
        ]:
            raise ShapeError(f"The path of shape {label} is not a single predicate")
        if {"path", "property"} <= used:
            raise ShapeError(
                f"Property shape {label} has sh:property, which is not supported"
            )
        if "path" not in used and used & {*COUNT_COMPONENTS, "uniqueLang"}:
            raise ShapeError(f"Shape {label} counts values but has no sh:path")

    def _read_lists(self, graph: DataFrame) -> DataFrame | None:
        """From the fetched cells: note the short lists, and give ``head, item`` of any others."""
        lists = {head: self._list(head) for head in self._heads(*_LIST_PARAMETERS)}
        is_long = {
            head for head, members in lists.items() if len(members) > MAX_INLINE_MEMBERS
        }
        is_long -= self._heads("languageIn")
        self._short_lists = {head: lists[head] for head in lists.keys() - is_long}
        rows = [(head, member._asdict()) for head in is_long for member in lists[head]]
        schema = f"head string, item {TERM_TYPE}"
        return create_small_df(graph.sparkSession, rows, schema) if rows else None

    def _unroll_lists(self, graph: DataFrame) -> DataFrame:
        """The same for cells too many to fetch. Only the lists of languages leave the cluster."""
        heads = create_small_df(
            graph.sparkSession, zip(self._heads(*_LIST_PARAMETERS)), "head string"
        )
        members = list_members(graph, heads)
        of_languages = self._heads("languageIn")
        self._short_lists = dict.fromkeys(of_languages, ())
        ranges = members.where(F.col("head").isin(*of_languages))
        for row in collect_config_rows(ranges, "The set of language ranges"):
            self._short_lists[row["head"]] += (Term(**row["item"]),)
        return members

    def _heads(self, *parameters: str) -> set[str]:
        named = (
            (shape, parameter) for shape in self._facts for parameter in parameters
        )
        return {
            head for shape, parameter in named for head in self._texts(shape, parameter)
        }

    def _list(self, head: str) -> tuple[Term, ...]:
        members, cell = {}, head
        while cell not in members and (firsts := self._objects(cell, RDF.first)):
            members[cell] = firsts[0]
            cell = min(self._objects(cell, RDF.rest), default=Term(RDF.nil)).text
        return tuple(members.values())

    def _objects(self, subject: str, predicate: str) -> list[Term]:
        return sorted(self._facts.get(subject, {}).get(predicate, ()))

    def _texts(self, shape: str, parameter: str) -> list[str]:
        return [value.text for value in self._objects(shape, SH[parameter])]

    def _nodes(self, shape: str, parameter: str) -> list[str]:
        return [
            v.text for v in self._objects(shape, SH[parameter]) if v.kind != LITERAL
        ]


def build_constraint_table(graph: DataFrame) -> DataFrame:
    """The parameters of all property shapes but ``sh:nodeKind``, with lists spread over rows.

    Unlike ``Shapes`` this judges nothing, so it also serves to inspect shapes that are rejected.
    """
    names = {SH[name]: name for name in _PARAMETERS if name != "nodeKind"}
    parameters = (
        match(graph, F.col("p").isin(*names))
        .select("s", look_up("p", names), object_term())
        .toDF("shape", "component", "item")
    )
    is_list = F.col("component").isin(*_LIST_PARAMETERS)
    lists = parameters.where(is_list & (F.col("item.kind") != LITERAL)).selectExpr(
        "shape", "component", "item.text AS head"
    )
    members = join(lists, unroll_lists(graph, lists.select("head"))).drop("head")
    arguments = (
        parameters.where(~is_list).withColumn("position", F.lit(0)).unionByName(members)
    )
    details = min_object_per_predicate(graph, {"path": SH.path, "message": SH.message})
    owned = join(match_links(graph, SH.property, "node_shape", "shape"), arguments)
    return left_join_details(owned, details.withColumnRenamed("s", "shape")).selectExpr(
        "node_shape",
        "shape",
        "path.text AS path",
        "component",
        "position",
        "item.text AS argument",
        "item.kind AS argument_kind",
        "message.text AS message",
    )


def _check_argument(shape: str, component: str, argument: Term) -> None:
    if component in (*COUNT_COMPONENTS, "minLength") and not re.fullmatch(
        r"\+?\d+", argument.text
    ):
        raise ShapeError(f"sh:{component} of shape {shape} is not a count")
    if component == "minExclusive" and argument.datatype not in NUMERIC_DATATYPES:
        raise ShapeError(
            f"Only numbers are supported as sh:minExclusive, unlike in shape {shape}"
        )
