"""Module extraction: reduce a class model to the subset that a dataset requires."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplemill.functions.terms import (
    BNODE,
    IRI,
    TRIPLE_COLUMNS,
    object_is_node,
    object_kind_is,
)
from triplemill.operators.graph import merge, statements
from triplemill.operators.joins import join_selective_lookup
from triplemill.operators.paths import find_reachable_nodes
from triplemill.operators.patterns import matches_pattern, match_links, not_exists
from triplemill.scratch import materialize
from triplemill.vocabulary import RDF, RDFS, REGISTER, Vocabulary


def extract_model_module(
    model: DataFrame,
    data: DataFrame,
    ontology: DataFrame,
    vocabulary: Vocabulary = REGISTER,
) -> DataFrame:
    """Return the model triples that the data requires, each with its ``reason``.

    The types in the data and all their ancestors, in the model or the ontology, are ``needed`` and
    included in full, with their restrictions and lists. Any other IRI they reference is
    ``mentioned`` and keeps only its types and names.
    """
    model = statements(model)
    used_types = data.where(matches_pattern(p=RDF.type) & object_is_node()).select("o")
    classes = find_reachable_nodes(
        used_types, match_links(statements(model, ontology), RDFS.subClassOf, "s", "o")
    )
    needed_subjects = find_reachable_nodes(
        classes, model.where(object_kind_is(BNODE)).select("s", "o")
    ).toDF("s")
    needed = materialize(
        merge(join_selective_lookup(model, needed_subjects, "s", "left_semi"))
    )

    referenced_iris = needed.where(object_kind_is(IRI)).selectExpr("o AS s").distinct()
    is_stub = F.col("p").isin(
        RDF.type, RDFS.label, vocabulary.schema.name
    ) & ~object_kind_is(BNODE)
    stub_subjects = materialize(not_exists(referenced_iris, needed_subjects))
    mentioned = merge(
        join_selective_lookup(model.where(is_stub), stub_subjects, "s", "left_semi")
    )
    return needed.selectExpr(*TRIPLE_COLUMNS, "'needed' AS reason").union(
        mentioned.selectExpr(*TRIPLE_COLUMNS, "'mentioned'")
    )
