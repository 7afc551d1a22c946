"""Labels and features for training a product category classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplemill.functions.terms import IRI, object_is_node, object_kind_is
from triplemill.operators.hierarchy import ClassHierarchy
from triplemill.operators.joins import join_lookup
from triplemill.operators.patterns import match_links, subjects
from triplemill.register.compositions import product_substances
from triplemill.register.uses import product_pests
from triplemill.vocabulary import RDF, RDFS, REGISTER, Vocabulary


def product_labels(
    graph: DataFrame, ontology: DataFrame, vocabulary: Vocabulary = REGISTER
) -> DataFrame:
    """Return ``item, label`` for every subject with an ingredient.

    Categories are the named subclasses of ``ChemicalProduct`` and ``LivingProduct``. The label is
    null unless exactly one of a product's asserted types is a category.
    """
    base = vocabulary.base
    has_root_parent = object_is_node() & F.col("o").isin(
        base.ChemicalProduct, base.LivingProduct
    )
    top_categories = subjects(ontology, RDFS.subClassOf, "class", has_root_parent)
    categories = ClassHierarchy(ontology).below(top_categories)
    types = match_links(graph, RDF.type, "item", "subclass", object_kind_is(IRI))
    item_categories = join_lookup(types, categories, "subclass", "left_semi")
    labels = item_categories.groupBy("item").agg(
        F.when(F.count("*") == 1, F.min("subclass")).alias("label")
    )
    return subjects(graph, base.ingredient, "item").join(labels, "item", "left")


def product_features(graph: DataFrame, vocabulary: Vocabulary = REGISTER) -> DataFrame:
    """Return ``item, feature`` rows for each product's substances and target pests."""
    substances = product_substances(graph, vocabulary)
    pests = product_pests(graph, vocabulary)
    substance_features = substances.selectExpr(
        "product AS item", "'contains ' || substance AS feature"
    )
    return substance_features.union(pests.selectExpr("product", "'targets ' || pest"))
