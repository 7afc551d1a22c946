"""Incremental maintenance of a stored graph: upserts and source retraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplemill.functions.terms import TRIPLE_COLUMNS, Term, object_is
from triplemill.operators.graph import merge
from triplemill.operators.hierarchy import ClassHierarchy
from triplemill.operators.inference import find_inverse_pairs
from triplemill.operators.joins import join_on, join_selective_lookup
from triplemill.operators.patterns import subjects
from triplemill.scratch import materialize
from triplemill.sizing import broadcast_if_small
from triplemill.vocabulary import OWL, RDF, RDFS


def single_valued_properties(ontology: DataFrame) -> DataFrame:
    """Return the functional properties of an ontology in column ``p``."""
    functional_properties = subjects(
        ontology, RDF.type, "p", object_is(Term(OWL.FunctionalProperty))
    )
    return broadcast_if_small(materialize(functional_properties))


def keep_latest_values(dated: DataFrame, single_valued: DataFrame) -> DataFrame:
    """Deduplicate triples, keeping the latest ``last_loaded_at`` and dropping superseded values.

    Single-valued properties keep each subject's most recently loaded values; other properties
    accumulate. Applying this to subsets first, in any order and any number of times, gives the same
    result.
    """
    max_loaded_at = F.max("last_loaded_at").alias("last_loaded_at")
    multi_valued_triples, single_valued_triples = (
        dated.join(single_valued, "p", how).groupBy(*TRIPLE_COLUMNS).agg(max_loaded_at)
        for how in ("left_anti", "left_semi")
    )
    latest_loads = single_valued_triples.groupBy("s", "p").agg(max_loaded_at)
    return multi_valued_triples.unionByName(
        join_on(single_valued_triples, latest_loads, latest_loads.columns)
    )


def trace_provenance(triples: DataFrame) -> DataFrame:
    """Apply the inverse and then the subclass rule, tracking the source file of every triple.

    Given the axioms, each inferred triple follows from a single statement and inherits its
    ``source_file``. The result has one row per triple and file, and ``stated`` indicates whether
    that file asserts the triple explicitly.
    """
    stated = triples.select(*TRIPLE_COLUMNS, "source_file", F.lit(True).alias("stated"))
    inverse_triples = (
        find_inverse_pairs(stated).reverse(stated).withColumn("stated", F.lit(False))
    )
    with_inverses = stated.union(inverse_triples)
    types = (
        ClassHierarchy(with_inverses)
        .inherited_types(with_inverses)
        .withColumn("stated", F.lit(False))
    )
    grouped = with_inverses.union(types).groupBy(*TRIPLE_COLUMNS, "source_file")
    return grouped.agg(F.bool_or("stated").alias("stated"))


def retract_sources(
    provenance: DataFrame, is_retracted: Column
) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``trace_provenance`` into remaining rows and deletion candidates.

    ``is_retracted`` is a condition on ``source_file``. Normally this is just a filter. Inference is
    rerun only if a retracted file supported an axiom, as any inferred triple may depend on it.
    """
    is_retracted = F.coalesce(is_retracted, F.lit(False))
    remaining = provenance.where(~is_retracted)
    deletion_candidates = provenance.where(is_retracted)
    if deletion_candidates.where(
        F.col("p").isin(OWL.inverseOf, RDFS.subClassOf)
    ).isEmpty():
        return remaining, deletion_candidates
    return trace_provenance(remaining.where("stated")), provenance.withColumn(
        "stated", F.col("stated") & is_retracted
    )


def find_unsupported_triples(
    deletion_candidates: DataFrame, remaining: DataFrame
) -> DataFrame:
    """Return the candidate triples that no remaining source supports, with ``was_stated`` flags."""
    candidates = materialize(
        deletion_candidates.groupBy(*TRIPLE_COLUMNS).agg(
            F.bool_or("stated").alias("was_stated")
        )
    )
    supported = join_selective_lookup(
        remaining.select(*TRIPLE_COLUMNS), candidates, TRIPLE_COLUMNS, "left_semi"
    )
    return candidates.join(merge(supported), list(TRIPLE_COLUMNS), "left_anti")
