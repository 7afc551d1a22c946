"""Infer draft SHACL shapes by profiling the property usage of each class."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplemill.functions.terms import BLANK_PREFIX, iri, is_blank_node, literal, node
from triplemill.functions.text import look_up
from triplemill.functions.xsd import is_well_formed_per_row
from triplemill.operators.graph import merge
from triplemill.operators.hierarchy import ClassHierarchy
from triplemill.operators.patterns import (
    left_join_details,
    construct,
    matches_pattern,
    join,
)
from triplemill.scratch import materialize
from triplemill.validation.shapes import NODE_KINDS
from triplemill.vocabulary import RDF, SH, XSD


def profile_properties(graph: DataFrame) -> DataFrame:
    """Profile the properties of each named class, including instances of its subclasses.

    Reports counts, node kind, most frequent datatype and language tag uniqueness. ``well_formed``
    is true if every literal is valid for its datatype. Values are pre-aggregated per subject
    before the join with class memberships.
    """
    is_well_formed = is_well_formed_per_row(F.col("o"), F.col("o_dt"))
    value_counts = materialize(
        merge(graph.where(~matches_pattern(p=RDF.type)))
        .groupBy(
            F.col("s").alias("node"),
            F.col("p").alias("path"),
            "o_kind",
            "o_dt",
            "o_lang",
        )
        .agg(F.count("*").alias("n"), F.bool_and(is_well_formed).alias("well_formed"))
    )
    members = ClassHierarchy(graph).memberships(graph).where(~is_blank_node("class"))
    members = materialize(members.selectExpr("node", "class AS class_iri"))

    per_node = value_counts.groupBy("node", "path").agg(
        F.sum("n").alias("n"),
        F.min("o_kind").alias("first_kind"),
        F.max("o_kind").alias("last_kind"),
        F.expr("bool_and(o_lang = '' OR n = 1) AS unique_lang"),
        F.bool_and("well_formed").alias("well_formed"),
    )
    per_path = join(per_node, members).groupBy("class_iri", "path")
    counts = per_path.agg(
        F.count("*").alias("n_with"),
        F.min("n").alias("fewest"),
        F.max("n").alias("max_count"),
        F.sum("n").alias("n_values"),
        F.expr(
            "if(min(first_kind) = max(last_kind), min(first_kind), NULL) AS node_kind"
        ),
        *(F.bool_and(name).alias(name) for name in ("unique_lang", "well_formed")),
    )
    per_type = join(value_counts.where("o_dt != ''"), members).groupBy(
        "class_iri", "path", "o_dt"
    )
    most_frequent = F.min(F.struct("rarity", "o_dt"))
    datatypes = (
        per_type.agg((-F.sum("n")).alias("rarity"))
        .groupBy("class_iri", "path")
        .agg(
            most_frequent.o_dt.alias("datatype"),
            (-most_frequent.rarity).alias("n_datatype"),
        )
    )
    class_sizes = members.groupBy("class_iri").agg(F.count("*").alias("n_instances"))
    return left_join_details(join(counts, class_sizes), datatypes).selectExpr(
        *("class_iri", "path", "n_instances", "n_with"),
        "if(n_with < n_instances, 0, fewest) AS min_count",
        *("max_count", "n_values", "node_kind", "datatype"),
        "coalesce(n_datatype, 0) AS n_datatype",
        *("unique_lang", "well_formed"),
    )


def infer_shapes(profile: DataFrame) -> DataFrame:
    """Build a node shape per class and a property shape per profile row.

    Only constraints that all the profiled data satisfies are emitted.
    """

    def build_shape_id(*key_cols: str) -> Column:
        return F.concat_ws("-", F.lit(f"{BLANK_PREFIX}shape"), *map(F.md5, key_cols))

    def to_count_literal(col_name: str) -> Column:
        return literal(F.nullif(col_name, F.lit(0)).cast("string"), XSD.integer)

    kinds = {kind: SH[name] for kind, name in NODE_KINDS.items()}
    datatype = F.when(
        F.expr("n_datatype = n_values AND well_formed"), F.col("datatype")
    )
    unique_lang = F.when(
        F.col("unique_lang") & (F.col("datatype") == RDF.langString), "true"
    )
    return construct(
        profile.withColumns(
            {
                "owner": build_shape_id("class_iri"),
                "shape": build_shape_id("class_iri", "path"),
            }
        ),
        ("owner", RDF.type, iri(SH.NodeShape)),
        ("owner", SH.targetClass, iri(F.col("class_iri"))),
        ("owner", SH.property, node(F.col("shape"))),
        ("shape", SH.path, iri(F.col("path"))),
        ("shape", SH.minCount, to_count_literal("min_count")),
        ("shape", SH.maxCount, to_count_literal("max_count")),
        ("shape", SH.nodeKind, iri(look_up("node_kind", kinds))),
        ("shape", SH.datatype, iri(datatype)),
        ("shape", SH.uniqueLang, literal(unique_lang, XSD.boolean)),
    )
