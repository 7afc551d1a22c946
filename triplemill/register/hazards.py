"""Extract the GHS hazard vocabulary from a knowledge base and apply it to products."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplemill.functions.iris import in_namespace, is_iri_safe, mint_iri
from triplemill.functions.terms import (
    IRI,
    TRIPLE_COLUMNS,
    Term,
    iri,
    object_kind_is,
    lang_is,
    literal,
    object_is,
)
from triplemill.functions.text import full_match, look_up
from triplemill.operators.graph import ADDED, REMOVED, merge, statements, union_all
from triplemill.operators.joins import join_lookup
from triplemill.operators.patterns import (
    left_join_details,
    construct,
    exists,
    instantiate_templates,
    matches_pattern,
    join,
    match_links,
    subjects,
    values,
)
from triplemill.scratch import materialize
from triplemill.vocabulary import LANGUAGES, RDF, REGISTER, Vocabulary

UNCHANGED = "kept"

# The knowledge base's language tag for text that is the same in every language.
_ANY_LANGUAGE = "mul"
_CODE_SEPARATOR = "+"


@dataclass(frozen=True)
class CodeFamily:
    """Extraction settings for a family of GHS codes: source class, target class and code pattern.

    Classes and properties are local names in the ``kb``, ``kbp`` and ``ghs`` namespaces.
    """

    source_class: str
    target_class: str
    code_pattern: str = ".*"
    class_property: str = "instanceOf"
    code_property: str = "shortName"
    name_property: str = "officialName"
    image_property: str | None = None


# The patterns follow the GHS format: a letter prefix, three digits and optional further codes.
PICTOGRAMS = CodeFamily("Pictogram", "HazardPictogram", image_property="image")
HAZARD_STATEMENTS = CodeFamily(
    "HazardStatement", "HazardStatement", r"(EUH|H)[0-9]{3}[A-Za-z]{0,3}([+].+)?"
)
PRECAUTIONARY_STATEMENTS = CodeFamily(
    "PrecautionaryStatement", "PrecautionaryStatement", r"P[0-9]{3}([+].+)?"
)


def extract_codes(
    graph: DataFrame,
    family: CodeFamily,
    vocabulary: Vocabulary = REGISTER,
    languages: Sequence[str] = LANGUAGES,
) -> DataFrame:
    """Extract a family's codes from a knowledge base, with class, identifier, names and images.

    An item must have a valid code, a name in one of ``languages`` and, for pictograms, an image.
    Items with the same code are merged. Names and images are joined to the codes but not to each
    other, which avoids a cross product.
    """
    kbp, schema = vocabulary.kbp, vocabulary.schema
    is_source_class = object_is(Term(vocabulary.kb[family.source_class]))
    is_valid_code = (
        lang_is(_ANY_LANGUAGE) & is_iri_safe("o") & full_match("o", family.code_pattern)
    )
    codes = exists(
        values(graph, kbp[family.code_property], "item", "code", is_valid_code),
        subjects(graph, kbp[family.class_property], "item", is_source_class),
    )
    names = values(
        graph, kbp[family.name_property], "item", "value", lang_is(*languages)
    )
    properties = names.withColumn("property", F.lit(schema.name))
    if family.image_property:
        images = values(
            graph, kbp[family.image_property], "item", "value", object_kind_is(IRI)
        )
        properties = union_all(
            properties, images.withColumn("property", F.lit(schema.image))
        )
        for required in (names, images):
            codes = exists(codes, required.select("item").distinct())
    return construct(
        join(codes, properties).withColumn(
            "entry", mint_iri(vocabulary.ghs, "code.text")
        ),
        ("entry", RDF.type, iri(vocabulary.ghs[family.target_class])),
        ("entry", schema.identifier, literal(F.col("code.text"))),
        ("entry", F.col("property"), F.col("value")),
    )


def split_combined_codes(
    codes: DataFrame, vocabulary: Vocabulary = REGISTER
) -> DataFrame:
    """Rewrite each code such as ``P301+P310`` as a combination ``P301P310`` linked to its parts.

    The identifier keeps its plus signs. The statement class is replaced by its combination class.
    """
    ghs = vocabulary.ghs
    is_combined = matches_pattern(p=vocabulary.schema.identifier) & F.col("o").contains(
        _CODE_SEPARATOR
    )
    combination_iri = F.concat(
        F.lit(ghs.iri), F.replace("o", F.lit(_CODE_SEPARATOR))
    ).alias("combination")
    combined_codes = codes.where(is_combined).select(
        "s", combination_iri, F.col("o").alias("code")
    )

    combination_classes = {
        ghs[family.target_class]: ghs[f"{family.target_class}Combination"]
        for family in (HAZARD_STATEMENTS, PRECAUTIONARY_STATEMENTS)
    }
    is_combination_type = (
        F.isnotnull("combination") & matches_pattern(p=RDF.type) & object_kind_is(IRI)
    )
    rewritten_triples = left_join_details(
        codes, combined_codes.drop("code")
    ).withColumns(
        {
            "s": F.coalesce("combination", "s"),
            "o": F.coalesce(
                F.when(is_combination_type, look_up("o", combination_classes)), "o"
            ),
        }
    )
    exploded_codes = combined_codes.withColumn(
        "piece", F.explode(F.split("code", f"[{_CODE_SEPARATOR}]"))
    )
    part_triples = instantiate_templates(
        exploded_codes, ("combination", ghs.hasPart, iri(mint_iri(ghs, "piece")))
    )
    return merge(rewritten_triples, part_triples)


def reconcile_codes(
    extracted: DataFrame,
    ontology: DataFrame,
    products: DataFrame,
    vocabulary: Vocabulary = REGISTER,
) -> DataFrame:
    """Diff the extracted and published codes, returning each triple with its ``change`` and usage.

    ``n_products`` counts products that reference the triple's subject, directly or through a
    combination in either version. A subject is ``orphaned`` if it is in use but was not extracted.
    """
    ghs_triples = statements(ontology).where(in_namespace("s", vocabulary.ghs))
    published = exists(
        ghs_triples, subjects(ghs_triples, vocabulary.schema.identifier, "s")
    )
    all_triples = union_all(
        extracted.selectExpr("*", "true AS is_new"), published
    ).fillna(False)
    change = (
        F.when(F.min("is_new"), ADDED)
        .when(F.max("is_new"), UNCHANGED)
        .otherwise(REMOVED)
    )
    diff = materialize(all_triples.groupBy(*TRIPLE_COLUMNS).agg(change.alias("change")))

    product_codes = match_links(
        products, vocabulary.base.ghs, "product", "code", object_kind_is(IRI)
    )
    parts = match_links(
        diff, vocabulary.ghs.hasPart, "code", "part", object_kind_is(IRI)
    )
    used_codes = product_codes.union(
        join_lookup(product_codes, parts, "code").select("product", "part")
    ).distinct()
    usage_counts = used_codes.groupBy("code").count().toDF("s", "n_products")
    removal_flags = diff.groupBy("s").agg(
        F.bool_and(F.col("change") == REMOVED).alias("is_gone")
    )
    return join(
        diff, left_join_details(removal_flags, usage_counts).fillna(0)
    ).selectExpr(*diff.columns, "n_products", "is_gone AND n_products > 0 AS orphaned")


def hazard_labels(
    products: DataFrame,
    codes: DataFrame,
    vocabulary: Vocabulary = REGISTER,
    languages: Sequence[str] = LANGUAGES,
    fallback: str = "en",
) -> DataFrame:
    """Return ``product, code, lang, label, label_lang``, expanding combinations into their parts.

    Missing translations use the ``fallback`` language. ``label_lang`` records the language used.
    """
    product_codes = match_links(
        products, vocabulary.base.ghs, "product", "code", object_kind_is(IRI)
    )
    parts = match_links(
        codes, vocabulary.ghs.hasPart, "code", "part", object_kind_is(IRI)
    )
    expanded = join_lookup(product_codes, parts, "code", "left")
    individual_codes = expanded.selectExpr(
        "product", "coalesce(part, code) AS code"
    ).distinct()

    names_by_code = codes.where(matches_pattern(p=vocabulary.schema.name)).groupBy(
        F.col("s").alias("code")
    )
    translations = names_by_code.pivot("o_lang", sorted({*languages, fallback})).agg(
        F.min("o")
    )
    stack_args = [
        column
        for language in languages
        for column in (F.lit(language), F.col(language))
    ]
    unpivoted = join_lookup(individual_codes, translations, "code", "left").select(
        "product",
        "code",
        fallback,
        F.stack(F.lit(len(languages)), *stack_args).alias("lang", "own"),
    )
    label_lang = F.when(F.isnotnull("own"), F.col("lang")).when(
        F.isnotnull(fallback), fallback
    )
    label = F.coalesce("own", fallback)
    return unpivoted.select(
        "product", "code", "lang", label.alias("label"), label_lang.alias("label_lang")
    )
