"""Match each product with a lapsed approval to the active product with the largest use overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplemill.operators.overlap import find_best_overlaps
from triplemill.operators.patterns import matches_pattern, join
from triplemill.register.products import ACTIVE
from triplemill.register.uses import product_uses
from triplemill.scratch import materialize
from triplemill.vocabulary import REGISTER, XSD, Vocabulary

LAPSED_STATUSES = ("expired", "suspended", "withdrawn")


def substitute_products(
    graph: DataFrame, vocabulary: Vocabulary = REGISTER
) -> DataFrame:
    """Return ``product, n_uses, n_uncovered, substitute, n_shared`` per lapsed product with a use.

    A use is a (crop, pest) pair. A product that is both active and lapsed is treated as lapsed.
    Ties between substitutes are broken by ascending product identifier. ``n_uncovered`` counts
    the uses that no active product covers.
    """
    is_status = matches_pattern(p=vocabulary.base.status) & (
        F.col("o_dt") == XSD.string
    )
    statuses = graph.where(
        is_status & F.col("o").isin(ACTIVE.text, *LAPSED_STATUSES)
    ).groupBy("s")
    statuses = statuses.agg(F.bool_or(F.col("o").isin(*LAPSED_STATUSES))).toDF(
        "product", "is_lapsed"
    )
    uses = join(product_uses(graph, vocabulary), statuses).selectExpr(
        "product AS name", "is_lapsed AS is_wanted", "struct(crop, pest) AS item"
    )
    best_matches = find_best_overlaps(materialize(uses))
    return best_matches.toDF(
        "product", "n_uses", "n_uncovered", "substitute", "n_shared"
    )
