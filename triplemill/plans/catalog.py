"""Export the class catalogue as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame

from triplemill.operators.catalog import CatalogSettings, class_catalog
from triplemill.plans.runs import JobResult, new_run
from triplemill.scratch import materialize, scratch_scope
from triplemill.sources.csv import write_csv


@scratch_scope()
def export_catalog(
    ontology: DataFrame, settings: CatalogSettings, output: str
) -> JobResult:
    """Write the catalogue under ``catalog``, sorted by class, and return the data read back."""
    spark = ontology.sparkSession
    catalog = materialize(class_catalog(ontology, settings))
    with new_run(spark, output, "export_catalog") as run:
        written = write_csv(catalog.orderBy("class_iri"), run.path("catalog"))
        run.notes["n_classes"] = catalog.count()
    return JobResult(written, run)
