"""XML register jobs. Malformed records are non-fatal and quarantined in ``malformed_records``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from triplemill.plans.runs import JobResult, new_run, quarantine
from triplemill.register import xml_tables
from triplemill.register.xml_graph import build_register_graph
from triplemill.register.xml_tables import ParsedRegister
from triplemill.scratch import scratch_scope
from triplemill.sizing import create_small_df
from triplemill.sources.turtle_writer import write_turtle_partitioned
from triplemill.vocabulary import REGISTER, Vocabulary


@scratch_scope()
def derive_table(
    register: ParsedRegister,
    derive: Callable[[DataFrame], DataFrame],
    name: str,
    output: str,
) -> JobResult:
    """Apply ``derive`` to the register's records and write the result as table ``name``."""
    with new_run(register.records.sparkSession, output, "derive_table") as run:
        quarantine(run, "malformed_records", register.malformed)
        table = run.write_table(name, derive(register.records))
    return JobResult(table, run)


@scratch_scope()
def flatten_register(
    register: ParsedRegister, code_entries: DataFrame, output: str
) -> JobResult:
    """Write the register as four flat tables and return their row counts."""
    spark = code_entries.sparkSession
    records = register.records
    tables = {
        "products": xml_tables.build_product_table(records),
        "ingredients": xml_tables.build_ingredient_table(records, code_entries),
        "indications": xml_tables.build_indication_table(records),
        "product_codes": xml_tables.build_product_code_table(records, code_entries),
    }
    with new_run(spark, output, "flatten_register") as run:
        quarantine(run, "malformed_records", register.malformed)
        row_counts = {
            name: run.write_table(name, table).count() for name, table in tables.items()
        }
        run.notes["n_rows"] = row_counts
    return JobResult(
        create_small_df(spark, row_counts.items(), "table_name string, n_rows bigint"),
        run,
    )


@scratch_scope()
def convert_register(
    register: ParsedRegister,
    code_entries: DataFrame,
    output: str,
    vocabulary: Vocabulary = REGISTER,
) -> JobResult:
    """Convert the register to ``triples``, and to Turtle partitioned by class under ``turtle``."""
    triples = build_register_graph(register.records, code_entries, vocabulary)
    with new_run(triples.sparkSession, output, "convert_register") as run:
        quarantine(run, "malformed_records", register.malformed)
        graph = run.write_table("triples", triples)
        write_turtle_partitioned(graph, "part", run.path("turtle"), vocabulary.prefixes)
        run.notes["n_triples"] = dict(graph.groupBy("part").count().collect())
    return JobResult(graph, run)
