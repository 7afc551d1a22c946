"""Command-line interface. Each job prints its metrics as JSON and exits with 1 if a check fails."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from triplemill.configuration import read_mapping
from triplemill.operators.catalog import CatalogSettings
from triplemill.operators.cleaning import MISSING_TOKENS, CleaningRules
from triplemill.plans import (
    catalog,
    dumps,
    exports,
    quality,
    reasoning,
    release,
    turtle,
)
from triplemill.plans.publication import (
    Publication,
    publish_conforming,
    publish_exports,
    publish_graph,
)
from triplemill.plans.registry import convert_register, flatten_register
from triplemill.plans.runs import JobFailed, JobResult, new_run
from triplemill.queries import all_queries
from triplemill.register import hazards
from triplemill.register.exports import PRODUCT_FILES
from triplemill.register.xml_tables import ParsedRegister
from triplemill.session import build_session
from triplemill.sources.csv import read_csv
from triplemill.sources.files import FileSet
from triplemill.sources.graph_store import GraphStore
from triplemill.sources.turtle_reader import read_turtle
from triplemill.streaming.exports import PublishedExport
from triplemill.streaming.jobs import read_export_stream
from triplemill.validation.shapes import ShapeError
from triplemill.vocabulary import LANGUAGES, Vocabulary

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], JobResult]

_HAZARD_FAMILIES = {
    "pictograms": hazards.PICTOGRAMS,
    "hazard": hazards.HAZARD_STATEMENTS,
    "precautionary": hazards.PRECAUTIONARY_STATEMENTS,
}

_OPTIONS: dict[str, dict[str, Any]] = {
    "folder": {"help": "input folder"},
    "inputs": {"nargs": "+", "help": "Turtle files, folders or globs"},
    "table": {"help": "cleaned, comma-separated CSV file or folder"},
    "before": {"help": "Turtle file or folder of the earlier edition"},
    "after": {"help": "Turtle file or folder of the later edition"},
    "query": {
        "choices": all_queries(),
        "metavar": "query",
        "help": "one of those listed below",
    },
    "data_dir": {"help": "folder of the Parquet tables"},
    "--output": {
        "required": True,
        "help": "folder under which a numbered run is written",
    },
    "--prefixes": {"help": "YAML or JSON file of prefixes and namespaces"},
    "--pattern": {
        "default": PRODUCT_FILES,
        "help": "glob for the names of the files to read",
    },
    "--renames": {"help": "YAML or JSON file of raw and cleaned column names"},
    "--recodes": {"help": "YAML or JSON file of old and new values per cleaned column"},
    "--fields": {
        "required": True,
        "help": "CSV of field_name, target_class, target_property",
    },
    "--codes": {"required": True, "help": "Parquet table of the register's code lists"},
    "--missing": {
        "nargs": "*",
        "default": MISSING_TOKENS,
        "help": "spellings of a missing value",
    },
    "--no-recursive": {"action": "store_true", "help": "leave subfolders out"},
    "--strict": {"action": "store_true", "help": "fail if any file is invalid"},
    "--edits": {
        "action": "store_true",
        "help": "also narrow the changes down to single triples",
    },
    "--model": {"nargs": "+", "required": True, "help": "Turtle of the class model"},
    "--bzip2": {
        "action": "store_true",
        "help": "compress the dump; it stays splittable",
    },
    "--shared-labels": {
        "action": "store_true",
        "help": "the inputs are the parts of one export and share their blank-node labels",
    },
    "--rules": {
        "nargs": "+",
        "default": (),
        "help": "inverse, subproperty, annotations, subclass, or your own as module:function",
    },
    "--ontology": {"nargs": "+", "required": True, "help": "Turtle of the ontology"},
    "--products": {"nargs": "+", "required": True, "help": "Turtle of the products"},
    "--shapes": {"nargs": "+", "required": True, "help": "Turtle of the SHACL shapes"},
    "--families": {
        "nargs": "+",
        "choices": _HAZARD_FAMILIES,
        "default": list(_HAZARD_FAMILIES),
    },
    "--split-combined": {
        "action": "store_true",
        "help": "link combined codes to their parts",
    },
    "--namespace": {
        "default": "",
        "help": "list only the classes whose IRI starts with this",
    },
    "--languages": {"nargs": "+", "default": LANGUAGES},
    "--no-labels": {"action": "store_true", "help": "leave the label columns out"},
    "--no-anonymous": {
        "action": "store_true",
        "help": "leave anonymous expressions out",
    },
    "--store": {"required": True, "help": "folder of the published named graphs"},
    "--graph": {"default": "register", "help": "name of the graph to replace"},
    "--report-only": {
        "action": "store_true",
        "help": "publish despite empty files and findings",
    },
}

_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def _command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, (*options, "--output"))
        return handler

    return register


@_command("audit-landing", "folder")
def _audit_landing(spark: SparkSession, args: Arguments) -> JobResult:
    """Check that no CSV file in the landing directory is empty."""
    return exports.audit_landing(spark, args.folder, args.output)


@_command("audit-widths", "folder")
def _audit_widths(spark: SparkSession, args: Arguments) -> JobResult:
    """Find lines in raw exports that have the wrong number of fields."""
    return exports.audit_line_widths(spark, args.folder, args.output)


@_command("clean", "folder", "--pattern", "--renames", "--recodes", "--missing")
def _clean(spark: SparkSession, args: Arguments) -> JobResult:
    """Convert raw semicolon-delimited exports to cleaned, comma-separated CSV."""
    files = FileSet(spark, args.folder, args.pattern)
    return exports.clean_files(
        files, _load_cleaning_rules(spark, args), args.output, preview=10
    )


@_command("map", "table", "--prefixes")
def _map(spark: SparkSession, args: Arguments) -> JobResult:
    """Map the cleaned product table to the product graph."""
    return exports.map_products(
        spark, args.table, args.output, _load_vocabulary(spark, args)
    )


@_command("map-fields", "table", "--fields", "--prefixes")
def _map_fields(spark: SparkSession, args: Arguments) -> JobResult:
    """Map the cleaned product table to triples using a field mapping table."""
    products_df = read_csv(spark, args.table)
    mapping_df = read_csv(spark, args.fields)
    return exports.map_products_by_table(
        products_df, mapping_df, args.output, _load_vocabulary(spark, args)
    )


@_command("flatten-register", "folder", "--codes")
def _flatten_register(spark: SparkSession, args: Arguments) -> JobResult:
    """Flatten the XML register into tables of products, ingredients, indications and codes."""
    register = ParsedRegister.from_files(spark, args.folder)
    codes_df = spark.read.parquet(args.codes)
    return flatten_register(register, codes_df, args.output)


@_command("convert-register", "folder", "--codes", "--prefixes")
def _convert_register(spark: SparkSession, args: Arguments) -> JobResult:
    """Convert the XML register to Turtle, with one directory per class."""
    register = ParsedRegister.from_files(spark, args.folder)
    codes_df = spark.read.parquet(args.codes)
    return convert_register(
        register, codes_df, args.output, _load_vocabulary(spark, args)
    )


@_command("check-syntax", "folder", "--no-recursive")
def _check_syntax(spark: SparkSession, args: Arguments) -> JobResult:
    """Check the syntax of every Turtle file."""
    return turtle.audit_syntax(spark, args.folder, args.output, not args.no_recursive)


@_command("load-turtle", "folder", "--strict")
def _load_turtle(spark: SparkSession, args: Arguments) -> JobResult:
    """Load Turtle files into a triple table."""
    return turtle.ingest_turtle(spark, args.folder, args.output, args.strict)


@_command("load-ntriples", "folder")
def _load_ntriples(spark: SparkSession, args: Arguments) -> JobResult:
    """Load an N-Triples dump into a triple table."""
    return dumps.ingest_ntriples(FileSet(spark, args.folder), args.output)


@_command("dump", "inputs", "--shared-labels", "--bzip2")
def _dump(spark: SparkSession, args: Arguments) -> JobResult:
    """Export Turtle files as a single N-Triples dump."""
    graph_df = _graph(spark, args.inputs, args.shared_labels)
    return dumps.export_ntriples(graph_df, args.output, args.bzip2)


@_command("extract", "folder", "--families", "--split-combined", "--prefixes")
def _extract(spark: SparkSession, args: Arguments) -> JobResult:
    """Extract hazard codes from the N-Triples dump of a knowledge base."""
    dump = FileSet(spark, args.folder)
    families = [_HAZARD_FAMILIES[name] for name in args.families]
    return dumps.extract_vocabulary(
        dump, families, args.output, _load_vocabulary(spark, args), args.split_combined
    )


@_command("refresh-codes", "folder", "--ontology", "--products", "--prefixes")
def _refresh_codes(spark: SparkSession, args: Arguments) -> JobResult:
    """Rebuild the hazard codes from a dump and compare them with the published codes."""
    published_graphs = _graph(spark, args.ontology), _graph(spark, args.products)
    dump = FileSet(spark, args.folder, required=True)
    return dumps.refresh_vocabulary(
        dump, *published_graphs, args.output, _load_vocabulary(spark, args)
    )


@_command("reason", "inputs", "--rules", "--prefixes")
def _reason(spark: SparkSession, args: Arguments) -> JobResult:
    """Merge Turtle files, apply inference rules and write a single sorted graph."""
    rules = [pkgutil.resolve_name(name) if ":" in name else name for name in args.rules]
    vocabulary = _load_vocabulary(spark, args)
    return reasoning.reason_over_files(
        spark, args.inputs, args.output, rules, vocabulary
    )


@_command("extract-module", "inputs", "--model", "--ontology", "--prefixes")
def _extract_module(spark: SparkSession, args: Arguments) -> JobResult:
    """Extract the subset of a class model required by the input data."""
    graphs = (
        _graph(spark, paths) for paths in (args.model, args.inputs, args.ontology)
    )
    return reasoning.extract_module(*graphs, args.output, _load_vocabulary(spark, args))


@_command("validate", "inputs", "--shapes", "--shared-labels")
def _validate(spark: SparkSession, args: Arguments) -> JobResult:
    """Validate a graph against SHACL shapes."""
    graph_df = _graph(spark, args.inputs, args.shared_labels)
    shapes_df = _graph(spark, args.shapes, args.shared_labels)
    return quality.validate_graph(graph_df, shapes_df, args.output)


@_command("draft-shapes", "inputs", "--prefixes")
def _draft_shapes(spark: SparkSession, args: Arguments) -> JobResult:
    """Infer SHACL shapes that a graph conforms to, as a starting point for stricter ones."""
    graph_df = _graph(spark, args.inputs)
    return quality.write_draft_shapes(
        graph_df, args.output, _load_vocabulary(spark, args)
    )


@_command(
    "catalog", "inputs", "--namespace", "--languages", "--no-labels", "--no-anonymous"
)
def _catalog(spark: SparkSession, args: Arguments) -> JobResult:
    """Flatten an ontology into a CSV catalog of its classes."""
    settings = CatalogSettings(
        args.namespace,
        args.languages,
        labels=not args.no_labels,
        anonymous=not args.no_anonymous,
    )
    return catalog.export_catalog(_graph(spark, args.inputs), settings, args.output)


@_command("format", "folder", "--prefixes")
def _format(spark: SparkSession, args: Arguments) -> JobResult:
    """Rewrite every Turtle file in a canonical, sorted format."""
    return turtle.format_folder(
        spark, args.folder, args.output, _load_vocabulary(spark, args)
    )


@_command("diff", "before", "after", "--shared-labels", "--edits")
def _diff(spark: SparkSession, args: Arguments) -> JobResult:
    """Diff two versions of a Turtle graph, ignoring formatting and blank node labels."""
    before, after = (
        read_turtle(FileSet(spark, path, turtle.TURTLE_FILES), args.shared_labels)
        for path in (args.before, args.after)
    )
    return turtle.compare_editions(before, after, args.output, args.edits)


@_command("release", "folder", "--prefixes")
def _release(spark: SparkSession, args: Arguments) -> JobResult:
    """Build and validate a release from the ontology, data and shapes subdirectories."""
    return release.build_release(
        spark, args.folder, args.output, _load_vocabulary(spark, args)
    )


@_command("compare-releases", "before", "after", "--prefixes")
def _compare_releases(spark: SparkSession, args: Arguments) -> JobResult:
    """Show which validation findings a proposed release introduces or resolves."""
    vocabulary = _load_vocabulary(spark, args)
    return release.compare_releases(
        spark, args.before, args.after, args.output, vocabulary
    )


@_command("replace", "inputs", "--store", "--graph", "--shared-labels")
def _replace(spark: SparkSession, args: Arguments) -> JobResult:
    """Overwrite a published named graph."""
    graph_df = _graph(spark, args.inputs, args.shared_labels)
    return publish_graph(
        graph_df, GraphStore(spark, args.store), args.graph, args.output
    )


@_command(
    "publish-conforming",
    "inputs",
    "--ontology",
    "--shapes",
    "--store",
    "--graph",
    "--prefixes",
)
def _publish_conforming(spark: SparkSession, args: Arguments) -> JobResult:
    """Publish the data that passes validation and quarantine the rest."""
    graphs = (
        _graph(spark, paths) for paths in (args.inputs, args.ontology, args.shapes)
    )
    target = GraphStore(spark, args.store), args.graph
    return publish_conforming(
        *graphs, *target, args.output, _load_vocabulary(spark, args)
    )


@_command(
    "publish",
    *("folder", "--renames", "--recodes", "--missing", "--prefixes"),
    *("--ontology", "--shapes", "--store", "--graph", "--report-only"),
)
def _publish(spark: SparkSession, args: Arguments) -> JobResult:
    """Run the end-to-end pipeline from raw CSV exports to a published graph."""
    publication = Publication(
        cleaning=_load_cleaning_rules(spark, args),
        ontology=_graph(spark, args.ontology),
        shapes=_graph(spark, args.shapes),
        store=GraphStore(spark, args.store),
        graph_name=args.graph,
        strict=not args.report_only,
        vocabulary=_load_vocabulary(spark, args),
    )
    return publish_exports(spark, args.folder, publication, args.output)


@_command("refresh", "folder", "--store", "--graph", "--prefixes")
def _refresh(spark: SparkSession, args: Arguments) -> JobResult:
    """Update a published graph to the latest export in the available Parquet files."""
    store = GraphStore(spark, args.store)
    job = PublishedExport(
        spark, args.output, store, args.graph, _load_vocabulary(spark, args)
    )
    with new_run(spark, args.output, "refresh") as run:
        job.catch_up(read_export_stream(spark, args.folder))
        run.notes.update(store.notes(args.graph), n_triples=job.result().count())
    return JobResult(job.result(), run)


@_command("query", "query", "data_dir")
def _query(spark: SparkSession, args: Arguments) -> JobResult:
    """Run a built-in query and save its result rows along with any files it writes."""
    query = all_queries()[args.query]
    with new_run(spark, args.output, args.query) as run:
        if "output" in inspect.signature(query).parameters:
            query = partial(query, output=run.path("files"))
        result_df = run.write_table("rows", query(spark, args.data_dir))
        run.notes["n_rows"] = result_df.count()
    return JobResult(result_df, run)


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        job_result = args.run(build_session(), args)
    except (JobFailed, ShapeError, FileNotFoundError) as error:
        print(error, file=sys.stderr)
        return 1
    summary = {"folder": job_result.run.folder} | job_result.figures
    print(json.dumps(summary, indent=2, default=str, ensure_ascii=False))
    return 0 if job_result.ok else 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="triplemill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        if "query" in options:
            subparser.formatter_class = argparse.RawDescriptionHelpFormatter
            subparser.epilog = "\n".join(
                f"{n:28}{q.__doc__}" for n, q in all_queries().items()
            )
    return parser


def _load_vocabulary(spark: SparkSession, args: Arguments) -> Vocabulary:
    return Vocabulary.from_prefixes(read_mapping(spark, args.prefixes))


def _load_cleaning_rules(spark: SparkSession, args: Arguments) -> CleaningRules:
    renames = read_mapping(spark, args.renames)
    recodes = read_mapping(spark, args.recodes)
    return CleaningRules(args.missing, renames, recodes)


def _graph(
    spark: SparkSession, paths: Sequence[str], shared_labels: bool = False
) -> DataFrame:
    files = FileSet(spark, paths, turtle.TURTLE_FILES, required=True)
    return turtle.load_turtle_strict(files, shared_labels).statements
