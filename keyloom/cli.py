"""The batch jobs as commands."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from keyloom.operators.dependencies import property_dependencies
from keyloom.operators.identifiers import subject_identifiers
from keyloom.operators.profile import compute_predicate_counts
from keyloom.operators.search import Measure
from keyloom.plans import curation, key_reports
from keyloom.plans.resumable import Paused, run_resumable
from keyloom.plans.triple_store import TripleStore
from keyloom.scratch import temporary_tables
from keyloom.session import cluster_session
from keyloom.sources.ntriples import read_numbered_lines, write_ntriples
from keyloom.sources.store import StoredTable, overwrite_table

Command = Callable[[SparkSession, Namespace], DataFrame]

PREVIEW_ROWS = 20
PREVIEW_WIDTH = 120
PATH_HELP = {
    "input": "a file, folder or glob of raw RDF",
    "graph": "a triple store, a graph that a command wrote, or Parquet with subject, predicate and object",
    "partner": "the other publisher's graph",
    "table": "a Parquet table",
    "store": "the folder of a triple store",
    "changes": "Parquet with change_id, changed_at, op, subject, predicate and object",
    "keys": "Parquet with key_id, properties, max_group and for_linking",
    "labels": "Parquet with review_id, subject, partner_subject and is_same",
    "output": "the folder for the results",
}


def _read_graph(spark: SparkSession, path: str) -> DataFrame:
    for table in (TripleStore(spark, path).table, StoredTable(spark, path)):
        if table.exists():
            return table.read()
    return spark.read.parquet(path)


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find the non-keys and almost-keys of RDF files."""
    options = {
        "namespaces": args.rdf_namespace,
        "measure": args.measure,
        "max_size": args.max_size,
    }
    return key_reports.run_key_report(
        spark,
        args.input,
        args.syntax,
        args.n,
        args.output,
        in_parts=args.in_parts,
        **options,
    )


def dataset_reports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write one report for each dataset=NAME folder of N-Triples files."""
    return key_reports.run_dataset_reports(
        spark, args.input, args.n, args.output, only=args.only, in_parts=args.in_parts
    )


def table_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find the column combinations that identify the subjects of a table."""
    table = spark.read.parquet(args.table)
    return key_reports.run_table_report(
        table, args.subject, args.columns, args.n, args.output
    )


def discover(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report on a stored graph, saving each step so that the same command resumes after a stop."""
    return run_resumable(
        _read_graph(spark, args.graph),
        args.n,
        args.work,
        args.output,
        max_steps=args.max_steps,
    )


def validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the good, skipped and malformed lines of N-Triples files."""
    return key_reports.run_line_check(
        read_numbered_lines(spark, args.input), args.output
    )


def load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add RDF files to a triple store."""
    store = TripleStore(spark, args.store)
    parsed = key_reports.read_rdf(
        spark, args.input, args.syntax, namespaces=args.rdf_namespace
    )
    store.load({args.syntax: parsed}, in_parts=args.in_parts)
    return compute_predicate_counts(store.read())


def merge_changes(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply a feed of added and deleted triples to a triple store."""
    store = TripleStore(spark, args.store)
    store.merge(spark.read.parquet(args.changes))
    return compute_predicate_counts(store.read())


def export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a graph as N-Triples files."""
    write_ntriples(_read_graph(spark, args.graph), args.output)
    return spark.read.text(args.output)


def check_keys(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tell which declared keys hold."""
    return curation.run_key_validation(
        _read_graph(spark, args.graph), spark.read.parquet(args.keys), args.output
    )


def list_violations(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the subjects that break declared keys."""
    return curation.run_violation_listing(
        _read_graph(spark, args.graph), spark.read.parquet(args.keys), args.output
    )


def merge_duplicates(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the subjects that the linking keys show to be one thing."""
    return curation.run_duplicate_merge(
        _read_graph(spark, args.graph), spark.read.parquet(args.keys), args.output
    )


def repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Set subjects aside until the linking keys hold exactly."""
    return curation.run_key_repair(
        _read_graph(spark, args.graph), spark.read.parquet(args.keys), args.output
    )


def link(spark: SparkSession, args: Namespace) -> DataFrame:
    """Link two graphs by the almost-keys of the first."""
    return curation.run_linking(
        _read_graph(spark, args.graph),
        _read_graph(spark, args.partner),
        args.n,
        args.output,
    )


def fuse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Link two graphs by the almost-keys of the first and fuse them, setting ambiguous links aside."""
    return curation.run_fusion(
        _read_graph(spark, args.graph),
        _read_graph(spark, args.partner),
        args.n,
        args.output,
    )


def dependencies(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find the smallest property sets that determine another property."""
    with temporary_tables(spark):
        return overwrite_table(
            property_dependencies(_read_graph(spark, args.graph)), args.output
        )


def identifiers(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find for every subject the smallest property sets that single it out."""
    with temporary_tables(spark):
        return overwrite_table(
            subject_identifiers(_read_graph(spark, args.graph)), args.output
        )


def match(spark: SparkSession, args: Namespace) -> DataFrame:
    """Learn a matcher from labelled pairs and score them."""
    labels = spark.read.parquet(args.labels)
    return curation.run_matcher(
        _read_graph(spark, args.graph),
        _read_graph(spark, args.partner),
        labels,
        args.output,
    )


def build_parser() -> ArgumentParser:
    """The parser of all commands."""
    threshold = ArgumentParser(add_help=False)
    threshold.add_argument(
        "-n",
        type=int,
        default=2,
        help="this many colliding subjects make a non-key (default 2)",
    )
    syntax = ArgumentParser(add_help=False)
    syntax.add_argument("--syntax", choices=key_reports.SYNTAXES, default="ntriples")
    syntax.add_argument(
        "--rdf-namespace",
        action="append",
        default=[],
        help="a further namespace to accept as rdf:",
    )
    parts = ArgumentParser(add_help=False)
    parts.add_argument(
        "--in-parts",
        action="store_true",
        help="the files of one folder share their blank nodes",
    )

    parser = ArgumentParser(
        prog="keyloom", description="Key discovery for RDF graphs and tables."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Command, *paths: str, parents: Sequence[ArgumentParser] = ()
    ) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        sub = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__, parents=parents
        )
        for path in paths:
            sub.add_argument(path, help=PATH_HELP[path])
        sub.set_defaults(command=command)
        return sub

    options = add(report, "input", "output", parents=[threshold, syntax, parts])
    options.add_argument(
        "--measure",
        choices=[measure.value for measure in Measure],
        default=Measure.LARGEST_GROUP,
    )
    options.add_argument(
        "--max-size", type=int, help="count only sets of up to this many properties"
    )
    options = add(dataset_reports, "input", "output", parents=[threshold, parts])
    options.add_argument(
        "--only", nargs="+", metavar="NAME", help="rerun just these datasets"
    )
    options = add(table_report, "table", "output", parents=[threshold])
    options.add_argument(
        "--subject", required=True, help="the column that names the subjects"
    )
    options.add_argument(
        "--columns", nargs="+", help="the property columns (default: all others)"
    )
    options = add(discover, "graph", "output", parents=[threshold])
    options.add_argument(
        "--work", required=True, help="a durable folder for the finished steps"
    )
    options.add_argument(
        "--max-steps", type=int, help="pause after this many new steps"
    )
    add(validate, "input", "output")
    add(load, "input", "store", parents=[syntax, parts])
    add(merge_changes, "changes", "store")
    add(export, "graph", "output")
    for command in (check_keys, list_violations, merge_duplicates, repair):
        add(command, "graph", "keys", "output")
    for command in (dependencies, identifiers):
        add(command, "graph", "output")
    for command in (link, fuse):
        add(command, "graph", "partner", "output", parents=[threshold])
    add(match, "graph", "partner", "labels", "output")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of what it stored."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        args.command(cluster_session(), args).show(PREVIEW_ROWS, truncate=PREVIEW_WIDTH)
    except Paused as pause:
        parser.exit(3, f"{pause}; run the same command again to go on\n")
    except ValueError as error:
        parser.error(str(error))
