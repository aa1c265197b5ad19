"""Key and almost-key discovery for RDF graphs and tables, on Spark."""

from keyloom.operators.columns import discover_in_table
from keyloom.operators.discovery import Discovery, discover, sweep_thresholds
from keyloom.operators.search import Measure
from keyloom.plans.key_reports import run_key_report
from keyloom.scratch import temporary_tables
from keyloom.session import cluster_session, local_session
from keyloom.sources.ntriples import read_ntriples
from keyloom.sources.rdfxml import read_rdfxml
from keyloom.sources.reports import read_key_report, write_key_report
from keyloom.sources.tables import table_to_triples

__all__ = [
    "Discovery",
    "Measure",
    "cluster_session",
    "discover",
    "discover_in_table",
    "local_session",
    "read_key_report",
    "read_ntriples",
    "read_rdfxml",
    "run_key_report",
    "sweep_thresholds",
    "table_to_triples",
    "temporary_tables",
    "write_key_report",
]
