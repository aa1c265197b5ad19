"""Knowledge base vocabulary and input/output helpers shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.sets import format_set
from keyloom.operators.values import drop_incomplete_triples
from keyloom.sources.tables import read_table

TYPE = "http://kb.example/p/type"
AUTHORITY = "http://kb.example/p/authority"
ADDRESS = "http://kb.example/p/address"
# Namespaces bound to the rdf: prefix in the fetched RDF/XML documents.
FEED_NAMESPACES = ("http://syntax.example/rdf#",)

REPORT_COLUMNS = ("kind", "threshold", "properties", "arity")
OBJECT_SEPARATOR = " | "


def read_main_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``triples`` table as a single graph."""
    return drop_incomplete_triples(read_table(spark, folder, "triples"))


def read_combined_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Read the union of the ``triples`` and ``infobox_triples`` tables as a single graph."""
    return read_main_graph(spark, folder).union(
        drop_incomplete_triples(read_table(spark, folder, "infobox_triples"))
    )


def flatten_for_output(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns``, with ``properties`` and ``objects`` as strings and ``arity`` as the property count."""
    derived_columns = {
        "properties": format_set("properties"),
        "arity": F.size("properties"),
        "objects": F.array_join("objects", OBJECT_SEPARATOR),
    }
    return df.select(
        *(
            derived_columns[name].alias(name) if name in derived_columns else name
            for name in columns
        )
    )
