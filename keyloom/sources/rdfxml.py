"""Read RDF/XML documents of flat ``rdf:Description`` records.

Checking well-formedness and resolving namespace prefixes require the whole document, so each
document is parsed as a unit in a vectorized Arrow UDF.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.scratch import materialize
from keyloom.sources.parsed import ParseResult

RDF_NAMESPACE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
XML_LANG = "{http://www.w3.org/XML/1998/namespace}lang"
STATEMENTS_SCHEMA = "array<struct<subject: string, predicate: string, object: string>>"
ARROW_TRIPLES_TYPE = pa.list_(
    pa.struct([(name, pa.string()) for name in ("subject", "predicate", "object")])
)
# Triples use far more memory as Python objects than as text, so flush them to Arrow at this threshold.
TRIPLES_PER_CHUNK = 10_000

# This is the only Python code that runs on executors. Pickle it by value so they do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read files into ``source`` (file path) and ``content`` (raw bytes) columns."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("path AS source", "content")
    )


def read_rdfxml(
    spark: SparkSession, path: str, *, namespaces: Sequence[str] = ()
) -> ParseResult:
    """Read RDF/XML files."""
    return parse_rdfxml(read_documents(spark, path), namespaces=namespaces)


def parse_rdfxml(
    documents: DataFrame, *, namespaces: Sequence[str] = ()
) -> ParseResult:
    """Parse the ``content`` column of ``documents``, materializing the result so parsing runs only once.

    A document that is null, not well-formed or not rooted in ``rdf:RDF`` is rejected entirely.
    ``namespaces`` lists the namespaces to accept for ``rdf:`` in addition to the standard one.
    """
    root_tags = {f"{{{namespace}}}RDF" for namespace in (RDF_NAMESPACE, *namespaces)}

    @F.arrow_udf(STATEMENTS_SCHEMA)
    def parse_statements(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from _parse_in_chunks(batch, root_tags)

    parsed_df = materialize(
        documents.withColumn("statements", parse_statements("content")).withColumn(
            "content", F.expr("if(statements IS NULL, content, NULL)")
        )
    )
    metadata_columns = [name for name in documents.columns if name != "content"]
    return ParseResult(
        triples=parsed_df.select(*metadata_columns, F.inline("statements")),
        rejected=parsed_df.filter("statements IS NULL").drop("statements"),
    )


def _parse_in_chunks(
    contents: Iterable[pa.Scalar], root_tags: set[str]
) -> Iterator[pa.Array]:
    """Yield each document's triples in input order, in chunks sized independently of the input batch."""
    chunk, triple_count = [], 0
    for content in contents:
        chunk.append(_parse_document(content.as_py(), root_tags))
        triple_count += len(chunk[-1] or ())
        if triple_count >= TRIPLES_PER_CHUNK:
            yield pa.array(chunk, ARROW_TRIPLES_TYPE)
            chunk, triple_count = [], 0
    if chunk:
        yield pa.array(chunk, ARROW_TRIPLES_TYPE)


def _parse_document(
    content: str | bytes | None, root_tags: set[str]
) -> list[dict[str, str]] | None:
    """Return the triples in a document, or None if it cannot be parsed."""
    try:
        root = ElementTree.fromstring(content or "")
    except (ElementTree.ParseError, LookupError, ValueError):
        return None
    if root.tag not in root_tags:
        return None
    rdf_ns = root.tag.removesuffix("RDF")
    return [
        {
            "subject": subject,
            "predicate": _tag_to_iri(child.tag),
            "object": _parse_object(child, rdf_ns),
        }
        for record in root
        if record.tag == rdf_ns + "Description"
        and (subject := _parse_node(record, rdf_ns, "about"))
        for child in record
        if len(child) == 0
    ]


def _tag_to_iri(tag: str) -> str:
    namespace, _, local_name = tag.rpartition("}")
    return namespace[1:] + local_name


def _parse_node(
    element: ElementTree.Element, rdf_ns: str, iri_attribute: str
) -> str | None:
    if (iri := element.get(rdf_ns + iri_attribute)) is not None:
        return f"<{iri}>"
    if (label := element.get(rdf_ns + "nodeID")) is not None:
        return f"_:{label}"
    return None


def _parse_object(element: ElementTree.Element, rdf_ns: str) -> str:
    if node := _parse_node(element, rdf_ns, "resource"):
        return node
    text = f'"{element.text or ""}"'
    if (datatype := element.get(rdf_ns + "datatype")) is not None:
        return f"{text}^^<{datatype}>"
    language = element.get(XML_LANG)
    return f"{text}@{language}" if language else text
