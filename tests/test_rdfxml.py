"""Test the RDF/XML reader with synthetic documents, some of which are intentionally invalid."""

from keyloom import read_rdfxml
from keyloom.sources.rdfxml import RDF_NAMESPACE, parse_rdfxml
from tests.helpers import to_multiset, rows

DOCUMENTS_SCHEMA = "source string, content string"
TRIPLE_COLUMNS = ("subject", "predicate", "object")


def make_document(records, namespace=RDF_NAMESPACE):
    return f'<rdf:RDF xmlns:rdf="{namespace}" xmlns:a="urn:v/" xmlns:b="urn:v/">{records}</rdf:RDF>'


def test_parses_flat_records(frame):
    records = """
        <rdf:Description rdf:about="s" xml:lang="de">
          <a:link rdf:resource="o?x=1&amp;y=2"/> <b:link rdf:nodeID="n1"/>
          <a:text> 007 </a:text> <a:text> 007 </a:text> <a:text/>
          <a:text xml:lang="en">caf&#233; <![CDATA[<&>]]><!-- aside -->"x"</a:text>
          <a:text xml:lang="en" rdf:datatype="t">1</a:text>
          <a:nested><rdf:Description rdf:about="inner"><a:text>no</a:text></rdf:Description></a:nested>
        </rdf:Description>
        <rdf:Description rdf:nodeID="n1"><plain xmlns="urn:w#">x</plain></rdf:Description>
        <rdf:Description><a:text>no subject</a:text></rdf:Description>
        <a:Thing rdf:about="typed"><a:text>not a description</a:text></a:Thing>
    """
    assert rows(
        parse_rdfxml(
            frame([("doc", make_document(records))], DOCUMENTS_SCHEMA)
        ).triples,
        *TRIPLE_COLUMNS,
    ) == to_multiset(
        [
            ("<s>", "urn:v/link", "<o?x=1&y=2>"),
            ("<s>", "urn:v/link", "_:n1"),
            ("<s>", "urn:v/text", '" 007 "'),
            ("<s>", "urn:v/text", '" 007 "'),
            ("<s>", "urn:v/text", '""'),
            ("<s>", "urn:v/text", '"café <&>"x""@en'),
            ("<s>", "urn:v/text", '"1"^^<t>'),
            ("_:n1", "urn:w#plain", '"x"'),
        ]
    )


def test_invalid_documents_are_rejected_entirely(frame):
    record = '<rdf:Description rdf:about="s"><a:p>x</a:p></rdf:Description>'
    invalid_docs = [
        ("null", None),
        ("cut off", make_document(record)[:-5]),
        ("error page", "<html><body>Not here</body></html>"),
        ("foreign namespace", make_document(record, "urn:unknown#")),
        (
            "external entity",
            '<!DOCTYPE r [<!ENTITY e SYSTEM "other.txt">]>'
            + make_document(record.replace("x", "&e;")),
        ),
    ]
    valid_docs = [
        ("no records", make_document("")),
        ("accepted namespace", make_document(record, "urn:accepted#")),
    ]
    parsed = parse_rdfxml(
        frame(invalid_docs + valid_docs, DOCUMENTS_SCHEMA), namespaces=["urn:accepted#"]
    )
    assert rows(parsed.rejected) == to_multiset(invalid_docs)
    assert rows(parsed.triples, "source") == to_multiset([["accepted namespace"]])


def test_files_are_decoded_with_declared_encoding(spark, tmp_path):
    record = '<rdf:Description rdf:nodeID="b"><a:p>é</a:p></rdf:Description>'
    for encoding in ("ISO-8859-1", "UTF-8"):
        text = f'<?xml version="1.0" encoding="{encoding}"?>' + make_document(record)
        (tmp_path / f"{encoding}.rdf").write_bytes(text.encode(encoding))
    graph = read_rdfxml(spark, str(tmp_path)).graph()
    assert rows(graph, "object") == to_multiset([['"é"']] * 2)
    assert len(rows(graph, "subject")) == 2
