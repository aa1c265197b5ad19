"""Test chunked parsing of RDF/XML document batches."""

import pyarrow as pa

from keyloom.sources import rdfxml
from tests.helpers import to_multiset, rows


def make_document(doc_id, num_statements):
    """Build a synthetic document with a single record."""
    record = f'<rdf:Description rdf:about="s{doc_id}">{"<name>x</name>" * num_statements}</rdf:Description>'
    return f'<rdf:RDF xmlns:rdf="{rdfxml.RDF_NAMESPACE}">{record}</rdf:RDF>'


def test_chunk_size_does_not_grow_with_batch_size():
    contents = pa.array([make_document(doc_id, 100) for doc_id in range(550)])
    chunks = rdfxml._parse_in_chunks(contents, {f"{{{rdfxml.RDF_NAMESPACE}}}RDF"})
    assert [len(chunk.flatten()) for chunk in chunks] == [
        rdfxml.TRIPLES_PER_CHUNK
    ] * 5 + [5000]


def test_triples_keep_document_ids_across_chunks(frame):
    documents = [
        (doc_id, make_document(doc_id, 100) if doc_id % 7 else None)
        for doc_id in range(350)
    ]
    parsed = rdfxml.parse_rdfxml(frame(documents, "id int, content string").coalesce(1))
    assert rows(parsed.triples, "id", "subject") == {
        (n, f"<s{n}>"): 100 for n, content in documents if content
    }
    assert rows(parsed.rejected) == to_multiset(
        row for row in documents if row[1] is None
    )
