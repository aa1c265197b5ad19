"""Column expressions for RDF terms.

A term is a string: ``<iri>``, ``_:label``, ``"text"``, ``"text"@tag`` or ``"text"^^<iri>``. The text
of a literal is not escaped; it runs from the first quote to the last. Predicates are bare IRIs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGEST_LENGTH = 64


def is_literal(term: Column) -> Column:
    """Return whether a term is a literal: it starts with a quote and contains a closing quote."""
    return term.startswith('"') & (F.locate('"', term, 2) > 0)


def is_blank_node(term: Column) -> Column:
    """Return whether a term is a blank node."""
    return term.startswith("_:")


def extract_literal_text(term: Column) -> Column:
    """Extract the text of a literal, without quotes, language tag or datatype."""
    return F.regexp_extract(term, r'(?s)^"(.*)"', 1)


def normalize_term(term: Column) -> Column:
    """Convert a literal to a plain lowercase literal, trimming and collapsing whitespace. Other terms are unchanged."""
    text = F.trim(F.regexp_replace(F.lower(extract_literal_text(term)), r"\s+", " "))
    return F.when(is_literal(term), F.concat(F.lit('"'), text, F.lit('"'))).otherwise(
        term
    )


def shorten_term(term: Column) -> Column:
    """Replace a long term with its SHA-256 digest. Unhashed terms are shorter, so they cannot collide with a digest."""
    return F.when(F.octet_length(term) < DIGEST_LENGTH, term).otherwise(
        F.sha2(term, 256)
    )


def scope_blank_node(term: Column, document: Column) -> Column:
    """Make a blank node's label unique to its document. Other terms are unchanged."""
    label = F.concat(F.lit("_:"), F.md5(document), F.lit("-"), F.substr(term, F.lit(3)))
    return F.when(is_blank_node(term), label).otherwise(term)
