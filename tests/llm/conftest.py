"""Fixtures for the corpus operators."""

import pytest

from keyloom.sources.tables import read_table


@pytest.fixture(scope="session")
def documents(frame):
    """Return a factory that builds a documents DataFrame from an id-to-text dict or a list of texts (ids from 0)."""

    def create_documents(texts):
        rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
        return frame(list(rows), "doc_id long, text string").repartition(3)

    return create_documents


@pytest.fixture(scope="session")
def stored_texts(spark, tables_folder):
    """Return the texts of the stored ``documents`` table, keyed by ``doc_id``."""
    return dict(
        read_table(spark, tables_folder, "documents").select("doc_id", "text").collect()
    )


@pytest.fixture(scope="session")
def stored_pages(spark, tables_folder):
    """Return the rows of the stored ``pages`` table."""
    return (
        read_table(spark, tables_folder, "pages")
        .select("page_id", "url", "html")
        .collect()
    )
