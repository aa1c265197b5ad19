"""Readers for RDF and tables, and writers for stored tables and reports."""
