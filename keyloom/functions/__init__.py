"""Column expressions for RDF terms and property sets."""
