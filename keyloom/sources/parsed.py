"""The result type shared by the N-Triples and RDF/XML readers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.terms import scope_blank_node


@dataclass(frozen=True)
class ParseResult:
    """Parsed triples and rejected input. Both keep the input's other columns, such as ``source``."""

    triples: DataFrame
    """One row per statement, with the original blank node labels."""
    rejected: DataFrame
    """The malformed lines or unreadable documents, unchanged."""

    def graph(self, *, in_parts: bool = False, origin: str = "") -> DataFrame:
        """Return the triples with blank nodes scoped to their ``source`` to avoid label collisions.

        With ``in_parts``, files in the same directory form one document and share a blank node scope,
        like part files written by Spark. ``origin`` distinguishes inputs that may have the same ``source``.
        """
        source = (
            F.regexp_replace("source", "/[^/]*$", "") if in_parts else F.col("source")
        )
        document_id = F.concat_ws("\n", F.lit(origin), source)
        return self.triples.withColumns(
            {
                column: scope_blank_node(F.col(column), document_id)
                for column in ("subject", "object")
            }
        )
