"""Streaming ingestion of N-Triples files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.values import TRIPLE_SCHEMA, drop_incomplete_triples
from keyloom.sources.ntriples import parse_ntriples
from keyloom.streaming.job import StreamJob


class NTriplesIngest(StreamJob):
    """Parses a stream of N-Triples lines and stores the triples, deduplicated per ``dataset``.

    The input is a ``stream_lines`` stream with a ``dataset`` column. ``in_parts`` is passed to ``Parsed.graph``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, *, in_parts: bool = False
    ) -> None:
        super().__init__(spark, folder)
        self.in_parts = in_parts
        self.triples = self._output("triples", f"dataset string, {TRIPLE_SCHEMA}")
        self.quarantine = self._output("quarantine")

    def track(self, stream: DataFrame) -> DataFrame:
        parsed = parse_ntriples(stream.fillna({"dataset": ""}), drop_malformed=True)
        new_triples = drop_incomplete_triples(
            parsed.graph(in_parts=self.in_parts), ["dataset"]
        ).dropDuplicates()
        return new_triples.unionByName(
            parsed.rejected.select(F.struct("*").alias("refused")),
            allowMissingColumns=True,
        )

    def process(self, updates: DataFrame, batch_id: int) -> None:
        self.quarantine.append(
            updates.filter("refused IS NOT NULL").select("refused.*"), batch_id
        )
        self.triples.append(updates.filter("refused IS NULL").drop("refused"), batch_id)

    def result(self) -> DataFrame:
        """Return the distinct triples of each dataset."""
        return self.triples.read().drop("batch")
