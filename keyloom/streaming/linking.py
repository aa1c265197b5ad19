"""Link partner subjects to a reference graph as their triples arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.operators.linking import count_matches
from keyloom.operators.values import (
    TRIPLE_SCHEMA,
    VALUE_COLUMNS,
    select_properties,
    drop_incomplete_triples,
)
from keyloom.scratch import materialize_lookup_table, materialize
from keyloom.streaming.graph import IncrementalGraph
from keyloom.streaming.job import StreamJob, latest

MATCH_SCHEMA = "partner_subject string, matches bigint, first_match string"


class StreamingLinker(StreamJob):
    """Incrementally matches each subject in a stream of triples against ``graph`` on ``keys``.

    A subject's triples can span batches, so triples for key properties are stored, and the subject is
    rematched using all of them whenever more arrive. For each key, candidates are limited to the graph
    subjects that share the partner subject's least frequent values.
    """

    def __init__(self, graph: DataFrame, keys: DataFrame, folder: str) -> None:
        super().__init__(graph.sparkSession, folder)
        self.keys = keys
        self.graph = IncrementalGraph(select_properties(graph, keys), f"{folder}/graph")
        self.facts = self._output("facts", TRIPLE_SCHEMA)
        self.matches = self._output("matches", MATCH_SCHEMA)

    def track(self, stream: DataFrame) -> DataFrame:
        return drop_incomplete_triples(stream).dropDuplicates()

    def process(self, updates: DataFrame, batch_id: int) -> None:
        self.facts.append(select_properties(updates, self.keys), batch_id)
        updated_subjects = materialize_lookup_table(
            updates.select("subject").distinct()
        )
        partner_triples = materialize(
            self.facts.read()
            .join(updated_subjects, "subject", "left_semi")
            .drop("batch")
        )
        matches = count_matches(
            self._possible_matches(partner_triples), partner_triples, self.keys
        )
        subject_matches = (
            updates.selectExpr("subject AS partner_subject")
            .distinct()
            .join(matches, "partner_subject", "left")
        )
        self.matches.append(subject_matches.fillna({"matches": 0}), batch_id)

    def _possible_matches(self, partner_triples: DataFrame) -> DataFrame:
        """Return a candidate subgraph that contains every match for the given partner subjects."""
        key_predicates = self.keys.select(
            "properties", F.explode("properties").alias("predicate")
        ).distinct()
        key_values = partner_triples.join(key_predicates, "predicate").selectExpr(
            "struct(subject, properties) AS question", *VALUE_COLUMNS
        )
        return materialize(
            self.graph.facts_of_holders(
                self.graph.rarest_values(key_values),
                partner_triples.select(*VALUE_COLUMNS),
            )
        )

    def result(self) -> DataFrame:
        """Return the ``matches`` count and ``first_match`` for each ``partner_subject`` seen so far."""
        return latest(self.matches.read(), ["partner_subject"])
