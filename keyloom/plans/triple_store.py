"""A persistent triple store: initial load from raw files, incremental updates, and indexing for key searches."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from keyloom.operators.changes import (
    STATE_SCHEMA,
    apply_states,
    drop_superseded_states,
    get_latest_triple_states,
    get_invalid_changes,
)
from keyloom.operators.values import (
    TRIPLE_COLUMNS,
    TRIPLE_SCHEMA,
    build_collision_index,
    deduplicate_triples,
    build_property_catalog,
    find_shared_value_groups,
    drop_incomplete_triples,
)
from keyloom.scratch import materialize_lookup_table, materialize, temporary_tables
from keyloom.sources.parsed import ParseResult
from keyloom.sources.store import StoredTable, VersionedFolder


class TripleStore:
    """A table of distinct triples in ``folder``, with quarantine tables for rejected rows.

    Every update rewrites the table, but small changes do not shuffle it. Updates are idempotent,
    and one that fails partway leaves the triples unchanged.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.table = StoredTable(spark, f"{folder}/triples", TRIPLE_SCHEMA)
        self.states = StoredTable(spark, f"{folder}/states", STATE_SCHEMA)

    def read(self) -> DataFrame:
        """Return the current triples."""
        return self.table.read()

    def quarantine(self, name: str) -> StoredTable:
        """Return the table of rejected rows for input ``name``. Use ``"changes"`` for the change feed."""
        return StoredTable(self.spark, f"{self.folder}/quarantine/{name}")

    def add(self, triples: DataFrame) -> None:
        """Insert the triples that are not already stored."""
        with temporary_tables(self.spark):
            incoming = materialize_lookup_table(deduplicate_triples(triples))
            self.table.replace(
                self.read()
                .join(incoming, list(TRIPLE_COLUMNS), "left_anti")
                .union(incoming)
            )

    def load(
        self, inputs: Mapping[str, ParseResult], *, in_parts: bool = False
    ) -> None:
        """Load parsed inputs. Blank nodes are scoped by input name and document; see ``ParseResult.graph``."""
        graphs = []
        for name, parsed in inputs.items():
            self._refuse(name, parsed.rejected)
            graphs.append(
                drop_incomplete_triples(parsed.graph(in_parts=in_parts, origin=name))
            )
        self.add(reduce(DataFrame.union, graphs))

    def merge(self, changes: DataFrame) -> None:
        """Apply a change feed. Each triple's state is determined by its latest change across all feeds.

        The latest states are persisted, including delete tombstones, so a late-arriving add cannot restore a triple.
        """
        self._refuse("changes", get_invalid_changes(changes))
        with temporary_tables(self.spark):
            stored_states = self.states.read()
            new_states = materialize_lookup_table(
                drop_superseded_states(get_latest_triple_states(changes), stored_states)
            )
            self.states.replace(
                stored_states.join(
                    new_states, list(TRIPLE_COLUMNS), "left_anti"
                ).unionByName(new_states)
            )
            self.table.replace(apply_states(self.read(), new_states))

    def _refuse(self, name: str, rejected: DataFrame) -> None:
        table = self.quarantine(name)
        if table.exists():
            rejected = rejected.unionByName(table.read(), allowMissingColumns=True)
        table.replace(rejected.distinct())


def write_collision_index(triples: DataFrame, folder: str) -> None:
    """Write a graph's collision index together with the predicates that have no shared values."""
    spark = triples.sparkSession
    with temporary_tables(spark), VersionedFolder(spark, folder).new_version() as path:
        shared = materialize(find_shared_value_groups(triples))
        build_collision_index(shared).write.parquet(f"{path}/members")
        build_property_catalog(triples).subtract(
            build_property_catalog(shared)
        ).write.parquet(f"{path}/unshared")


def read_collision_index(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Read the latest collision index and its unshared predicates as inputs for ``discover_from_index``."""
    path = VersionedFolder(spark, folder).latest()
    return spark.read.parquet(f"{path}/members"), spark.read.parquet(f"{path}/unshared")
