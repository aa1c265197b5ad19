"""Small test graphs and result comparison helpers. All names and values are synthetic."""

import random
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb

TRIPLES_SCHEMA = "subject string, predicate string, object string"
GRAPHS_SCHEMA = f"graph string, {TRIPLES_SCHEMA}"
SETS_SCHEMA = "properties array<string>"
FAMILIES_SCHEMA = f"graph string, {SETS_SCHEMA}"
DECLARED = "key_id bigint, properties array<string>, max_group int, for_linking boolean"
CHANGES_SCHEMA = f"change_id bigint, changed_at timestamp, op string, {TRIPLES_SCHEMA}"
LABELS_SCHEMA = (
    "review_id bigint, subject string, partner_subject string, is_same boolean"
)


def normalize_value(value):
    """Convert a value to a hashable form that can be compared across engines."""
    if isinstance(value, list | tuple):
        return tuple(normalize_value(item) for item in value)
    return round(value, 9) if isinstance(value, float) else value


def rows(df, *columns):
    """Collect a DataFrame into a multiset of normalized rows."""
    return Counter(
        normalize_value(row)
        for row in (df.select(*columns) if columns else df).collect()
    )


def to_multiset(expected_rows):
    """Convert expected rows to a multiset for comparison with ``rows``."""
    return Counter(normalize_value(row) for row in expected_rows)


def collect_property_sets(df):
    """Collect the ``properties`` column as a sorted list. Duplicates are kept so that they fail comparisons."""
    return sorted(tuple(row.properties) for row in df.collect())


def collect_property_sets_by_graph(df):
    """Like ``collect_property_sets``, but grouped by ``graph``."""
    sets_by_graph = defaultdict(list)
    for row in df.collect():
        sets_by_graph[row.graph].append(tuple(row.properties))
    return defaultdict(
        list, {name: sorted(sets) for name, sets in sets_by_graph.items()}
    )


def flatten_named_graphs(graphs):
    """Flatten a mapping of named graphs into (graph, subject, predicate, object) rows."""
    return [(name, *triple) for name, graph in graphs.items() for triple in graph]


def graph_from_groups(**groups):
    """Build a graph in which each group of subjects shares one value, e.g. ``colour="12 345"``."""
    return [
        (f"<s{subject}>", predicate, f"<{predicate}{index}>")
        for predicate, group_spec in groups.items()
        for index, group in enumerate(group_spec.split())
        for subject in group
    ]


def make_colliding_pairs(*property_sets):
    """For each set of single-letter properties, build two subjects with only those properties and equal values."""
    return [
        (f"{properties}{suffix}", predicate, properties)
        for properties in property_sets
        for suffix in (1, 2)
        for predicate in properties
    ]


FILMS = graph_from_groups(
    actor="123 12 234 4 5",
    director="123 236 235 4",
    release="26 1 3 4 5",
    name="1 2 3 4 5 6",
    language="45",
)


def random_graph(seed, subjects=None, predicates="abcdef", prefix="s"):
    """Generate a graph with missing and multi-valued properties, duplicate rows and null objects."""
    rng = random.Random(seed)
    subjects = subjects or rng.randint(3, 14)
    graph = []
    for predicate in predicates:
        cardinality, coverage = rng.choice([1, 2, 3, 6, 20]), rng.choice(
            [0.3, 0.7, 1.0]
        )
        for subject in range(subjects):
            if rng.random() < coverage:
                values = [
                    f"v{rng.randrange(cardinality)}"
                    for _ in range(rng.choice([1, 1, 1, 2, 3]))
                ]
                graph += [(f"{prefix}{subject}", predicate, value) for value in values]
    graph += [(f"{prefix}{subject}", "unread", None) for subject in range(2)]
    rng.shuffle(graph)
    return graph


def random_duplicates(seed, predicates="abcdef"):
    """Generate a graph in which each entity has two or three possibly incomplete copies."""
    rng = random.Random(seed)
    graph = []
    for entity_id in range(rng.randint(6, 24)):
        facts = [
            (p, f"v{rng.choice([entity_id, entity_id, 0])}")
            for p in rng.sample(predicates, rng.randint(2, 5))
        ]
        for copy_index in range(rng.choice([2, 2, 3])):
            graph += [
                (f"s{entity_id}-{copy_index}", *fact)
                for fact in facts
                if rng.random() < 0.95
            ]
    return graph


def random_changes(seed, graph, count=90):
    """Generate an out-of-order change feed for ``graph`` with timestamp ties, duplicates and invalid rows."""
    rng = random.Random(seed)
    target_triples = rng.sample(graph, 15) + rng.sample(
        random_graph(seed + 1, 12, "abcz"), 20
    )
    start = datetime(2024, 3, 1, 22, tzinfo=UTC)
    ops = ["add"] * 6 + ["delete"] * 4 + ["DELETE", None]
    changes = [
        (
            change_id,
            start + timedelta(hours=rng.randrange(5)),
            rng.choice(ops),
            *rng.choice(target_triples),
        )
        for change_id in range(count)
    ]
    changes += rng.sample(changes, 15)
    rng.shuffle(changes)
    return changes


def connect_duckdb(folder):
    """Open a DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    for table in Path(folder).glob("*.parquet"):
        connection.read_parquet(
            str(table / "*.parquet" if table.is_dir() else table)
        ).create_view(table.stem)
    return connection


def assert_same_as_sql(df, connection, sql):
    """Assert that a DataFrame has the same columns and rows as a DuckDB query result."""
    expected = connection.sql(sql)
    assert df.columns == expected.columns
    assert rows(df) == to_multiset(expected.fetchall())
