"""Test operator shuffle volume relative to one full shuffle of the input graph."""

from datetime import UTC, datetime

import pytest

from keyloom.operators import dependencies, grouping
from keyloom.operators.dependencies import property_dependencies
from keyloom.operators.scopes import build_scoped_graphs_for_keys
from keyloom.operators.thresholds import suggest_threshold
from keyloom.operators.values import collision_graph
from keyloom.scratch import materialize
from keyloom.streaming.graph import IncrementalGraph
from keyloom.streaming.monitors import KeyViolationMonitor
from tests import brute_force
from tests.helpers import CHANGES_SCHEMA, DECLARED, to_multiset, random_graph, rows

NUM_PEOPLE = 20_000


@pytest.fixture(scope="module")
def people(spark):
    """Generate synthetic people with a unique code and other properties ranging from high cardinality to constant."""
    cardinalities = {
        "code": 10**12,
        "name": NUM_PEOPLE // 2,
        "born": 900,
        "town": 200,
        "trade": 30,
        "type": 1,
    }
    stack_args = ", ".join(
        f"'http://example.org/{p}', string(pmod(xxhash64(id, '{p}'), {n}))"
        for p, n in cardinalities.items()
    )
    subject_expr = "format_string('<http://example.org/person/%d>', id) AS subject"
    return materialize(
        spark.range(NUM_PEOPLE).selectExpr(
            subject_expr, f"stack(6, {stack_args}) AS (predicate, object)"
        )
    )


@pytest.fixture
def shuffles(people, shuffled_bytes):
    """Return a function that measures a callable's shuffle bytes relative to one full shuffle of ``people``."""
    baseline_bytes = shuffled_bytes(
        lambda: materialize(people.repartition("predicate", "object"))
    )
    return lambda run: shuffled_bytes(run) / baseline_bytes


def test_shared_values_are_found_in_one_shuffle(people, shuffles):
    assert shuffles(lambda: materialize(collision_graph(people))) < 1.3


def test_hot_and_regular_values_are_counted_exactly(frame, monkeypatch):
    monkeypatch.setattr(grouping, "SAMPLE_ONE_IN", 2)
    monkeypatch.setattr(grouping, "TASK_GROUP_ROWS", 40)
    graph, actual = random_graph(1, 60) * 2, {}
    for row in collision_graph(frame(graph), 3).collect():
        actual.setdefault((row.group, row.predicate, row.group_size), []).append(
            row.subject
        )
    assert len({group for group, _, _ in actual}) == len(actual)
    assert to_multiset(
        (p, size, sorted(members)) for (_, p, size), members in actual.items()
    ) == to_multiset(
        (p, len(members), sorted(members))
        for p in "abcdef"
        for members in brute_force.groups(graph, [p]).values()
        if len(members) >= 3
    )


def test_batch_too_large_to_broadcast_does_not_shuffle_graph(
    people, shuffles, tmp_path
):
    graph = IncrementalGraph(people, str(tmp_path))
    batch = people.filter("pmod(hash(subject), 20) = 0")
    assert graph.facts().count() == 6 * NUM_PEOPLE
    results = []
    assert shuffles(lambda: results.append(materialize(graph.facts(batch)))) < 0.5
    anchors = batch.filter("predicate LIKE '%code'")
    values = batch.drop("subject")
    assert (
        shuffles(
            lambda: results.append(materialize(graph.facts_of_holders(anchors, values)))
        )
        < 0.5
    )
    assert [rows(facts, *batch.columns) for facts in results] == [rows(batch)] * 2


def test_subjects_with_incomplete_keys_are_not_shuffled(
    people, frame, shuffles, tmp_path
):
    keys = [["born", "town"], ["colour", "type"]]
    keys = [
        (key_id, [f"http://example.org/{name}" for name in names], 1, False)
        for key_id, names in enumerate(keys)
    ]
    job = KeyViolationMonitor(people, frame(keys, DECLARED), str(tmp_path))
    graph = [tuple(row) for row in people.collect()]
    event_time = datetime(2024, 3, 1, tzinfo=UTC)
    duplicates = [
        (f"copy of {subject}", *fact)
        for subject, *fact in graph
        if subject.endswith("00>")
    ]
    changes = frame(
        [
            (change_id, event_time, "add", *triple)
            for change_id, triple in enumerate(duplicates)
        ],
        CHANGES_SCHEMA,
    )
    assert job.graph.facts().count() == 3 * NUM_PEOPLE
    shuffle_ratio = shuffles(lambda: job.process(job.track(changes), 0))
    before, after = (
        brute_force.groups(triples, keys[0][1])
        for triples in (graph, graph + duplicates)
    )
    expected = [
        (0, values, len(before[values]), len(group))
        for values, group in after.items()
        if group != before[values]
    ]
    assert rows(job.result()) == to_multiset(expected)
    assert shuffle_ratio < 0.55


def test_current_snapshot_does_not_shuffle_unchanged_triples(
    people, shuffles, tmp_path
):
    graph = IncrementalGraph(people, str(tmp_path))
    deleted = people.filter("pmod(hash(subject), 50) = 0")
    inserted = deleted.selectExpr(
        "concat('new ', subject) AS subject", "predicate", "object"
    )
    graph.apply(
        deleted.selectExpr("*", "false AS present").union(
            inserted.selectExpr("*", "true")
        ),
        0,
    )
    assert shuffles(lambda: materialize(graph.current())) < 0.3
    assert rows(graph.current()) == rows(people) - rows(deleted) + rows(inserted)


def test_frequently_violated_dependencies_are_pruned_early(
    people, shuffles, monkeypatch
):
    monkeypatch.setattr(dependencies, "TRIAL_MEMBERS", NUM_PEOPLE, raising=False)
    assert shuffles(lambda: property_dependencies(people)) < 22


def test_values_not_shared_by_member_pair_are_pruned_before_counting(people, shuffles):
    assert shuffles(lambda: suggest_threshold(people)) < 10


def test_nested_class_graphs_are_shuffled_once(people, shuffled_bytes):
    graphs = materialize(
        people.selectExpr("explode(array('Person', 'Agent', 'Thing')) AS scope", "*")
    )
    baseline_bytes = shuffled_bytes(
        lambda: materialize(graphs.repartition("scope", "predicate", "object"))
    )
    assert (
        shuffled_bytes(lambda: materialize(collision_graph(graphs, 3, ["scope"])))
        < 1.3 * baseline_bytes
    )


def test_superclass_replication_costs_less_than_full_shuffle(people, shuffled_bytes):
    replicated = materialize(
        people.selectExpr(
            "explode(array('Painter', 'Person', 'Agent', 'Thing')) AS scope", "*"
        )
    )
    baseline_bytes = shuffled_bytes(
        lambda: materialize(replicated.repartition("scope", "predicate", "object"))
    )
    graphs = build_scoped_graphs_for_keys(
        people, replicated.select("scope", "subject").distinct(), "class"
    )
    assert rows(graphs.groupBy("scope", "subject").count(), "count") == {
        (6,): 4 * NUM_PEOPLE
    }
    assert (
        shuffled_bytes(lambda: materialize(collision_graph(graphs, 3, ["scope"])))
        < 0.8 * baseline_bytes
    )
