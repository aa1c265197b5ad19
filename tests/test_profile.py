"""Test sketch estimates against exact counts, and suggested thresholds against injected duplicates."""

import random

import pytest

from keyloom.operators import grouping, profile
from keyloom.operators.scopes import build_scoped_graphs
from keyloom.operators.thresholds import suggest_threshold
from keyloom.operators.values import find_shared_value_groups
from tests import brute_force
from tests.helpers import FILMS, GRAPHS_SCHEMA, to_multiset, rows, flatten_named_graphs


def make_graph_with_group_sizes(predicate, counts):
    """Build a graph with ``counts[size]`` groups of each size, where each group shares one value."""
    return [
        (f"s{size}-{group}-{member}", predicate, f"v{size}-{group}")
        for size, count in counts.items()
        for group in range(count)
        for member in range(size)
    ]


@pytest.fixture(scope="module")
def large_graph(spark):
    """Build a graph whose subject and value cardinalities exceed sketch capacity, forcing approximation."""
    return spark.range(300_000).selectExpr(
        "concat('s', id div 2 + id % 2 * 50000) AS subject",
        "if(id % 2 = 0, 'p:1', 'q') AS predicate",
        "CASE WHEN id % 100 = 0 THEN '2:hot' WHEN id % 300 = 1 THEN 'warm' ELSE string(id div 4) END AS object",
    )


def test_distinctness_is_within_five_percent(large_graph):
    exact = {
        row.predicate: row
        for row in profile.compute_predicate_counts(large_graph).collect()
    }
    for row in profile.approx_distinctness(large_graph).collect():
        assert row.row_count == 150_000
        for name in ("triples", "subjects", "objects"):
            assert row[f"approx_{name}"] == pytest.approx(
                exact[row.predicate][name], rel=0.05
            )


def test_only_hot_values_are_reported(large_graph):
    (hot_value,) = profile.approx_hot_values(large_graph).collect()
    assert (hot_value.predicate, hot_value.object) == ("p:1", "2:hot")
    assert hot_value.approx_rows == pytest.approx(3000, abs=300)


def test_overlap_error_is_within_five_percent_of_union_size(large_graph):
    (pair,) = profile.approx_property_overlap(large_graph).collect()
    assert pair.approx_overlap == pytest.approx(100_000, abs=0.05 * 200_000)


def test_small_overlaps_are_exact_and_include_zeros(frame):
    overlaps = {
        (a, b): n
        for a, b, n in profile.approx_property_overlap(
            find_shared_value_groups(frame(FILMS))
        ).collect()
    }
    assert len(overlaps) == 6
    assert (overlaps["actor", "director"], overlaps["language", "release"]) == (3, 0)


def test_quantiles_count_each_shared_group_once(frame):
    graph = make_graph_with_group_sizes(
        "p", {1: 50, 2: 60, 3: 35, 9: 5}
    ) + make_graph_with_group_sizes("unique", {1: 3})
    assert rows(
        profile.approx_group_size_quantiles(frame(graph + graph))
    ) == to_multiset([("p", 100, 9, 2, 3, 9)])


def test_empty_graph_returns_empty_profiles(frame):
    for operator in (
        profile.approx_hot_values,
        profile.approx_property_overlap,
        profile.collision_profile,
    ):
        assert operator(frame([])).isEmpty()


def make_people_graph(count, max_records):
    """Generate people with shared birthdays and towns. One in twenty has up to ``max_records`` records, which may differ."""
    rng, graph = random.Random(count), []
    for person in range(count):
        attributes = {
            "code": person,
            "name": rng.randrange(count),
            "note": person,
            "born": rng.randrange(365),
        }
        attributes |= {"town": int(rng.paretovariate(1)), "home": person // 2}
        for record in range(1 + (person % 20 == 0) * (person // 20 % max_records)):
            noisy_predicate = rng.choice(list(attributes)) if record == 1 else None
            graph += [
                (f"{person}-{record}", p, f"{value}{'?' * (p == noisy_predicate)}")
                for p, value in attributes.items()
            ]
    return graph


def test_threshold_tolerates_injected_duplicates_across_graph_sizes(frame, either_path):
    graphs = {
        f"{records} of {count}": make_people_graph(count, records)
        for records in (1, 2, 3, 5)
        for count in (300, 3000)
    }
    graphs["1 with a placeholder"] = make_people_graph(300, 1) + [
        (f"{person}-0", "code", "n/a") for person in range(40)
    ]
    graphs["1 with nothing shared"] = make_graph_with_group_sizes("code", {1: 5})
    suggested = suggest_threshold(
        frame(flatten_named_graphs(graphs), GRAPHS_SCHEMA), ["graph"]
    )
    assert dict(suggested.select("graph", "n").collect()) == {
        name: int(name[0]) + 1 for name in graphs
    }


def make_address_graph(count, num_records, streets_per_address):
    """Generate addresses where postcode determines town and town determines region. One in twenty has ``num_records`` records."""
    rng, graph = random.Random(count), []
    for address in range(count):
        postcode = rng.randrange(count // 8)
        attributes = {
            "street": rng.randrange(streets_per_address * count),
            "postcode": postcode,
            "town": postcode // 4,
        }
        attributes |= {"region": postcode // 12} if streets_per_address == 5 else {}
        for record in range(num_records if address % 20 == 0 else 1):
            graph += [
                (f"{address}-{record}", predicate, str(value))
                for predicate, value in attributes.items()
            ]
    return graph


def test_functionally_dependent_values_are_not_treated_as_duplicates(frame):
    graphs = {
        f"{records} of {count} on {streets} streets each": make_address_graph(
            count, records, streets
        )
        for records in (1, 2, 3, 5)
        for count in (400, 4000)
        for streets in (5, 1000)
    }
    suggested = suggest_threshold(
        frame(flatten_named_graphs(graphs), GRAPHS_SCHEMA), ["graph"]
    )
    assert dict(suggested.select("graph", "n").collect()) == {
        name: int(name[0]) + 1 for name in graphs
    }


def test_subject_width_does_not_affect_threshold(frame):
    graph = make_people_graph(600, 2)
    widths = {"listed": grouping.RECORD_ROWS, "wide": grouping.RECORD_ROWS + 1}
    members = [
        (scope, subject)
        for scope in widths
        for subject in {scope, *(triple[0] for triple in graph)}
    ]
    expected = brute_force.threshold(graph)
    graph += [
        (subject, "code", f"{subject}{value}")
        for subject, width in widths.items()
        for value in range(width)
    ]
    scoped = build_scoped_graphs(
        frame(graph), frame(members, "scope string, subject string"), "type"
    )
    assert scoped.filter("subject = 'wide'").count() == widths["wide"]
    assert rows(
        suggest_threshold(scoped, ["scope"]), "n", "shared_groups", "accidents"
    ) == {expected: 2}


def test_sketch_merge_is_distributed_across_tasks(large_graph, capsys):
    profile.approx_hot_values(large_graph).explain()
    assert "Exchange hashpartitioning(merger" in capsys.readouterr().out
