"""Test graph scoping by class and condition, link denormalization and literal normalization."""

from keyloom.operators import scopes
from keyloom.operators.sampling import sample_subjects
from tests import brute_force
from tests.helpers import to_multiset, graph_from_groups, random_graph, rows


def test_superclass_expansion_handles_cycles_and_multiple_parents(frame):
    links = [*map(tuple, ["ab", "ab", "ax", "bc", "cd", "dc", "de", "xx"]), ("e", None)]
    members = frame(
        [("a", "s1"), ("d", "s2"), ("unlisted", "s3")], "scope string, subject string"
    )
    assert rows(
        scopes.with_superclasses(
            members, frame(links, "child_class string, parent_class string")
        )
    ) == to_multiset(
        [(scope, "s1") for scope in "abcdex"]
        + [(scope, "s2") for scope in "cde"]
        + [("unlisted", "s3")]
    )


def test_conditional_keys(frame, either_path):
    graph = random_graph(21, 16, "abcd") + [
        (f"s{n % 16}", "office", f"o{n % 5}") for n in range(20)
    ]
    expected = []
    for (office,), members in brute_force.groups(graph, ["office"]).items():
        subgraph = [
            triple for triple in graph if triple[0] in members and triple[1] != "office"
        ]
        for key in brute_force.keys(subgraph, 2):
            if (
                support := brute_force.support(subgraph, key)
            ) and brute_force.largest_group(graph, key) > 1:
                expected.append((office, key, support))
    assert expected
    assert rows(scopes.find_conditional_keys(frame(graph), "office")) == to_multiset(
        expected
    )


def test_denormalize_link_follows_one_hop(frame):
    graph = [
        ("shop", "name", "x"),
        ("shop", "at", "house"),
        ("shop", "at", "nowhere"),
        ("house", "code", "1"),
        ("house", "at", "street"),
        ("street", "code", "2"),
    ]
    assert rows(scopes.denormalize_link(frame(graph), "at")) == to_multiset(
        [
            ("shop", "name", "x"),
            ("shop", "at|code", "1"),
            ("shop", "at|at", "street"),
            ("house", "code", "1"),
            ("house", "at|code", "2"),
        ]
    )


def test_placeholders_are_dropped_only_from_identifying_properties(frame):
    expected = graph_from_groups(code="1 2 3 4 5 6 78", town="123 456")
    graph = expected + [(f"<s{subject}>", "code", '"n/a"') for subject in "abc"]
    assert rows(scopes.drop_placeholders(frame(graph), min_holders=3)) == to_multiset(
        expected
    )


def test_only_literals_are_normalized(frame):
    expected_by_term = {
        '"  Café \t\n NOIR "@fr': '"café noir"',
        '"say "Hi""^^<T>': '"say "hi""',
        '"A\u00a0B"': '"a\u00a0b"',
        '""': '""',
        '"Unclosed': '"Unclosed',
        "<Some IRI>": "<Some IRI>",
    }
    graph = frame([(term, "p", term) for term in expected_by_term])
    assert rows(scopes.normalize_literals(graph), "subject", "object") == to_multiset(
        expected_by_term.items()
    )


def test_sampling_keeps_whole_subjects_and_is_deterministic(frame):
    graph = frame(
        [(f"s{i}", predicate, "x") for i in range(2000) for predicate in "pq"]
    )
    sample = rows(sample_subjects(graph, 0.2), "subject")
    assert set(sample.values()) == {2}
    assert 330 < len(sample) < 470
    assert rows(sample_subjects(graph.repartition(3), 0.2), "subject") == sample
    assert sample_subjects(frame(graph_from_groups(p="123")), 1.0).count() == 3
