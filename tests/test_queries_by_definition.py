"""Test queries with no SQL equivalent against brute-force results or their documented invariants."""

import math
from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow as pa
import pytest

from keyloom.queries import (
    discovery,
    duplicates,
    key_quality,
    linking,
    loading,
    profile,
    sql,
    tables,
)
from keyloom.queries.common import TYPE
from tests import brute_force
from tests.helpers import assert_same_as_sql, to_multiset, rows


@pytest.fixture(scope="module")
def graph(duck):
    return duck.sql("SELECT subject, predicate, object FROM triples").fetchall()


@pytest.fixture(scope="module")
def linking_keys(duck):
    return [
        tuple(names)
        for (names,) in duck.sql(
            sql.build_query(sql.DECLARED, "FROM linking_keys")
        ).fetchall()
    ]


@pytest.fixture(scope="module")
def xml_statements(duck):
    """Return statements read by a DOM parser and register the ``xml_triples`` view with scoped blank nodes."""

    def get_child_elements(node):
        return [
            child for child in node.childNodes if child.nodeType == child.ELEMENT_NODE
        ]

    def parse_term(element):
        attrs = dict(element.attributes.items())
        if iri := attrs.get("rdf:about", attrs.get("rdf:resource")):
            return f"<{iri}>"
        if "rdf:nodeID" in attrs:
            return "_:" + attrs["rdf:nodeID"]
        text = (
            '"'
            + "".join(
                n.data for n in element.childNodes if n.nodeType != n.COMMENT_NODE
            )
            + '"'
        )
        if "rdf:datatype" in attrs:
            return f"{text}^^<{attrs['rdf:datatype']}>"
        return f"{text}@{attrs['xml:lang']}" if "xml:lang" in attrs else text

    statements = []
    for xml_id, content in duck.sql(
        "SELECT xml_id, content FROM rdfxml_files WHERE content IS NOT NULL"
    ).fetchall():
        try:
            root = minidom.parseString(content).documentElement
        except ExpatError:
            continue
        for record in get_child_elements(root) if root.tagName == "rdf:RDF" else []:
            statements += [
                (
                    xml_id,
                    parse_term(record),
                    e.namespaceURI + e.localName,
                    parse_term(e),
                )
                for e in get_child_elements(record)
            ]
    scoped = [
        [f"{t} xml {xml_id}" if t.startswith("_:") else t for t in terms]
        for xml_id, *terms in statements
    ]
    duck.register(
        "xml_triples",
        pa.table(list(zip(*scoped, strict=True)), ["subject", "predicate", "object"]),
    )
    return statements


def query_property_sets(duck, query):
    return [
        tuple(text.split(","))
        for (text,) in duck.sql(f"SELECT properties FROM ({query})").fetchall()
    ]


def test_read_rdfxml(spark, tables_folder, xml_statements):
    assert rows(loading.read_rdfxml(spark, tables_folder)) == to_multiset(
        xml_statements
    )


def test_rdfxml_key_report(spark, tables_folder, duck, xml_statements):
    expected = sql.build_query(sql.discovery_ctes(3, "xml_triples"), sql.REPORT_SELECT)
    assert_same_as_sql(loading.rdfxml_key_report(spark, tables_folder), duck, expected)


def test_load_triple_store(spark, tables_folder, duck, xml_statements):
    expected = sql.build_query(
        sql.NTRIPLES_CTE,
        sql.graph(
            "(SELECT subject, predicate, object FROM scoped UNION ALL FROM xml_triples)"
        ),
        """SELECT predicate, count(*) AS triples, count(DISTINCT subject) AS subjects,
                  count(DISTINCT object) AS objects, count(DISTINCT subject) FILTER (subject ^@ '_:') AS blank_subjects
           FROM graph GROUP BY ALL""",
    )
    assert_same_as_sql(loading.load_triple_store(spark, tables_folder), duck, expected)


def test_orders_round_trip_through_triples(spark, tables_folder, duck):
    parsers = dict(
        zip(
            tables.ORDER_COLUMNS,
            (int, str, float, datetime.fromisoformat, str),
            strict=True,
        )
    )
    orders = duck.sql(f"SELECT o_orderkey, {', '.join(parsers)} FROM orders").fetchall()
    cells = [
        (f"orders/{key}", *cell)
        for key, *row in orders
        for cell in zip(parsers, row, strict=True)
    ]
    triples = tables.table_to_triples(spark, tables_folder).collect()
    assert Counter((s, p, parsers[p](o)) for s, p, o in triples) == Counter(
        c for c in cells if c[2] is not None
    )


def test_wide_schema_keys(spark, tables_folder, duck):
    facts_by_subject = brute_force.group_by_subject(
        duck.sql("FROM infobox_triples").fetchall()
    )
    signatures = Counter(frozenset(facts) for facts in facts_by_subject.values())
    non_keys = query_property_sets(duck, discovery.WIDE_SCHEMA_NON_KEYS_SQL)
    expected = set()
    for signature in signatures:
        keys = [()]
        for complement in (signature - set(non_key) for non_key in non_keys):
            keys = brute_force.minimal_sets(
                {tuple(sorted({*key, prop})) for key in keys for prop in complement}
            )
        expected.update(keys)
    assert rows(discovery.wide_schema_keys(spark, tables_folder)) == to_multiset(
        (
            ",".join(key),
            len(key),
            sum(n for signature, n in signatures.items() if signature.issuperset(key)),
        )
        for key in expected
    )


def test_sampled_non_keys_are_valid_and_cover_large_groups(spark, tables_folder, duck):
    actual = [
        tuple(row.properties.split(","))
        for row in discovery.sampled_non_keys(spark, tables_folder).collect()
    ]
    sizes_sql = sql.build_query(
        sql.discovery_ctes(2), "SELECT properties, largest_group FROM colliding_sets"
    )
    max_group_sizes = {
        tuple(names): size for names, size in duck.sql(sizes_sql).fetchall()
    }
    assert sorted(actual) == brute_force.maximal_sets(actual)
    assert set(actual) <= set(max_group_sizes)
    assert all(
        any(set(names) <= set(row) for row in actual)
        for names, size in max_group_sizes.items()
        if size >= 100
    )


def test_key_cover(spark, tables_folder, duck, graph):
    selected_keys = brute_force.greedy_cover(
        graph, query_property_sets(duck, discovery.ALMOST_KEYS_SQL)
    )
    expected = [(rank, ",".join(key), *counts) for rank, key, *counts in selected_keys]
    assert rows(key_quality.key_cover(spark, tables_folder)) == to_multiset(expected)


def test_non_key_witnesses(spark, tables_folder, duck, graph):
    witnesses = key_quality.non_key_witnesses(spark, tables_folder).collect()
    assert to_multiset(row.properties.split(",") for row in witnesses) == to_multiset(
        query_property_sets(duck, discovery.NON_KEYS_SQL)
    )
    for row in witnesses:
        groups = brute_force.groups(graph, row.properties.split(","))
        (group,) = (
            members
            for values, members in groups.items()
            if " | ".join(values) == row.objects
        )
        assert row.group_size == len(group) == max(map(len, groups.values()))
        assert row.subject_a < row.subject_b and {row.subject_a, row.subject_b} <= group


def test_key_repair_set(spark, tables_folder, graph, linking_keys):
    conflicts = brute_force.find_conflicts(graph, linking_keys)
    decisions = duplicates.key_repair_set(spark, tables_folder).collect()
    retained = {row.subject for row in decisions if row.kept}
    assert sorted(row.subject for row in decisions) == sorted(
        {subject for pair in conflicts for subject in pair}
    )
    assert not any(set(pair) <= retained for pair in conflicts)
    assert all(
        s in retained
        or survivor in retained
        and tuple(sorted([s, survivor])) in conflicts
        for s, _, survivor in decisions
    )


def test_collective_linking(spark, tables_folder, duck, graph, linking_keys):
    expected = brute_force.find_collective_links(
        graph, duck.sql("FROM partner_triples").fetchall(), linking_keys
    )
    assert rows(linking.collective_linking(spark, tables_folder)) == to_multiset(
        expected
    )


def test_matcher_is_accurate_on_held_out_pairs(spark, tables_folder, duck):
    scores = linking.learned_link_matcher(spark, tables_folder)
    pairs_sql = """SELECT subject, partner_subject, arg_max(is_same, review_id) AS label, min(review_id) % 5 = 0 AS held_out
               FROM link_labels GROUP BY ALL"""
    assert_same_as_sql(scores.drop("score", "predicted"), duck, pairs_sql)
    correct = [
        row.predicted == row.label
        for row in scores.filter("held_out AND label IS NOT NULL").collect()
    ]
    assert len(correct) >= 100 and sum(correct) / len(correct) >= 0.9


def test_suggests_threshold_for_every_class(spark, tables_folder, duck, graph):
    suggestions = profile.suggest_threshold(spark, tables_folder).collect()
    classes_sql = "SELECT object, count(DISTINCT subject) FROM triples WHERE predicate LIKE '%/type' GROUP BY ALL"
    assert to_multiset(
        (row.class_term, row.members) for row in suggestions
    ) == to_multiset(duck.sql(classes_sql).fetchall())
    facts_by_subject = brute_force.group_by_subject(graph)
    for row in suggestions:
        members = {
            subject
            for subject, facts in facts_by_subject.items()
            if row.class_term in facts.get(TYPE, ())
        }
        class_triples = [
            triple for triple in graph if triple[0] in members and triple[1] != TYPE
        ]
        assert (row.n, row.shared_groups, row.accidents) == brute_force.threshold(
            class_triples
        )
    assert {row.n for row in suggestions} > {2}


def test_approx_property_distinctness(spark, tables_folder, duck):
    exact = duck.sql(
        f"""SELECT predicate, count(*), count(DISTINCT (subject, object)),
                   count(DISTINCT subject), count(DISTINCT object)
            FROM {sql.COMBINED_SUBQUERY} WHERE object IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    ).fetchall()
    estimates = sorted(
        profile.approx_property_distinctness(spark, tables_folder).collect()
    )
    for estimate, counts in zip(estimates, exact, strict=True):
        assert estimate[:2] == counts[:2]
        assert estimate[2:] == pytest.approx(counts[2:], rel=0.05, abs=2)


def test_approx_hot_values(spark, tables_folder, graph):
    frequency = Counter(triple[1:] for triple in graph)
    reported = {
        row[:2]: row.approx_rows
        for row in profile.approx_hot_values(spark, tables_folder).collect()
    }
    assert {
        value for value, count in frequency.items() if count >= 0.005 * len(graph)
    } <= set(reported)
    for value, estimate in reported.items():
        assert frequency[value] >= 0.004 * len(graph)
        assert abs(estimate - frequency[value]) <= 0.001 * len(graph)


def test_approx_group_size_quantiles(spark, tables_folder, duck):
    groups_sql = sql.build_query(
        sql.graph(),
        sql.SHARED_VALUES_CTE,
        "SELECT DISTINCT predicate, object, group_size FROM shared",
    )
    sizes_sql = f"SELECT predicate, list(group_size ORDER BY group_size) FROM ({groups_sql}) GROUP BY ALL"
    exact = sorted(duck.sql(sizes_sql).fetchall())
    estimates = sorted(
        profile.approx_group_size_quantiles(spark, tables_folder).collect()
    )
    for row, (predicate, sorted_sizes) in zip(estimates, exact, strict=True):
        assert row[:3] == (predicate, len(sorted_sizes), sorted_sizes[-1])
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            min_rank = max(1, math.floor((quantile - 0.005) * len(sorted_sizes)))
            assert (
                value
                in sorted_sizes[
                    min_rank - 1 : math.ceil((quantile + 0.005) * len(sorted_sizes))
                ]
            )


def test_approx_property_overlap(spark, tables_folder, duck):
    exceptions = defaultdict(set)
    for predicate, subject in duck.sql(
        sql.build_query(sql.graph(), sql.SHARED_VALUES_CTE, "FROM exceptions")
    ).fetchall():
        exceptions[predicate].add(subject)
    estimates = sorted(profile.approx_property_overlap(spark, tables_folder).collect())
    assert [row[:2] for row in estimates] == list(combinations(sorted(exceptions), 2))
    for src, dst, estimate in estimates:
        tolerance = max(2, 0.05 * len(exceptions[src] | exceptions[dst]))
        assert abs(estimate - len(exceptions[src] & exceptions[dst])) <= tolerance
