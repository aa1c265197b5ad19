"""Test hot-key handling and the query plan properties needed to scale on a cluster.

These skewed graphs would produce billions of rows if groups or values were expanded pairwise.
"""

import random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from keyloom import discover
from keyloom.operators import grouping
from keyloom.operators.collisions import score_sets
from keyloom.operators.declared import find_key_violations
from keyloom.operators.derivation import derive_keys
from keyloom.operators.duplicates import (
    cluster_duplicates,
    find_indistinguishable_subjects,
    compute_repair_set,
)
from keyloom.operators.families import join_supersets, create_family, maximal_sets
from keyloom.operators.linking import count_matches, link_by_keys
from keyloom.operators.scopes import denormalize_link
from keyloom.operators.search import scratch_step
from keyloom.operators.values import select_properties, find_shared_value_groups
from keyloom.queries import profile, property_graph, values
from keyloom.queries.common import read_main_graph
from keyloom.scratch import materialize
from keyloom.sources.ntriples import parse_ntriples
from keyloom.sources.tables import read_table
from tests import brute_force
from tests.helpers import (
    DECLARED,
    GRAPHS_SCHEMA,
    to_multiset,
    collect_property_sets_by_graph,
    collect_property_sets,
    rows,
    flatten_named_graphs,
)

NUM_SUBJECTS = 40_000


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def copies(spark):
    """Build a graph of duplicate subjects with identical values for two properties."""
    return spark.range(NUM_SUBJECTS).selectExpr(
        "format_string('s%05d', id) AS subject",
        "explode(array('a', 'b')) AS predicate",
        "'same' AS object",
    )


@pytest.fixture(scope="module")
def hub(spark):
    """Build a graph of subjects with unique values, plus a hub subject with every value of a and b."""
    base_triples = spark.range(NUM_SUBJECTS).selectExpr(
        "string(id) AS subject",
        "explode(array('a', 'b', 'c')) AS predicate",
        "string(id) AS object",
    )
    return base_triples.union(
        base_triples.filter("predicate != 'c'").withColumn("subject", F.lit("hub"))
    )


def test_hot_value_is_distributed_across_tasks(spark, copies):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        members = materialize(
            find_shared_value_groups(copies.filter("predicate = 'a'"))
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(rows(members, "group", "group_size")) == 1
    assert max(rows(members, F.input_file_name()).values()) < NUM_SUBJECTS / 3


def test_duplicates_are_not_compared_pairwise(spark, copies):
    keys = create_family(spark, [["a", "b"], ["a"]])
    assert rows(find_indistinguishable_subjects(copies), "twins") == {
        (NUM_SUBJECTS - 1,): NUM_SUBJECTS
    }
    assert rows(cluster_duplicates(copies, keys), "canonical") == {
        ("s00000",): NUM_SUBJECTS
    }
    assert rows(compute_repair_set(copies, keys), "kept") == {
        (True,): 1,
        (False,): NUM_SUBJECTS - 1,
    }
    assert rows(count_matches(copies, copies, keys), "matches") == {
        (NUM_SUBJECTS,): NUM_SUBJECTS
    }


def test_avoids_cartesian_product_of_hub_values(spark, hub):
    assert collect_property_sets(discover(hub, 2).non_keys) == [("a", "b")]
    scores = score_sets(hub, create_family(spark, [["a", "b"]]))
    assert rows(scores) == to_multiset(
        [(["a", "b"], NUM_SUBJECTS + 1, 2, NUM_SUBJECTS + 1)]
    )


def test_avoids_cartesian_product_of_duplicated_hub_values(frame, hub):
    duplicated_hub = hub.filter("subject = 'hub'").withColumn(
        "subject", F.explode(F.lit(["hub", "hub again"]))
    )
    # Give one hub an extra shared value so the two are not detected as exact duplicates.
    extra_triples = frame([("hub", "kind", "list"), ("other", "kind", "list")])
    assert collect_property_sets(
        discover(duplicated_hub.union(extra_triples), 2).non_keys
    ) == [("a", "b"), ("kind",)]


def make_graph_with_hubs(num_values, num_hubs, predicates="ab"):
    """Generate regular subjects and hubs that share all their values. The least selective property distinguishes the hubs."""
    base_triples = [
        (f"s{value}", predicate, f"v{value}")
        for value in range(num_values)
        for predicate in predicates
    ]
    hub_triples = [
        (f"hub{hub}", predicate, value)
        for hub in range(num_hubs)
        for _, predicate, value in base_triples
    ]
    kind_triples = [
        (f"s{value}", "kind", f"k{value % num_hubs}") for value in range(num_values)
    ]
    return (
        base_triples
        + hub_triples
        + kind_triples
        + [(f"hub{hub}", "kind", f"k{hub}") for hub in range(num_hubs)]
    )


@pytest.mark.parametrize("measure", [brute_force.largest_group, brute_force.exceptions])
def test_multi_hub_discovery_matches_brute_force(frame, monkeypatch, measure):
    monkeypatch.setattr(grouping, "RECORD_ROWS", 6)
    monkeypatch.setattr(grouping, "LISTED_VALUES", 2)
    monkeypatch.setattr(grouping, "TASK_GROUP_ROWS", 3)
    graphs = {
        "two": make_graph_with_hubs(9, 2),
        "three": make_graph_with_hubs(9, 3, "abc"),
    }
    for seed in range(60):
        rng = random.Random(seed)
        full_graph = make_graph_with_hubs(rng.randint(3, 8), rng.randint(2, 5), "abcd")
        graphs[f"thinned {seed}"] = [
            triple for triple in full_graph if rng.random() < 0.3 + seed / 100
        ]
    actual = collect_property_sets_by_graph(
        discover(
            frame(flatten_named_graphs(graphs), GRAPHS_SCHEMA),
            3,
            by=["graph"],
            measure=measure.__name__,
        ).non_keys
    )
    assert {name: actual[name] for name in graphs} == {
        name: brute_force.non_keys(graph, 3, measure) for name, graph in graphs.items()
    }


@pytest.mark.parametrize(("values", "hubs"), [(NUM_SUBJECTS, 2), (2000, 3)])
def test_multi_hub_search_has_bounded_intermediate_row_counts(
    frame, written_rows, values, hubs
):
    graph = make_graph_with_hubs(values, hubs)
    with written_rows() as counts:
        assert collect_property_sets(discover(frame(graph), 2).non_keys) == [
            ("a", "b", "kind")
        ]
    assert max(counts) <= 2 * len(graph)


def test_hub_collisions_within_key_tolerance_are_not_materialized(frame, written_rows):
    graph = [
        triple
        for triple in make_graph_with_hubs(2000, 2)
        if triple[0].startswith("hub") or triple[0] == "s0"
    ]
    with written_rows() as counts:
        violations = find_key_violations(
            frame(graph), frame([(1, ["a", "b"], 2, False)], DECLARED)
        )
    assert rows(violations, "objects", "group_size") == {(("v0", "v0"), 3): 3}
    assert max(counts) <= len(graph)


def test_denormalizing_hot_link_target_is_distributed_across_tasks(
    spark, frame, copies
):
    graph = copies.filter("predicate = 'a'").union(
        frame([("same", "code", str(value)) for value in range(20)])
    )
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        sizes = (
            materialize(denormalize_link(graph, "a"))
            .groupBy(F.input_file_name())
            .count()
            .collect()
        )
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert (
        sum(size for _, size in sizes)
        == 20 * NUM_SUBJECTS
        > 3 * max(size for _, size in sizes)
    )


def test_sets_with_common_prefix_are_not_compared_pairwise(spark):
    sets = spark.range(5 * NUM_SUBJECTS).selectExpr(
        "array('a', concat('p', id)) AS properties"
    )
    supersets = spark.range(0, 5 * NUM_SUBJECTS, 2).selectExpr(
        "array('a', concat('p', id), 'z') AS superset"
    )
    sets = sets.union(create_family(spark, [["a", "z"]]))
    assert join_supersets(sets, supersets).count() == 5 * NUM_SUBJECTS
    assert join_supersets(sets, supersets, "left_anti").count() == 5 * NUM_SUBJECTS / 2


def test_hubs_are_linked_without_enumerating_value_combinations(spark, hub):
    hub_triples = hub.filter("subject = 'hub'")
    links = link_by_keys(hub_triples, hub_triples, create_family(spark, [["a", "b"]]))
    assert rows(links) == to_multiset([("hub", "hub", 1, "a,b")])


def test_property_selection_uses_predicate_pushdown_and_column_pruning(
    spark, tables_folder, capsys
):
    plan = get_query_plan(
        select_properties(read_main_graph(spark, tables_folder), ["cast", "title"]),
        capsys,
    )
    assert "In(predicate, [cast,title])" in plan
    assert "dataset" not in plan


def test_value_counts_use_partial_aggregation(spark, tables_folder, capsys):
    assert "partial_count" in get_query_plan(
        values.value_groups(spark, tables_folder), capsys
    )


def test_top_values_are_limited_before_shuffle(spark, tables_folder, capsys):
    assert "row_number(), 10, Partial" in get_query_plan(
        profile.top_shared_values(spark, tables_folder), capsys
    )


def test_parsing_and_overlaps_avoid_python_udfs_cross_joins_and_windows(
    spark, tables_folder, capsys
):
    parsed = parse_ntriples(read_table(spark, tables_folder, "ntriples_lines")).triples
    for result in (parsed, property_graph.property_overlap(spark, tables_folder)):
        plan = get_query_plan(result, capsys)
        assert not any(
            name in plan
            for name in ("Python", "CartesianProduct", "NestedLoop", "Window")
        )


def test_maximal_sets_avoids_broadcast_for_many_small_families(spark, capsys):
    sets = spark.range(NUM_SUBJECTS).selectExpr(
        "id AS family", "explode(array(array('a'), array('a', 'b'))) AS properties"
    )
    maximal = maximal_sets(sets, ["family"])
    assert "Broadcast" not in get_query_plan(maximal, capsys)
    assert rows(maximal, "properties") == {(("a", "b"),): NUM_SUBJECTS}


def test_subject_aggregation_keeps_partition_size_bounded(copies, monkeypatch):
    monkeypatch.setattr(grouping, "TASK_ROWS", 2000)
    partition_sizes = []

    def record_partition_sizes(name, build):
        table = scratch_step(name, build)
        if name == "records-1":
            partition_sizes.extend(rows(table, F.input_file_name()).values())
        return table

    assert collect_property_sets(
        discover(copies, 2, step=record_partition_sizes).non_keys
    ) == [("a", "b")]
    assert sum(partition_sizes) == NUM_SUBJECTS
    assert 2 * max(partition_sizes) < 1.2 * grouping.TASK_ROWS


def test_key_derivation_avoids_broadcast_for_many_families(spark, capsys, monkeypatch):
    def capture_plan_and_write(writer, path):
        plans.append(get_query_plan(writer._df, capsys))
        original_write(writer, path)

    plans = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    sets = spark.range(NUM_SUBJECTS).selectExpr(
        "id AS family", "explode(array(array('a'), array('b'))) AS properties"
    )
    keys = materialize(derive_keys(maximal_sets(sets, ["family"]), by=["family"]))
    assert not any("Broadcast" in plan for plan in plans)
    assert rows(keys, "properties") == {(("a", "b"),): NUM_SUBJECTS}
