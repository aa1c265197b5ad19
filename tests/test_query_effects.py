"""Test query side outputs and verify that subject width does not affect results."""

import pytest

from keyloom import filesystem
from keyloom.queries import (
    discovery,
    duplicates,
    key_quality,
    loading,
    profile,
    scoped_keys,
)
from keyloom.queries.common import TYPE
from keyloom.scratch import get_scratch_dir
from keyloom.sources.store import StoredTable
from tests import brute_force
from tests.helpers import (
    DECLARED,
    assert_same_as_sql,
    to_multiset,
    connect_duckdb,
    random_duplicates,
    rows,
)

ENTITY_TRIPLES = random_duplicates(1, "abcde")
GRAPH = ENTITY_TRIPLES + [
    (subject, TYPE, f"class{len(subject) % 2}") for subject, _, _ in ENTITY_TRIPLES
]
KEYS = [("a", "b"), ("c",)]


@pytest.fixture(scope="module")
def folder(frame, tmp_path_factory):
    """Write small test tables and return their directory. The malformed line and invalid documents are intentional."""
    tables = {
        "triples": frame(GRAPH),
        "class_links": frame(
            [("class0", "all"), ("class1", "all")],
            "child_class string, parent_class string",
        ),
        "declared_keys": frame(
            [
                *((key_id, key, 1, True) for key_id, key in enumerate(KEYS)),
                (8, [None], 1, True),
                (9, None, 1, True),
            ],
            DECLARED,
        ),
        "ntriples_lines": frame(
            [(1, 1, "<s> <p> <o> ."), (1, 2, "# note"), (1, 3, "<cut> <off")],
            "file_id long, line_no long, line string",
        ),
        "rdfxml_files": frame(
            [(1, "first", "<html>"), (2, "second", None)],
            "xml_id long, url string, content string",
        ),
    }
    path = tmp_path_factory.mktemp("tables")
    for name, table in tables.items():
        table.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def get_query_output_folders(query, spark, folder):
    """Run a query and return the new folders it leaves in the shared scratch directory."""
    shared_dir = f"{get_scratch_dir(spark)}/keyloom"
    existing_names = filesystem.list_names(spark, shared_dir)
    query(spark, folder).collect()
    return [
        f"{shared_dir}/{name}"
        for name in filesystem.list_names(spark, shared_dir)
        if name not in existing_names
    ]


@pytest.mark.parametrize(
    ("query", "table", "columns", "expected"),
    [
        (
            loading.validate_ntriples,
            "/quarantine",
            ("file_id", "line_no", "line"),
            [(1, 3, "<cut> <off")],
        ),
        (loading.read_rdfxml, "", ("xml_id", "url"), [(1, "first"), (2, "second")]),
        (
            key_quality.validate_declared_keys,
            "/empty_declarations",
            ("key_id",),
            [[8], [9]],
        ),
    ],
)
def test_rejected_input_is_quarantined(spark, folder, query, table, columns, expected):
    (output,) = (
        path
        for path in get_query_output_folders(query, spark, folder)
        if "/scratch-" not in path
    )
    assert rows(StoredTable(spark, output + table).read(), *columns) == to_multiset(
        expected
    )


def test_query_cleans_up_intermediate_outputs(spark, folder):
    assert len(get_query_output_folders(discovery.non_keys, spark, folder)) == 1


@pytest.mark.parametrize("either_path", ["rows"], indirect=True)
class TestWithWideSubjects:
    @pytest.mark.parametrize(
        ("query", "sql"),
        [
            (scoped_keys.class_keys, scoped_keys.CLASS_KEYS_SQL),
            (scoped_keys.subclass_keys, scoped_keys.SUBCLASS_KEYS_SQL),
            (duplicates.duplicate_clusters, duplicates.DUPLICATE_CLUSTERS_SQL),
        ],
        ids=["classes", "subclasses", "clusters"],
    )
    def test_query_matches_reference_sql(self, spark, folder, either_path, query, sql):
        assert_same_as_sql(query(spark, folder), connect_duckdb(folder), sql)

    def test_thresholds(self, spark, folder, either_path):
        assert rows(
            profile.suggest_threshold(spark, folder),
            "class_term",
            "n",
            "shared_groups",
            "accidents",
        ) == to_multiset(
            (
                name,
                *brute_force.threshold(
                    [triple for triple in ENTITY_TRIPLES if triple[0] in members]
                ),
            )
            for (name,), members in brute_force.groups(GRAPH, [TYPE]).items()
        )

    def test_repair_resolves_conflicts_without_unnecessary_removals(
        self, spark, folder, either_path
    ):
        conflicts = brute_force.find_conflicts(GRAPH, KEYS)
        decisions = duplicates.key_repair_set(spark, folder).collect()
        retained = {row.subject for row in decisions if row.kept}
        assert sorted(row.subject for row in decisions) == sorted(
            {subject for pair in conflicts for subject in pair}
        )
        assert not any(retained >= set(pair) for pair in conflicts)
        for row in decisions:
            assert (
                row.kept
                or row.yields_to in retained
                and tuple(sorted((row.subject, row.yields_to))) in conflicts
            )

    def test_non_key_witness_is_largest_group(self, spark, folder, either_path):
        assert rows(
            key_quality.non_key_witnesses(spark, folder), "properties", "group_size"
        ) == to_multiset(
            (",".join(non_key), brute_force.largest_group(GRAPH, non_key))
            for non_key in brute_force.non_keys(GRAPH, 2)
        )
