"""End-to-end batch job tests, from input files to stored results. Malformed inputs are synthetic and intentional."""

import logging

import pytest
from pyspark.errors import SparkRuntimeException

from keyloom import cli, read_key_report, run_key_report, write_key_report
from keyloom.plans.curation import run_fusion
from keyloom.plans.key_reports import (
    merge_key_report,
    read_rdf,
    run_dataset_reports,
    run_table_report,
)
from keyloom.plans.resumable import Paused, run_resumable
from keyloom.plans.triple_store import TripleStore
from keyloom.sources.rdfxml import RDF_NAMESPACE
from keyloom.sources.reports import read_quarantine, read_report_lines
from keyloom.sources.store import StoredTable, VersionedFolder
from tests import brute_force
from tests.helpers import (
    CHANGES_SCHEMA,
    FILMS,
    to_multiset,
    graph_from_groups,
    random_changes,
    random_graph,
    rows,
)

REPORT_SCHEMA = "kind string, threshold int, properties array<string>, arity int"
FILM_REPORT = "3-nonKeys: \nSet(Set(actor, director))\n\n2-almostKeys: \nSet(Set(language), Set(name), Set(release))\n"


def write_ntriples(path, graph, *extra_lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([*(f"{s}<{p}>{o}." for s, p, o in graph), *extra_lines]))
    return str(path)


def write_rdfxml(path, records):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        f'<rdf:RDF xmlns:rdf="{RDF_NAMESPACE}">{"".join(records)}</rdf:RDF>'
    )
    return str(path)


def test_cli_writes_film_report(spark, tmp_path, capsys):
    input_path = write_ntriples(tmp_path / "films.nt", FILMS, "<cut> <off")
    output_path = tmp_path / "report"
    cli.main(["report", input_path, str(output_path), "-n", "3"])
    (text_file,) = output_path.glob("*/text/*.txt")
    assert text_file.read_text() == FILM_REPORT
    assert rows(read_quarantine(spark, str(output_path)), "line") == to_multiset(
        [["<cut> <off"]]
    )
    assert read_quarantine(spark, str(output_path)).first().source.endswith("films.nt")
    assert "[actor, director]" in capsys.readouterr().out


def test_rdfxml_produces_same_report_as_ntriples(spark, tmp_path):
    records = [
        f'<rdf:Description rdf:about="{s[1:-1]}"><{p}>{o[1:-1]}</{p}></rdf:Description>'
        for s, p, o in FILMS
    ]
    write_rdfxml(tmp_path / "in" / "films.rdf", records)
    write_rdfxml(tmp_path / "in" / "broken.rdf", ["<unclosed>"])
    output_path = f"{tmp_path}/report"
    assert rows(
        run_key_report(spark, f"{tmp_path}/in", "rdfxml", 3, output_path)
    ) == to_multiset(brute_force.report(FILMS, 3))
    assert rows(read_report_lines(spark, output_path)) == to_multiset(
        enumerate(FILM_REPORT.splitlines(), 1)
    )
    assert read_quarantine(spark, output_path).first().source.endswith("broken.rdf")


@pytest.mark.parametrize(("syntax", "n"), [("turtle", 2), ("ntriples", 1)])
def test_invalid_arguments_raise_before_writing_output(spark, tmp_path, syntax, n):
    with pytest.raises(ValueError):
        run_key_report(spark, f"{tmp_path}/in", syntax, n, f"{tmp_path}/report")
    assert not list(tmp_path.iterdir())


def test_failed_write_preserves_previous_report(spark, frame, tmp_path):
    output_path = str(tmp_path)
    write_key_report(frame([], REPORT_SCHEMA), output_path, 2)
    with pytest.raises(SparkRuntimeException):
        write_key_report(
            spark.range(1).selectExpr("string(raise_error('lost')) AS kind"),
            output_path,
            2,
        )
    assert rows(read_report_lines(spark, output_path)) == to_multiset(
        enumerate(["2-nonKeys: ", "Set()", "", "1-almostKeys: ", "Set()"], 1)
    )


def test_partial_rerun_overwrites_only_selected_dataset_reports(spark, tmp_path):
    graphs = {
        "films": FILMS,
        "007": graph_from_groups(p="12"),
        "gone": graph_from_groups(q="12"),
    }
    for name, graph in graphs.items():
        write_ntriples(tmp_path / "in" / f"dataset={name}" / "dump.nt", graph)
    initial_df = run_dataset_reports(spark, f"{tmp_path}/in", 2, f"{tmp_path}/out")
    assert rows(initial_df) == to_multiset(
        (name, *row)
        for name, graph in graphs.items()
        for row in brute_force.report(graph, 2)
    )
    assert len(list(tmp_path.glob("out/*/text/dataset=*/*.txt"))) == 3

    for name, graph in {
        "films": [],
        "007": graph_from_groups(p="1 2"),
        "gone": [],
    }.items():
        write_ntriples(tmp_path / "in" / f"dataset={name}" / "dump.nt", graph)
    rerun_df = run_dataset_reports(
        spark, f"{tmp_path}/in", 2, f"{tmp_path}/out", only=["007", "gone"]
    )
    assert rows(rerun_df) == rows(initial_df.filter("dataset = 'films'")) + to_multiset(
        [("007", "almost_key", 1, ["p"], 1)]
    )


def test_report_merge_returns_diff_and_skips_write_when_unchanged(
    spark, frame, tmp_path
):
    unchanged_row = ("almost_key", 1, ["a"], 1)
    removed_row = ("almost_key", 1, ["b"], 1)
    added_row = ("non_key", 2, ["b"], 1)
    output_path = str(tmp_path)
    new_report_df = frame([unchanged_row, added_row], REPORT_SCHEMA)
    write_key_report(frame([unchanged_row, removed_row], REPORT_SCHEMA), output_path, 2)
    assert rows(merge_key_report(new_report_df, output_path, 2)) == to_multiset(
        [(*unchanged_row, "kept"), (*removed_row, "lost"), (*added_row, "gained")]
    )
    assert rows(
        merge_key_report(new_report_df, output_path, 2), "status"
    ) == to_multiset([["kept"]] * 2)
    assert rows(read_key_report(spark, output_path)) == to_multiset(
        [unchanged_row, added_row]
    )
    assert VersionedFolder(spark, output_path).next_number() == 2


def test_resumed_run_skips_completed_steps(spark, frame, tmp_path, caplog):
    graph = random_graph(2, subjects=20)
    checkpoint_path = tmp_path / "work"
    output_path = tmp_path / "report"
    caplog.set_level(logging.INFO, "keyloom")
    for _ in range(2):
        with pytest.raises(Paused):
            run_resumable(
                frame(graph), 3, str(checkpoint_path), str(output_path), max_steps=3
            )
        assert not output_path.exists()
    # Simulate a partial write left by a crash during the next step.
    partial_write_path = checkpoint_path / "shapes-2" / "0000000000-full-0badc0de"
    partial_write_path.mkdir(parents=True)
    (partial_write_path / "part-0.parquet").write_text("not Parquet")

    assert rows(
        run_resumable(frame(graph[::-1]), 3, str(checkpoint_path), str(output_path))
    ) == to_multiset(brute_force.report(graph, 3))
    step_logs = [
        message for message in caplog.messages if message.startswith("running")
    ]
    assert "running step shapes-2" in step_logs and len(step_logs) == len(
        set(step_logs)
    )
    for other_graph, n in ((graph, 2), ([("s0", "a", "other"), *graph[1:]], 3)):
        with pytest.raises(ValueError, match="another input"):
            run_resumable(frame(other_graph), n, str(checkpoint_path), str(output_path))


def test_triple_store_load_is_idempotent(spark, tmp_path):
    ntriples_path = write_ntriples(
        tmp_path / "a.nt",
        [("<s>", "p", '"x"'), ("_:b", "p", r'"\u0078"')] * 2,
        "broken",
    )
    records = [
        f"<rdf:Description {node}><p>x</p></rdf:Description>"
        for node in ('rdf:about="s"', 'rdf:nodeID="b"')
    ]
    inputs = {
        "dumps": read_rdf(spark, ntriples_path, "ntriples"),
        "feeds": read_rdf(spark, write_rdfxml(tmp_path / "a.rdf", records), "rdfxml"),
    }
    store = TripleStore(spark, f"{tmp_path}/store")
    for _ in range(2):
        store.load(inputs)
        assert rows(store.read(), "predicate", "object") == to_multiset(
            [("p", '"x"')] * 3
        )
        assert rows(store.quarantine("dumps").read(), "line") == to_multiset(
            [["broken"]]
        )


def test_incremental_change_feed_merge_matches_single_batch(spark, frame, tmp_path):
    graph = random_graph(40, 12, "abc")
    changes = random_changes(41, graph)
    store = TripleStore(spark, str(tmp_path))
    store.add(frame(graph))
    for batch_index in range(3):
        store.merge(frame(changes[batch_index::3], CHANGES_SCHEMA))
    assert rows(store.read()) == to_multiset(brute_force.apply_changes(graph, changes))


def test_table_report_skips_text_output(frame, tmp_path):
    run_table_report(
        frame([(1, "a"), (2, "a")], "id int, code string"), "id", None, 2, str(tmp_path)
    )
    assert [path.name for path in tmp_path.glob("*/t*")] == ["table"]


def test_fusion_merges_one_to_one_links_and_stores_ambiguous_links_separately(
    spark, frame, tmp_path
):
    source_graph = [
        ("a", "code", "1"),
        ("b", "code", "2"),
        ("c", "code", "2"),
        ("d", "code", "3"),
    ]
    partner_graph = [
        ("x", "code", "1"),
        ("y", "code", "2"),
        ("v", "code", "3"),
        ("w", "code", "3"),
        ("y", "knows", "x"),
    ]
    fused_df = run_fusion(
        frame(source_graph * 2),
        frame([*partner_graph, ("x", "name", None)]),
        3,
        str(tmp_path),
    )
    assert rows(fused_df) == to_multiset(
        [("a", "code", "1", "both"), ("y", "knows", "a", "partner")]
        + [(*triple, "main") for triple in source_graph[1:]]
        + [(*triple, "partner") for triple in partner_graph[1:4]]
    )
    for table_name, expected_links in {
        "accepted_links": ["ax"],
        "ambiguous_links": ["by", "cy", "dv", "dw"],
    }.items():
        links_df = StoredTable(spark, f"{tmp_path}/{table_name}").read()
        assert rows(links_df, "subject", "partner_subject") == to_multiset(
            map(tuple, expected_links)
        )


def test_change_feed_merge_is_idempotent(spark, frame, tmp_path):
    graph = random_graph(40, 12, "abc")
    changes = random_changes(41, graph)
    store = TripleStore(spark, str(tmp_path))
    store.add(frame(graph))
    for _ in range(2):
        store.merge(frame(changes, CHANGES_SCHEMA))
        assert rows(store.read()) == to_multiset(
            brute_force.apply_changes(graph, changes)
        )
        invalid_change_ids = {
            (change[0],)
            for change in changes
            if change[2] not in ("add", "delete") or change[5] is None
        }
        assert rows(store.quarantine("changes").read(), "change_id") == to_multiset(
            invalid_change_ids
        )
