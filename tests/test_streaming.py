"""Tests comparing streaming jobs with batch results, covering late rows, duplicates, restarts and crashes."""

import zlib
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from keyloom.operators.declared import get_linking_keys
from keyloom.operators.families import create_family
from keyloom.sources.ntriples import stream_lines
from keyloom.sources.store import BatchOutput
from keyloom.streaming.changes import (
    LiveKeyReport,
    TripleStateTracker,
    ValueGroupSizeTracker,
)
from keyloom.streaming.graph import IncrementalGraph
from keyloom.streaming.ingest import NTriplesIngest
from keyloom.streaming.linking import StreamingLinker
from keyloom.streaming.monitors import DailyCollisionMonitor, KeyViolationMonitor
from tests import brute_force
from tests.helpers import (
    CHANGES_SCHEMA,
    DECLARED,
    TRIPLES_SCHEMA,
    to_multiset,
    random_changes,
    random_graph,
    rows,
)

GRAPH = random_graph(50, 12, "abc")
CHANGE_FEED = random_changes(51, GRAPH)
CHANGE_BATCHES = [CHANGE_FEED[:45], CHANGE_FEED[45:]]


@pytest.fixture
def crash_once(monkeypatch):
    """Crash a job right after its first write to the given table, before the batch is committed."""

    def run_until_crash(job, stream, table):
        def append_then_fail(self, *args, **kwargs):
            original_append(self, *args, **kwargs)
            if self is table:
                raise OSError("made-up crash")

        original_append = BatchOutput.append
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(BatchOutput, "append", append_then_fail)
            job.catch_up(stream)

    return run_until_crash


@pytest.fixture
def replay(spark, frame, tmp_path, crash_once):
    """Run a job batch by batch, optionally crashing in the last, and yield the cumulative input after each."""

    def replay_batches(job, batches, crash_after=None, schema=CHANGES_SCHEMA):
        landing_dir = f"{tmp_path}/landing"
        delivered_rows = []
        for batch in batches:
            frame(batch, schema).write.mode("append").parquet(landing_dir)
            stream = spark.readStream.schema(schema).parquet(landing_dir)
            if crash_after is not None and batch is batches[-1]:
                crash_once(job, stream, crash_after)
            job.catch_up(stream)
            delivered_rows += batch
            yield delivered_rows

    return replay_batches


def get_group_size(graph, properties, values):
    return len(brute_force.groups(graph, properties).get(values, ()))


def test_tracks_triple_states(spark, replay, tmp_path):
    job = TripleStateTracker(spark, f"{tmp_path}/job")
    for feed in replay(job, CHANGE_BATCHES, job.quarantine):
        assert rows(job.result().drop("changed_at")) == to_multiset(
            (*triple, present, change_id)
            for triple, (_, change_id, present) in brute_force.states(feed).items()
        )
    invalid_ids = {
        (change[0],)
        for change in CHANGE_FEED
        if change[2] not in ("add", "delete") or change[5] is None
    }
    assert rows(job.quarantine.read(), "change_id") == to_multiset(invalid_ids)


def test_tracks_value_group_sizes(frame, replay, tmp_path):
    job = ValueGroupSizeTracker(frame(GRAPH), f"{tmp_path}/job")
    for feed in replay(job, CHANGE_BATCHES, job.states):
        current_graph = brute_force.apply_changes(GRAPH, feed)
        assert rows(job.result()) == to_multiset(
            {
                (
                    p,
                    o,
                    get_group_size(GRAPH, [p], (o,)),
                    get_group_size(current_graph, [p], (o,)),
                )
                for _, p, o in brute_force.states(feed)
            }
        )


def test_key_violations_are_opened_and_resolved(frame, replay, tmp_path, either_path):
    keys = [
        (1, ["z"], None, True),
        (2, ["b", "a"], 1, False),
        (3, ["c"], 3, False),
        (4, ["code"], 1, True),
    ]
    job = KeyViolationMonitor(
        frame(GRAPH), frame([*keys, (5, [], 1, True)], DECLARED), f"{tmp_path}/job"
    )
    changed_at = CHANGE_FEED[0][1]
    collisions = [
        (900 + n, changed_at, "add", f"new{n}", "code", f"c{n // 2}") for n in range(4)
    ]
    batches = [
        CHANGE_BATCHES[0] + collisions,
        [*CHANGE_BATCHES[1], (999, changed_at, "delete", "new0", "code", "c0")],
    ]
    violating_codes = []
    for feed in replay(job, batches, job.states):
        expected = [
            (key_id, values, initial_size, len(group))
            for key_id, properties, max_group, _ in keys
            for values, group in brute_force.groups(
                brute_force.apply_changes(GRAPH, feed), sorted(properties)
            ).items()
            if len(group)
            > max(
                initial_size := get_group_size(GRAPH, sorted(properties), values),
                max_group or 1,
            )
        ]
        assert rows(job.result()) == to_multiset(expected)
        violating_codes.append(
            {values[0] for key_id, values, *_ in expected if key_id == 4}
        )
    assert violating_codes == [{"c0", "c1"}, {"c1"}]


@pytest.mark.parametrize("kind", ["sizes", "violations", "links", "report"])
def test_hot_value_does_not_cause_write_amplification(
    spark, frame, tmp_path, written_rows, kind
):
    skewed_df = spark.range(20_000).selectExpr(
        "string(id) AS subject",
        "stack(2, 'code', string(id), 'type', 'Thing') AS (predicate, object)",
    )
    skewed_df.write.parquet(f"{tmp_path}/graph")
    graph_df = spark.read.parquet(f"{tmp_path}/graph")
    job_dir = f"{tmp_path}/job"
    declared_keys_df = frame(
        [(1, ["code", "type"], 1, True), (2, ["type"], 1, False)], DECLARED
    )
    job = {
        "sizes": ValueGroupSizeTracker(graph_df, job_dir),
        "violations": KeyViolationMonitor(graph_df, declared_keys_df, job_dir),
        "links": StreamingLinker(graph_df, get_linking_keys(declared_keys_df), job_dir),
        "report": LiveKeyReport(graph_df, 3, job_dir),
    }[kind]

    def make_batch(batch_id):
        facts = [
            (f"new{batch_id}", "code", str(batch_id)),
            (f"new{batch_id}", "type", "Thing"),
        ][: 2 - (kind == "report")]
        changes = [(batch_id, CHANGE_FEED[0][1], "add", *fact) for fact in facts]
        return job.track(
            frame(facts) if kind == "links" else frame(changes, CHANGES_SCHEMA)
        )

    job.process(make_batch(0), 0)
    # The job has saved its own copy of the graph, so corrupting the source files must have no effect.
    for file in tmp_path.glob("graph/*.parquet"):
        file.write_text("not Parquet")
    with written_rows() as counts:
        job.process(make_batch(1), 1)
    assert sum(counts) < 100
    assert (
        job.result().count()
        == {"sizes": 3, "violations": 3, "links": 2, "report": 2}[kind]
    )


def test_state_store_has_one_row_per_triple(spark, frame, tmp_path):
    frame(CHANGE_FEED, CHANGES_SCHEMA).write.parquet(f"{tmp_path}/landing")
    stream = spark.readStream.schema(CHANGES_SCHEMA).parquet(f"{tmp_path}/landing")
    query = TripleStateTracker(spark, f"{tmp_path}/job").start(
        stream, availableNow=True
    )
    query.awaitTermination()
    assert len(brute_force.states(CHANGE_FEED)) in {
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    }


def test_prunes_partitions_for_predicates_not_in_batch(frame, tmp_path):
    graph = IncrementalGraph(frame(GRAPH), str(tmp_path))
    assert graph.facts().count() == len(
        {triple for triple in GRAPH if triple[2] is not None}
    )
    for file in tmp_path.glob("start/*/*/*.parquet"):
        if file.parent.name != f"predicate_crc={zlib.crc32(b'a')}":
            file.write_text("not Parquet")
    batch_triples = {triple for triple in GRAPH if triple[1] == "a"}
    assert rows(graph.facts(frame(batch_triples))) == to_multiset(
        (*triple, True, True) for triple in batch_triples
    )


def test_late_rows_update_counts_for_their_event_date(spark, replay, tmp_path):
    job = DailyCollisionMonitor(spark, f"{tmp_path}/job")
    deletes = [change for change in CHANGE_FEED if change[2] == "delete"]
    for feed in replay(job, [deletes, *CHANGE_BATCHES], job.adds):
        adds = {
            (changed_at.date(), p, o, s)
            for _, changed_at, op, s, p, o in feed
            if op == "add" and o is not None
        }
        sizes = Counter(add[:3] for add in adds)
        daily_sizes = {
            add[:2]: [
                size for group_key, size in sizes.items() if group_key[:2] == add[:2]
            ]
            for add in adds
        }
        assert rows(job.result()) == to_multiset(
            (*key, sum(counts), sum(size > 1 for size in counts), max(counts))
            for key, counts in daily_sizes.items()
        )


def test_publishes_report_after_each_batch(frame, replay, tmp_path):
    job = LiveKeyReport(frame(GRAPH), 3, f"{tmp_path}/job")
    assert rows(job.result()) == to_multiset(brute_force.report(GRAPH, 3))
    new_predicate_batch = [(999, CHANGE_FEED[0][1], "add", "s0", "unseen", "v0")]
    for feed in replay(job, [*CHANGE_BATCHES, new_predicate_batch], job.states):
        assert rows(job.result()) == to_multiset(
            brute_force.report(brute_force.apply_changes(GRAPH, feed), 3)
        )


def test_matches_subjects_across_batches(spark, frame, replay, tmp_path):
    keys = [("a", "b"), ("b", "c")]
    partner_graph = [
        *random_graph(52, 10, "abcx", "t"),
        ("only null", "a", None),
        ("no key", "x", "v0"),
    ]
    job = StreamingLinker(frame(GRAPH), create_family(spark, keys), f"{tmp_path}/job")
    for feed in replay(
        job, [partner_graph[::2], partner_graph[1::2]], job.facts, TRIPLES_SCHEMA
    ):
        pairs = brute_force.find_links(GRAPH, feed, keys)
        matches = {
            t: [subject for subject, partner in pairs if partner == t]
            for t in brute_force.group_by_subject(feed)
        }
        assert rows(job.result()) == to_multiset(
            (t, len(subjects), min(subjects, default=None))
            for t, subjects in matches.items()
        )


def test_ingests_files_once_per_dataset(spark, tmp_path, crash_once):
    def land_file(dataset, filename, *lines):
        dataset_dir = tmp_path / "landing" / f"dataset={dataset}"
        dataset_dir.mkdir(parents=True, exist_ok=True)
        (dataset_dir / filename).write_text("\n".join(lines))
        return stream_lines(spark, f"{tmp_path}/landing", "dataset string")

    job = NTriplesIngest(spark, f"{tmp_path}/job")
    # The lines that start with "bad" are malformed on purpose.
    job.catch_up(land_file("one", "a.nt", '<s> <p> "x" .', '_:b <p> "x" .', "bad 1"))
    land_file("two", "b.nt", '<s> <p> "x" .')
    stream = land_file("one", "c.nt", r'<s> <p> "\u0078" .', '_:b <p> "x" .', "bad 2")
    crash_once(job, stream, job.triples)
    job.catch_up(stream)
    assert rows(job.result(), "dataset") == to_multiset([["one"]] * 3 + [["two"]])
    assert rows(job.quarantine.read(), "line") == to_multiset([["bad 1"], ["bad 2"]])
