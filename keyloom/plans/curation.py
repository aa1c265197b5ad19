"""Key-based curation jobs: validate declared keys, merge or quarantine duplicates, and link or fuse graphs.

Each job writes its tables to subfolders of ``output`` and returns the main table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from keyloom.operators.declared import (
    get_empty_declarations,
    find_key_violations,
    get_linking_keys,
    validate_keys,
)
from keyloom.operators.discovery import discover
from keyloom.operators.duplicates import (
    cluster_duplicates,
    compute_repair_set,
    replace_subjects,
    get_subject_replacements,
)
from keyloom.operators.fusion import fuse_graphs, with_ambiguity
from keyloom.operators.linking import link_by_keys
from keyloom.operators.matcher import (
    prepare_labelled_pairs,
    learn_weights,
    score_pairs,
    with_evidence,
)
from keyloom.operators.values import deduplicate_triples
from keyloom.scratch import materialize, temporary_tables
from keyloom.sources.store import overwrite_table


def run_key_validation(
    triples: DataFrame, declared_keys: DataFrame, output: str
) -> DataFrame:
    """Write each declaration's ``verdicts``, and the ``empty_declarations`` that name no predicate."""
    with temporary_tables(triples.sparkSession):
        overwrite_table(
            get_empty_declarations(declared_keys), f"{output}/empty_declarations"
        )
        return overwrite_table(
            validate_keys(triples, declared_keys), f"{output}/verdicts"
        )


def run_violation_listing(
    triples: DataFrame, declared_keys: DataFrame, output: str
) -> DataFrame:
    """Write every subject that violates a declared key, with the colliding values, to ``violations``."""
    with temporary_tables(triples.sparkSession):
        return overwrite_table(
            find_key_violations(triples, declared_keys), f"{output}/violations"
        )


def run_duplicate_merge(
    triples: DataFrame, declared_keys: DataFrame, output: str
) -> DataFrame:
    """Merge each duplicate cluster into one subject, and write the ``graph`` and the subject ``replacements``."""
    with temporary_tables(triples.sparkSession):
        clusters = cluster_duplicates(triples, get_linking_keys(declared_keys))
        replacements = overwrite_table(
            get_subject_replacements(clusters), f"{output}/replacements"
        )
        return overwrite_table(
            replace_subjects(triples, replacements), f"{output}/graph"
        )


def run_key_repair(
    triples: DataFrame, declared_keys: DataFrame, output: str
) -> DataFrame:
    """Write keep/drop ``decisions`` that satisfy all linking keys, and ``quarantine`` dropped subjects' triples."""
    with temporary_tables(triples.sparkSession):
        decisions = overwrite_table(
            compute_repair_set(triples, get_linking_keys(declared_keys)),
            f"{output}/decisions",
        )
    quarantined_triples = triples.join(
        decisions.filter("NOT kept"), "subject", "left_semi"
    )
    overwrite_table(deduplicate_triples(quarantined_triples), f"{output}/quarantine")
    return decisions


def run_linking(
    triples: DataFrame, partner: DataFrame, n: int, output: str
) -> DataFrame:
    """Discover the almost-keys of ``triples``, use them to match subjects in ``partner``, and write the ``links``."""
    with temporary_tables(triples.sparkSession):
        return overwrite_table(
            link_by_keys(triples, partner, discover(triples, n).keys()),
            f"{output}/links",
        )


def run_fusion(
    triples: DataFrame, partner: DataFrame, n: int, output: str
) -> DataFrame:
    """Link ``partner`` by the almost-keys of ``triples``, and write the fused ``graph``.

    Subjects are merged only for one-to-one links, written to ``accepted_links``. The rest are
    written to ``ambiguous_links`` for manual review.
    """
    with temporary_tables(triples.sparkSession):
        links = with_ambiguity(
            link_by_keys(triples, partner, discover(triples, n).keys())
        )
        overwrite_table(
            links.filter("ambiguous").drop("ambiguous"), f"{output}/ambiguous_links"
        )
        accepted_links = overwrite_table(
            links.filter("NOT ambiguous").drop("ambiguous"), f"{output}/accepted_links"
        )
        return overwrite_table(
            fuse_graphs(triples, partner, accepted_links), f"{output}/graph"
        )


def run_matcher(
    triples: DataFrame, partner: DataFrame, labels: DataFrame, output: str
) -> DataFrame:
    """Train and save a ``model`` on the labels outside the holdout set, and write ``scores`` for all pairs."""
    with temporary_tables(triples.sparkSession):
        pairs = materialize(
            with_evidence(prepare_labelled_pairs(labels), triples, partner)
        )
        saved_model = overwrite_table(
            learn_weights(pairs.filter("NOT held_out")), f"{output}/model"
        )
        return overwrite_table(score_pairs(pairs, saved_model), f"{output}/scores")
