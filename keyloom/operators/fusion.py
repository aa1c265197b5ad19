"""Merge a partner graph into the main graph using the links between their subjects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.operators.duplicates import replace_subjects
from keyloom.operators.values import TRIPLE_COLUMNS, drop_incomplete_triples
from keyloom.scratch import materialize_lookup_table, materialize


def with_ambiguity(links: DataFrame) -> DataFrame:
    """Add each endpoint's link count, and flag a link as ``ambiguous`` if either count exceeds one."""
    links_with_counts = links = materialize(links)
    for endpoint in ("partner_subject", "subject"):
        links_with_counts = links_with_counts.join(
            materialize_lookup_table(
                links.groupBy(endpoint).agg(F.count("*").alias(f"{endpoint}_links"))
            ),
            endpoint,
        )
    return links_with_counts.withColumn(
        "ambiguous", F.expr("subject_links > 1 OR partner_subject_links > 1")
    )


def fuse_graphs(
    triples: DataFrame, partner: DataFrame, accepted_links: DataFrame
) -> DataFrame:
    """Union and deduplicate both graphs, mapping partner subjects to main subjects via ``accepted_links``.

    A triple's ``origin`` is ``main``, ``partner`` or ``both``.
    """
    remapped_partner = replace_subjects(
        partner,
        accepted_links.selectExpr(
            "partner_subject AS subject", "subject AS replacement"
        ),
    )
    return (
        drop_incomplete_triples(triples)
        .withColumn("ours", F.lit(True))
        .union(remapped_partner.withColumn("ours", F.lit(False)))
        .groupBy(*TRIPLE_COLUMNS)
        .agg(
            F.expr(
                "CASE WHEN every(ours) THEN 'main' WHEN any(ours) THEN 'both' ELSE 'partner' END AS origin"
            )
        )
    )
