"""Distributed prefix scans over data too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyloom.scratch import materialize_lookup_table


def prefix_scan(
    df: DataFrame,
    order_by: Sequence[str],
    *,
    sums: Sequence[str],
    maxima: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<name>_before`` columns with the running sum or maximum over preceding rows in each ``by`` group.

    ``df`` must be materialized, with a ``part`` column that splits ``order_by`` into ascending range partitions
    of bounded size. Partitions are scanned independently; the cross-partition scan reads only one row for each.
    For the first row of a group, the sum is 0 and the maximum is null.
    """

    def preceding_window(partition_cols: Sequence[str], *order_cols: str) -> Window:
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    aggs = {name: F.sum for name in sums} | {name: F.max for name in maxima}
    partition_totals = df.groupBy(*by, "part").agg(
        *(agg(name).alias(name) for name, agg in aggs.items())
    )
    partition_prefixes = partition_totals.select(
        *by,
        "part",
        *(
            agg(name).over(preceding_window(by, "part")).alias(f"{name}_before")
            for name, agg in aggs.items()
        ),
    )
    scan_cols = {}
    for name, agg in aggs.items():
        prefix = F.col(f"{name}_before")
        local_scan = agg(name).over(preceding_window([*by, "part"], *order_by))
        combined = (
            F.zeroifnull(prefix) + F.zeroifnull(local_scan)
            if name in sums
            else F.greatest(prefix, local_scan)
        )
        scan_cols[f"{name}_before"] = combined
    return df.join(
        materialize_lookup_table(partition_prefixes), [*by, "part"]
    ).withColumns(scan_cols)
