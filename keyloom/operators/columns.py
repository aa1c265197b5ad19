"""Key discovery and scoring for relational tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import combinations
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.operators import grouping
from keyloom.operators.discovery import Discovery, discover
from keyloom.scratch import materialize, union_materialized
from keyloom.sources.tables import (
    validate_columns,
    create_single_column_df,
    named_column,
    resolve_property_columns,
    repartition_small_table,
    table_to_triples,
)


def discover_in_table(
    table: DataFrame, subject: str, columns: Sequence[str] | None = None, n: int = 2
) -> Discovery:
    """Discover keys in a table whose ``subject`` column identifies the entities. Nulls never collide."""
    columns = resolve_property_columns(table, subject, columns)
    return discover(
        table_to_triples(repartition_small_table(table), subject, columns),
        n,
        universe=_columns_to_properties(table, columns),
    )


def discover_in_tables(tables: Mapping[str, DataFrame], n: int = 2) -> Discovery:
    """Discover keys in several tables in one run, grouped by ``table_name``. Each table's first column is its subject."""
    graphs, universes = [], []
    for name, table in tables.items():
        subject, *columns = table.columns
        graphs.append(
            table_to_triples(
                repartition_small_table(table), subject, columns
            ).withColumn("table_name", F.lit(name))
        )
        universes.append(
            _columns_to_properties(table, columns).withColumn("table_name", F.lit(name))
        )
    universe = reduce(DataFrame.union, universes)
    return discover(
        reduce(DataFrame.union, graphs), n, by=["table_name"], universe=universe
    )


def _columns_to_properties(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one ``predicate`` row per column, so that all-null columns are still included."""
    return create_single_column_df(table.sparkSession, "predicate", columns, "string")


def score_column_sets(
    table: DataFrame, columns: Sequence[str], max_size: int | None = None
) -> DataFrame:
    """Score every combination of up to ``max_size`` ``columns`` as a candidate key of a table without a row ID.

    Every row is a subject, and rows with a null in a set's columns are excluded from that set. All single
    columns share one scan, and all pairs with the same leading column share one shuffle. A larger set is
    scored only on the rows that still collide on its most selective pair.
    """
    validate_columns(table, columns)
    column_names = sorted(set(columns))
    column_bits = {f"column_{index}": 1 << index for index in range(len(column_names))}
    # Identify each column set by its bitmask.
    masks = {
        column_set: sum(map(column_bits.get, column_set))
        for size in range(1, (max_size or len(column_bits)) + 1)
        for column_set in combinations(column_bits, size)
    }
    null_mask_sql = " + ".join(
        f"if({column} IS NULL, {bit}L, 0L)" for column, bit in column_bits.items()
    )
    df = (
        table.select(*map(named_column, column_names))
        .toDF(*column_bits)
        .withColumn("nulls", F.expr(null_mask_sql))
    )

    collisions = materialize(
        _find_collision_groups(
            _explode_by_column_set(
                repartition_small_table(df), list(column_bits.values())
            ),
            column_bits,
        )
    )
    if len(masks) > len(column_bits):
        collisions = union_materialized(
            [collisions, *_find_pair_collisions(df, collisions, column_bits)]
        )
    if superset_dfs := _rows_for_larger_sets(df, collisions, masks):
        collisions = collisions.union(
            _find_collision_groups(
                reduce(DataFrame.unionByName, superset_dfs), column_bits
            )
        )

    non_null_counts = _explode_by_column_set(
        df.groupBy("nulls").count(), list(masks.values())
    )
    scores = (
        create_single_column_df(
            table.sparkSession, "mask", list(masks.values()), "bigint"
        )
        .selectExpr("mask", "0L AS rows", "0L AS size")
        .union(non_null_counts.selectExpr("mask", "count", "0"))
        .union(collisions.selectExpr("mask", "0", "count"))
        .groupBy("mask")
        .agg(
            F.expr("sum(rows) AS complete_rows"),
            F.expr("sum(rows) - sum(size) + count_if(size > 0) AS distinct_values"),
            F.expr("greatest(max(size), least(sum(rows), 1)) AS largest_group"),
            F.expr("sum(size) AS exceptions"),
            F.expr("sum(size) = 0 AS is_key"),
        )
    )
    properties = F.filter(
        F.lit(column_names), lambda _, index: F.bit_get("mask", index) == 1
    )
    return scores.select(properties.alias("properties"), *scores.columns[1:])


def _explode_by_column_set(df: DataFrame, masks: list[int]) -> DataFrame:
    """Explode each row into one row per column set ``mask``, skipping sets in which the row has a null."""
    return df.withColumn("mask", F.explode(F.lit(masks).cast("array<bigint>"))).filter(
        "mask & nulls = 0"
    )


def _find_collision_groups(
    df: DataFrame, column_bits: Mapping[str, int], leading_column: str | None = None
) -> DataFrame:
    """Return the groups with more than one row for each column set.

    A ``leading_column`` common to all sets is left unmasked, so partitioning by it avoids another shuffle.
    """
    grouping_columns = (
        (
            column
            if column == leading_column
            else F.expr(f"if(mask & {bit}L = 0, NULL, {column}) AS {column}")
        )
        for column, bit in column_bits.items()
    )
    return df.groupBy("mask", *grouping_columns).count().filter("count > 1")


def _find_pair_collisions(
    df: DataFrame, column_collisions: DataFrame, column_bits: Mapping[str, int]
) -> Iterator[DataFrame]:
    """Yield the materialized collision groups of all column pairs, given the single-column ``column_collisions``.

    A pair's leading column is the one whose largest group is smaller. Rows are repartitioned by it before being
    exploded into pairs, with the partition count based on the exploded size. Exploded rows are shuffled only when
    both columns are skewed.
    """
    max_group_sizes = Counter(
        dict(column_collisions.groupBy("mask").max("count").collect())
    )
    row_count = df.count()
    leading_column, *remaining_columns = sorted(
        column_bits, key=lambda column: max_group_sizes[column_bits[column]]
    )
    while remaining_columns:
        non_null_df = df.filter(F.col(leading_column).isNotNull())
        estimated_rows = row_count * len(remaining_columns)
        if max_group_sizes[column_bits[leading_column]] <= grouping.TASK_ROWS:
            non_null_df = grouping.repartition_for_size(
                non_null_df, estimated_rows, leading_column
            )
        else:
            non_null_df = non_null_df.repartition(
                ceil(estimated_rows / grouping.TASK_ROWS)
            )
        unused_columns = {
            column: F.lit(None).cast(df.schema[column].dataType)
            for column in column_bits
            if column not in (leading_column, *remaining_columns)
        }
        pairs = _explode_by_column_set(
            non_null_df.withColumns(unused_columns),
            [
                column_bits[leading_column] + column_bits[column]
                for column in remaining_columns
            ],
        )
        yield materialize(_find_collision_groups(pairs, column_bits, leading_column))
        leading_column, *remaining_columns = remaining_columns


def _rows_for_larger_sets(
    df: DataFrame, collisions: DataFrame, masks: Mapping[tuple[str, ...], int]
) -> list[DataFrame]:
    exception_counts = Counter(dict(collisions.groupBy("mask").sum("count").collect()))
    supersets_by_pair = defaultdict(list)
    for column_set, mask in masks.items():
        if len(column_set) > 2:
            supersets_by_pair[
                min(
                    combinations(column_set, 2),
                    key=lambda pair: exception_counts[masks[pair]],
                )
            ].append(mask)
    return [
        _explode_by_column_set(
            df.join(
                collisions.filter(F.col("mask") == masks[pair]), list(pair), "left_semi"
            ),
            superset_masks,
        )
        for pair, superset_masks in supersets_by_pair.items()
        if exception_counts[masks[pair]]
    ]
