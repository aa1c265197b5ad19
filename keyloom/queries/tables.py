"""Key discovery queries on relational tables."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from keyloom.operators.columns import (
    discover_in_table,
    discover_in_tables,
    score_column_sets,
)
from keyloom.plans.key_reports import run_table_report
from keyloom.queries import sql
from keyloom.queries.common import REPORT_COLUMNS, flatten_for_output
from keyloom.scratch import new_scratch_path, stores_result
from keyloom.sources import tables
from keyloom.sources.tables import read_table

PART_COLUMNS = ("p_name", "p_brand", "p_type", "p_size", "p_retailprice")
ORDER_COLUMNS = (
    "o_custkey",
    "o_orderstatus",
    "o_totalprice",
    "o_orderdate",
    "o_orderpriority",
)
BASKET_COLUMNS = ("l_partkey", "l_suppkey", "l_shipdate", "l_extendedprice")
LINE_COLUMNS = ("l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "l_shipdate")


@stores_result
def table_to_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the orders table into triples, so that every key operator can run on it."""
    return tables.table_to_triples(
        read_table(spark, folder, "orders"),
        "o_orderkey",
        ORDER_COLUMNS,
        prefix="orders/",
    )


@stores_result
def table_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the minimal keys and maximal non-keys of the part table."""
    parts = read_table(spark, folder, "part")
    output_path = new_scratch_path(spark, "key-report")
    return flatten_for_output(
        run_table_report(parts, "p_partkey", PART_COLUMNS, 2, output_path),
        *REPORT_COLUMNS,
    )


TABLE_KEY_REPORT_SQL = sql.build_query(
    sql.table_discovery_ctes(2, part=("p_partkey", *PART_COLUMNS)), sql.REPORT_SELECT
)


@stores_result
def basket_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Discover keys for orders, treating their line item columns as multi-valued properties."""
    discovery_result = discover_in_table(
        read_table(spark, folder, "lineitem"), "l_orderkey", BASKET_COLUMNS, 2
    )
    return flatten_for_output(discovery_result.report(), *REPORT_COLUMNS)


BASKET_KEYS_SQL = sql.build_query(
    sql.table_discovery_ctes(2, lineitem=("l_orderkey", *BASKET_COLUMNS)),
    sql.REPORT_SELECT,
)


@stores_result
def multi_table_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Discover natural 2-almost-keys for three tables in one run, excluding their ID columns."""
    tables_by_name = {
        name: read_table(spark, folder, name)
        for name in ("customer", "supplier", "orders")
    }
    return flatten_for_output(
        discover_in_tables(tables_by_name, 3).report(), "table_name", *REPORT_COLUMNS
    )


MULTI_TABLE_KEYS_SQL = sql.build_query(
    sql.table_discovery_ctes(
        3,
        customer=("c_custkey", "c_name", "c_nationkey", "c_acctbal", "c_mktsegment"),
        supplier=("s_suppkey", "s_name", "s_nationkey", "s_acctbal"),
        orders=("o_orderkey", *ORDER_COLUMNS),
    ),
    "SELECT scope AS table_name, kind, threshold, array_to_string(properties, ',') AS properties, arity FROM report",
)


@stores_result
def row_key_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every candidate primary key of the line items, which have no row ID."""
    scores = score_column_sets(read_table(spark, folder, "lineitem"), LINE_COLUMNS)
    return flatten_for_output(scores, *scores.columns)


ROW_KEY_SCORES_SQL = " UNION ALL ".join(
    f"""SELECT '{",".join(columns)}' AS properties, coalesce(sum(size), 0)::BIGINT AS complete_rows,
               count(*) AS distinct_values, coalesce(max(size), 0) AS largest_group,
               coalesce(sum(size) FILTER (size > 1), 0)::BIGINT AS exceptions, exceptions = 0 AS is_key
        FROM (SELECT count(*) AS size FROM (SELECT {", ".join(columns)} FROM lineitem)
              WHERE COLUMNS(*) IS NOT NULL GROUP BY {", ".join(columns)})"""
    for arity in range(1, len(LINE_COLUMNS) + 1)
    for columns in combinations(sorted(LINE_COLUMNS), arity)
)
