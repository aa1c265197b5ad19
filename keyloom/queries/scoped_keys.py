"""Key discovery queries on subsets and transformed views of the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators import scopes
from keyloom.operators.discovery import discover
from keyloom.queries import sql
from keyloom.queries.common import (
    ADDRESS,
    AUTHORITY,
    REPORT_COLUMNS,
    TYPE,
    flatten_for_output,
    read_main_graph,
)
from keyloom.scratch import materialize, stores_result
from keyloom.sources.tables import read_table


@stores_result
def class_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Discover keys per class, to avoid combining properties of unrelated classes."""
    triples = read_main_graph(spark, folder)
    class_graphs = scopes.build_scoped_graphs_for_keys(
        triples, scopes.get_scope_members(triples, TYPE), TYPE
    )
    report = (
        discover(class_graphs, 2, by=["scope"])
        .report()
        .withColumnRenamed("scope", "class_term")
    )
    return flatten_for_output(report, "class_term", "kind", "properties", "arity")


CLASS_KEYS_SQL = sql.build_query(
    f"members AS (SELECT DISTINCT object AS class_term, subject FROM triples WHERE predicate = '{TYPE}')",
    sql.discovery_ctes(
        2,
        f"(FROM triples JOIN members USING (subject) WHERE predicate <> '{TYPE}')",
        "class_term",
    ),
    "SELECT scope AS class_term, kind, array_to_string(properties, ',') AS properties, arity FROM report",
)


@stores_result
def subclass_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Discover 2-almost-keys for each class in the hierarchy, including members of its subclasses."""
    triples = read_main_graph(spark, folder)
    class_links = read_table(spark, folder, "class_links")
    members = materialize(
        scopes.with_superclasses(scopes.get_scope_members(triples, TYPE), class_links)
    )
    keys = discover(
        scopes.build_scoped_graphs_for_keys(triples, members, TYPE), 3, by=["scope"]
    ).keys()
    member_counts = members.groupBy("scope").agg(F.count("*").alias("members"))
    keys_with_counts = keys.join(member_counts, "scope").withColumnRenamed(
        "scope", "class_term"
    )
    return flatten_for_output(
        keys_with_counts, "class_term", "members", "properties", "arity"
    )


SUBCLASS_KEYS_SQL = sql.build_query(
    f"""members(class_term, subject) AS (
        SELECT DISTINCT object, subject FROM triples WHERE predicate = '{TYPE}'
        UNION
        SELECT parent_class, subject FROM members JOIN class_links ON class_term = child_class
        WHERE parent_class IS NOT NULL)""",
    sql.discovery_ctes(
        3,
        f"(FROM triples JOIN members USING (subject) WHERE predicate <> '{TYPE}')",
        "class_term",
    ),
    """SELECT class_term, size AS members, array_to_string(properties, ',') AS properties, arity
       FROM report JOIN (SELECT class_term, count(*) AS size FROM members GROUP BY ALL) ON scope = class_term
       WHERE kind = 'almost_key'""",
)


@stores_result
def conditional_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find property sets that are keys within one licensing authority but not globally."""
    keys = scopes.find_conditional_keys(
        read_main_graph(spark, folder), AUTHORITY
    ).withColumnRenamed("scope", "condition_value")
    return flatten_for_output(keys, "condition_value", "properties", "arity", "support")


CONDITIONAL_KEYS_SQL = sql.build_query(
    f"""conditions AS (
        SELECT [c.object] AS condition, t.subject, t.predicate, t.object FROM triples t JOIN triples c USING (subject)
        WHERE c.predicate = '{AUTHORITY}' AND t.predicate <> c.predicate
        UNION ALL SELECT [], subject, predicate, object FROM triples)""",
    sql.discovery_ctes(2, "conditions", "condition"),
    "local_keys AS (FROM keys WHERE properties IN (SELECT properties FROM colliding_sets WHERE scope = []))",
    sql.choices("local_keys"),
    """SELECT scope[1] AS condition_value, array_to_string(k.properties, ',') AS properties,
              len(k.properties)::INT AS arity, count(DISTINCT subject) AS support
       FROM local_keys k JOIN choices USING (scope, properties) GROUP BY scope, k.properties""",
)


@stores_result
def normalized_value_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Discover keys after normalizing literals, so case and whitespace cannot cause false uniqueness."""
    normalized_triples = scopes.normalize_literals(read_main_graph(spark, folder))
    return flatten_for_output(
        discover(materialize(normalized_triples), 2).report(), *REPORT_COLUMNS
    )


NORMALIZED_VALUE_KEYS_SQL = sql.build_query(
    """normalized AS (
        SELECT subject, predicate, if(object LIKE '"%"%', '"' || trim(regexp_replace(
            lower(regexp_extract(object, '(?s)^"(.*)"', 1)), '[[:space:]]+', ' ', 'g'), ' ') || '"', object) AS object
        FROM triples)""",
    sql.discovery_ctes(2, "normalized"),
    sql.REPORT_SELECT,
)


@stores_result
def keys_without_placeholders(spark: SparkSession, folder: str) -> DataFrame:
    """Discover 4-almost-keys after dropping placeholder values, which break otherwise valid keys."""
    filtered_triples = scopes.drop_placeholders(
        read_main_graph(spark, folder), min_holders=10, min_unique_percent=75
    )
    return flatten_for_output(discover(filtered_triples, 5).report(), *REPORT_COLUMNS)


KEYS_WITHOUT_PLACEHOLDERS_SQL = sql.build_query(
    """placeholders AS (
        FROM (SELECT predicate, object, count(DISTINCT subject) AS holders FROM triples GROUP BY ALL)
        QUALIFY holders >= 10 AND avg((holders = 1)::INT) OVER (PARTITION BY predicate) >= 0.75)""",
    sql.discovery_ctes(
        5, "(FROM triples ANTI JOIN placeholders USING (predicate, object))"
    ),
    sql.REPORT_SELECT,
)


@stores_result
def path_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Discover 2-almost-keys for venues after denormalizing their address properties."""
    venue_triples = materialize(
        scopes.denormalize_link(read_main_graph(spark, folder), ADDRESS)
    )
    return flatten_for_output(discover(venue_triples, 3).report(), *REPORT_COLUMNS)


PATH_KEYS_SQL = sql.build_query(
    f"links AS (FROM triples WHERE predicate = '{ADDRESS}')",
    """venues AS (
        SELECT subject, t.predicate, t.object
        FROM triples t JOIN links l USING (subject) WHERE t.predicate <> l.predicate
        UNION ALL
        SELECT l.subject, l.predicate || '|' || t.predicate, t.object
        FROM links l JOIN triples t ON l.object = t.subject)""",
    sql.discovery_ctes(3, "venues"),
    sql.REPORT_SELECT,
)
