"""Fragments of the DuckDB reference SQL that defines each query's expected result.

Each fragment is a list of common table expressions (CTEs) that implements a definition by brute
force: it enumerates every collision group and checks every one-property extension of a non-key.
"""

from __future__ import annotations

REPORT_SELECT = "SELECT kind, threshold, array_to_string(properties, ',') AS properties, arity FROM report"
COMBINED_SUBQUERY = (
    "(SELECT subject, predicate, object FROM triples UNION ALL FROM infobox_triples)"
)


def build_query(*fragments: str) -> str:
    """Combine CTEs and a final ``SELECT`` into one statement."""
    return "WITH RECURSIVE " + ",\n".join(fragments[:-1]) + "\n" + fragments[-1]


def graph(source: str = "triples", scope: str = "''") -> str:
    """Build the ``graph`` CTE: the distinct triples with non-null objects in each ``scope``."""
    return f"""graph AS MATERIALIZED (
        SELECT DISTINCT {scope} AS scope, subject, predicate, object FROM {source} WHERE object IS NOT NULL)"""


def collision_ctes(min_group_size: int | str, max_size: int | None = None) -> str:
    """Build the ``collisions`` (group members) and ``colliding_sets`` (counts per property set) CTEs."""
    arity_filter = "" if max_size is None else f"AND len(c.properties) < {max_size}"
    return f"""collisions(scope, properties, objects, subject, group_size) AS (
        SELECT scope, [predicate], [object], subject, count(*) OVER (PARTITION BY scope, predicate, object) AS size
        FROM graph QUALIFY size >= {min_group_size}
        UNION ALL
        SELECT scope, list_append(c.properties, predicate), list_append(c.objects, object), subject,
               count(*) OVER (PARTITION BY scope, c.properties, c.objects, predicate, object) AS size
        FROM collisions c JOIN graph USING (scope, subject)
        WHERE predicate > c.properties[-1] {arity_filter} QUALIFY size >= {min_group_size}),
    colliding_sets AS MATERIALIZED (
        SELECT scope, properties, max(group_size) AS largest_group, count(DISTINCT subject) AS exceptions
        FROM collisions GROUP BY ALL)"""


def border_ctes(
    n: int | str, non_keys: str = "colliding_sets", universe: str = "graph"
) -> str:
    """Build CTEs for ``maximal`` non-keys, minimal ``keys`` and their ``report`` from all non-keys."""
    return f"""universe AS (SELECT DISTINCT scope, predicate FROM {universe}),
    maximal AS MATERIALIZED (
        SELECT scope, properties FROM {non_keys}
        EXCEPT
        SELECT scope, list_filter(properties, lambda p: p <> dropped)
        FROM (SELECT scope, properties, unnest(properties) AS dropped FROM {non_keys})),
    keys AS MATERIALIZED (
        SELECT scope, larger AS properties FROM (
            SELECT scope, [predicate] AS larger FROM universe
            UNION ALL
            SELECT scope, list_sort(list_append(properties, predicate))
            FROM {non_keys} JOIN universe USING (scope) WHERE NOT list_contains(properties, predicate))
        GROUP BY ALL HAVING count(*) = len(larger)
        EXCEPT
        SELECT scope, properties FROM {non_keys}),
    report AS (
        SELECT scope, 'non_key' AS kind, ({n})::INT AS threshold, properties, len(properties)::INT AS arity FROM maximal
        UNION ALL
        SELECT scope, 'almost_key', ({n} - 1)::INT, properties, len(properties)::INT FROM keys)"""


def discovery_ctes(n: int | str, source: str = "triples", scope: str = "''") -> str:
    """Build the key discovery CTEs by combining ``graph``, ``collision_ctes`` and ``border_ctes``."""
    return ",\n".join([graph(source, scope), collision_ctes(n), border_ctes(n)])


def table_discovery_ctes(n: int, **tables: tuple[str, ...]) -> str:
    """Build key discovery CTEs scoped by table, each given as ``(subject_column, *property_columns)``."""
    unpivot_selects, property_rows = [], []
    for table, (subject_column, *property_columns) in tables.items():
        for column in property_columns:
            unpivot_selects.append(
                f"SELECT '{table}', {subject_column}, '{column}', {column}::VARCHAR FROM {table}"
            )
            property_rows.append(f"('{table}', '{column}')")
    ctes = [
        f"cells(table_name, subject, predicate, object) AS ({' UNION ALL '.join(unpivot_selects)})",
        f"property_columns(scope, predicate) AS (VALUES {', '.join(property_rows)})",
        graph("cells", "table_name"),
        collision_ctes(n),
        border_ctes(n, universe="property_columns"),
    ]
    return ",\n".join(ctes)


def choices(property_sets: str) -> str:
    """Build the ``choices`` CTE: each subject's value combinations per property set, with ``group_size``."""
    return f"""partial_choices(scope, properties, objects, subject) AS (
        SELECT scope, properties, [object], subject
        FROM (SELECT DISTINCT properties FROM {property_sets}) JOIN graph ON predicate = properties[1]
        UNION ALL
        SELECT scope, properties, list_append(objects, object), subject
        FROM partial_choices JOIN graph USING (scope, subject) WHERE predicate = properties[len(objects) + 1]),
    choices AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY scope, properties, objects) AS group_size
        FROM partial_choices WHERE len(objects) = len(properties))"""


def components(edges: str) -> str:
    """Build the ``components`` CTE: each ``vertex`` with the smallest vertex in its connected component."""
    return f"""arcs AS MATERIALIZED (SELECT src, dst FROM {edges} UNION SELECT dst, src FROM {edges}),
    reached(vertex, other) AS (
        SELECT src, src FROM arcs UNION SELECT vertex, dst FROM reached JOIN arcs ON other = src),
    components AS (SELECT vertex, min(other) AS component, count(DISTINCT other) AS size FROM reached GROUP BY ALL)"""


SHARED_VALUES_CTE = """shared AS MATERIALIZED (
    SELECT predicate, object, subject, count(*) OVER (PARTITION BY predicate, object) AS group_size
    FROM graph QUALIFY group_size >= 2),
exceptions AS (SELECT DISTINCT predicate, subject FROM shared)"""

DECLARED = """declared AS (
    SELECT key_id, list_sort(list_distinct(properties)) AS properties,
           greatest(coalesce(max_group, 1), 1) AS max_group, for_linking
    FROM declared_keys WHERE len(list_distinct(properties)) > 0),
linking_keys AS (SELECT DISTINCT properties FROM declared WHERE for_linking)"""

CHANGED_GRAPH_CTE = """states AS (
    SELECT subject, predicate, object, op = 'add' AS present, changed_at, change_id
    FROM triple_changes WHERE op IN ('add', 'delete') AND object IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY subject, predicate, object ORDER BY changed_at DESC, change_id DESC) = 1),
changed AS (
    (SELECT subject, predicate, object FROM triples EXCEPT SELECT subject, predicate, object FROM states)
    UNION SELECT subject, predicate, object FROM states WHERE present),
before_and_after AS (
    SELECT 'before' AS version, subject, predicate, object FROM triples UNION ALL SELECT 'after', * FROM changed)"""

BOTH_PUBLISHERS_SUBQUERY = """(SELECT 'ours' AS publisher, subject, predicate, object FROM triples
    UNION ALL SELECT 'partner', subject, predicate, object FROM partner_triples)"""

NTRIPLES_CTE = r"""matched AS (
    SELECT file_id, dataset, line_no, line, regexp_extract(line,
        '(?s)^[[:space:]]*(<[^>]*>|_:[^[:space:]<]*[^[:space:]<.])[[:space:]]*<([^>]*)>[[:space:]]*'
        || '(?:(<[^>]*>|_:[^[:space:]<]*[^[:space:]<.])|"((?:[^"\\]|\\.)*)"(@[A-Za-z0-9-]+|\^\^<[^>]*>|))'
        || '[[:space:]]*\.[[:space:]]*(?:#.*)?$', ['subject', 'predicate', 'node', 'text', 'suffix']) AS term
    FROM ntriples_lines),
decoded AS (
    SELECT *, list_transform(
        regexp_extract_all(term.text, '(?s)\\u[[:xdigit:]]{4}|\\U[[:xdigit:]]{8}|\\.|[^\\]+'),
        lambda t: CASE WHEN t[1] <> '\' THEN t
                       WHEN length(t) > 2 THEN chr(('0x' || t[3:])::INT)
                       ELSE coalesce(MAP {'t': chr(9), 'b': chr(8), 'n': chr(10), 'r': chr(13), 'f': chr(12),
                                          '"': '"', '''': '''', '\': '\'}[t[2]], t) END) AS pieces
    FROM matched WHERE term.subject <> ''),
parsed AS (
    SELECT file_id, dataset, term.subject, term.predicate,
           if(term.node <> '', term.node, concat('"', array_to_string(pieces, ''), '"', term.suffix)) AS object
    FROM decoded),
scoped AS (
    SELECT dataset, if(subject ^@ '_:', subject || ' ' || file_id, subject) AS subject, predicate,
           if(object ^@ '_:', object || ' ' || file_id, object) AS object
    FROM parsed)"""
