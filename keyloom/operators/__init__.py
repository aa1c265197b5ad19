"""DataFrame operators.

A graph is a DataFrame with ``subject``, ``predicate`` and ``object`` columns. Duplicate rows count once
and rows with a null object are ignored. A family of property sets is a DataFrame with a sorted array
column ``properties``. Operators that take ``by`` group on those columns, treat each group as an
independent graph or family, and process all groups in the same Spark jobs.
"""
