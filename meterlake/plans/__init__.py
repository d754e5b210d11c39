"""Jobs and reports, organized by domain.

Each package contains DataFrame transformations, jobs that write to a `Store`, and a ``queries``
module that runs them on a directory of tables. Its ``check_sql`` module provides independent
DuckDB reference queries that the tests use to verify the results.
"""
