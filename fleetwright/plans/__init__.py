"""Fleet jobs, with one package per domain.

In each package, the domain modules hold DataFrame transformations and the jobs that write their
results. ``queries`` applies them to the landing tables in a data directory, and ``sql`` provides
equivalent DuckDB reference queries for the tests to compare against.
"""
