"""Named queries: each takes a SparkSession and a data directory and returns a DataFrame.

Pass ``datasets.TableOverrides`` instead of a directory to query the tables maintained by the jobs.

Queries that can be expressed in plain SQL have an equivalent ``*_SQL`` constant in DuckDB's
dialect. The library never runs that SQL; the tests use it to validate the query's results.
"""
