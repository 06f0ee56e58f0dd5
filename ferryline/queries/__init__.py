"""Jobs and reports exposed as functions of a SparkSession and a data directory.

The data directory is never modified. Jobs that write tables use a sandbox warehouse in the
session's shared directory. The sandbox references the input tables without copying them, so jobs
can be dry-run on real data. Where a result can be expressed in SQL, an equivalent DuckDB query is
defined next to the function, and tests compare the two.
"""
