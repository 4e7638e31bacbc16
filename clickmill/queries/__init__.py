"""Predefined queries over a data directory.

Each query takes a Spark session and a directory containing the tables of `schema.TABLE_SCHEMAS` as
`<name>.parquet`. Any files a query writes go to a new path under the session's shared directory;
use the operators, plans and streams directly to control the output location.

Where a query can be expressed in SQL, a constant next to it holds the reference SQL in DuckDB's
dialect. It is written independently of the Spark code, and the tests compare the two.
"""
