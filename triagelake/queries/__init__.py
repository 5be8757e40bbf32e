"""Ready-made queries. Each takes a session and a folder of raw Parquet tables and returns a DataFrame.

A query that only reports also accepts a `Lakehouse` in place of the folder, and cleans nothing again: a measure
that is defined on a Gold table reads that table, and any other reads Silver. A query that stores tables takes a
`Lakehouse` to store them in; without one it uses a new one in the shared folder.

Beside each module, a ``_sql`` module states the same results in DuckDB SQL, for the tests to compare.
"""
