"""Predefined queries over a deployment's exported data, each a function of `(spark, data_dir)`.

Queries that write output use a new working folder and never modify `data_dir`. Where a result can
be expressed in SQL, a `..._SQL` constant next to the query provides a simple DuckDB reference
implementation, with windows partitioned by station only. The tests check each query against its
reference SQL.
"""
