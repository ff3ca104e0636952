"""Predefined queries that run each job and report against a folder of input tables.

Each query takes ``(spark, folder)`` and returns a DataFrame. Queries that write tables use a new
database under the shared checkpoint directory and read their results back from it. Each module has
a ``<module>_sql`` counterpart with equivalent DuckDB SQL, which the tests use as a reference.
"""
