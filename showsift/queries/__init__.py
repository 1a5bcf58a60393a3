"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

Queries that need stored tables run the production jobs in a new temporary warehouse. Each module has a
companion ``_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
