"""Predefined queries over a directory of the Parquet tables in :data:`hemwise.schemas.TABLES`.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write data
also accept an ``output`` directory, which defaults to scratch space. Each module has a companion
``_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
