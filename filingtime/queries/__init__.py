"""Predefined queries over a dataset folder, each a function of ``(spark, folder)``.

Each module has a companion ``<topic>_sql`` module with reference implementations in DuckDB SQL, written
for readability rather than scale. The tests check that both produce the same results.
"""
