"""Runnable jobs over a folder of tables, each ``job(spark, tables_dir, **params)``.

Some jobs have a DuckDB statement of what they return in a ``.sql`` file of
the same name beside their module; the tests compare the two.
"""
