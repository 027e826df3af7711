"""Predefined queries over a directory of input tables.

Each plan is a function of ``(spark, data_dir)`` that returns a DataFrame. Plans that write data
also take ``output``, which defaults to a new directory under ``spark.checkpoint.dir``. Each group
has a ``*_sql`` module with equivalent DuckDB queries, and the tests compare their results.

``data_dir`` may also be an ``inputs.Sources``, which points a plan at a store or a trained model.
"""
