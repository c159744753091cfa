"""Job entry points. Each takes a SparkSession and the location of the input tables, and returns a DataFrame.

``source`` is a directory of ``<table>.parquet``, the ``output`` of an earlier job, or a mapping from table names to
paths or DataFrames. Jobs that process tool calls read them from the ``tool_calls`` table, or from ``calls``. Jobs that
write data publish it as a version under ``output``, which defaults to a new directory under ``spark.checkpoint.dir``.

The ``*_sql`` modules are reference implementations in plain DuckDB SQL; the tests compare job results against them.
"""
