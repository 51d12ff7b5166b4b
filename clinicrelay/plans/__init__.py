"""Runnable jobs. Each is a function ``(spark, data_dir, ...) -> DataFrame`` over stored tables.

Jobs that write output take an ``output_dir``, which defaults to a new folder under
``spark.checkpoint.dir``. The ``sql`` folder defines the jobs' expected results in DuckDB SQL.
"""
