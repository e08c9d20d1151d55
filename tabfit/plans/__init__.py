"""End-to-end jobs and named queries.

Each query is a function ``(spark, tables_dir) -> DataFrame`` that reads the
listing tables from ``tables_dir`` (``<tables_dir>/<name>.parquet``), runs on
Spark and returns its result lazily. Jobs that also write tables write them under
the session's shared checkpoint folder (see :mod:`tabfit.sources.workspace`)
unless the caller passes an output path.
"""
