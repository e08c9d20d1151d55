"""Intermediate tables in the folder that all executors share.

Writing a table and reading it back cuts the lineage: when an executor is lost, later steps read the
finished files instead of repeating the work before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabfit.sources.workspace import work_path


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` under the session's checkpoint folder and return it read back."""
    spark = table.sparkSession
    path = work_path(spark, "llm", name, unique=True)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
