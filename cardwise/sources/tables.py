"""Loading the named Parquet tables of a data folder."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; columns are pruned and filters pushed
    down by the optimizer when the caller selects or filters."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_optional(spark: SparkSession, tables_dir: str, name: str, schema: str) -> DataFrame:
    """The same, or an empty table of ``schema`` where the folder has none of that name."""
    try:
        return read_table(spark, tables_dir, name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
