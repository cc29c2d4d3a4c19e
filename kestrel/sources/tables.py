"""Load the project's Parquet tables from a folder that holds ``<name>.parquet`` for each table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kestrel.sources.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its fixed schema, so column pruning and filter pushdown reach the scan."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def load_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, base_dir, name) for name in names]
