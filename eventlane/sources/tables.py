"""Reading the pipeline's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlane.session import configure


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table, `<data_dir>/<name>.parquet`, as a batch DataFrame."""
    configure(spark)
    return spark.read.parquet(table_path(data_dir, name))
