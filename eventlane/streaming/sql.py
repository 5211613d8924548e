"""User SQL over streams and tables: register each as a temporary view and run the statement.

A statement that reads a streaming view is itself a stream; Spark's planner
decides the joins (stream-static joins need no state) and aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_stream_sql(spark: SparkSession, sql: str, views: dict[str, DataFrame]) -> DataFrame:
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
