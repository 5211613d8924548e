"""eventlane: a Spark-native pipeline for web clickstream events.

The library replays landing files into packages, validates collector requests,
routes events to raw and dead-letter topics, decodes and enriches topic records,
stores them in a partitioned Parquet lake, and answers batch and streaming
analytics over them.  Every job is a composition of DataFrame operations, so the
same code runs on a laptop and on a large cluster.
"""

from eventlane.session import configure, get_session

__all__ = ["configure", "get_session"]
