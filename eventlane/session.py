"""Session settings the jobs rely on.

`configure` sets the handful of SQL options whose defaults would change results:
UTC for every date derived from a timestamp, last-one-wins for repeated JSON keys
(the behaviour of Python's json module, which produced the data), and adaptive
execution so joins against derived tables pick broadcast or sort-merge from the
measured size at run time.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs need to an existing session and return it."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job scratch data: `spark.checkpoint.dir`.

    On a cluster it must name storage that the driver and all executors share.  Only a local
    session without the setting gets a new local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="eventlane-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Compute a DataFrame once, into Parquet under the checkpoint root, and read it back.

    Everything that reads the result sees the same rows, and a lost executor costs a re-read
    instead of a recomputation.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    _made.get().append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# The folders that `materialize` has written in the innermost call of `settle`.
_made: ContextVar[list[str]] = ContextVar("made", default=[])


def settle(spark: SparkSession, name: str, make: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the DataFrame that `make` returns, then remove the tables it materialized on the way."""
    outer, made = _made.get(), []
    token = _made.set(made)
    try:
        out = materialize(make(), name)
    finally:
        _made.reset(token)
    outer.append(made.pop())
    for path in made:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    return out


def get_session(master: str | None = None, app_name: str = "eventlane", **conf: str) -> SparkSession:
    """Build (or reuse) a session with the library's settings.

    `master` defaults to the environment's `SPARK_MASTER` or `local[*]`.
    Extra `conf` keys use underscores for dots, e.g. spark_sql_shuffle_partitions="8".
    """
    builder = SparkSession.builder.appName(app_name)
    builder = builder.master(master or os.environ.get("SPARK_MASTER", "local[*]"))
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    for key, value in conf.items():
        builder = builder.config(key.replace("_", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def use_object_store(spark: SparkSession, endpoint: str, access_key: str, secret_key: str,
                     path_style: bool = True, ssl: bool = True) -> SparkSession:
    """Point s3a:// paths at an S3-compatible store with the caller's endpoint and credentials.

    Nothing is hard-coded: endpoint and keys come from the caller (typically
    from the deployment's secret store).  Requires the hadoop-aws module.
    """
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("fs.s3a.endpoint", endpoint)
    conf.set("fs.s3a.access.key", access_key)
    conf.set("fs.s3a.secret.key", secret_key)
    conf.set("fs.s3a.path.style.access", "true" if path_style else "false")
    conf.set("fs.s3a.connection.ssl.enabled", "true" if ssl else "false")
    return spark
