"""Session helpers: building a session, object-store settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def object_store_settings(
    endpoint: str,
    access_key: str | None = None,
    secret_key: str | None = None,
    path_style: bool = True,
    ssl: bool = False,
) -> dict[str, str]:
    """Spark settings for an S3-compatible object store reached through ``s3a://``.

    Credentials default to the standard ``AWS_ACCESS_KEY_ID`` / ``AWS_SECRET_ACCESS_KEY``
    environment variables so that they never live in code.
    """
    access_key = access_key if access_key is not None else os.environ.get("AWS_ACCESS_KEY_ID")
    secret_key = secret_key if secret_key is not None else os.environ.get("AWS_SECRET_ACCESS_KEY")
    settings = {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": str(ssl).lower(),
    }
    if access_key:
        settings["spark.hadoop.fs.s3a.access.key"] = access_key
    if secret_key:
        settings["spark.hadoop.fs.s3a.secret.key"] = secret_key
    return settings


def build_session(
    app_name: str = "layerline",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces or splits shuffle partitions at run
    time; timestamps are handled in UTC; streaming state (one entry per layer and
    patient for the running counts) lives in RocksDB on local disk rather than on the
    executors' heap. A stream keeps the number of state partitions of its first run.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
    }
    for key, value in {**defaults, **(settings or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints that jobs write as scratch.

    It is the session's ``spark.checkpoint.dir``. On a cluster it must be set to a folder
    every executor can reach; only a local-mode session without one gets a fresh folder
    of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a shared folder for this job")
    root = tempfile.mkdtemp(prefix="layerline-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, path: str):
    """The session's own file system for a path, with the same store settings as its tables."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    files, found = _file_system(spark, path)
    return files.exists(found)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself has made."""
    files, found = _file_system(spark, path)
    files.delete(found, True)
