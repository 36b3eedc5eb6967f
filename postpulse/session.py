"""Session helpers: a session builder with sane defaults and the shared scratch folder.

Jobs that cut lineage or keep streaming state write below ``spark.checkpoint.dir``,
the shared folder a cluster names for this purpose.  The setting is read from the
session; a folder of our own is only chosen when the session runs in local mode
and the setting is unset (tests, notebooks).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

#: Keeps the state of streams on local disk and in the checkpoint, instead of in memory.
STATE_ON_DISK = {"spark.sql.streaming.stateStore.providerClass":
                 "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


def build_session(app_name: str = "postpulse", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with UTC time, adaptive execution, stream state on disk and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in STATE_ON_DISK.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session is local, a fresh folder is created once per application and used
    for reliable checkpoints too.  On a cluster an unset value is an error,
    since a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = _LOCAL_ROOTS.get(sc.applicationId)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a shared folder before running this job")
        root = tempfile.mkdtemp(prefix="postpulse-")
        _LOCAL_ROOTS[sc.applicationId] = root
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system for a path, and the path as it wants it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    files, hadoop_path = file_system(spark, path)
    return files.exists(hadoop_path)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run of one job."""
    return os.path.join(checkpoint_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")
