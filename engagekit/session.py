"""Spark session set-up and the shared work folder.

Jobs that write tables or keep streaming checkpoints put them under the folder
named by ``spark.checkpoint.dir``, which on a cluster is shared storage.  Only a
session that has no such setting (a laptop or a test) gets a fresh folder of
its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every engine session wants: UTC display, AQE re-planning and skew
# handling, and no UI server.
ENGINE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "engagekit",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the engine's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in ENGINE_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if it has none.

    The setting is read from the session.  When it is unset a fresh folder is
    made and recorded on the session, so later calls in the same application
    share it.  A cluster needs the setting: its executors cannot see a local folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="engagekit-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, name: str) -> str:
    """Path of a named Parquet table under a data folder."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str):
    """Read the Parquet table ``name`` stored under ``root``."""
    return spark.read.parquet(table_path(root, name))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back, so that later steps
    do not compute it again."""
    path = fresh_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
