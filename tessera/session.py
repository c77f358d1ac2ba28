"""Session helpers: a local session for tests and tools, and job work folders.

Jobs that write tables put them under the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster names shared storage. A cluster
session without one is refused, since its executors share no local disk; a
local session gets a temporary folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app: str = "tessera") -> SparkSession:
    """A local session with the settings the jobs assume: UTC, AQE, no UI.

    ``checkpoint_dir`` is only applied when the session has none yet.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not checkpoint_root(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, from the context or from its settings."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    return root or None


def ensure_checkpoint_root(spark: SparkSession) -> str:
    """The checkpoint folder; only a local session may go without a configured one."""
    root = checkpoint_root(spark)
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-"))
        root = spark.sparkContext.getCheckpointDir()
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run, under the session's checkpoint folder."""
    root = ensure_checkpoint_root(spark)
    return f"{root.rstrip('/')}/tessera/{name}-{uuid.uuid4().hex[:12]}"


def table_name(name: str) -> str:
    """A catalog table name unique to this run, safe to create and replace."""
    return f"{name}_{uuid.uuid4().hex[:10]}"
