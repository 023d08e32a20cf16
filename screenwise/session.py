"""Spark session settings and the shared work folder.

Every job that writes a table version or cuts lineage writes below the
folder the cluster names in ``spark.checkpoint.dir``.  Nothing here falls
back to a machine-local temporary folder: a session without that setting
is a configuration error on a cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the library relies on: local wall-clock timestamps compared in UTC,
# adaptive execution for skewed joins and partition coalescing.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "screenwise", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads the session's checkpoint directory (set from ``spark.checkpoint.dir``).
    Raises when none is configured rather than guessing a local path.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; never reused, never cleared."""
    return f"{checkpoint_root(spark)}/screenwise/{job}/{uuid.uuid4().hex}"
