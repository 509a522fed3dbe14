"""Where jobs keep their own files: stored tables, record folders, stream checkpoints.

Everything goes under the shared folder the session names in
``spark.checkpoint.dir`` (the folder ``DataFrame.checkpoint()`` also uses), so
every executor and a restarted driver see the same files. Only a local session
without that setting gets a fresh temporary folder, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; set to a new temporary folder on local runs."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="shoplens-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the work folder (not created yet)."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
