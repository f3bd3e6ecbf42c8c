"""Where jobs keep their files: below the cluster's shared checkpoint folder.

The folder comes from the session setting ``spark.checkpoint.dir`` (a path
every executor can reach, such as an object-store prefix). Each run gets a new
sub-folder, so concurrent or repeated runs never overwrite each other and no
code here ever deletes anything it did not create.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Only a local-mode session with no setting falls back to a fresh local
    temporary folder (there every task runs on this machine); a cluster
    session without the setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="forecastry-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name`` below the shared root."""
    return os.path.join(shared_root(spark), "forecastry", f"{name}-{uuid.uuid4().hex[:12]}")
