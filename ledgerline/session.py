"""Session settings the job relies on."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_work_root(spark: SparkSession) -> str:
    """The shared folder for staging tables, streaming checkpoints and outputs.

    It is the cluster's ``spark.checkpoint.dir``, which every executor can
    reach. Only a local-mode session without that setting gets a private
    temporary folder; on a cluster the setting is required.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")
