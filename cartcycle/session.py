"""Where jobs keep what they write.

Jobs that publish tables, models or stream checkpoints write below the shared
folder the cluster names in ``spark.checkpoint.dir``. Each run takes a fresh
sub-folder, so runs never overwrite each other and nothing has to be deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs."""
    base = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder every executor can reach"
        )
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``, below the shared folder."""
    return f"{shared_dir(spark)}/cartcycle/{job}/{uuid.uuid4().hex}"
