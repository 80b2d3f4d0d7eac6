"""Where jobs may write intermediate tables.

On a cluster, intermediate tables must live on storage every executor sees, so
the shared folder is the one the session names in ``spark.checkpoint.dir`` (or
the checkpoint folder already set on the context). Only a local session without
one gets a fresh temporary folder, which is then also set as its checkpoint
folder.
"""

from __future__ import annotations

import gc
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a temporary one only for local sessions without it."""
    configured = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="snapdelta-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder (not created)."""
    return os.path.join(shared_dir(spark), f"snapdelta-{name}-{uuid.uuid4().hex[:12]}")


def delete_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made itself in the same run and no longer needs."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def release_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of finished steps now.

    It deletes them when the driver's garbage collection finds their plans gone. A driver with
    much free memory may not collect for long, while the files of a long job fill the disks.
    The scheduler holds on to the last job until the next one, hence the small one here.
    """
    spark.range(1).count()
    gc.collect()
    spark.sparkContext._jvm.System.gc()
