"""Where jobs keep the tables they write.

Jobs that persist state (raw, staging, marts, load logs) write under a workspace folder.
On a cluster this is the shared folder named by ``spark.checkpoint.dir``; the same folder
serves ``DataFrame.checkpoint``. A local session without that setting gets a fresh folder
of its own under the system temporary directory, which is only suitable for tests.
"""

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local folder only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    local = tempfile.mkdtemp(prefix="floorledger-ckpt-")
    sc.setCheckpointDir(local)
    return local


def new_workspace(spark: SparkSession, label: str) -> str:
    """A new, empty folder for one job run's tables."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/floorledger/{label}-{uuid.uuid4().hex[:12]}"
