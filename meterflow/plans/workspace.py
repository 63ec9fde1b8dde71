"""Run folders in the cluster's shared storage.

Jobs that write intermediate or published tables need a folder every
executor can reach. It is taken from the session's checkpoint directory
(``spark.checkpoint.dir``), which a cluster points at shared storage. Only
a local-mode session without one gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set to a new temporary folder only in local mode."""
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    root = (sc.getCheckpointDir() if sc is not None else None) or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if sc is None or not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder in shared storage")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder name unique to this call under the shared root (created by the first write)."""
    return f"{shared_root(spark)}/meterflow-{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_run_dir(spark: SparkSession, label: str) -> Iterator[str]:
    """A new run folder that is deleted at the end of the ``with`` block."""
    path = new_run_dir(spark, label)
    try:
        yield path
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
