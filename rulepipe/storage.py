"""Shared working folders for jobs that stage files.

Staged copies, extracts and stream checkpoints must live on storage that every executor sees. The
cluster names such a folder in `spark.checkpoint.dir`; this module reads it from the session. Only
a local-mode session without the setting gets a folder of its own under the system temp folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, setting one only for local sessions without it."""
    root = spark.conf.get(_CONF, None)
    if not root:
        try:
            local = spark.sparkContext.master.startswith("local")
        except Exception:  # Spark Connect sessions expose no SparkContext
            local = False
        if not local:
            raise RuntimeError(f"set {_CONF} to a folder on shared storage before running staging jobs")
        root = tempfile.mkdtemp(prefix="rulepipe-")
        spark.conf.set(_CONF, root)
    try:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
    except Exception:  # Spark Connect sessions expose no SparkContext
        pass
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared root for one run of one job."""
    return f"{shared_root(spark)}/rulepipe/{purpose}/{uuid.uuid4().hex}"


@contextmanager
def working_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """A new folder under the shared root that is removed after the `with` block, where no later step reads it."""
    path = run_folder(spark, purpose)
    try:
        yield path
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
