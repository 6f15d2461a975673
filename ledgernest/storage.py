"""Where jobs keep what they write: output folders, state and checkpoints.

Jobs that write take explicit paths.  When a caller gives none, a fresh folder
is made under the session's shared checkpoint directory
(``spark.checkpoint.dir``), which a cluster points at shared storage.  Only a
local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint directory; a local session without one gets a temporary folder."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
        root = tempfile.mkdtemp(prefix="ledgernest-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    # A local folder may come back as a file: URI; plain paths suit Spark and Python alike.
    return root[len("file:"):] if root.startswith("file:") else root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/ledgernest/{name}-{uuid.uuid4().hex}"
