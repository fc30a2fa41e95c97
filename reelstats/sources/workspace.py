"""The shared folder jobs write intermediate tables and checkpoints to.

On a cluster this is the folder named by ``spark.checkpoint.dir``, which
every executor can reach. Only a local session with no such setting gets a
fresh temporary folder, registered as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for local sessions if unset."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get(SETTING, None)
    if folder:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{SETTING} is not set: name a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="reelstats-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_folder(spark)}/{job}/{uuid.uuid4().hex}"
