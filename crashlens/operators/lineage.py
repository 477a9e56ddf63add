"""Cutting lineage and naming scratch tables in the cluster's shared folder.

Iterative jobs and jobs that reuse a result several times cut its lineage
with a reliable checkpoint, so a lost executor costs one recomputation of a
round rather than of the whole chain. Checkpoints and scratch tables live
under the session's ``spark.checkpoint.dir``, the shared folder the cluster
names. On a cluster a job never picks a folder itself; only a local-mode
session, whose one machine is the whole cluster, gets a fresh temporary
folder when it names none.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


class NoSharedFolder(RuntimeError):
    """The session names no shared checkpoint folder."""


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, from the context or ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="crashlens-checkpoints-")
    if not configured:
        raise NoSharedFolder(
            "set spark.checkpoint.dir to a folder every executor can reach"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared folder for a scratch table."""
    return f"{shared_dir(spark).rstrip('/')}/crashlens-{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, eager: bool = True) -> DataFrame:
    """Materialise ``df`` in the shared folder and drop its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=eager)
