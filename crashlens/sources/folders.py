"""Output folders of Spark jobs: telling finished ones from those of a stopped job.

A job's last step is to put the file ``_SUCCESS`` into its folder, when all
other files are in place. So a folder with it is complete, and one without it
was left by a job that stopped, whatever it holds.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

FINISHED_MARK = "_SUCCESS"


def _path(spark: SparkSession, path: str):
    """A path and its file system, on any storage that Spark can reach."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def exists(spark: SparkSession, path: str) -> bool:
    found, files = _path(spark, path)
    return files.exists(found)


def is_finished(spark: SparkSession, folder: str) -> bool:
    """True if the job that wrote ``folder`` came to its end."""
    return exists(spark, f"{folder.rstrip('/')}/{FINISHED_MARK}")


def set_aside(spark: SparkSession, folder: str) -> str:
    """Move a stopped job's folder out of the way; nothing is deleted. Returns where it is now."""
    parent, name = folder.rstrip("/").rsplit("/", 1)
    aside = f"{parent}/_stopped/{name}-{uuid.uuid4().hex}"
    source, files = _path(spark, folder)
    target, _ = _path(spark, aside)
    files.mkdirs(target.getParent())
    if not files.rename(source, target):
        raise OSError(f"{folder} could not be moved to {aside}")
    return aside
