"""Bringing this package's code to the executors.

The operators' task functions import the package by name, so that a worker
keeps what it has loaded or learned from one task to the next.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send the library's source to every executor, once per application."""
    application = spark.sparkContext.applicationId
    if application in _shipped:
        return
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    if os.path.isdir(package):
        archive = os.path.join(tempfile.mkdtemp(prefix="crashlens-code-"), "crashlens.zip")
        with zipfile.ZipFile(archive, "w") as code:
            for folder, _, names in os.walk(package):
                for name in names:
                    if name.endswith(".py"):
                        path = os.path.join(folder, name)
                        code.write(path, os.path.relpath(path, os.path.dirname(package)))
        spark.sparkContext.addPyFile(archive)
    _shipped.add(application)
