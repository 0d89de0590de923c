"""Session settings and the shared working folder of jobs.

Jobs that write tables, stream checkpoints or cut lineage need a folder that
every executor can reach. They take it from the session's
`spark.checkpoint.dir`, which a cluster points at shared storage. Only a
local-mode session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared working folder, set for local sessions if missing."""
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at storage shared by all executors"
            )
        path = tempfile.mkdtemp(prefix="tempora-")
        spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def new_location(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared working folder for one run."""
    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def recommended_conf() -> dict[str, str]:
    """Settings the jobs are designed for: UTC, ANSI arithmetic, adaptive execution."""
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }


def configure(spark: SparkSession) -> SparkSession:
    """Apply `recommended_conf` to a running session."""
    for k, v in recommended_conf().items():
        spark.conf.set(k, v)
    return spark


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Functions that run in Python workers are pickled by reference to their
    module, so executors must be able to import it. The driver zips the package
    for `addPyFile`, and Spark hands the archive to every executor.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = shutil.make_archive(
        os.path.join(tempfile.mkdtemp(prefix="tempora-"), "tempora"), "zip", os.path.dirname(package), os.path.basename(package)
    )
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
