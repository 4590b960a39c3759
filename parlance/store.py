"""Where jobs keep their tables: a folder under the cluster's shared checkpoint directory.

The location comes from ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``)
so that every executor sees the same files; nothing is written to a machine-local
temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint directory configured on the session; raises if none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared checkpoint directory: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach."
        )
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of ``job`` under the checkpoint directory.

    Pass a stable ``run_id`` to resume an interrupted run; by default each run gets
    a fresh folder so runs never see each other's tables.
    """
    return f"{checkpoint_root(spark)}/parlance/{job}/{run_id or uuid.uuid4().hex}"


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries started inside remove their shuffle files when they end, not when the driver happens to collect garbage.

    For jobs of many steps that keep what they need in checkpoints or tables.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
