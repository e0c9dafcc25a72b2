"""Shared folders for intermediate data and stored outputs.

Intermediate data goes to the cluster's ``spark.checkpoint.dir``. Sessions that
leave it unset use a folder inside the SQL warehouse, which a cluster's
executors share as well; nothing is kept in a machine's own temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, registered with Spark."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables (``carrierkpi.output_root``, else shared)."""
    configured = spark.conf.get("carrierkpi.output_root", None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/carrierkpi"


def new_output_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own for this run's result ``name``, so that no run replaces what another one returned."""
    return f"{output_root(spark)}/{name}/{uuid.uuid4().hex}"
