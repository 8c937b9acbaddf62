"""Where jobs keep the tables they write.

Written tables and streaming checkpoints go under the shared folder the
cluster names in ``spark.checkpoint.dir``. The folder is read from the
session; jobs never fall back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    ``spark.checkpoint.dir`` (or the folder given to ``setCheckpointDir``).
    A session on one machine may go without: its table warehouse serves.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.split("[")[0] == "local":
        root = spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/folioscope/{job}/{uuid.uuid4().hex}"
