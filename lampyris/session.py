"""Where jobs keep intermediate and staged data.

All of it lives under the folder the cluster names in ``spark.checkpoint.dir``, which
must be shared storage that every executor and the driver can reach. Nothing is ever
written to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    """The context's checkpoint directory; None when unset or when there is no local context."""
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared work folder, read from the session."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or _context_checkpoint_dir(spark)
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point DataFrame.checkpoint() at the shared folder if the context has no directory yet."""
    try:
        context = spark.sparkContext
    except Exception:
        return
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_folder(spark))


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared work folder (not yet created)."""
    return f"{shared_folder(spark)}/lampyris/{label}-{uuid.uuid4().hex}"
