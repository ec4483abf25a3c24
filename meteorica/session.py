"""Session-level storage: the shared work folder, versioned output folders, checkpoints."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_SUBDIR = "meteorica"


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables: the cluster's ``spark.checkpoint.dir``.

    Tables written here must be visible to every executor, so a machine-local temporary
    folder is never used; the session must name a shared checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return root.rstrip("/")


def new_version_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder for one written version of table ``name``.

    Versions are named by UTC time and a random suffix, so they sort by age and a new
    version never overwrites one a running plan may still be reading.
    """
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{work_root(spark)}/{WORK_SUBDIR}/{name}/v={stamp}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the session's ``spark.checkpoint.dir``.

    The setting is read at start-up; when it was set on a running session instead, the
    same folder is handed to the context here.
    """
    try:
        context = spark.sparkContext
    except Exception:
        return
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(work_root(spark))


def materialise(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the checkpoint folder, its lineage cut."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
