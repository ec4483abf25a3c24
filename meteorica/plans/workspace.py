"""Where jobs read their inputs and write their tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteorica.session import ensure_checkpoint_dir, materialise, new_version_dir, work_root

__all__ = ["ensure_checkpoint_dir", "materialise", "new_version_dir", "read_table", "work_root"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
