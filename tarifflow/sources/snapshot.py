"""Named stage tables: save an intermediate result for review and restart and
read it back unchanged (Parquet keeps nulls, '' and Unicode as they are).

Writing a stage also cuts the lineage: later steps read the written files,
so a lost executor recomputes from the stage, not from the raw input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tarifflow.session import checkpoint_dir


def stage_root(spark: SparkSession) -> str:
    """Folder for stage tables: ``<spark.checkpoint.dir>/stages``."""
    return checkpoint_dir(spark).rstrip("/") + "/stages"


def snapshot(df: DataFrame, root: str, stage: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as stage ``stage`` under ``root`` (a new version folder per
    call) and return the read-back."""
    path = f"{root.rstrip('/')}/{stage}/version={uuid.uuid4().hex}"
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write a job's result once as stage ``name`` under the checkpoint
    folder and return the read-back, so exports and callers reuse it
    instead of computing the result again."""
    return snapshot(df, stage_root(df.sparkSession), name)
