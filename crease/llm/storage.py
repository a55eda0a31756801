"""Intermediate tables in the shared folder, which cut the lineage of what follows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crease.session import new_work_dir


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a frame below ``spark.checkpoint.dir`` and return the written table.

    What reads it survives lost executors without computing the frame again, and Spark
    knows its size and can split its skewed keys.
    """
    path = f"{new_work_dir(frame.sparkSession, purpose)}/table"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
