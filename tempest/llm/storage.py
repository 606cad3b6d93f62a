"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tempest.session import scratch_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return the table read back.

    Later steps then start from files that outlive lost executors instead of
    computing ``df`` again.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
