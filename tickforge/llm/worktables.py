"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickforge.session import new_work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it back.

    Later steps start from the files, so a lost executor costs no recomputation and values
    such as row ids stay fixed. The files remain until the shared folder is cleaned, since
    results that read them are computed lazily.
    """
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
