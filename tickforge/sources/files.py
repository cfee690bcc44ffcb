"""Plain Parquet tables in a folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tickforge.schemas import COMMIT_SCHEMA, FEED_SCHEMA, GOLD_SCHEMA, SILVER_SCHEMA, TRADE_COUNT_FIELD


# Schemas under which tables read before their first write.
SCHEMAS = {
    "trades": SILVER_SCHEMA,
    "feed_messages": FEED_SCHEMA,
    "bars": T.StructType([*GOLD_SCHEMA.fields, TRADE_COUNT_FIELD, T.StructField("commit_version", T.LongType())]),
    "bar_commits": T.StructType(COMMIT_SCHEMA.fields[:5]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; filters and projections reach the scan.

    A declared table that does not exist yet, or holds no files, reads as empty.
    """
    path = table_path(data_dir, name)
    if name in SCHEMAS and not table_exists(spark, path):
        return spark.createDataFrame([], SCHEMAS[name])
    return spark.read.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as err:  # Spark raises AnalysisException for a missing path
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) \
                or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return False
        raise


def with_row_position(df: DataFrame) -> DataFrame:
    """Add the stored position of each row: ``_file`` and ``_row`` (index within its file).

    Parquet readers expose the row index as file metadata, so the stored order
    of a table is known without a global sort or a single-task numbering.
    """
    return df.select("*", F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.row_index").alias("_row"))
