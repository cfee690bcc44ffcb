"""Create empty Silver and Gold tables at version 0, or report existing ones.

Readers can start before writers: an empty table has its schema and version
0 recorded. A table that exists is never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickforge.schemas import GOLD_SCHEMA, SILVER_SCHEMA
from tickforge.sources.files import table_exists
from tickforge.sources.versioned import VersionedTable

def _describe(spark: SparkSession, name: str, rows_path: str, commits_path: str,
              schema, partition_by: tuple[str, ...]) -> tuple:
    if not table_exists(spark, rows_path):
        VersionedTable(spark, rows_path, commits_path).bootstrap(schema, partition_by)
        return (name, 0, 0, ",".join(partition_by), ",".join(schema.fieldNames()))
    rows = spark.read.parquet(rows_path)
    if table_exists(spark, commits_path):
        commits = spark.read.parquet(commits_path)
        latest = commits.orderBy(F.col("version").desc()).limit(1).collect()
        version = int(latest[0]["version"]) if latest else 0
        if "commit_version" in rows.columns:
            listed = commits.select(F.col("version").alias("commit_version"))
            rows = rows.join(listed, "commit_version", "left_semi")
    else:
        version = 0
    return (name, version, rows.count(), ",".join(partition_by), ",".join(schema.fieldNames()))


def ensure_tables(spark: SparkSession, silver_rows: str, silver_commits: str,
                  gold_rows: str, gold_commits: str) -> DataFrame:
    """Create Silver (unpartitioned) and Gold (partitioned by symbol) when absent.

    Returns one row per table: its latest version, row count, partitioning and
    declared columns (later commits may have added others).
    """
    rows = [
        _describe(spark, "silver", silver_rows, silver_commits, SILVER_SCHEMA, ()),
        _describe(spark, "gold", gold_rows, gold_commits, GOLD_SCHEMA, ("symbol",)),
    ]
    return spark.createDataFrame(
        rows, "table_name string, version bigint, row_count bigint, partition_by string, columns string")
