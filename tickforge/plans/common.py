"""Table loading shared by the plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickforge.operators.versions import committed_bars
from tickforge.sources.files import read_table


def trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trades")


def bars_and_commits(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "bars"), read_table(spark, data_dir, "bar_commits")


def gold(spark: SparkSession, data_dir: str, as_of: int | None = None) -> DataFrame:
    """Committed Gold bars of the folder's bar table."""
    bars, commits = bars_and_commits(spark, data_dir)
    return committed_bars(bars, commits, as_of)


# SQL (DuckDB dialect) for committed bars, shared by the statements below.
COMMITTED_BARS_SQL = """
committed AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT b.*, row_number() OVER (PARTITION BY b.symbol, b.window_start
                                   ORDER BY b.commit_version DESC) AS rn
    FROM bars b WHERE b.commit_version IN (SELECT version FROM bar_commits)
  ) WHERE rn = 1
)"""
