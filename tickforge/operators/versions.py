"""Reading a versioned bar table: committed rows, time travel and history.

A bar row belongs to the table only when its ``commit_version`` is listed in
the commit history; rows of other versions come from failed commits. When the
same bar was appended at several versions, the newest listed one counts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window, functions as F


def listed_rows(bars: DataFrame, commits: DataFrame, as_of: int | None = None,
                after: int | None = None, symbol: Iterable[str] | None = None) -> DataFrame:
    """Rows whose commit_version is listed, optionally within ``(after, as_of]`` or of some symbols.

    The version bounds are plain filters on the scan (partition pruning when
    the table is partitioned by version); the commit list is a semi join.
    """
    if as_of is not None:
        bars = bars.where(F.col("commit_version") <= F.lit(as_of))
    if after is not None:
        bars = bars.where(F.col("commit_version") > F.lit(after))
    if symbol is not None:
        bars = bars.where(F.col("symbol").isin(list(symbol)))
    listed = commits.select(F.col("version").alias("commit_version"))
    return bars.join(listed, "commit_version", "left_semi")


def committed_bars(bars: DataFrame, commits: DataFrame, as_of: int | None = None) -> DataFrame:
    """One row per (symbol, window_start): its newest listed version up to ``as_of``.

    The de-duplication partitions on the bar key, which is near-unique, so no
    symbol's history lands in one task.
    """
    rows = listed_rows(bars, commits, as_of)
    newest = Window.partitionBy("symbol", "window_start").orderBy(F.col("commit_version").desc())
    return (rows.withColumn("_rank", F.row_number().over(newest))
            .where(F.col("_rank") == 1).drop("_rank"))


def require_version(commits: DataFrame, version: int) -> int:
    """Fail unless ``version`` is listed in the commit history."""
    found = commits.where(F.col("version") == F.lit(version)).limit(1).count()
    if found == 0:
        raise ValueError(f"version {version} is not a committed version of the table")
    return version


def latest_version(commits: DataFrame) -> DataFrame:
    """One row: the greatest committed version, 0 when there is none."""
    return commits.agg(F.coalesce(F.max("version"), F.lit(0)).cast("bigint").alias("latest_version"))


def latest_version_value(commits: DataFrame) -> int:
    return int(latest_version(commits).first()["latest_version"])


def history(bars: DataFrame, commits: DataFrame) -> DataFrame:
    """Commit history with the number of rows each commit appended."""
    added = bars.groupBy(F.col("commit_version").alias("version")).agg(F.count(F.lit(1)).alias("rows_added"))
    return (commits.select("version", "committed_at", "operation", "output_mode")
            .join(added, "version", "left")
            .select("version", "committed_at", "operation", "output_mode",
                    F.coalesce("rows_added", F.lit(0)).cast("bigint").alias("rows_added")))


def widened(bars: DataFrame, commits: DataFrame, column: str = "trade_count") -> DataFrame:
    """Listed rows under the widest schema: ``column`` is null in rows committed
    before the first version whose column list names it."""
    first_with = commits.where(F.array_contains(F.split("columns", ","), column)).select(F.min("version")).scalar()
    rows = listed_rows(bars, commits)
    if column not in rows.columns:
        rows = rows.withColumn(column, F.lit(None).cast("bigint"))
    keep = first_with.isNotNull() & (F.col("commit_version") >= first_with)
    return rows.withColumn(column, F.when(keep, F.col(column)))
