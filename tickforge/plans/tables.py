"""Versioned Gold table plans: snapshot, time travel, history and schema evolution.

The folder's ``bars`` table holds rows tagged with ``commit_version`` and
``bar_commits`` the commit history; rows of unlisted versions are failed
commits and never visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickforge.operators import versions as V
from tickforge.sources.files import read_table
from tickforge.plans.common import bars_and_commits
from tickforge.schemas import BAR_COLUMNS
from tickforge.sources.bootstrap import ensure_tables
from tickforge.sources.files import table_path

SNAPSHOT_COLUMNS = BAR_COLUMNS + ["commit_version"]


def middle_version(commits: DataFrame, fraction: float = 0.5) -> int:
    """The greatest listed version at or below ``fraction`` of the latest one."""
    latest = V.latest_version_value(commits)
    limit = int(latest * fraction)
    row = commits.where(F.col("version") <= F.lit(limit)).agg(F.max("version")).first()
    return int(row[0] or 0)


def table_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every committed bar row of every version."""
    bars, commits = bars_and_commits(spark, data_dir)
    return V.listed_rows(bars, commits).select(*SNAPSHOT_COLUMNS)


def bars_as_of_version(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Gold as it stood at a listed version (default: the middle of the history)."""
    bars, commits = bars_and_commits(spark, data_dir)
    v = middle_version(commits) if version is None else V.require_version(commits, version)
    return V.listed_rows(bars, commits, as_of=v).select(*SNAPSHOT_COLUMNS)


def bars_added_between_versions(spark: SparkSession, data_dir: str, after: int | None = None,
                                upto: int | None = None) -> DataFrame:
    """Rows committed after version ``after`` up to and including ``upto``."""
    bars, commits = bars_and_commits(spark, data_dir)
    a = middle_version(commits, 0.25) if after is None else V.require_version(commits, after)
    b = middle_version(commits, 0.5) if upto is None else V.require_version(commits, upto)
    if not a < b:
        raise ValueError(f"need listed versions a < b, got {a} and {b}")
    return V.listed_rows(bars, commits, as_of=b, after=a).select(*SNAPSHOT_COLUMNS)


def table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit history with the number of rows each commit appended."""
    bars, commits = bars_and_commits(spark, data_dir)
    return V.history(bars, commits)


def latest_table_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest committed version, 0 when there are no commits."""
    return V.latest_version(read_table(spark, data_dir, "bar_commits"))


def schema_evolution_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed rows under the widened schema; trade_count null before it was added."""
    bars, commits = bars_and_commits(spark, data_dir)
    return V.widened(bars, commits, "trade_count").select(*BAR_COLUMNS, "trade_count", "commit_version")


def table_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver (``trades``) and Gold (``bars`` + ``bar_commits``): create when absent, else report."""
    return ensure_tables(spark, table_path(data_dir, "trades"), table_path(data_dir, "trades_commits"),
                         table_path(data_dir, "bars"), table_path(data_dir, "bar_commits"))


_SNAPSHOT_SELECT = """SELECT symbol, timezone('UTC', window_start) AS window_start, open, high, low, close,
       total_volume, commit_version FROM bars"""
_LISTED = "commit_version IN (SELECT version FROM bar_commits)"

TABLE_SNAPSHOT_SQL = f"{_SNAPSHOT_SELECT} WHERE {_LISTED}"

_MIDDLE = "(SELECT max(version) FROM bar_commits WHERE version <= (SELECT CAST(floor(max(version) * {f}) AS BIGINT) FROM bar_commits))"

BARS_AS_OF_VERSION_SQL = f"{_SNAPSHOT_SELECT} WHERE {_LISTED} AND commit_version <= {_MIDDLE.format(f=0.5)}"

BARS_ADDED_BETWEEN_VERSIONS_SQL = (f"{_SNAPSHOT_SELECT} WHERE {_LISTED} AND commit_version <= {_MIDDLE.format(f=0.5)}"
                                   f" AND commit_version > {_MIDDLE.format(f=0.25)}")

TABLE_HISTORY_SQL = """
SELECT c.version, timezone('UTC', c.committed_at) AS committed_at, c.operation, c.output_mode,
       coalesce(a.n, 0) AS rows_added
FROM bar_commits c LEFT JOIN (SELECT commit_version, count(*) AS n FROM bars GROUP BY 1) a
  ON a.commit_version = c.version"""

LATEST_TABLE_VERSION_SQL = "SELECT coalesce(max(version), 0) AS latest_version FROM bar_commits"

SCHEMA_EVOLUTION_READ_SQL = f"""
SELECT symbol, timezone('UTC', window_start) AS window_start, open, high, low, close, total_volume,
       CASE WHEN commit_version >= (SELECT min(version) FROM bar_commits
                                    WHERE list_contains(string_split(columns, ','), 'trade_count'))
            THEN trade_count END AS trade_count,
       commit_version
FROM bars WHERE {_LISTED}"""
