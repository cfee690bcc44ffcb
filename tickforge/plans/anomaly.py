"""Anomaly plans: features, forests, scores, flags, verdicts, status records and alerts."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickforge.operators import anomaly as A
from tickforge.operators import forest as FO
from tickforge.operators import market as M
from tickforge.operators import versions as V
from tickforge.operators.evaluation import detector_quality, judge_held_out
from tickforge.operators.verdicts import commit_verdicts
from tickforge.plans.common import COMMITTED_BARS_SQL, bars_and_commits, gold
from tickforge.plans.tables import middle_version
from tickforge.session import materialize, new_work_path, shared_dir
from tickforge.sources.files import read_table, table_exists
from tickforge.streaming.alerts import start_alert_stream
from tickforge.streaming.silver import stream_table

ALERT_SCHEMA = ("symbol string, window_start timestamp, close double, status string, message string, "
                "commit_version bigint")


def bar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close and total volume of every committed bar, missing values as zero."""
    return FO.bar_features(gold(spark, data_dir))


def isolation_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one isolation forest per symbol (100 trees, samples of 256 bars), store the
    node table and its thresholds for reuse, and return the stored nodes."""
    path = new_work_path(spark, "forest")
    A.save_forest(A.Scoring(gold(spark, data_dir)), path)
    return spark.read.parquet(f"{path}/nodes")


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation score of every committed bar of symbols with at least 10 bars."""
    return A.Scoring(gold(spark, data_dir)).scores


def anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores with a flag for those strictly above the symbol's exact 95th percentile."""
    return A.Scoring(gold(spark, data_dir)).flags(exact=True)


def anomaly_threshold_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags against an approximate 95th percentile (rank error at most n / 10,000)."""
    return A.Scoring(gold(spark, data_dir)).flags(exact=False)


def latest_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict for the newest committed bar of each symbol with at least 2 bars."""
    return _verdicts(spark, data_dir).select("symbol", "window_start", "n_bars", "anomaly_detected")


def _verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    scoring = A.Scoring(gold(spark, data_dir))
    return A.latest_verdicts(A.newest_bars(scoring.bars), scoring.scores)


def market_status(spark: SparkSession, data_dir: str, symbols: Iterable[str] | None = None) -> DataFrame:
    """Status record per symbol: newest bar, readiness gate and anomaly verdict."""
    bars = gold(spark, data_dir)
    return A.market_status(bars, M.requested_symbols(spark, bars, symbols))


def status_as_of_version(spark: SparkSession, data_dir: str, version: int | None = None,
                         symbols: Iterable[str] | None = None) -> DataFrame:
    """Status records as of an earlier version, the forest fitted on the bars visible then.

    By default every symbol of the table has a record; one first stored later is waiting.
    """
    bars, commits = bars_and_commits(spark, data_dir)
    v = middle_version(commits) if version is None else V.require_version(commits, version)
    wanted = M.requested_symbols(spark, V.listed_rows(bars, commits), symbols)
    return A.market_status(V.committed_bars(bars, commits, v), wanted)


def watched_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols of the active watchlist, trimmed and upper-cased."""
    watchlist = read_table(spark, data_dir, "watchlist")
    trimmed = F.regexp_replace("symbol", r"^\s+|\s+$", "")
    return watchlist.where(F.col("active")).select(F.upper(trimmed).alias("symbol")).distinct()


def watchlist_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status records of the active watchlist's symbols."""
    return A.market_status(gold(spark, data_dir), watched_symbols(spark, data_dir))


def anomaly_alert_events(spark: SparkSession, data_dir: str, alerts_path: str | None = None) -> DataFrame:
    """Alert rows for symbols whose newest committed bar is flagged, appended to an
    alerts table (one row per symbol and window_start however often this runs).

    ``alerts_path`` defaults to a table below the shared folder that belongs to ``data_dir``.
    """
    alerts = materialize(A.anomaly_alerts(_verdicts(spark, data_dir)))
    A.append_alerts(spark, alerts, alerts_path or alerts_table_path(spark, data_dir))
    return alerts


def alerts_table_path(spark: SparkSession, data_dir: str) -> str:
    name = sha256(data_dir.rstrip("/").encode()).hexdigest()[:32]
    return f"{shared_dir(spark)}/alerts/{name}"


def score_with_saved_forest(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Fit and store forests on Gold as of a version, then score the bars committed
    after it with the stored forests and thresholds instead of refitting."""
    bars, commits = bars_and_commits(spark, data_dir)
    v = middle_version(commits) if version is None else V.require_version(commits, version)
    path = new_work_path(spark, "forest")
    A.save_forest(A.Scoring(V.committed_bars(bars, commits, v)), path)
    newer = V.committed_bars(bars, commits).where(F.col("commit_version") > F.lit(v))
    return A.score_with_stored_forest(spark, newer, path)


def detector_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every held-out bar with its score, flag and crash label; return the quality per symbol."""
    path = f"{new_work_path(spark, 'evaluation')}/held_out"
    judge_held_out(gold(spark, data_dir)).write.parquet(path)
    return detector_quality(spark.read.parquet(path))


def verdict_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every commit that wrote bars of a symbol, the verdict its newest bar had then."""
    return commit_verdicts(V.listed_rows(*bars_and_commits(spark, data_dir)))


def alert_stream_per_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow the commit history as a stream and alert on each newly flagged newest bar."""
    bars, commits = bars_and_commits(spark, data_dir)
    history = stream_table(spark, data_dir, "bar_commits.parquet", commits.schema)
    work = new_work_path(spark, "commit-alerts")
    alerts = f"{work}/alerts"
    start_alert_stream(history, partial(V.listed_rows, bars, commits), alerts,
                       f"{work}/checkpoint", {"availableNow": True}).awaitTermination()
    return spark.read.schema(ALERT_SCHEMA).parquet(alerts) if table_exists(spark, alerts) \
        else spark.createDataFrame([], ALERT_SCHEMA)


BAR_FEATURES_SQL = """
WITH """ + COMMITTED_BARS_SQL.strip() + """
SELECT symbol, timezone('UTC', window_start) AS window_start,
       CASE WHEN close IS NULL OR isnan(close) THEN 0.0 ELSE close END AS close,
       CASE WHEN total_volume IS NULL OR isnan(total_volume) THEN 0.0 ELSE total_volume END AS total_volume
FROM committed WHERE symbol IS NOT NULL"""
