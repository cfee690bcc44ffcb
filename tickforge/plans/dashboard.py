"""Dashboard plans over the price polls table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickforge.operators import dashboard as D
from tickforge.operators.price_audit import audit_polls
from tickforge.operators.versions import listed_rows
from tickforge.plans.common import bars_and_commits
from tickforge.sources.files import read_table, with_row_position


def polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_polls")


def plottable_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls whose close can be charted, unchanged."""
    return D.plottable_polls(polls(spark, data_dir))


def pair_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base asset and pair label of every polled symbol."""
    return D.pair_labels(polls(spark, data_dir))


def repeat_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart points: plottable polls whose minute label differs from the previous point's."""
    return D.chart_points(with_row_position(polls(spark, data_dir)))


def rolling_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last 20 points as they stood after every new point."""
    return D.rolling_series(D.chart_points(with_row_position(polls(spark, data_dir))))


def dashboard_live_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's chart: last 20 points, current price and display labels."""
    return D.live_series(with_row_position(polls(spark, data_dir)))


def dashboard_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every poll against the newest Gold bar committed at that moment: stale or wrong prices shown to users."""
    bars, commits = bars_and_commits(spark, data_dir)
    return audit_polls(polls(spark, data_dir), listed_rows(bars, commits), commits)


# The bars of the version that each poll could see, newest first.
DASHBOARD_PRICE_AUDIT_SQL = """
WITH p AS (SELECT *, (SELECT max(version) FROM bar_commits WHERE committed_at <= observed_at) AS version
           FROM (SELECT DISTINCT ON (poll_id) * FROM price_polls)),
asked AS (SELECT DISTINCT symbol, version FROM p),
held AS (SELECT a.symbol, a.version, b.window_start, max(b.commit_version) AS newest
         FROM asked a JOIN bars b ON b.symbol = a.symbol AND b.commit_version <= a.version
         WHERE b.commit_version IN (SELECT version FROM bar_commits) GROUP BY ALL),
top AS (SELECT symbol, version, max(window_start) AS window_start FROM held GROUP BY ALL HAVING count(*) >= 2),
g AS (SELECT top.symbol, top.version, top.window_start AS gw, b.close AS gc
      FROM top JOIN held USING (symbol, version, window_start)
      JOIN bars b ON b.symbol = held.symbol AND b.window_start = held.window_start AND b.commit_version = held.newest)
SELECT poll_id, p.symbol, timezone('UTC', observed_at) AS observed_at, p.version,
       timezone('UTC', window_start) AS window_start, close, timezone('UTC', gw) AS gold_window_start, gc AS gold_close,
       CASE WHEN window_start IS NOT DISTINCT FROM gw AND close IS NOT DISTINCT FROM gc THEN 'current'
            WHEN window_start IS NOT DISTINCT FROM gw THEN 'wrong_price'
            WHEN window_start IS NULL OR window_start < gw THEN 'stale' ELSE 'ahead' END AS outcome
FROM p LEFT JOIN g ON g.symbol = p.symbol AND g.version = p.version"""

PLOTTABLE_PRICES_SQL = """
SELECT poll_id, symbol, timezone('UTC', observed_at) AS observed_at, timezone('UTC', window_start) AS window_start, close
FROM price_polls WHERE close IS NOT NULL AND NOT isnan(close) AND close <> 0"""

PAIR_LABELS_SQL = """
SELECT symbol,
       CASE WHEN strpos(symbol, 'USDT') = 0 THEN symbol
            ELSE substr(symbol, 1, strpos(symbol, 'USDT') - 1) || substr(symbol, strpos(symbol, 'USDT') + 4) END AS base_asset,
       CASE WHEN strpos(symbol, 'USDT') = 0 THEN symbol
            ELSE substr(symbol, 1, strpos(symbol, 'USDT') - 1) || ' / USDT' || substr(symbol, strpos(symbol, 'USDT') + 4) END AS pair_label
FROM (SELECT DISTINCT symbol FROM price_polls WHERE symbol IS NOT NULL)"""

# Points of the chart: a poll order of (observed_at, poll_id) suffices here because
# polls that tie on both are exact copies.
_POINTS_SQL = """
WITH p AS (
  SELECT *, strftime(timezone('UTC', window_start), '%I:%M %p') AS label,
         row_number() OVER (PARTITION BY symbol ORDER BY observed_at, poll_id) AS r
  FROM price_polls WHERE close IS NOT NULL AND NOT isnan(close) AND close <> 0),
q AS (
  SELECT *, lag(label) OVER (PARTITION BY symbol ORDER BY r) AS prev_label FROM p),
pts AS (
  SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY r) AS seq, poll_id,
         timezone('UTC', observed_at) AS observed_at, label AS time, close AS price, r
  FROM q WHERE r = 1 OR label IS DISTINCT FROM prev_label)"""

REPEAT_SUPPRESSION_SQL = _POINTS_SQL + """
SELECT symbol, seq, poll_id, observed_at, time, price FROM pts"""

ROLLING_SERIES_SQL = _POINTS_SQL + """
SELECT a.symbol, a.seq, list({'time': b.time, 'price': b.price} ORDER BY b.seq) AS series
FROM pts a JOIN pts b ON a.symbol = b.symbol AND b.seq BETWEEN a.seq - 19 AND a.seq
GROUP BY a.symbol, a.seq"""

DASHBOARD_LIVE_SERIES_SQL = _POINTS_SQL + """,
cur AS (SELECT symbol, arg_max(close, r) AS current_price FROM p GROUP BY symbol),
last AS (SELECT symbol, max(seq) AS m FROM pts GROUP BY symbol)
SELECT pts.symbol, list({'time': time, 'price': price} ORDER BY seq) AS points,
       any_value(cur.current_price) AS current_price,
       any_value(CASE WHEN strpos(pts.symbol, 'USDT') = 0 THEN pts.symbol
            ELSE substr(pts.symbol, 1, strpos(pts.symbol, 'USDT') - 1) || substr(pts.symbol, strpos(pts.symbol, 'USDT') + 4) END) AS base_asset,
       any_value(CASE WHEN strpos(pts.symbol, 'USDT') = 0 THEN pts.symbol
            ELSE substr(pts.symbol, 1, strpos(pts.symbol, 'USDT') - 1) || ' / USDT' || substr(pts.symbol, strpos(pts.symbol, 'USDT') + 4) END) AS pair_label
FROM pts JOIN last USING (symbol) JOIN cur USING (symbol)
WHERE seq > m - 20
GROUP BY pts.symbol"""
