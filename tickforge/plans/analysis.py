"""Analysis plans: indicators, a backtest, crashes, turnover, and charts without data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickforge.operators import backtest, crashes, diagnosis, indicators, turnover
from tickforge.operators.dashboard import plottable_polls
from tickforge.operators.ingest import feed_to_silver
from tickforge.plans.anomaly import watched_symbols
from tickforge.plans.common import COMMITTED_BARS_SQL, gold, trades
from tickforge.plans.ingest import PARSE_TRADES_SQL
from tickforge.sources.files import read_table


def trading_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving averages and relative strength index of every committed bar."""
    return indicators.trading_indicators(gold(spark, data_dir))


def breakout_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase and sale of a breakout strategy over all committed bars."""
    return backtest.breakout_trades(gold(spark, data_dir))


def crash_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fall of 5% within an hour, with its depth and recovery."""
    return crashes.crash_report(trades(spark, data_dir))


def daily_turnover_usdt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily turnover of every market, valued in USDT."""
    return turnover.daily_turnover(trades(spark, data_dir))


def missing_chart_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the data of each watched symbol stops on its way to the chart."""
    return diagnosis.missing_charts(
        watched_symbols(spark, data_dir), feed_to_silver(read_table(spark, data_dir, "feed_messages")), trades(spark, data_dir),
        gold(spark, data_dir), plottable_polls(read_table(spark, data_dir, "price_polls")))


# SQL (DuckDB dialect) of the results above.

BREAKOUT_BACKTEST_SQL = f"""
WITH {COMMITTED_BARS_SQL},
v AS (
  SELECT *, row_number() OVER w AS nth, lead(window_start) OVER w AS moment, lead("open") OVER w AS price,
         max(high) OVER (PARTITION BY symbol ORDER BY window_start ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS highest,
         min(low) OVER (PARTITION BY symbol ORDER BY window_start ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS lowest
  FROM committed
  WHERE symbol IS NOT NULL AND "open" > 0 AND high > 0 AND low > 0 AND close > 0
    AND isfinite("open") AND isfinite(high) AND isfinite(low) AND isfinite(close)
  WINDOW w AS (PARTITION BY symbol ORDER BY window_start)),
s AS (
  SELECT *, CASE WHEN nth > 20 AND close > highest THEN 1 WHEN nth > 10 AND close < lowest THEN 0 END AS buys FROM v),
t AS (
  SELECT *, lag(buys) OVER (PARTITION BY symbol ORDER BY nth) AS before FROM s WHERE buys IS NOT NULL AND moment IS NOT NULL),
a AS (
  SELECT *, lead(moment) OVER w AS exit_start, lead(price) OVER w AS exit_price FROM t
  WHERE before IS NULL OR before <> buys WINDOW w AS (PARTITION BY symbol ORDER BY nth))
SELECT symbol, moment AS entry_start, price AS entry_price, exit_start, exit_price,
       100 * (exit_price * 0.999 / (price * 1.001) - 1) AS return_percent
FROM a WHERE buys = 1"""

_PRICED_SQL = """
priced AS (
  SELECT * FROM trades WHERE symbol IS NOT NULL AND "timestamp" >= '2000-01-01' AND price > 0 AND isfinite(price))"""

CRASH_REPORT_SQL = f"""
WITH {_PRICED_SQL},
h AS (
  SELECT symbol, "timestamp" AS moment, price, max(price) OVER (
    PARTITION BY symbol ORDER BY "timestamp" RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) AS peak
  FROM priced),
c AS (SELECT DISTINCT symbol, moment, peak FROM h WHERE price <= 0.95 * peak),
g AS (
  SELECT *, CASE WHEN moment - lag(moment) OVER (PARTITION BY symbol ORDER BY moment) <= INTERVAL 1 HOUR THEN 0 ELSE 1 END AS fresh FROM c),
n AS (SELECT *, sum(fresh) OVER (PARTITION BY symbol ORDER BY moment) AS crash FROM g),
r AS (SELECT symbol, min(moment) AS started_at, max(moment) AS ended_at, arg_min(peak, moment) AS peak_price FROM n GROUP BY symbol, crash),
b AS (
  SELECT r.*, min(p.price) FILTER (p."timestamp" BETWEEN started_at AND ended_at) AS bottom_price,
         min(p."timestamp") FILTER (p."timestamp" > started_at AND p.price >= peak_price) AS recovered_at
  FROM r JOIN priced p USING (symbol) GROUP BY ALL)
SELECT *, 100 * (peak_price - bottom_price) / peak_price AS drop_percent FROM b"""

DAILY_TURNOVER_SQL = f"""
WITH {_PRICED_SQL},
v AS (SELECT * FROM priced WHERE volume > 0 AND isfinite(volume)),
o AS (
  SELECT * FROM v WHERE trade_id IS NULL
  UNION ALL SELECT * EXCLUDE (r) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, trade_id ORDER BY "timestamp") AS r FROM v WHERE trade_id IS NOT NULL) WHERE r = 1),
q AS (SELECT *, nullif(regexp_extract(symbol, '(USDT|USDC|BTC|ETH|EUR|TRY)$', 1), '') AS quote FROM o),
k AS (
  SELECT symbol AS market, "timestamp" AS rated_at, arg_max(price, (coalesce(trade_id, -9223372036854775808), price)) AS found
  FROM v WHERE symbol IN ('USDCUSDT', 'BTCUSDT', 'ETHUSDT', 'EURUSDT', 'TRYUSDT') GROUP BY ALL),
j AS (
  SELECT q.*, price * volume * CASE WHEN quote = 'USDT' THEN 1 ELSE found END AS worth
  FROM q ASOF LEFT JOIN k ON q.quote || 'USDT' = k.market AND q."timestamp" >= k.rated_at)
SELECT symbol, CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS trades, count(*) - count(worth) AS unvalued_trades,
       sum(worth) AS turnover_usdt, sum(worth) FILTER (NOT m) AS taker_buy_usdt
FROM j GROUP BY ALL"""

MISSING_CHART_DIAGNOSIS_SQL = f"""
WITH {COMMITTED_BARS_SQL},
parsed AS ({PARSE_TRADES_SQL}),
w AS (SELECT DISTINCT upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol FROM watchlist WHERE active),
n AS (
  SELECT symbol, (SELECT count(*) FROM parsed p WHERE p.symbol = w.symbol) AS feed_trades,
         (SELECT count(*) FROM trades t WHERE t.symbol = w.symbol) AS silver_trades,
         (SELECT count(*) FROM committed c WHERE c.symbol = w.symbol) AS gold_bars,
         (SELECT count(*) FROM price_polls o WHERE o.symbol = w.symbol AND NOT isnan(close) AND close <> 0) AS shown_prices,
         (SELECT max("timestamp") FROM trades t WHERE t.symbol = w.symbol) AS last_trade,
         (SELECT max(window_start) FROM committed c WHERE c.symbol = w.symbol) AS last_bar
  FROM w)
SELECT *, CASE WHEN feed_trades = 0 THEN 'no_feed' WHEN silver_trades = 0 THEN 'no_silver' WHEN gold_bars < 2 THEN 'too_few_bars'
               WHEN shown_prices = 0 THEN 'not_shown' ELSE 'complete' END AS cause
FROM n"""
