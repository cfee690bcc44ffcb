"""Market plans: latest bars, counts, readiness, lookups and price histories."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tickforge.operators import market as M
from tickforge.operators import versions as V
from tickforge.operators.bars import rolling_ticker
from tickforge.plans.common import COMMITTED_BARS_SQL, bars_and_commits, gold
from tickforge.schemas import BAR_COLUMNS

# Symbol looked up by the single-symbol plan; lower case on purpose, lookups upper-case it.
LOOKUP_SYMBOL = "btcusdt"


def latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest committed bar of every stored symbol."""
    return M.latest_bars(gold(spark, data_dir)).select(*BAR_COLUMNS, "trade_count")


def bar_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed bars per stored symbol."""
    return M.bar_counts(gold(spark, data_dir))


def symbol_readiness(spark: SparkSession, data_dir: str, symbols: Iterable[str] | None = None) -> DataFrame:
    """Readiness of the requested symbols (default: every upper-case stored symbol)."""
    bars = gold(spark, data_dir)
    return M.readiness(bars, M.requested_symbols(spark, bars, symbols))


def bars_for_symbol(spark: SparkSession, data_dir: str, symbol: str = LOOKUP_SYMBOL) -> DataFrame:
    """All committed bars of one symbol, looked up case-insensitively on the argument."""
    return M.for_symbol(gold(spark, data_dir), symbol).select(*BAR_COLUMNS, "trade_count")


def last_n_bars(spark: SparkSession, data_dir: str, n: int = M.HISTORY_POINTS) -> DataFrame:
    """The newest n committed bars of every non-null symbol, numbered oldest first."""
    bars = gold(spark, data_dir).where("symbol IS NOT NULL")
    return M.last_bars(bars, n).select(*BAR_COLUMNS, "position")


def bars_time_ordered(spark: SparkSession, data_dir: str, descending: bool = True) -> DataFrame:
    """All committed bars sorted by window start (newest first by default)."""
    return M.order_bars(gold(spark, data_dir).select(*BAR_COLUMNS), descending)


def time_travel_history(spark: SparkSession, data_dir: str, version: int | None = None,
                        symbols: Iterable[str] | None = None, n: int = M.HISTORY_POINTS) -> DataFrame:
    """Newest 20 closes per symbol as of a version (default: the latest), oldest first."""
    bars, commits = bars_and_commits(spark, data_dir)
    v = V.latest_version_value(commits) if version is None else V.require_version(commits, version)
    as_of = V.committed_bars(bars, commits, v)
    wanted = M.requested_symbols(spark, V.listed_rows(bars, commits), symbols)
    return M.price_history(as_of, wanted, v, n)


def current_price_as_of(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Close of each symbol's newest bar as of a version (default: the latest)."""
    bars, commits = bars_and_commits(spark, data_dir)
    v = V.latest_version_value(commits) if version is None else V.require_version(commits, version)
    return M.current_price(V.committed_bars(bars, commits, v))


def rolling_24h_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's market ticker over the past 24 hours, renewed every hour."""
    return rolling_ticker(gold(spark, data_dir))


_WITH = "WITH " + COMMITTED_BARS_SQL.strip()
_BAR_SELECT = ("symbol, timezone('UTC', window_start) AS window_start, open, high, low, close, total_volume")

LATEST_BARS_SQL = f"""{_WITH}
SELECT {_BAR_SELECT}, trade_count FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY window_start DESC) AS k FROM committed)
WHERE k = 1"""

BAR_COUNTS_SQL = f"""{_WITH}
SELECT symbol, count(*) AS n_bars FROM committed GROUP BY symbol"""

SYMBOL_READINESS_SQL = f"""{_WITH}
SELECT symbol, count(*) AS n_bars, CASE WHEN count(*) < 2 THEN 'waiting' ELSE 'ready' END AS status,
       count(*) >= 10 AS scored
FROM committed WHERE symbol = upper(symbol) GROUP BY symbol"""

BARS_FOR_SYMBOL_SQL = f"""{_WITH}
SELECT {_BAR_SELECT}, trade_count FROM committed WHERE symbol = 'BTCUSDT'"""

LAST_N_BARS_SQL = f"""{_WITH}
SELECT {_BAR_SELECT}, CAST(row_number() OVER (PARTITION BY symbol ORDER BY window_start) AS INTEGER) AS position
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY window_start DESC) AS k
      FROM committed WHERE symbol IS NOT NULL)
WHERE k <= 20"""

BARS_TIME_ORDERED_SQL = f"""{_WITH}
SELECT {_BAR_SELECT} FROM committed ORDER BY window_start DESC, symbol ASC NULLS LAST"""

TIME_TRAVEL_HISTORY_SQL = f"""{_WITH},
top AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY window_start DESC) AS k
        FROM committed WHERE symbol = upper(symbol))
SELECT symbol, 'success' AS status, (SELECT max(version) FROM bar_commits) AS version,
       list({{'time': strftime(timezone('UTC', window_start), '%I:%M %p'), 'price': close}}
            ORDER BY window_start) AS points
FROM top WHERE k <= 20 GROUP BY symbol"""

CURRENT_PRICE_AS_OF_SQL = f"""{_WITH}
SELECT symbol, timezone('UTC', window_start) AS window_start, close FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY window_start DESC) AS k
  FROM committed WHERE symbol IS NOT NULL)
WHERE k = 1"""

ROLLING_24H_TICKER_SQL = f"""{_WITH},
seen AS (SELECT *, date_trunc('hour', timezone('UTC', window_start)) + to_hours(ahead) AS as_of
         FROM committed, range(1, 25) AS hours(ahead) WHERE symbol IS NOT NULL),
day AS (SELECT symbol, as_of, first(open ORDER BY window_start) AS first_open, last(close ORDER BY window_start) AS last_close,
               max(high) AS high, min(low) AS low, sum(total_volume) AS total_volume, count(*) AS bar_count
        FROM seen GROUP BY symbol, as_of)
SELECT symbol, as_of, first_open, last_close,
       CASE WHEN first_open <> 0 THEN 100 * (last_close - first_open) / first_open END AS change_percent,
       high, low, total_volume, bar_count FROM day"""
