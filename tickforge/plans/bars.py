"""Bar plans: OHLCV bars from trades, finalised bars, roll-ups and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickforge.operators import bars as B
from tickforge.operators import quality
from tickforge.plans.common import COMMITTED_BARS_SQL, gold, trades

# Default window length of the custom-interval bars.
CUSTOM_INTERVAL = "5 minutes"


def ohlcv_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute OHLCV bars per symbol from all typed trades."""
    return B.ohlcv(trades(spark, data_dir), B.MINUTE)


def ohlcv_hour_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hour OHLCV bars per symbol from all typed trades."""
    return B.ohlcv(trades(spark, data_dir), B.HOUR)


def ohlcv_custom_interval(spark: SparkSession, data_dir: str, interval: str = CUSTOM_INTERVAL) -> DataFrame:
    """OHLCV bars for a caller-given window length that divides a day."""
    return B.ohlcv(trades(spark, data_dir), interval)


def closed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute bars whose window end has passed the 10-second watermark."""
    return B.closed_bars(trades(spark, data_dir))


def bar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed one-minute Gold bars rolled up into one-hour bars."""
    return B.rollup_bars(gold(spark, data_dir), B.HOUR)


def gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disagreements between committed Gold bars and bars recomputed from Silver."""
    return quality.reconcile(gold(spark, data_dir), B.closed_bars(trades(spark, data_dir)))


def bar_invariant_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed Gold bars that break a price invariant, with the first rule broken."""
    return quality.invariant_violations(gold(spark, data_dir))


def _ohlcv_sql(width_us: int) -> str:
    return f"""
WITH t AS (SELECT *, epoch_us("timestamp") AS us FROM trades WHERE "timestamp" IS NOT NULL)
SELECT symbol, make_timestamp(us - ((us % {width_us}) + {width_us}) % {width_us}) AS window_start,
       first(price ORDER BY "timestamp", trade_id NULLS LAST, price NULLS LAST) AS open,
       max(price) AS high, min(price) AS low,
       last(price ORDER BY "timestamp", trade_id NULLS LAST, price NULLS LAST) AS close,
       sum(volume) AS total_volume
FROM t GROUP BY ALL"""


# Minute bars: first/last trade by (timestamp, trade_id nulls last, price nulls last).
OHLCV_MINUTE_BARS_SQL = _ohlcv_sql(60_000_000)
OHLCV_HOUR_BARS_SQL = _ohlcv_sql(3_600_000_000)
OHLCV_FIVE_MINUTE_BARS_SQL = _ohlcv_sql(300_000_000)

CLOSED_BARS_SQL = f"""
WITH bars AS ({OHLCV_MINUTE_BARS_SQL})
SELECT * FROM bars
WHERE window_start + INTERVAL 60 SECOND
      <= (SELECT make_timestamp(epoch_us(max("timestamp"))) - INTERVAL 10 SECOND FROM trades)"""


BAR_ROLLUP_SQL = f"""
WITH {COMMITTED_BARS_SQL.strip()},
h AS (SELECT *, date_trunc('hour', timezone('UTC', window_start)) AS hour FROM committed)
SELECT symbol, hour AS window_start,
       first(open ORDER BY window_start) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY window_start) AS close, sum(total_volume) AS total_volume,
       sum(trade_count) AS trade_count, count(*) AS minute_bars
FROM h GROUP BY symbol, hour"""

BAR_INVARIANT_VIOLATIONS_SQL = f"""
WITH {COMMITTED_BARS_SQL.strip()},
r AS (SELECT *, CASE WHEN isnan(open) OR isnan(high) OR isnan(low) OR isnan(close) THEN 'nan_price'
                     WHEN low > high THEN 'low_above_high'
                     WHEN open < low OR open > high THEN 'open_outside'
                     WHEN close < low OR close > high THEN 'close_outside'
                     WHEN total_volume < 0 THEN 'negative_volume' END AS rule
      FROM committed)
SELECT symbol, timezone('UTC', window_start) AS window_start, open, high, low, close, total_volume, rule
FROM r WHERE rule IS NOT NULL"""

GOLD_RECONCILIATION_SQL = f"""
WITH {COMMITTED_BARS_SQL.strip()},
g AS (SELECT symbol, timezone('UTC', window_start) AS window_start, open, high, low, close, total_volume
      FROM committed),
s AS ({CLOSED_BARS_SQL}),
j AS (SELECT g.symbol AS gs, g.window_start AS gw, s.symbol AS ss, s.window_start AS sw,
             g.open AS go, g.high AS gh, g.low AS gl, g.close AS gc, g.total_volume AS gv,
             s.open AS so, s.high AS sh, s.low AS sl, s.close AS sc, s.total_volume AS sv
      FROM g FULL OUTER JOIN s ON g.symbol IS NOT DISTINCT FROM s.symbol AND g.window_start = s.window_start),
d AS (SELECT *, CASE WHEN gw IS NULL THEN 'missing_in_gold' WHEN sw IS NULL THEN 'missing_in_silver'
                     WHEN {{differs}} THEN 'differs' END AS status FROM j)
SELECT CASE WHEN gw IS NOT NULL THEN gs ELSE ss END AS symbol, coalesce(gw, sw) AS window_start, status,
       gc AS gold_close, sc AS silver_close
FROM d WHERE status IS NOT NULL"""


def _differs_sql(a: str, b: str) -> str:
    return (f"(CASE WHEN {a} IS NULL AND {b} IS NULL THEN false WHEN {a} IS NULL OR {b} IS NULL THEN true "
            f"WHEN isnan({a}) AND isnan({b}) THEN false WHEN isnan({a}) OR isnan({b}) THEN true "
            f"ELSE coalesce(abs({a} - {b}) > 1e-9 * greatest(abs({a}), abs({b})), false) END)")


GOLD_RECONCILIATION_SQL = GOLD_RECONCILIATION_SQL.replace("{differs}", " OR ".join(
    _differs_sql(f"g{c}", f"s{c}") for c in ("o", "h", "l", "c", "v")))
