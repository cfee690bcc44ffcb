"""Analysis plans against SQL statements and plain loops over the same rows."""

import datetime as dt
import math
from itertools import groupby

import pytest

from conftest import assert_matches_sql
from tickforge.operators import backtest
from tickforge.operators.crashes import crash_report
from tickforge.plans import analysis as P
from tickforge.plans.common import gold

CASES = [
    (P.breakout_backtest, P.BREAKOUT_BACKTEST_SQL),
    (P.crash_report, P.CRASH_REPORT_SQL),
    (P.daily_turnover_usdt, P.DAILY_TURNOVER_SQL),
    (P.missing_chart_diagnosis, P.MISSING_CHART_DIAGNOSIS_SQL),
]


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, plan, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(plan(spark, data_dir), data_dir, sql)


def test_backtest_over_many_blocks(spark, sf001, monkeypatch):
    monkeypatch.setattr(backtest, "BLOCK_BARS", 37)
    assert_matches_sql(P.breakout_backtest(spark, sf001), sf001, P.BREAKOUT_BACKTEST_SQL)


def indicators_by_hand(closes):
    fast = slow = gain = loss = None
    changes, before = [], None
    for close in closes:
        if before is None:
            fast = slow = close
        else:
            fast, slow = fast + 2 / 13 * (close - fast), slow + 2 / 27 * (close - slow)
            up, down = max(close - before, 0), max(before - close, 0)
            changes.append((up, down))
            if len(changes) == 14:
                gain, loss = (sum(c[i] for c in changes) / 14 for i in (0, 1))
            elif len(changes) > 14:
                gain, loss = gain + (up - gain) / 14, loss + (down - loss) / 14
        before = close
        yield fast, slow, 100 * gain / (gain + loss) if gain is not None and gain + loss > 0 else None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_indicators_match_a_loop(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {(r.symbol, r.window_start): (r.ema_12, r.ema_26, r.rsi_14) for r in P.trading_indicators(spark, data_dir).collect()}
    rows = sorted((r.symbol, r.window_start, r.close) for r in gold(spark, data_dir).collect()
                  if r.symbol is not None and r.close is not None and math.isfinite(r.close))
    assert len(got) == len(rows) > 0
    for symbol, bars in groupby(rows, key=lambda r: r[0]):
        bars = list(bars)
        for (_, start, _), want in zip(bars, indicators_by_hand([b[2] for b in bars])):
            for a, b in zip(got[symbol, start], want):
                assert (a is None) == (b is None) and (a is None or math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-9))


def test_crash_bottom_between_crash_trades_and_late_recovery(spark):
    """Made-up prices: the lowest one is no crash trade itself, and the peak returns five days later."""
    start = dt.datetime(2026, 3, 1, 23, 0)
    prices = [(0, 100.0), (59, 95.0), (61, 94.0), (100, 99.0), (115, 94.05), (60 * 24 * 5, 100.0)]
    rows = [("X", start + dt.timedelta(minutes=m), p) for m, p in prices]
    trades = spark.createDataFrame([*rows, *rows, (None, start, 1.0), ("X", None, 1.0), ("X", start, math.nan)],
                                   "symbol string, timestamp timestamp, price double")
    found, = crash_report(trades).collect()
    assert (found.started_at, found.ended_at, found.recovered_at) == (rows[1][1], rows[4][1], rows[5][1])
    assert (found.peak_price, found.bottom_price) == (100.0, 94.0)
    assert crash_report(trades.limit(0)).count() == 0
