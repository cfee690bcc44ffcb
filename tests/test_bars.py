"""OHLCV bars against SQL statements of the same result, on clean and odd tables."""

import datetime as dt

import pytest

from conftest import assert_matches_sql
from tickforge.operators import bars as B
from tickforge.plans import bars as PB
from tickforge.schemas import SILVER_SCHEMA


@pytest.mark.parametrize("plan,sql", [
    (PB.ohlcv_minute_bars, PB.OHLCV_MINUTE_BARS_SQL),
    (PB.ohlcv_hour_bars, PB.OHLCV_HOUR_BARS_SQL),
    (PB.ohlcv_custom_interval, PB.OHLCV_FIVE_MINUTE_BARS_SQL),
    (PB.closed_bars, PB.CLOSED_BARS_SQL),
])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_bars_match_sql(spark, request, folder, plan, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(plan(spark, data_dir), data_dir, sql)


def _t(sec, ms=0):
    return dt.datetime(2025, 1, 1, 0, 0, 0) + dt.timedelta(seconds=sec, milliseconds=ms)


def test_bar_edge_cases(spark):
    rows = [
        (_t(59, 999), "BTC", 1.0, 1.0, True, 1),
        (_t(60), "BTC", 2.0, 1.0, True, 2),
        # same millisecond: the lower trade id opens, the higher closes
        (_t(61), "BTC", 5.0, 1.0, True, 4),
        (_t(61), "BTC", 3.0, 1.0, True, 3),
        # null trade id sorts last; null price there gives a null close
        (_t(62), "BTC", None, 2.0, True, None),
        (None, "BTC", 9.0, 9.0, True, 9),
        (_t(10), None, 7.0, None, True, 10),
        (_t(10), None, 7.0, None, True, 10),
    ]
    df = spark.createDataFrame(rows, SILVER_SCHEMA)
    got = {(r.symbol, r.window_start.second + r.window_start.minute * 60): r
           for r in B.ohlcv(df).collect()}
    assert set(got) == {("BTC", 0), ("BTC", 60), (None, 0)}
    first = got[("BTC", 0)]
    assert (first.open, first.close, first.total_volume) == (1.0, 1.0, 1.0)
    second = got[("BTC", 60)]
    assert (second.open, second.high, second.low, second.close) == (2.0, 5.0, 2.0, None)
    assert second.total_volume == 5.0
    assert got[(None, 0)].total_volume is None


def test_bars_ignore_partitioning(spark, sf001):
    trades = spark.read.parquet(f"{sf001}/trades.parquet")
    one = {(r.symbol, r.window_start): r for r in B.ohlcv(trades.repartition(1)).collect()}
    many = {(r.symbol, r.window_start): r for r in B.ohlcv(trades.repartition(7, "price")).collect()}
    assert one.keys() == many.keys()
    for key, a in one.items():
        b = many[key]
        assert (a.open, a.high, a.low, a.close) == (b.open, b.high, b.low, b.close) or \
            repr((a.open, a.high, a.low, a.close)) == repr((b.open, b.high, b.low, b.close))
        # Volumes are double sums, so they agree to rounding only.
        if a.total_volume is None or b.total_volume is None:
            assert a.total_volume is b.total_volume
        else:
            assert a.total_volume == pytest.approx(b.total_volume, rel=1e-12, nan_ok=True)


@pytest.mark.parametrize("plan,sql", [
    (PB.bar_rollup, PB.BAR_ROLLUP_SQL),
    (PB.bar_invariant_violations, PB.BAR_INVARIANT_VIOLATIONS_SQL),
    (PB.gold_reconciliation, PB.GOLD_RECONCILIATION_SQL),
], ids=["bar_rollup", "bar_invariant_violations", "gold_reconciliation"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_gold_quality_plans_match_sql(spark, request, folder, plan, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(plan(spark, data_dir), data_dir, sql)


def test_open_close_follow_the_full_trade_order(spark):
    import math
    import random
    rng = random.Random(3)
    prices = [1.0, 2.0, -1.0, 0.0, -0.0, float("nan"), None, 5e-324, 1e300, float("inf"), 95000.5]
    rows, tid = [], 0
    for i in range(600):
        tid += 1
        ts = dt.datetime(2026, 3, 2) + dt.timedelta(seconds=rng.randrange(0, 180), milliseconds=rng.choice([0, 1]))
        trade_id = None if rng.random() < 0.5 else tid
        rows.append((ts, rng.choice(["A", "B"]), rng.choice(prices), 1.0, True, trade_id))
        if trade_id is not None and rng.random() < 0.2:
            rows.append(rows[-1])  # a redelivered copy
    df = spark.createDataFrame(rows, SILVER_SCHEMA)

    def order(r):
        p = r[2]
        pk = (2, 0) if p is None else ((1, 0) if math.isnan(p) else (0, p))
        return (r[0], r[5] is None, r[5] or 0, pk)
    want = {}
    for r in rows:
        key = (r[1], r[0].replace(second=0, microsecond=0))
        want.setdefault(key, []).append(r)
    got = {(r.symbol, r.window_start): r for r in B.ohlcv(df.repartition(3)).collect()}
    assert set(got) == set(want)
    for key, trades in want.items():
        ordered = sorted(trades, key=order)
        for name, expected in (("open", ordered[0][2]), ("close", ordered[-1][2])):
            value = getattr(got[key], name)
            assert repr(value) == repr(expected) or (value == expected == 0.0), (key, name, value, expected)
