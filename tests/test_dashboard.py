"""Dashboard series from price polls against SQL statements of the same result."""

import datetime as dt

import pytest

from conftest import assert_matches_sql
from tickforge.operators import dashboard as D
from tickforge.operators.ordered import sequence_within
from tickforge.plans import dashboard as PD

CASES = [
    (PD.plottable_prices, PD.PLOTTABLE_PRICES_SQL),
    (PD.pair_labels, PD.PAIR_LABELS_SQL),
    (PD.repeat_suppression, PD.REPEAT_SUPPRESSION_SQL),
    (PD.rolling_series, PD.ROLLING_SERIES_SQL),
    (PD.dashboard_live_series, PD.DASHBOARD_LIVE_SERIES_SQL),
]


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, plan, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(plan(spark, data_dir), data_dir, sql)


def test_sequence_matches_a_single_window(spark):
    from pyspark.sql import Window, functions as F
    df = spark.range(5000).select((F.col("id") % 3).alias("k"), (F.col("id") * 7919 % 5003).alias("t"))
    got = sequence_within(df, "k", [F.col("t")], (F.col("t") / 100).cast("long"), "s")
    want = df.withColumn("s", F.row_number().over(Window.partitionBy("k").orderBy("t")).cast("bigint"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_first_price_of_a_minute_wins(spark):
    t0 = dt.datetime(2026, 3, 2, 13, 5)
    rows = [
        (1, "BTCUSDT", t0, t0, 10.0),
        (2, "BTCUSDT", t0 + dt.timedelta(seconds=5), t0, 11.0),        # same label: dropped
        (3, "BTCUSDT", t0 + dt.timedelta(seconds=10), t0, float("nan")),  # not plottable
        (4, "BTCUSDT", t0 + dt.timedelta(seconds=15), t0 + dt.timedelta(minutes=1), 12.0),
        (5, "BTCUSDT", t0 + dt.timedelta(seconds=20), t0, 13.0),        # label changed back: kept
        (6, "BTCUSDT", t0 + dt.timedelta(seconds=25), None, 14.0),
        (7, "BTCUSDT", t0 + dt.timedelta(seconds=30), None, 15.0),      # null equals null: dropped
    ]
    polls = spark.createDataFrame(rows, "poll_id long, symbol string, observed_at timestamp, "
                                        "window_start timestamp, close double")
    polls = polls.withColumn("_file", D.F.lit("f")).withColumn("_row", D.F.col("poll_id"))
    pts = [(r.seq, r.poll_id, r.time) for r in D.chart_points(polls).orderBy("seq").collect()]
    assert pts == [(1, 1, "01:05 PM"), (2, 4, "01:06 PM"), (3, 5, "01:05 PM"), (4, 6, None)]
    live = D.live_series(polls).first()
    assert live.current_price == 15.0 and live.base_asset == "BTC" and live.pair_label == "BTC / USDT"


def test_rolling_series_across_blocks(spark):
    points = spark.range(1, 31).selectExpr("'A' AS symbol", "id AS seq", "CAST(id AS string) AS time", "CAST(id AS double) AS price")
    for block in (1, 3, 7, 100):
        got = {r.seq: [p.price for p in r.series] for r in D.rolling_series(points, 5, block).collect()}
        assert got == {i: [float(x) for x in range(max(1, i - 4), i + 1)] for i in range(1, 31)}
