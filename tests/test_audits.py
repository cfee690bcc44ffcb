"""Checks of feed, dashboard, published bars and the anomaly detector."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tickforge.operators import forest as FO
from tickforge.operators.evaluation import detector_quality, judge_held_out
from tickforge.operators.feed_health import hourly_health
from tickforge.sources.files import read_table

T0 = dt.datetime(2026, 3, 2)


def test_offsets_are_counted_across_chunks(spark, sf001):
    feed = read_table(spark, sf001, "feed_messages").where("broker_offset % 7 <> 3")
    health = hourly_health(feed, chunk=10).groupBy("broker_partition").agg(
        F.sum(F.col("messages") + F.col("lost_offsets")).alias("n"))
    spans = feed.groupBy("broker_partition").agg((F.max("broker_offset") - F.min("broker_offset") + 1).alias("n"))
    assert sorted(health.collect()) == sorted(spans.collect())


def test_held_out_crash_is_caught(spark):
    # 50 bars made up for the test: calm but for two crashes, the second among the newest ten
    closes = [100.0 + i % 7 * 0.1 for i in range(50)]
    closes[12] = closes[45] = 50.0
    rows = [("A", T0 + dt.timedelta(hours=i), c, 900.0 if c == 50 else 5.0 + i % 3) for i, c in enumerate(closes)]
    rows += [("SHORT", T0 + dt.timedelta(hours=i), 1.0, 1.0) for i in range(11)]
    bars = spark.createDataFrame(rows, "symbol string, window_start timestamp, close double, total_volume double")
    judged = judge_held_out(bars)
    held = judged.collect()
    assert {r.window_start for r in held} == {T0 + dt.timedelta(hours=i) for i in range(40, 50)}
    assert [r.window_start for r in held if r.crash] == [T0 + dt.timedelta(hours=45)]

    early = FO.bar_features(bars.where((F.col("symbol") == "A") & (F.col("close") > 0)).orderBy("window_start").limit(40))
    forest = FO.fit_forest(early)
    limit = FO.score_bars(early, forest).select(F.percentile("score", 0.95)).first()[0]
    scores = {r.window_start: r.score for r in FO.score_bars(FO.bar_features(bars), forest).collect()}
    assert all(r.flagged == (scores[r.window_start] > limit) for r in held)

    (row,) = detector_quality(judged).collect()
    assert (row.symbol, row.training_bars, row.test_bars, row.crashes, row.hits, row.recall) == ("A", 40, 10, 1, 1, 1.0)
    assert row.precision == row.hits / row.flagged
