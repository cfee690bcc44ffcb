"""Streaming jobs: watermark timing, late data, versioned commits, replays and restarts."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F, types as T

from conftest import assert_matches_sql
from tickforge.operators.late import late_drops, running_max_before
from tickforge.plans import streams as PS
from tickforge.schemas import SILVER_SCHEMA

T0 = dt.datetime(2025, 1, 1)


def _trade(sec, price, tid):
    return (T0 + dt.timedelta(seconds=sec), "BTCUSDT", float(price), 1.0, False, tid)


# Micro-batches of the late-data script: (seconds after 00:00, price) per batch.
SCRIPT = [
    [(5, 11), (1, 10), (50, 9)],
    [(69, 20)],
    [(20, 15)],
    [(70, 21)],
    [(61, 19)],
    [(30, 99)],
    [(130, 30)],
]


def test_late_drops_match_a_brute_force_replay(spark):
    rows = [(T0 + dt.timedelta(seconds=s), "A", 1.0, 1.0, True, i) for i, s in
            enumerate([5, 70, 3, 130, 65, 190, 100, 10, 250, 245])]
    df = (spark.createDataFrame(rows, SILVER_SCHEMA).withColumn("_file", F.lit("f"))
          .withColumn("_row", F.col("trade_id")))
    got = sorted((r.trade_id, r.batch_index) for r in late_drops(df, batch_rows=2).collect())
    want, seen_max, next_mark = [], None, None
    for b in range(5):
        mark, next_mark = next_mark, None if seen_max is None else seen_max - dt.timedelta(seconds=10)
        for i in (2 * b, 2 * b + 1):
            t = rows[i][0]
            end = T0 + dt.timedelta(seconds=(t - T0).seconds // 60 * 60 + 60)
            if mark is not None and end <= mark:
                want.append((i, b))
        batch_max = max(rows[2 * b][0], rows[2 * b + 1][0])
        seen_max = batch_max if seen_max is None else max(seen_max, batch_max)
    assert got == want and want


def test_running_max_spans_blocks(spark):
    df = spark.range(0, 50).select(F.col("id").alias("i"), ((F.col("id") * 37) % 23).alias("v"))
    got = {r.i: r.max_before for r in running_max_before(df, "i", "v", block=7).collect()}
    vals = [(i * 37) % 23 for i in range(50)]
    assert got == {i: (max(vals[:i]) if i else None) for i in range(50)}


def test_streams_read_tables_of_many_files(spark, sf001, tmp_path):
    trades = spark.read.parquet(f"{sf001}/trades.parquet")
    trades.repartition(3).write.parquet(f"{tmp_path}/trades.parquet")
    assert PS.silver_as_stream(spark, str(tmp_path)).count() == trades.count() > 0
    assert_matches_sql(PS.gold_stream_complete(spark, str(tmp_path)), sf001, PS.GOLD_STREAM_COMPLETE_SQL)
