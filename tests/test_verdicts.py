"""Verdicts after every commit equal the status records as of that commit."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from tickforge.operators import forest as FO
from tickforge.plans import anomaly as PA


def _history(spark, sizes, symbol="BIG"):
    """Bars of one symbol, ``sizes[v]`` of them in version ``v + 1``; the last bar of each version is far out
    in every second version, and each version writes the first bar anew."""
    n = sum(sizes)
    rng = np.random.default_rng(7)
    version = np.repeat(np.arange(1, len(sizes) + 1), sizes)
    close, volume = rng.normal(100, 1, n), rng.exponential(5, n)
    ends = np.cumsum(sizes) - 1
    close[ends[::2]], volume[ends[::2]] = 1e4, 1e4
    start = pd.Timestamp("2026-03-02") + pd.to_timedelta(np.arange(n), unit="min")
    bars = pd.DataFrame({"symbol": symbol, "window_start": start, "close": close, "total_volume": volume,
                         "commit_version": version})
    again = bars.iloc[[0] * (len(sizes) - 1)].assign(commit_version=range(2, len(sizes) + 1), close=50.0)
    rows = spark.createDataFrame(pd.concat([bars, again])).withColumns(
        {c: F.col("close") for c in ("open", "high", "low")})
    return rows, spark.range(len(sizes) + 1).withColumnRenamed("id", "version")


def test_last_verdicts_and_alerts_of_a_table(spark, sf001):
    verdicts = PA.verdict_backfill(spark, sf001).collect()
    last = {}
    for r in sorted(verdicts, key=lambda r: r.version):
        last[r.symbol] = (r.window_start, r.n_bars, r.anomaly_detected)
    assert last == {r.symbol: (r.window_start, r.n_bars, r.anomaly_detected)
                    for r in PA.latest_verdicts(spark, sf001).collect()}
    alerts = [(r.symbol, r.window_start) for r in PA.alert_stream_per_commit(spark, sf001).collect()]
    assert alerts and sorted(alerts) == sorted({(r.symbol, r.window_start) for r in verdicts if r.anomaly_detected})


def test_trees_draw_from_all_bars(spark):
    n = 60_000
    keyed = spark.range(n).select(F.xxhash64("id").alias("key"), F.lit(n).cast("bigint").alias("n"))
    keys = np.array([r.key for r in keyed.collect()])
    kept = {r.key for r in FO.possible_draws(keyed).collect()}
    drawn = np.argsort(FO.tree_hashes(keys), axis=1)[:, :FO.SAMPLE_SIZE]
    assert set(keys[np.unique(drawn)]) <= kept and len(kept) < n


def test_trees_do_not_depend_on_each_other():
    rng = np.random.default_rng(3)
    keys, X = rng.integers(0, 2 ** 62, 900), rng.normal(size=(900, 2))
    every, k, _ = FO.forest_from_pool(keys, X, 11)
    some, _, _ = FO.forest_from_pool(keys, X, 11, np.array([4, 70]))
    assert (FO.path_lengths(every, X)[:, [4, 70]] == FO.path_lengths(some, X)).all() and k == FO.SAMPLE_SIZE


def test_path_lengths_equal_a_walk_from_node_to_node():
    rng = np.random.default_rng(4)
    X = np.c_[np.round(rng.normal(100, 3, 700)), rng.exponential(5, 700)]
    nodes, _, _ = FO.forest_from_pool(rng.integers(0, 2 ** 62, 700), X, 5, 6)
    at = {(t, n): i for i, (t, n) in enumerate(zip(nodes["tree"], nodes["node"]))}

    def walk(row, tree):
        i = at[tree, 0]
        while nodes["feature"][i] >= 0:
            i = at[tree, nodes["left"][i] + (row[nodes["feature"][i]] >= nodes["threshold"][i])]
        return round((nodes["depth"][i] + FO.average_path([nodes["size"][i]])[0]) * FO.PATH_UNIT)
    rows = np.r_[X[:60], X[:5] * 3, -X[:5]]
    assert FO.path_lengths(nodes, rows).tolist() == [[walk(row, tree) for tree in range(6)] for row in rows]
