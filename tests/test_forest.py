"""Isolation forest laws, exact thresholds and the verdict, status and alert records built on it."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql
from tickforge.functions.scalars import money
from tickforge.operators import anomaly as A
from tickforge.operators import forest as FO
from tickforge.operators import versions as V
from tickforge.operators.forest import bracket_by_counting
from tickforge.plans import anomaly as PA
from tickforge.plans.common import bars_and_commits
from tickforge.plans.tables import middle_version

T0 = dt.datetime(2026, 3, 2)


def _bars(spark, rows):
    return spark.createDataFrame(
        [(s, T0 + dt.timedelta(minutes=i), c, c, c, c, v) for s, i, c, v in rows],
        "symbol string, window_start timestamp, open double, high double, low double, close double, "
        "total_volume double")


def test_planted_outlier_is_flagged_and_scores_highest(spark):
    rng = np.random.default_rng(7)
    rows = [("CALM", i, 100 + rng.normal(0, 0.1), 5 + rng.normal(0, 0.1)) for i in range(30)]
    rows.append(("CALM", 30, 500.0, 900.0))
    flags = A.Scoring(_bars(spark, rows)).flags().collect()
    outlier = T0 + dt.timedelta(minutes=30)
    assert outlier in [r.window_start for r in flags if r.flagged]
    assert max(flags, key=lambda r: r.score).window_start == outlier


def test_identical_bars_flag_nothing_and_score_equal(spark):
    rows = [("FLAT", i, 10.0, 1.0) for i in range(40)] + [("TWIN", i, 1.0 + (i % 2), 1.0) for i in range(20)]
    flags = A.Scoring(_bars(spark, rows)).flags().collect()
    assert not any(r.flagged for r in flags if r.symbol == "FLAT")
    assert len({r.score for r in flags if r.symbol == "FLAT"}) == 1
    twins = {}
    for r in flags:
        if r.symbol == "TWIN":
            twins.setdefault(r.window_start.minute % 2, set()).add(r.score)
    assert all(len(v) == 1 for v in twins.values())


def test_small_symbols_and_null_symbols_are_not_scored(spark):
    rows = [("FEW", i, float(i), 1.0) for i in range(9)] + [(None, i, float(i), 1.0) for i in range(20)]
    assert A.Scoring(_bars(spark, rows)).scores.count() == 0


def test_scores_ignore_partitioning(spark, sf001):
    bars = PA.gold(spark, sf001)
    one = {(r.symbol, r.window_start): r.score for r in A.Scoring(bars.repartition(1)).scores.collect()}
    many = {(r.symbol, r.window_start): r.score for r in A.Scoring(bars.repartition(5, "close")).scores.collect()}
    assert one == many and len(one) > 1000
    assert all(0 < s <= 1 for s in one.values())


def test_exact_threshold_equals_spark_percentile(spark, sf001):
    scoring = A.Scoring(PA.gold(spark, sf001))
    exact = scoring.thresholds()
    want = scoring.scores.groupBy("symbol").agg(F.percentile("score", 0.95).alias("p"))
    off = exact.join(want, "symbol").where(F.abs(F.col("threshold") - F.col("p")) > 1e-12)
    assert exact.count() == want.count() and off.count() == 0


def test_brackets_found_by_counting_hold_their_ranks(spark):
    rng = np.random.default_rng(4)
    scores = {"MANY": rng.normal(size=3_000), "TIES": np.r_[np.full(2_000, 0.5), rng.uniform(size=300)], "FEW": np.arange(4.0)}
    rows = spark.createDataFrame([(s, float(v)) for s, values in scores.items() for v in values], "symbol string, score double")
    for share in (0.0, 0.5, 0.95, 1.0):
        ranks = {s: int(share * (len(v) - 2)) for s, v in scores.items()}
        asked = spark.createDataFrame([(s, r, r + 1) for s, r in ranks.items()], "symbol string, r_lo long, r_hi long")
        found = {r.symbol: (r.lo, r.hi) for r in bracket_by_counting(rows, asked, most=6).collect()}
        assert found.keys() == scores.keys()
        for s, (lo, hi) in found.items():
            values = np.sort(scores[s])
            assert lo <= values[ranks[s]] and values[ranks[s] + 1] <= hi
            assert len(np.unique(values[(values >= lo) & (values <= hi)])) <= 6


def test_flag_count_follows_the_percentile_rule(spark, sf001):
    flags = PA.anomaly_flags(spark, sf001)
    per = flags.groupBy("symbol").agg(F.count("*").alias("n"), F.sum(F.col("flagged").cast("int")).alias("k"),
                                      F.countDistinct("score").alias("d")).collect()
    for r in per:
        if r.d == r.n:
            assert r.k == int(np.ceil(0.05 * (r.n - 1)))


def test_approximate_threshold_bounds(spark, sf001):
    per = (PA.anomaly_threshold_approx(spark, sf001).groupBy("symbol")
           .agg(F.count("*").alias("n"), F.avg(F.col("flagged").cast("double")).alias("share")).collect())
    for r in per:
        if r.n >= 100:
            assert 0.04 <= r.share <= 0.06


def test_verdict_gates(spark):
    rows = [("ONE", 0, 1.0, 1.0)] + [("FEW", i, float(i), 1.0) for i in range(5)] \
        + [("MANY", i, 100.0, 1.0) for i in range(30)] + [("MANY", 30, 1e6, 1e6)]
    bars = _bars(spark, rows)
    symbols = spark.createDataFrame([("ONE",), ("FEW",), ("MANY",), ("NONE",)], "symbol string")
    status = {r.symbol: r for r in A.market_status(bars, symbols).collect()}
    assert status["ONE"].status == "waiting" and status["ONE"].window_start is None
    assert status["NONE"].status == "waiting" and status["NONE"].bar_count == 0
    assert status["FEW"].status == "ready" and status["FEW"].anomaly_detected is False
    assert status["MANY"].anomaly_detected is True
    assert status["MANY"].analysis == "Warning: Unusual Activity!"
    assert status["MANY"].timestamp_text == "2026-03-02 00:30:00"


def test_money_matches_python_formatting(spark):
    values = [0.125, 2.675, 1234567.005, -1234.5, 0.0, 95000.0, 1e15 + 0.5, float("nan"), None]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "x double")
           .select(money("x")).collect()]
    want = [None if v is None else f"${v:,.2f}" for v in values]
    assert got == want


def test_alerts_are_appended_once(spark, tmp_path):
    rows = [("MANY", i, 100.0, 1.0) for i in range(30)] + [("MANY", 30, 1e6, 1e6)]
    bars = _bars(spark, rows)
    verdicts = A.latest_verdicts(A.newest_bars(bars), A.Scoring(bars).scores)
    alerts = A.anomaly_alerts(verdicts, title="TEST ALERT")
    (row,) = alerts.collect()
    assert row.message == "TEST ALERT\n\nAsset: MANY\nStatus: Unusual Volatility Detected\nPrice: $1,000,000.00"
    path = str(tmp_path / "alerts")
    assert A.append_alerts(spark, alerts, path).count() == 1
    assert A.append_alerts(spark, alerts, path).count() == 0
    assert spark.read.parquet(path).count() == 1


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_features_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(PA.bar_features(spark, data_dir), data_dir, PA.BAR_FEATURES_SQL)


def test_saved_forest_scores_new_bars(spark, sf001):
    got = {(r.symbol, r.window_start): (r.score, r.flagged) for r in PA.score_with_saved_forest(spark, sf001).collect()}
    bars, commits = bars_and_commits(spark, sf001)
    version = middle_version(commits)
    scoring = A.Scoring(V.committed_bars(bars, commits, version))
    limits = {r.symbol: r.threshold for r in scoring.thresholds().collect()}
    newer = V.committed_bars(bars, commits).where(F.col("commit_version") > version)
    want = {(r.symbol, r.window_start): (r.score, r.score > limits[r.symbol])
            for r in FO.score_bars(FO.bar_features(newer), scoring.forest).collect()}
    assert got == want and got


def test_status_queries_show_the_newest_bars(spark, sf001):
    bars, commits = bars_and_commits(spark, sf001)
    for version, records in ((None, PA.market_status(spark, sf001)), (middle_version(commits), PA.status_as_of_version(spark, sf001))):
        held = {}
        for r in V.committed_bars(bars, commits, version).collect():
            held.setdefault(r.symbol, []).append(r)
        found = {r.symbol: r for r in records.collect()}
        assert {s for s in held if s and s == s.upper()} <= found.keys()
        for symbol, r in found.items():
            own = sorted(held.get(symbol, []), key=lambda b: b.window_start)
            assert r.bar_count == len(own) and r.status == ("ready" if len(own) > 1 else "waiting")
            shown = [own[-1][c] for c in ("window_start", "open", "high", "low", "close", "total_volume")] if len(own) > 1 else [None] * 6
            assert repr([r[c] for c in ("window_start", "open", "high", "low", "close", "volume")]) == repr(shown)


def test_alert_events_are_the_flagged_newest_bars(spark, sf001, tmp_path):
    flags = {(r.symbol, r.window_start) for r in PA.anomaly_flags(spark, sf001).where("flagged").collect()}
    newest = {(r.symbol, r.window_start) for r in PA.latest_verdicts(spark, sf001).collect()}
    alerts = PA.anomaly_alert_events(spark, sf001, f"{tmp_path}/alerts")
    assert {(r.symbol, r.window_start) for r in alerts.collect()} == flags & newest


def test_watchlist_symbols_are_trimmed_upper_cased_and_distinct(spark, sf001, tmp_path):
    folder = str(tmp_path)
    for name in ("bars", "bar_commits"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    t = dt.datetime(2026, 1, 1)
    # made-up watchlist entries: spacing, case, a duplicate, an inactive one and one without bars
    entries = [(1, " btcusdt", "btcusdt@trade", t, True), (2, "BTCUSDT\t", "btcusdt@trade", t, True),
               (3, "ethusdt", "ethusdt@trade", t, False), (4, "nodatausdt", "nodatausdt@trade", t, True)]
    (spark.createDataFrame(entries, "entry_id long, symbol string, stream_name string, added_at timestamp, "
                                    "active boolean").write.parquet(f"{folder}/watchlist.parquet"))
    status = {r.symbol: r for r in PA.watchlist_status(spark, folder).collect()}
    assert set(status) == {"BTCUSDT", "NODATAUSDT"}
    assert status["NODATAUSDT"].status == "waiting" and status["NODATAUSDT"].bar_count == 0
    assert status["BTCUSDT"].status == "ready"


def test_stored_forest_holds_every_tree_of_every_scored_symbol(spark, sf001):
    sizes = {r.symbol: r.n for r in PA.gold(spark, sf001).where("symbol IS NOT NULL").groupBy("symbol")
             .agg(F.count(F.lit(1)).alias("n")).where("n >= 10").collect()}
    roots = PA.isolation_forest_fit(spark, sf001).where("node = 0").collect()
    assert {(r.symbol, r.tree) for r in roots} == {(s, t) for s in sizes for t in range(100)}
    assert len(roots) == 100 * len(sizes) and all(r.size == min(256, sizes[r.symbol]) for r in roots)
