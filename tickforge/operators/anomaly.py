"""Anomaly verdicts, status records and alerts built on the per-symbol forest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickforge.functions.scalars import alert_text, status_label, timestamp_text
from tickforge.operators import forest as FO
from tickforge.operators.market import READY, READY_BARS, SCORED_BARS, WAITING
from tickforge.session import materialize
from tickforge.sources.files import table_exists

ALERT_STATUS = "Unusual Volatility Detected"
ALERT_TITLE = "Unusual bar"


class Scoring:
    """Bars with their features, forest and scores, each computed once."""

    def __init__(self, bars: DataFrame, **fit_options):
        self.bars = materialize(bars)
        self.features = FO.bar_features(self.bars)
        self.forest = materialize(FO.fit_forest(self.features, **fit_options))
        self.scores = materialize(FO.score_bars(self.features, self.forest))

    def thresholds(self, exact: bool = True) -> DataFrame:
        return FO.exact_thresholds(self.scores) if exact else FO.approx_thresholds(self.scores)

    def flags(self, exact: bool = True) -> DataFrame:
        return FO.flag(self.scores, self.thresholds(exact))


def newest_bars(bars: DataFrame) -> DataFrame:
    """Bar count ``n_bars`` and newest bar of each non-null symbol, in one aggregate."""
    newest = F.max_by(F.struct("window_start", "open", "high", "low", "close", "total_volume"), "window_start")
    return (bars.where(F.col("symbol").isNotNull()).groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("n_bars"), newest.alias("_newest")).select("symbol", "n_bars", "_newest.*"))


def latest_verdicts(newest: DataFrame, scores: DataFrame) -> DataFrame:
    """``newest`` bars of symbols with at least 2 bars and whether each is unusual.

    The verdict is false below 10 bars, else whether the bar's score exceeds the 95th percentile
    of its symbol's ``scores``.
    """
    own = newest.select("symbol", "window_start").join(scores, ["symbol", "window_start"]) \
        .select("symbol", F.col("score").alias("_own"))
    below = scores.join(own, "symbol").groupBy("symbol").agg(F.count_if(F.col("score") < F.col("_own")).alias("_below"))
    unusual = (F.col("n_bars") >= SCORED_BARS) & F.coalesce(FO.outlying(F.col("_below"), F.col("n_bars")), F.lit(False))
    return (newest.where(F.col("n_bars") >= READY_BARS).join(below, "symbol", "left")
            .withColumn("anomaly_detected", unusual).drop("_below"))


def status_records(symbols: DataFrame, verdicts: DataFrame, newest: DataFrame) -> DataFrame:
    """One status record per requested symbol: waiting below 2 bars, else its newest bar and verdict."""
    counts = newest.select("symbol", F.col("n_bars").alias("_count"))
    ready = F.col("n_bars").isNotNull()
    return (symbols.join(counts, "symbol", "left").join(verdicts, "symbol", "left").select(
        "symbol",
        F.when(ready, F.lit(READY)).otherwise(F.lit(WAITING)).alias("status"),
        F.coalesce("_count", F.lit(0)).cast("bigint").alias("bar_count"),
        "window_start", timestamp_text("window_start").alias("timestamp_text"),
        "open", "high", "low", "close", F.col("total_volume").alias("volume"), "anomaly_detected",
        F.when(ready, status_label(F.col("anomaly_detected"))).alias("analysis")))


def market_status(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Status records of ``symbols`` with the forest fitted on ``bars`` (only those symbols' bars)."""
    scoring = Scoring(bars.join(symbols, "symbol", "left_semi"))
    newest = newest_bars(scoring.bars)
    return status_records(symbols, latest_verdicts(newest, scoring.scores), newest)


def anomaly_alerts(verdicts: DataFrame, title: str = ALERT_TITLE) -> DataFrame:
    """Alert rows for symbols whose newest bar is flagged, with the message text."""
    return (verdicts.where(F.col("anomaly_detected"))
            .select("symbol", "window_start", "close", F.lit(ALERT_STATUS).alias("status"),
                    alert_text("symbol", F.lit(ALERT_STATUS), "close", title).alias("message")))


def append_alerts(spark: SparkSession, alerts: DataFrame, path: str) -> DataFrame:
    """Append alerts not yet in the table at ``path``: one row per (symbol, window_start),
    however often it runs. Returns the rows appended."""
    fresh = alerts
    if table_exists(spark, path):
        fresh = alerts.join(spark.read.parquet(path).select("symbol", "window_start"),
                            ["symbol", "window_start"], "left_anti")
    fresh = materialize(fresh)
    fresh.write.mode("append").parquet(path)
    return fresh


def save_forest(scoring: Scoring, path: str) -> None:
    """Store a fitted forest and its per-symbol thresholds for later scoring."""
    scoring.forest.write.mode("errorifexists").parquet(f"{path}/nodes")
    scoring.thresholds().write.mode("errorifexists").parquet(f"{path}/thresholds")


def score_with_stored_forest(spark: SparkSession, bars: DataFrame, path: str) -> DataFrame:
    """Score bars with a stored forest; flag them against the stored thresholds."""
    nodes = spark.read.parquet(f"{path}/nodes")
    thresholds = spark.read.parquet(f"{path}/thresholds")
    scores = FO.score_bars(FO.bar_features(bars), nodes)
    return FO.flag(scores, thresholds)
