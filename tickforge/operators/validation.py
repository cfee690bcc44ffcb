"""Verdicts on trade messages before they enter Silver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tickforge.operators.ingest import feed_to_silver

ACCEPTED, REPEATED = "accepted", "repeated"
MISSING_VALUE, BAD_VALUE, WRONG_TIME = "missing_value", "bad_value", "wrong_time"
MAX_HOURS_APART = 24  # between event time and arrival

TRADE = ["symbol", "trade_id"]
POSITION = ["broker_partition", "broker_offset"]


def fault(hours_apart: int = MAX_HOURS_APART) -> Column:
    """What is wrong with a trade by itself; null when nothing is."""
    missing = F.lit(False)
    for name in ("timestamp", "symbol", "price", "volume", "trade_id"):
        missing = missing | F.col(name).isNull()

    def positive(name: str) -> Column:
        return (F.col(name) > 0) & (F.col(name) < float("inf"))
    apart = F.abs(F.unix_micros("timestamp") - F.unix_micros("ingest_ts"))
    return (F.when(missing, MISSING_VALUE).when(~(positive("price") & positive("volume")), BAD_VALUE)
            .when(apart > hours_apart * 3_600_000_000, WRONG_TIME))


def judge_trades(feed: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Every trade message of ``feed`` with its fields, its text as ``value`` and a ``verdict``.

    Of the sound messages of one trade, the first to arrive is accepted and the others are repeated,
    as are all of them when ``known`` (``symbol``, ``trade_id``) lists the trade. Symbols are
    upper-cased. The accepted message is found by aggregation and joined back by its unique place in the log, so a
    trade delivered over and over never meets in one task.
    """
    trades = feed_to_silver(feed, keep=(*POSITION, "ingest_ts", "value")).withColumn("symbol", F.upper("symbol"))
    trades = trades.withColumn("_fault", fault())
    arrival = F.struct("ingest_ts", *POSITION)
    first = trades.where(F.col("_fault").isNull()).groupBy(*TRADE).agg(F.min(arrival).alias("first"))
    if known is not None:
        first = first.join(known.select(*TRADE), TRADE, "left_anti")
    first = first.select("first.broker_partition", "first.broker_offset", F.lit(ACCEPTED).alias("_accepted"))
    verdict = F.coalesce("_fault", "_accepted", F.lit(REPEATED))
    return trades.join(first, POSITION, "left").withColumn("verdict", verdict).drop("_fault", "_accepted")
