"""Hourly health of the raw feed log, per broker partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tickforge.operators.ingest import MALFORMED, TRADE, classify_messages, payload_time
from tickforge.session import materialize

LATE_AFTER_SECONDS = 10
OFFSETS_PER_CHUNK = 1_000_000  # offsets compared with their neighbours in one task

HOUR = ["broker_partition", "hour_start"]


def _lost_offsets(messages: DataFrame, chunk: int) -> DataFrame:
    """Offsets missing right before each hour's messages.

    Offsets are compared within chunks; the first of a chunk with the last of the partition's chunk before.
    """
    placed = messages.select(*HOUR, "broker_offset", F.floor(F.col("broker_offset") / chunk).alias("_chunk"))
    chunks = Window.partitionBy("broker_partition").orderBy("_chunk")
    ends = (placed.groupBy("broker_partition", "_chunk").agg(F.max("broker_offset").alias("_end"))
            .withColumn("_end", F.lag("_end").over(chunks)))
    within = Window.partitionBy("broker_partition", "_chunk").orderBy("broker_offset")
    before = F.coalesce(F.lag("broker_offset").over(within), F.col("_end"))
    missing = F.greatest(F.col("broker_offset") - before - 1, F.lit(0))
    return (placed.join(ends, ["broker_partition", "_chunk"]).withColumn("_missing", F.coalesce(missing, F.lit(0)))
            .groupBy(*HOUR).agg(F.sum("_missing").alias("lost_offsets")))


def _redelivered(trades: DataFrame) -> DataFrame:
    """Trades whose text was received before. Texts are counted by hour first, so a text sent over
    and over does not meet in one task."""
    arrival = F.struct("ingest_ts", "broker_partition", "broker_offset")
    counted = trades.groupBy(*HOUR, "text_hash").agg(F.count(F.lit(1)).alias("n"), F.min(arrival).alias("first"))
    original = F.col("first") == F.min("first").over(Window.partitionBy("text_hash"))
    return (counted.withColumn("again", F.col("n") - original.cast("int"))
            .groupBy(*HOUR).agg(F.sum("again").alias("redelivered")))


def _median_delays(trades: DataFrame) -> DataFrame:
    """Exact median delay in seconds, from the counts of equal delays."""
    hour = Window.partitionBy(*HOUR)
    upto = F.sum("n").over(hour.orderBy("delay").rowsBetween(Window.unboundedPreceding, 0))
    counted = (trades.where(F.col("delay").isNotNull()).groupBy(*HOUR, "delay").agg(F.count(F.lit(1)).alias("n"))
               .select(*HOUR, "delay", upto.alias("upto"), F.sum("n").over(hour).alias("total")))

    def ranked(rank):
        return F.min(F.when(F.col("upto") >= rank, F.col("delay")))
    middle = ranked(F.floor((F.col("total") + 1) / 2)) + ranked(F.floor(F.col("total") / 2) + 1)
    return counted.groupBy(*HOUR).agg((middle / 2e6).alias("median_delay"))


def hourly_health(feed: DataFrame, late_after: int = LATE_AFTER_SECONDS, chunk: int = OFFSETS_PER_CHUNK) -> DataFrame:
    """Messages, rejects, lost offsets, redeliveries and delays per partition and UTC hour of arrival."""
    classified = classify_messages(feed)
    delay = F.unix_micros("ingest_ts") - F.unix_micros(payload_time(F.col("payload")))
    is_trade = F.col("outcome") == TRADE
    messages = materialize(classified.select(
        "broker_partition", "broker_offset", "ingest_ts", F.window("ingest_ts", "1 hour").start.alias("hour_start"),
        "outcome", F.when(is_trade, F.unhex(F.sha2("value", 256))).alias("text_hash"),
        F.when(is_trade, delay).alias("delay")))
    trades = messages.where(is_trade)
    totals = messages.groupBy(*HOUR).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(is_trade).alias("trades"),
        F.count_if(F.col("outcome") == MALFORMED).alias("malformed"),
        F.count_if(F.col("delay") > late_after * 1_000_000).alias("late_trades"))
    return (totals.join(_lost_offsets(messages, chunk), HOUR).join(_redelivered(trades), HOUR, "left")
            .join(_median_delays(trades), HOUR, "left")
            .select(*HOUR, "messages", "trades", "malformed", "lost_offsets",
                    F.coalesce("redelivered", F.lit(0)).alias("redelivered"), "late_trades", "median_delay"))
