"""Bars that a live stream got wrong, with the values it published and the right ones.

A running stream drops trades that arrive after their bar was emitted and counts a redelivered
trade again. Equal trades of a bar are first combined to one row with its number of copies, so both
versions of the bar come from one pass over the trades.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tickforge.operators.bars import MINUTE, WATERMARK_DELAY, trade_order
from tickforge.schemas import GOLD_SCHEMA

VALUES = ("open", "high", "low", "close", "volume")


def _bar_values(prefix: str, times: Column) -> list[Column]:
    """Bar columns over combined trades of which each counts ``times`` times."""
    price, order = F.when(times > 0, F.col("price")), F.when(times > 0, trade_order())
    values = (F.min_by("price", order), F.max(price), F.min(price), F.max_by("price", order),
              F.sum(F.when(times > 0, F.col("volume") * times)))
    return [value.alias(f"{prefix}_{name}") for name, value in zip(VALUES, values)]


def published_and_corrected(trades: DataFrame, interval: str = MINUTE, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Every closed bar as the stream published it and as it should be.

    ``trades`` carry ``window_start`` and ``late`` (dropped by the stream). ``published_`` values are
    null, and ``published_trades`` is 0, when all trades of a bar were dropped. For ``corrected_``
    values late trades count and a trade with an id counts once.
    """
    closed = trades.select(F.max("timestamp") - F.expr(f"INTERVAL {delay}")).scalar()
    combined = (trades.where(F.col("window_start") + F.expr(f"INTERVAL {interval}") <= closed)
                .groupBy("symbol", "window_start", "timestamp", "trade_id", "price", "volume")
                .agg(F.count(F.lit(1)).alias("copies"), F.count_if("late").alias("late")))
    on_time = F.col("copies") - F.col("late")
    once = F.when(F.col("trade_id").isNull(), F.col("copies")).otherwise(F.lit(1))
    return (combined.groupBy("symbol", "window_start")
            .agg(F.sum("late").alias("late_trades"), F.sum(F.col("copies") - once).alias("repeated_trades"),
                 F.sum(on_time).alias("published_trades"),
                 *_bar_values("published", on_time), *_bar_values("corrected", once)))


def needs_restating(bars: DataFrame) -> DataFrame:
    """The bars with late or repeated trades."""
    return bars.where((F.col("late_trades") > 0) | (F.col("repeated_trades") > 0))


def as_gold(bars: DataFrame, prefix: str) -> DataFrame:
    """The ``published`` or ``corrected`` values as rows of the Gold table."""
    renamed = bars.withColumnsRenamed({f"{prefix}_{v}": v for v in VALUES}).withColumnRenamed("volume", "total_volume")
    return renamed.select(*GOLD_SCHEMA.fieldNames())
