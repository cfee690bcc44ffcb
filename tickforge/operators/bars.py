"""OHLCV bars: event-time windows per symbol, in batch and in streams.

Open and close follow event time, then trade id (nulls last), then price
(nulls last), so a bar never depends on arrival order or partitioning. The
aggregate is a single partial/final aggregation: trades are combined per map
task before the shuffle on ``(window, symbol)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

MINUTE = "1 minute"
HOUR = "1 hour"
WATERMARK_DELAY = "10 seconds"


def trade_order() -> Column:
    """Total order of trades within a bar: timestamp, trade id, price; nulls last."""
    return F.struct(
        F.col("timestamp"),
        F.col("trade_id").isNull(), F.col("trade_id"),
        F.col("price").isNull(), F.col("price"),
    )


def bar_aggregates(volume_name: str = "total_volume") -> list[Column]:
    order = trade_order()
    return [
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("volume").alias(volume_name),
    ]


def windowed(trades: DataFrame, interval: str = MINUTE) -> DataFrame:
    """Trades with an epoch-aligned tumbling ``window``; null timestamps drop out."""
    return (trades.where(F.col("timestamp").isNotNull())
            .select(F.window("timestamp", interval).alias("window"),
                    "symbol", "timestamp", "trade_id", "price", "volume"))


def ohlcv(trades: DataFrame, interval: str = MINUTE) -> DataFrame:
    """One bar per symbol and window holding trades: open, high, low, close, volume.

    A null symbol is its own series; symbol case is kept as stored.
    """
    return (windowed(trades, interval)
            .groupBy("window", "symbol")
            .agg(*bar_aggregates())
            .select("symbol", F.col("window.start").alias("window_start"),
                    "open", "high", "low", "close", "total_volume"))


def closed_bars(trades: DataFrame, interval: str = MINUTE, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Bars whose window has passed the watermark (max event time minus ``delay``).

    This is the batch twin of the appending bar stream: the same rows the
    stream has emitted once all of ``trades`` has been read.
    """
    watermark = trades.select(F.max("timestamp") - F.expr(f"INTERVAL {delay}")).scalar()
    bars = ohlcv(trades, interval)
    return bars.where(F.col("window_start") + F.expr(f"INTERVAL {interval}") <= watermark)


def rollup_bars(bars: DataFrame, interval: str = HOUR) -> DataFrame:
    """Roll finer bars (one row per symbol and window_start) up into ``interval`` bars.

    Open comes from the earliest bar, close from the latest; high, low, volume
    and trade count combine; ``minute_bars`` counts the bars rolled up. The
    ordering key is the bar start, a fixed-width value, so the aggregation
    stays hash-based with map-side combining.
    """
    cols = set(bars.columns)
    trade_count = F.col("trade_count") if "trade_count" in cols else F.lit(None).cast("bigint")
    return (bars.withColumn("trade_count", trade_count)
            .groupBy(F.window("window_start", interval).alias("window"), "symbol")
            .agg(F.min_by("open", "window_start").alias("open"),
                 F.max("high").alias("high"),
                 F.min("low").alias("low"),
                 F.max_by("close", "window_start").alias("close"),
                 F.sum("total_volume").alias("total_volume"),
                 F.sum("trade_count").alias("trade_count"),
                 F.count(F.lit(1)).alias("minute_bars"))
            .select("symbol", F.col("window.start").alias("window_start"), "open", "high", "low",
                    "close", "total_volume", "trade_count", "minute_bars"))


def rolling_ticker(bars: DataFrame, hours: int = 24) -> DataFrame:
    """Per symbol and full hour, the price change, range and volume of the ``hours`` before it.

    Bars are rolled up by hour first, so only hourly rows are copied to the hours that cover them.
    """
    hourly = rollup_bars(bars.where(F.col("symbol").isNotNull())).withColumn(
        "ahead", F.explode(F.sequence(F.lit(1), F.lit(hours))))
    opened, closed = F.col("first_open"), F.col("last_close")
    return (hourly.groupBy("symbol", (F.col("window_start") + F.make_dt_interval(hours="ahead")).alias("as_of"))
            .agg(F.min_by("open", "window_start").alias("first_open"), F.max_by("close", "window_start").alias("last_close"),
                 F.max("high").alias("high"), F.min("low").alias("low"), F.sum("total_volume").alias("total_volume"),
                 F.sum("minute_bars").alias("bar_count"))
            .select("symbol", "as_of", "first_open", "last_close",
                    F.when(opened != 0, 100 * (closed - opened) / opened).alias("change_percent"),
                    "high", "low", "total_volume", "bar_count"))
