"""Where the data of a symbol stops on its way from the feed to a chart."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tickforge.operators.market import READY_BARS


def missing_charts(symbols: DataFrame, feed_trades: DataFrame, silver: DataFrame, bars: DataFrame, shown: DataFrame) -> DataFrame:
    """Rows of each layer for every row of ``symbols``, and the first layer that has too few.

    ``feed_trades`` are the trades read from the feed, ``silver`` the stored ones, ``bars`` the committed
    bars and ``shown`` the prices that a chart can show. Symbols must match exactly.
    """
    count = F.count(F.lit(1))
    layers = [
        feed_trades.groupBy("symbol").agg(count.alias("feed_trades")),
        silver.groupBy("symbol").agg(count.alias("silver_trades"), F.max("timestamp").alias("last_trade")),
        bars.groupBy("symbol").agg(count.alias("gold_bars"), F.max("window_start").alias("last_bar")),
        shown.groupBy("symbol").agg(count.alias("shown_prices")),
    ]
    for layer in layers:
        symbols = symbols.join(layer, "symbol", "left")
    counts = ["feed_trades", "silver_trades", "gold_bars", "shown_prices"]
    cause = F.when(F.col("feed_trades") == 0, "no_feed").when(F.col("silver_trades") == 0, "no_silver") \
        .when(F.col("gold_bars") < READY_BARS, "too_few_bars").when(F.col("shown_prices") == 0, "not_shown").otherwise("complete")
    return symbols.fillna(0, counts).select("symbol", *counts, "last_trade", "last_bar", cause.alias("cause"))
