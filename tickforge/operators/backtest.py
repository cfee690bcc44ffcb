"""Backtest of a breakout strategy: buy above the highest high of the last bars, sell below the lowest low."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tickforge.operators.ordered import sequence_within

BUY_BARS = 20
SELL_BARS = 10
FEE = 0.001          # share of the price, paid on each purchase and each sale
BLOCK_BARS = 20_000  # bars of a symbol that are handled at once


def breakout_trades(bars: DataFrame, buy_bars: int = BUY_BARS, sell_bars: int = SELL_BARS, fee: float = FEE) -> DataFrame:
    """One row per purchase with its sale, if any, and the return after fees.

    A bar that closes above the highest high of the ``buy_bars`` bars before it signals buy, one that
    closes below the lowest low of the ``sell_bars`` before it signals sell. Signals act at the open of
    the next bar; one position is held at most. Bars without a symbol or with a price that is not a
    finite number above 0 are skipped.

    Bars are numbered and cut into blocks that also hold the few bars around them. Only signals that
    can change the position leave their block, so a long history is spread over many tasks.
    """
    prices = ("open", "high", "low", "close")
    valid = bars.where(F.col("symbol").isNotNull()).select("symbol", "window_start", *prices)
    for price in prices:
        valid = valid.where((F.col(price) > 0) & (F.col(price) < float("inf")))
    reach = max(buy_bars, sell_bars)
    block = lambda nth: F.floor(nth / BLOCK_BARS)
    numbered = sequence_within(valid, "symbol", [F.col("window_start")], F.date_trunc("day", "window_start"), "nth") \
        .withColumn("own", block(F.col("nth"))) \
        .withColumn("block", F.explode(F.array_distinct(F.array(block(F.col("nth") - 1), "own", block(F.col("nth") + reach)))))

    in_block = Window.partitionBy("symbol", "block").orderBy("nth")
    highest = F.max("high").over(in_block.rowsBetween(-buy_bars, -1))
    lowest = F.min("low").over(in_block.rowsBetween(-sell_bars, -1))
    buys = F.when((F.col("nth") > buy_bars) & (F.col("close") > highest), True) \
        .when((F.col("nth") > sell_bars) & (F.col("close") < lowest), False)
    signals = numbered.select("symbol", "block", "own", "nth", buys.alias("buys"), F.lead("window_start").over(in_block).alias("at"),
                              F.lead("open").over(in_block).alias("price")) \
        .where("own = block AND buys IS NOT NULL AND at IS NOT NULL")

    def turns(df: DataFrame, order: Window) -> DataFrame:
        """Signals other than the one before: the rest find the position as they want it."""
        return df.withColumn("before", F.lag("buys").over(order)).where("before IS NULL OR before != buys")
    in_symbol = Window.partitionBy("symbol").orderBy("nth")
    acted = turns(turns(signals, in_block), in_symbol) \
        .withColumn("exit_start", F.lead("at").over(in_symbol)).withColumn("exit_price", F.lead("price").over(in_symbol))
    gained = F.col("exit_price") * (1 - fee) / (F.col("price") * (1 + fee)) - 1
    return acted.where("buys").select("symbol", F.col("at").alias("entry_start"), F.col("price").alias("entry_price"),
                                      "exit_start", "exit_price", (100 * gained).alias("return_percent"))
