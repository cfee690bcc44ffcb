"""Turnover of all markets in one currency."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tickforge.functions.scalars import QUOTE_ASSET
from tickforge.operators.asof import asof_join
from tickforge.operators.crashes import priced_trades

# Assets other than the reporting one that markets are quoted in.
OTHER_QUOTES = ("USDC", "BTC", "ETH", "EUR", "TRY")


def daily_turnover(trades: DataFrame) -> DataFrame:
    """Per symbol and UTC day: trades, those without a value, and turnover in USDT, overall and by taker buys.

    A trade is valued at the latest price of its quote asset against USDT at that moment. It has no
    value when its symbol ends with no known quote asset or there was no such price yet. Redelivered
    trades count once; trades without an id all count.
    """
    valid = priced_trades(trades).where((F.col("volume") > 0) & (F.col("volume") < float("inf")))
    columns = ["timestamp", "price", "volume", "m"]
    once = valid.where("trade_id IS NOT NULL").groupBy("symbol", "trade_id") \
        .agg(F.min(F.struct(*columns)).alias("trade")).select("symbol", "trade.*") \
        .unionByName(valid.where("trade_id IS NULL").select("symbol", *columns))
    quote = F.when(F.endswith("symbol", F.lit(QUOTE_ASSET)), F.lit(QUOTE_ASSET))
    for asset in OTHER_QUOTES:
        quote = quote.when(F.endswith("symbol", F.lit(asset)), F.lit(asset))
    market = F.concat(quote, F.lit(QUOTE_ASSET))

    # Sums per moment keep busy markets small before quotes are looked up.
    amount = F.col("price") * F.col("volume")
    moments = once.groupBy("symbol", "timestamp").agg(
        F.count(F.lit(1)).alias("n"), F.sum(amount).alias("amount"), F.sum(F.when(~F.col("m"), amount)).alias("bought")) \
        .withColumn("quote", quote).withColumn("market", market)
    rates = valid.where(F.col("symbol").isin([f"{asset}{QUOTE_ASSET}" for asset in OTHER_QUOTES])) \
        .groupBy(F.col("symbol").alias("market"), F.col("timestamp").alias("rated_at")) \
        .agg(F.max(F.struct(F.col("trade_id").isNotNull(), "trade_id", "price")).getField("price").alias("rate"))
    needs_rate = F.col("quote").isNotNull() & (F.col("quote") != QUOTE_ASSET)
    plain = moments.where(~needs_rate).withColumn("rate", F.when(F.col("quote").isNotNull(), F.lit(1.0)))
    rated = asof_join(moments.where(needs_rate), rates, ["market"], "timestamp", "rated_at", lambda at: F.date_trunc("hour", at))
    day = F.to_date(F.to_utc_timestamp("timestamp", F.current_timezone()))
    return plain.unionByName(rated).groupBy("symbol", day.alias("day")).agg(
        F.sum("n").alias("trades"), F.sum(F.when(F.col("rate").isNull(), F.col("n")).otherwise(0)).alias("unvalued_trades"),
        F.sum(F.col("amount") * F.col("rate")).alias("turnover_usdt"),
        F.sum(F.col("bought") * F.col("rate")).alias("taker_buy_usdt"))
