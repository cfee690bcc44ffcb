"""Price crashes: a symbol falls by a share of its price within an hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

CRASH_DROP = 0.05
HOUR = 3_600_000_000     # microseconds
DAY = 24 * HOUR
FIRST_TIME = "2000-01-01"  # earlier times come from events stamped in the wrong unit


def priced_trades(trades: DataFrame) -> DataFrame:
    """Trades with a symbol, a plausible time and a finite price above 0."""
    return trades.where(F.col("symbol").isNotNull() & (F.col("timestamp") >= F.to_timestamp(F.lit(f"{FIRST_TIME}T00:00:00Z")))
                        & (F.col("price") > 0) & (F.col("price") < float("inf")))


def with_hour_high(moments: DataFrame) -> DataFrame:
    """Add ``peak``: the highest price from one hour before each moment up to it.

    That hour is the end of one clock hour and the start of the next. Every moment therefore also joins
    the following clock hour, an hour later, where one pass forwards and one backwards find both parts.
    """
    shifted = moments.select("symbol", "at", "high", "low", F.explode(F.array(F.lit(0), F.lit(1))).alias("later")) \
        .withColumn("place", F.col("at") + F.col("later") * HOUR).withColumn("hour", F.floor(F.col("place") / HOUR))
    hour = Window.partitionBy("symbol", "hour")
    so_far = F.max(F.when(F.col("later") == 0, F.col("high"))).over(hour.orderBy("place").rangeBetween(Window.unboundedPreceding, 0))
    left = F.max(F.when(F.col("later") == 1, F.col("high"))).over(
        hour.orderBy(F.col("place").desc()).rangeBetween(Window.unboundedPreceding, 0))
    return shifted.withColumn("so_far", so_far).withColumn("left", left).where("later = 0") \
        .select("symbol", "at", "hour", "low", F.greatest("so_far", "left").alias("peak"))


def crash_report(trades: DataFrame, drop: float = CRASH_DROP) -> DataFrame:
    """One row per crash: its first and last crash trade, peak, bottom, drop and recovery.

    A crash trade costs at most ``1 - drop`` times the highest price of the hour up to it; crash trades
    at most an hour apart are one crash. ``recovered_at`` is the first later moment at the peak price
    again, null if there is none. Repeated rows change nothing.
    """
    prices = priced_trades(trades).select("symbol", F.unix_micros("timestamp").alias("at"), "price")
    moments = prices.groupBy("symbol", "at").agg(F.max("price").alias("high"), F.min("price").alias("low"))
    # Crash trades of one clock hour always belong together, so one row per hour is left to link.
    hours = with_hour_high(moments).where(F.col("low") <= (1 - drop) * F.col("peak")).groupBy("symbol", "hour") \
        .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.min_by("peak", "at").alias("peak"))
    in_symbol = Window.partitionBy("symbol").orderBy("first")
    apart = F.coalesce(F.col("first") - F.lag("last").over(in_symbol) > HOUR, F.lit(True))
    crashes = hours.withColumn("crash", F.sum(apart.cast("int")).over(in_symbol)).groupBy("symbol", "crash") \
        .agg(F.min("first").alias("started"), F.max("last").alias("ended"), F.min_by("peak", "first").alias("peak"))

    # Prices are looked up on the days of the crash and on the first later day that reaches the peak.
    day = lambda at: F.floor(at / DAY)
    highs = prices.groupBy("symbol", day(F.col("at")).alias("day")).agg(F.max("price").alias("high")) \
        .groupBy("symbol").agg(F.array_sort(F.collect_list(F.struct("day", "high"))).alias("highs"))
    reached = F.get(F.filter("highs", lambda d: (d.day > day(F.col("started"))) & (d.high >= F.col("peak"))), F.lit(0)).day
    days = F.array_distinct(F.array_compact(F.concat(F.sequence(day(F.col("started")), day(F.col("ended"))), F.array(reached))))
    found = crashes.join(highs, "symbol").select("symbol", "started", "ended", "peak", F.explode(days).alias("day")) \
        .join(prices.withColumn("day", day(F.col("at"))), ["symbol", "day"]) \
        .groupBy("symbol", "started", "ended", "peak").agg(
            F.min(F.when(F.col("at").between(F.col("started"), F.col("ended")), F.col("price"))).alias("bottom"),
            F.min(F.when((F.col("at") > F.col("started")) & (F.col("price") >= F.col("peak")), F.col("at"))).alias("recovered"))
    return found.select(
        "symbol", F.timestamp_micros("started").alias("started_at"), F.timestamp_micros("ended").alias("ended_at"),
        F.col("peak").alias("peak_price"), F.col("bottom").alias("bottom_price"),
        (100 * (F.col("peak") - F.col("bottom")) / F.col("peak")).alias("drop_percent"),
        F.timestamp_micros("recovered").alias("recovered_at"))
