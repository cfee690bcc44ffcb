"""Market read queries over committed bars, answered for every symbol at once.

Per-symbol "newest" and "last n" selections use ``row_number`` filters, which
Spark plans as a group limit applied before the shuffle, so a symbol holding a
large share of all bars never sends its whole history to one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tickforge.functions.scalars import clock_label

READY_BARS = 2      # bars needed before a symbol reports a status
SCORED_BARS = 10    # bars needed before a symbol is scored for anomalies
HISTORY_POINTS = 20  # points in a price history

WAITING, READY = "waiting", "ready"


def bar_counts(bars: DataFrame) -> DataFrame:
    """Committed bars per stored symbol (a null symbol is its own row)."""
    return bars.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_bars"))


def newest_first(n: int, *extra_order: Column) -> tuple[Window, Column]:
    w = Window.partitionBy("symbol").orderBy(F.col("window_start").desc(), *extra_order)
    return w, F.row_number().over(w)


def latest_bars(bars: DataFrame) -> DataFrame:
    """The bar with the greatest window_start of every stored symbol."""
    _, rank = newest_first(1)
    return bars.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def last_bars(bars: DataFrame, n: int = HISTORY_POINTS) -> DataFrame:
    """The newest ``n`` bars of each symbol (by count, not time span), with
    ``position`` numbering them from 1 (oldest)."""
    _, rank = newest_first(n)
    top = bars.withColumn("_rank", rank).where(F.col("_rank") <= n)
    oldest_first = Window.partitionBy("symbol").orderBy("window_start")
    return top.drop("_rank").withColumn("position", F.row_number().over(oldest_first).cast("int"))


def order_bars(bars: DataFrame, descending: bool = True) -> DataFrame:
    """All bars sorted by window_start (ties by symbol, nulls last)."""
    start = F.col("window_start").desc() if descending else F.col("window_start").asc()
    return bars.orderBy(start, F.col("symbol").asc_nulls_last())


def for_symbol(bars: DataFrame, symbol: str) -> DataFrame:
    """Bars of one symbol; the argument is upper-cased, stored symbols are not."""
    return bars.where(F.col("symbol") == F.lit(symbol.upper()))


def requested_symbols(spark: SparkSession, bars: DataFrame,
                      symbols: Iterable[str] | DataFrame | None = None) -> DataFrame:
    """Symbols a status query answers for.

    A given list is upper-cased and de-duplicated, a table with a column
    ``symbol`` is taken as it is; by default every non-null stored symbol that
    equals its own upper case.
    """
    if isinstance(symbols, DataFrame):
        return symbols
    if symbols is not None:
        wanted = sorted({s.upper() for s in symbols})
        return spark.createDataFrame([(s,) for s in wanted], "symbol string")
    return (bars.select("symbol").where(F.col("symbol").isNotNull()
                                        & (F.col("symbol") == F.upper("symbol")))
            .distinct())


def readiness(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Readiness of requested symbols: waiting below 2 bars, scored from 10."""
    counts = bar_counts(bars.where(F.col("symbol").isNotNull()))
    n = F.coalesce(F.col("n_bars"), F.lit(0)).cast("bigint")
    return (symbols.join(counts, "symbol", "left")
            .select("symbol", n.alias("n_bars"),
                    F.when(n < READY_BARS, F.lit(WAITING)).otherwise(F.lit(READY)).alias("status"),
                    (n >= SCORED_BARS).alias("scored")))


def price_points(bars: DataFrame, n: int = HISTORY_POINTS) -> DataFrame:
    """Per symbol, the newest ``n`` closes oldest first as ``{time, price}`` points.

    Each group collected here holds at most ``n`` rows.
    """
    top = last_bars(bars, n)
    return (top.groupBy("symbol")
            .agg(F.sort_array(F.collect_list(F.struct("position", clock_label("window_start").alias("time"),
                                                      F.col("close").alias("price")))).alias("_pts"))
            .select("symbol", F.transform("_pts", lambda p: F.struct(p["time"].alias("time"),
                                                                     p["price"].alias("price"))).alias("points")))


def price_history(bars: DataFrame, symbols: DataFrame, version: int, n: int = HISTORY_POINTS) -> DataFrame:
    """History records: ``success`` with the newest ``n`` closes, or ``empty``."""
    points = price_points(bars.where(F.col("symbol").isNotNull()), n)
    found = F.col("points").isNotNull()
    empty = F.array().cast("array<struct<time:string,price:double>>")
    return (symbols.join(points, "symbol", "left")
            .select("symbol",
                    F.when(found, F.lit("success")).otherwise(F.lit("empty")).alias("status"),
                    F.when(found, F.lit(version)).cast("bigint").alias("version"),
                    F.coalesce("points", empty).alias("points")))


def current_price(bars: DataFrame) -> DataFrame:
    """Close of the newest bar of each non-null symbol."""
    return latest_bars(bars.where(F.col("symbol").isNotNull())).select("symbol", "window_start", "close")
