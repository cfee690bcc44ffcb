"""Live dashboard series rebuilt from price polls.

The chart of a symbol gains a point for each plottable poll whose minute
label differs from the previous point's label (the first price of a minute
wins) and shows the last 20 points. Polls are ordered by ``observed_at``,
then ``poll_id``, then stored position; exact repeats are separate polls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tickforge.functions.scalars import base_asset, clock_label, pair_label, plottable
from tickforge.operators.ordered import sequence_within

CHART_POINTS = 20
CHUNK = "1 hour"  # ordering chunk of observed_at used to number polls per symbol
BLOCK_POINTS = 10_000  # chart points per task when rolling series are built


def plottable_polls(polls: DataFrame) -> DataFrame:
    """Polls whose close can be charted: not null, not NaN, not zero."""
    return polls.where(plottable("close"))


def pair_labels(polls: DataFrame) -> DataFrame:
    """Base asset and spaced pair label of every distinct non-null symbol."""
    return (polls.select("symbol").where(F.col("symbol").isNotNull()).distinct()
            .select("symbol", base_asset("symbol").alias("base_asset"), pair_label("symbol").alias("pair_label")))


def chart_points(polls: DataFrame, chunk: str = CHUNK) -> DataFrame:
    """One row per chart point: symbol, seq, poll_id, observed_at, time, price.

    ``polls`` must carry ``_file`` and ``_row`` (stored position). Polls are compared within chunks of
    time; the first of a chunk is compared with the last label of the symbol's chunk before.
    """
    order = F.struct("observed_at", "poll_id", "_file", "_row")
    p = plottable_polls(polls).select("symbol", "poll_id", "observed_at", clock_label("window_start").alias("time"),
                                      "close", order.alias("_at"), F.window("observed_at", chunk).start.alias("_part"))
    chunks = Window.partitionBy("symbol").orderBy("_part")
    before = (p.groupBy("symbol", "_part").agg(F.max_by(F.struct("time"), "_at").alias("_end"))
              .select(F.col("symbol").alias("_s"), F.col("_part").alias("_p"), F.lag("_end").over(chunks).alias("_end")))
    within = Window.partitionBy("symbol", "_part").orderBy("_at")
    last = F.coalesce(F.lag(F.struct("time")).over(within), F.col("_end"))
    kept = (p.join(before, p["symbol"].eqNullSafe(before["_s"]) & (p["_part"] == before["_p"]))
            .withColumn("_last", last).where(F.col("_last").isNull() | ~F.col("time").eqNullSafe(F.col("_last.time"))))
    points = sequence_within(kept, "symbol", [F.col("_at")], F.col("_part"), "seq")
    return points.select("symbol", "seq", "poll_id", "observed_at", "time", F.col("close").alias("price"))


def rolling_series(points: DataFrame, n: int = CHART_POINTS, block: int = BLOCK_POINTS) -> DataFrame:
    """After every point, the chart as it then stood: points ``seq-n+1 .. seq``.

    Points are cut into blocks of ``block``, each with a copy of the ``n - 1`` points before it.
    """
    own = F.floor((F.col("seq") - 1) / block)
    reached = F.floor((F.col("seq") + (n - 2)) / block)
    copies = points.select("symbol", "seq", own.alias("_own"), F.struct("time", "price").alias("_point"),
                           F.explode(F.sequence(own, reached)).alias("_block"))
    recent = Window.partitionBy("symbol", "_block").orderBy("seq").rowsBetween(1 - n, 0)
    return (copies.withColumn("series", F.collect_list("_point").over(recent))
            .where(F.col("_own") == F.col("_block")).select("symbol", "seq", "series"))


def live_series(polls: DataFrame, n: int = CHART_POINTS, chunk: str = CHUNK) -> DataFrame:
    """Per symbol: its last ``n`` points, the close of its last plottable poll and its labels."""
    points = chart_points(polls, chunk)
    newest_first = Window.partitionBy("symbol").orderBy(F.col("seq").desc())
    recent = (points.withColumn("_back", F.row_number().over(newest_first)).where(F.col("_back") <= n)
              .groupBy("symbol")
              .agg(F.sort_array(F.collect_list(F.struct("seq", "time", "price"))).alias("_ps")))
    newest = F.max_by("close", F.struct("observed_at", "poll_id", "_file", "_row"))
    current = plottable_polls(polls).groupBy("symbol").agg(newest.alias("current_price"))
    return (recent.join(current, "symbol")
            .select("symbol",
                    F.transform("_ps", lambda p: F.struct(p["time"].alias("time"), p["price"].alias("price")))
                    .alias("points"),
                    "current_price", base_asset("symbol").alias("base_asset"),
                    pair_label("symbol").alias("pair_label")))
