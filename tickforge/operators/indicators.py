"""Chart indicators that carry a decaying average on from bar to bar.

Such an average is ``y = r * y_before + x``. Inside a day it is a running sum of ``x`` over powers of
``r``, which a window computes. Only one row per symbol and day is needed to carry the averages from
day to day, so no task walks through the whole history of a symbol.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

EMA_SPANS = (12, 26)
RSI_CHANGES = 14

DAY = ["symbol", "day"]


def _carried(names: list[str]):
    """From each day's own sums and decays to the averages with which the day starts."""
    def carry(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day")
        out = days[DAY].copy()
        for name in names:
            average, starts = 0.0, []
            for own, decay in zip(days[f"{name}_sum"], days[f"{name}_decay"]):
                starts.append(average)
                average = decay * (average + own)
            out[f"{name}_start"] = starts
        return out
    return carry


def trading_indicators(bars: DataFrame) -> DataFrame:
    """Each bar's close with two exponential moving averages and the relative strength index.

    ``bars`` has one row per symbol and minute; those without a symbol or a finite close are skipped.
    The moving averages start at the first close. The average gain and loss start as means over the
    first 14 changes; the index is null before that, and where neither gain nor loss is left.
    """
    closes = bars.where(F.col("symbol").isNotNull() & (F.abs("close") < float("inf"))) \
        .select("symbol", "window_start", "close", F.floor(F.unix_seconds("window_start") / 86400).alias("day"))
    earlier = Window.partitionBy("symbol").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = closes.groupBy(*DAY).agg(F.count(F.lit(1)).alias("n"), F.max_by("close", "window_start").alias("last")) \
        .select(*DAY, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.last("last").over(earlier).alias("carried"))
    in_day = Window.partitionBy(*DAY).orderBy("window_start")
    rows = closes.join(days, DAY).withColumn("nth", F.col("before") + F.row_number().over(in_day)) \
        .withColumn("change", F.coalesce(F.col("close") - F.coalesce(F.lag("close").over(in_day), "carried"), F.lit(0.0)))

    # Per average: the factor r, what each bar adds, and the number of decays up to the nth bar.
    averages: dict[str, tuple[float, Column, int]] = {}
    for n in EMA_SPANS:
        share = 2 / (n + 1)
        averages[f"ema_{n}"] = (1 - share, F.when(F.col("nth") == 1, F.col("close")).otherwise(share * F.col("close")), 1)
    for name, moved in (("gain", F.col("change")), ("loss", -F.col("change"))):
        averages[name] = (1 - 1 / RSI_CHANGES, F.greatest(moved, F.lit(0.0)) / RSI_CHANGES, RSI_CHANGES + 1)
    for name, (factor, added, free) in averages.items():
        decays = F.greatest(F.col("nth") - free, F.lit(0)) - F.greatest(F.col("before") - free, F.lit(0))
        rows = rows.withColumn(f"{name}_decay", F.pow(F.lit(factor), decays)) \
            .withColumn(f"{name}_sum", F.sum(added / F.col(f"{name}_decay")).over(in_day))
    names = list(averages)
    ends = rows.groupBy(*DAY).agg(*(F.max_by(f"{name}_{part}", "window_start").alias(f"{name}_{part}")
                                    for name in names for part in ("sum", "decay")))
    starts = ends.groupBy("symbol").applyInPandas(
        _carried(names), "symbol string, day long, " + ", ".join(f"{name}_start double" for name in names))
    value = {name: F.col(f"{name}_decay") * (F.col(f"{name}_start") + F.col(f"{name}_sum")) for name in names}
    moved = value["gain"] + value["loss"]
    return rows.join(starts, DAY).select(
        "symbol", "window_start", "close", *(value[f"ema_{n}"].alias(f"ema_{n}") for n in EMA_SPANS),
        F.when((F.col("nth") > RSI_CHANGES) & (moved > 0), 100 * value["gain"] / moved).alias(f"rsi_{RSI_CHANGES}"))
