"""Data-quality checks on Gold bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Relative tolerance when comparing bar values.
RELATIVE_TOLERANCE = 1e-9

COMPARED = ("open", "high", "low", "close", "total_volume")


def values_differ(a: Column, b: Column, tolerance: float = RELATIVE_TOLERANCE) -> Column:
    """True when two doubles differ: nulls equal only nulls, NaN only NaN, else relative."""
    both_null = a.isNull() & b.isNull()
    one_null = a.isNull() | b.isNull()
    both_nan = F.isnan(a) & F.isnan(b)
    one_nan = F.isnan(a) | F.isnan(b)
    far = F.abs(a - b) > F.lit(tolerance) * F.greatest(F.abs(a), F.abs(b))
    return (F.when(both_null, False).when(one_null, True)
            .when(both_nan, False).when(one_nan, True).when(a == b, False)
            .otherwise(F.coalesce(far, F.lit(False))))


def reconcile(gold: DataFrame, expected: DataFrame) -> DataFrame:
    """Every (symbol, window_start) where Gold and recomputed bars disagree.

    Both sides hold one row per bar key, so the full outer join shuffles
    evenly on ``(symbol, window_start)``; a null symbol matches a null symbol.
    """
    g = gold.select(F.col("symbol").alias("g_symbol"), F.col("window_start").alias("g_start"),
                    *[F.col(c).alias(f"g_{c}") for c in COMPARED])
    s = expected.select(F.col("symbol").alias("s_symbol"), F.col("window_start").alias("s_start"),
                        *[F.col(c).alias(f"s_{c}") for c in COMPARED])
    joined = g.join(s, g.g_symbol.eqNullSafe(s.s_symbol) & (g.g_start == s.s_start), "full_outer")
    differs = F.lit(False)
    for c in COMPARED:
        differs = differs | values_differ(F.col(f"g_{c}"), F.col(f"s_{c}"))
    status = (F.when(F.col("g_start").isNull(), F.lit("missing_in_gold"))
              .when(F.col("s_start").isNull(), F.lit("missing_in_silver"))
              .when(differs, F.lit("differs")))
    return (joined.select(
                F.when(F.col("g_start").isNotNull(), F.col("g_symbol")).otherwise(F.col("s_symbol")).alias("symbol"),
                F.coalesce("g_start", "s_start").alias("window_start"),
                status.alias("status"),
                F.col("g_close").alias("gold_close"),
                F.col("s_close").alias("silver_close"))
            .where(F.col("status").isNotNull()))


def invariant_violations(bars: DataFrame) -> DataFrame:
    """Bars breaking a price invariant, with the first failing rule.

    Rules in order: nan_price, low_above_high, open_outside, close_outside,
    negative_volume. A comparison with null is not a violation.
    """
    o, h, l, c, v = (F.col(x) for x in ("open", "high", "low", "close", "total_volume"))
    rule = (F.when(F.isnan(o) | F.isnan(h) | F.isnan(l) | F.isnan(c), F.lit("nan_price"))
            .when(l > h, F.lit("low_above_high"))
            .when((o < l) | (o > h), F.lit("open_outside"))
            .when((c < l) | (c > h), F.lit("close_outside"))
            .when(v < 0, F.lit("negative_volume")))
    return (bars.select("symbol", "window_start", "open", "high", "low", "close", "total_volume",
                        rule.alias("rule"))
            .where(F.col("rule").isNotNull()))
