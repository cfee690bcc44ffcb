"""Scalar column functions for timestamps, numbers and display text.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Epoch milliseconds of 0001-01-01 00:00:00.000 and 9999-12-31 23:59:59.999 UTC,
# the range a Spark timestamp can hold.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999

# Quote asset that pair labels split on.
QUOTE_ASSET = "USDT"

# Verdict texts of the status record.
UNUSUAL_TEXT = "Warning: Unusual Activity!"
NORMAL_TEXT = "Normal"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(epoch_ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp; null outside years 1 to 9999."""
    ms = _col(epoch_ms)
    return F.when(ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS), F.timestamp_millis(ms))


# Decimal digits with an optional point and exponent; no suffixes, hexadecimals, NaN or Infinity.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def to_number(text: Column | str) -> Column:
    """Decimal text to double; null when it is not a number."""
    return F.when(_col(text).rlike(DECIMAL_PATTERN), _col(text).try_cast("double"))


def utc_text(ts: Column | str, pattern: str) -> Column:
    """Format a timestamp as UTC wall-clock text, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(_col(ts), F.current_timezone()), pattern)


def clock_label(ts: Column | str) -> Column:
    """Zero-padded 12-hour clock label such as ``01:05 PM``, in UTC."""
    return utc_text(ts, "hh:mm a")


def timestamp_text(ts: Column | str) -> Column:
    """Bar start as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    return utc_text(ts, "yyyy-MM-dd HH:mm:ss")


def status_label(flag: Column | str) -> Column:
    return F.when(_col(flag), F.lit(UNUSUAL_TEXT)).otherwise(F.lit(NORMAL_TEXT))


def plottable(close: Column | str) -> Column:
    """A close can be charted when it is not null, not NaN and not zero."""
    c = _col(close)
    return c.isNotNull() & ~F.isnan(c) & (c != 0)


def money(price: Column | str) -> Column:
    """Dollar amount with thousands separators and two decimals (half to even)."""
    p = _col(price)
    return (F.when(p.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(p), F.lit("$nan"))
            .when(p == float("inf"), F.lit("$inf"))
            .when(p == float("-inf"), F.lit("$-inf"))
            .otherwise(F.concat(F.lit("$"), F.format_number(p, 2))))


def alert_text(symbol: Column | str, status: Column | str, price: Column | str,
               title: str) -> Column:
    """Alert message: title, blank line, then asset, status and price lines."""
    return F.concat(F.lit(title), F.lit("\n\nAsset: "), _col(symbol),
                    F.lit("\nStatus: "), _col(status), F.lit("\nPrice: "), money(price))


def _first_replaced(symbol: Column | str, replacement: str) -> Column:
    s = _col(symbol)
    pos = F.instr(s, QUOTE_ASSET)
    head = F.substr(s, F.lit(1), pos - 1)
    tail = F.substr(s, pos + len(QUOTE_ASSET))
    return F.when(pos == 0, s).otherwise(F.concat(head, F.lit(replacement), tail))


def base_asset(symbol: Column | str) -> Column:
    """``BTCUSDT`` to ``BTC``: the first ``USDT`` removed (case-sensitive)."""
    return _first_replaced(symbol, "")


def pair_label(symbol: Column | str) -> Column:
    """``BTCUSDT`` to ``BTC / USDT``: the first ``USDT`` spaced out (case-sensitive)."""
    return _first_replaced(symbol, " / " + QUOTE_ASSET)
