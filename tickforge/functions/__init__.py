"""Column functions: JSON payload access, time, numbers and display text."""
from tickforge.functions.scalars import (
    alert_text, base_asset, clock_label, event_time, money,
    pair_label, plottable, status_label, timestamp_text, to_number, utc_text,
)

__all__ = [
    "alert_text", "base_asset", "clock_label", "event_time", "money",
    "pair_label", "plottable",
    "status_label", "timestamp_text", "to_number", "utc_text",
]
