"""Structured Streaming jobs: Bronze log to Silver trades to versioned Gold bars."""
