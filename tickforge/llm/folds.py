"""Stable folds of documents for held-out measurements."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """A fold number from the id's text; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds
