"""Positions of rows in a global order, without sorting the table in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tickforge.llm.worktables import stored

_ROW_BITS = 33  # monotonically_increasing_id keeps the row's place in its partition in these bits


def numbered(df: DataFrame, *order: Column | str, name: str = "nth") -> DataFrame:
    """Add ``name``: 0, 1, 2, ... as ``order`` sorts the rows.

    Rows are dealt by range and sorted in their partitions; each partition starts where the ones
    before it end. Rows that are equal in ``order`` follow each other in any order, which stays
    fixed since the sorted rows are stored.
    """
    rows = stored(df.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("_row", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("_row", _ROW_BITS)
    # One row per partition.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows")) \
        .select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    return rows.join(F.broadcast(starts), part == F.col("_part")) \
        .withColumn(name, F.col("_start") + F.col("_row").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))) \
        .drop("_row", "_part", "_start")
