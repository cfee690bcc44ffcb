"""As-of join: for every row, the latest row of another table at or before its moment.

Both sides are merged in order and the last value is carried on. A key's history is cut into chunks
of its order (for example days), so that no task has to hold all of it; the value with which a chunk
begins comes from a small table with the last value of each chunk.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F


def asof_join(left: DataFrame, right: DataFrame, by: list[str], left_at: str, right_at: str,
              chunk: Callable[[Column], Column]) -> DataFrame:
    """``left`` with the columns of ``right`` (but for ``by`` and ``right_at``) as of ``left_at``.

    They are null where ``right`` has no row of that key so early. ``right`` has one row per key and
    moment, and null keys match each other. ``chunk`` maps a moment to a value that never falls as
    moments rise.
    """
    keys = [f"_key{i}" for i in range(len(by))]
    values = [c for c in right.columns if c not in (*by, right_at)]
    row, value = F.struct(*left.columns), F.struct(*values)

    def side(df: DataFrame, at: str, **columns: Column) -> DataFrame:
        return df.select(*[F.col(c).alias(k) for c, k in zip(by, keys)], F.col(at).alias("_at"), chunk(F.col(at)).alias("_chunk"),
                         *[c.alias(name) for name, c in columns.items()])
    known = side(right, right_at, _value=value)
    both = side(left, left_at, _row=row).unionByName(known, allowMissingColumns=True)

    # A value counts from its own moment on, so it sorts before the rows of that moment.
    so_far = Window.partitionBy(*keys, "_chunk").orderBy("_at", F.col("_row").isNotNull())
    merged = both.withColumn("_value", F.last("_value", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0))) \
        .where(F.col("_row").isNotNull())
    ends = both.groupBy(*keys, "_chunk").agg(F.max_by("_value", F.when(F.col("_value").isNotNull(), F.col("_at"))).alias("_end"))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.select(*[F.col(k).alias(f"{k}_") for k in keys], F.col("_chunk").alias("_chunk_"),
                         F.last("_end", ignorenulls=True).over(earlier).alias("_start"))
    same = F.col("_chunk").eqNullSafe(F.col("_chunk_"))
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"{k}_"))
    found = F.coalesce("_value", "_start")
    return merged.join(starts, same, "left").select("_row.*", *[found[c].alias(c) for c in values])
