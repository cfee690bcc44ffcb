"""Per-key sequence numbers without sending a whole key to one task.

A window ``row_number() OVER (PARTITION BY key ORDER BY ...)`` puts every row
of a key into one task, which does not survive a key that holds a third of
all rows. Here rows are first cut into ordered chunks (for example hours of
their timestamp); each chunk is numbered on its own and shifted by the sizes
of the key's earlier chunks, computed from a small per-chunk count table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def sequence_within(df: DataFrame, key: str, order: list[Column], chunk: Column,
                    name: str = "seq") -> DataFrame:
    """Add ``name``: 1, 2, ... per ``key`` following ``order``.

    ``chunk`` must be non-decreasing along ``order`` within a key (a coarse
    prefix of the order, such as the hour of its first timestamp). Null keys
    are numbered as one group.
    """
    d = df.withColumn("_chunk", chunk)
    sizes = d.groupBy(key, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(key).orderBy(F.col("_chunk").asc_nulls_first()) \
                    .rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(F.col(key).alias("_key"), F.col("_chunk").alias("_chunk_o"),
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    joined = d.join(offsets, d[key].eqNullSafe(offsets["_key"])
                    & d["_chunk"].eqNullSafe(offsets["_chunk_o"]))
    local = Window.partitionBy(key, "_chunk").orderBy(*order)
    return (joined.withColumn(name, (F.col("_before") + F.row_number().over(local)).cast("bigint"))
            .drop("_key", "_chunk_o", "_chunk", "_before"))
